"""The cheapest flight offer of every route and travel day, kept current as searches arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators.modal import parse_offers
from railyard.sources.schemas import OFFERS
from railyard.streaming.common import read_newest, read_table_stream, stream_folder, write_batch

ROUTE = ["origin", "destination", "date"]
FARE_SCHEMA = (
    "origin string, destination string, date date, fetched_at timestamp, fetch_id long, rank int, prix_eur double, "
    "duree_vol_min int, correspondances int, co2_kg double, _price double"
)


def newest_fares(offers: DataFrame) -> DataFrame:
    """Per route and day, the cheapest offer of the newest search; ties go to the smallest rank.

    One order decides over all offers, so they may be compared in any number of steps.
    """
    rest = [c for c in offers.columns if c not in ROUTE]
    order = F.struct("fetched_at", "fetch_id", (-F.col("_price")).alias("cheap"), (-F.col("rank")).alias("first"))
    best = offers.groupBy(*ROUTE).agg(F.max_by(F.struct(*rest), order).alias("best"))
    return best.select(*ROUTE, "best.*")


def latest_fares_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run over all offers that have arrived since the last call, then return the current fares.

    Each batch writes the whole fares table as a folder of its own, made of the table before and
    the batch's offers. A repeated batch gives the same table.
    """
    folder = stream_folder(spark, "latest_fares", base)
    fares = os.path.join(folder, "fares")

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = parse_offers(batch, keep=["fetched_at"])
        known = read_newest(spark, fares, FARE_SCHEMA, before=batch_id)
        write_batch(newest_fares(known.unionByName(arrived)), fares, batch_id)

    query = (
        read_table_stream(spark, base, "offers", OFFERS).writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_newest(spark, fares, FARE_SCHEMA).drop("_price")
