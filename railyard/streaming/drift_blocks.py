"""Drift after every so many predictions, while requests arrive.

Observations are cut into blocks in the order in which they were sent, so a late request moves all
later ones along. A block is therefore tested only when a request sent a day after its end has
arrived; from then on, requests of its time are dropped and it never changes. Observations of open
blocks wait in a table that every batch writes anew: about a day of them, and up to one block.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.operators import drift as D
from railyard.operators.scoring import validate_observations
from railyard.plans.monitoring import BLOCK_SIZE, training_sample
from railyard.sources import requests as R
from railyard.sources.schemas import PREDICT_REQUESTS
from railyard.streaming.common import read_newest, read_output, read_table_stream, stream_folder, write_batch

LATEST_MICROS = 24 * 3600 * 1_000_000
# Rows of a file over which one task follows the latest time sent.
STRETCH = 100_000
# More rows than a file holds.
FILE_ROWS = 1 << 40

DRIFT_SCHEMA = (
    "block long, first_sent_at timestamp, last_sent_at timestamp, feature string, metric string, n_cur long, value double"
)
# After a batch: its number, the latest time sent that has arrived, and the first block still open.
PROGRESS_SCHEMA = "batch long, latest long, next_block long"


def in_time(arrived: DataFrame, latest: int | None) -> DataFrame:
    """The requests sent at most a day before the latest one that had arrived before them.

    ``arrived`` has its place of arrival in ``row_index``; ``latest`` is the latest time sent, in
    microseconds, of all earlier batches.
    """
    rows = arrived.withColumns({"_sent": F.unix_micros("sent_at"), "_stretch": F.floor(F.col("row_index") / STRETCH)})
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row for each stretch
    stretches = rows.groupBy("_stretch").agg(F.max("_sent").alias("_max")).select("_stretch", F.max("_max").over(earlier).alias("_before"))
    within = Window.partitionBy("_stretch").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.lit(latest).cast("long"), F.col("_before"), F.col("_seen"))
    return (
        rows.withColumn("_seen", F.max("_sent").over(within)).join(stretches, "_stretch")
        .where(seen.isNull() | (F.col("_sent") >= seen - LATEST_MICROS)).select(*arrived.columns)
    )


def in_order_of_arrival(stored: DataFrame) -> DataFrame:
    """Rows of several files with one ``row_index`` for all: file after file, the oldest first."""
    file = ["_changed", "_path"]
    numbers = stored.select(*file).distinct().withColumn("_file", F.row_number().over(Window.orderBy(*file)))  # one row for each file
    return stored.join(F.broadcast(numbers), file).withColumn(
        "row_index", F.col("_file") * F.lit(FILE_ROWS) + F.col("row_index")).drop(*file, "_file")


def drift_by_count_stream(spark: SparkSession, base: str, block: int = BLOCK_SIZE) -> DataFrame:
    """Drift of every closed block of ``block`` valid observations, appended as blocks close."""
    folder = stream_folder(spark, f"drift_by_count_{block}", base)
    observations, progress, drift = (os.path.join(folder, name) for name in ("observations", "progress", "drift"))
    train = training_sample(spark, base)

    def sink(stored: DataFrame, batch_id: int) -> None:
        batch = in_order_of_arrival(stored)
        last = read_newest(spark, progress, PROGRESS_SCHEMA, before=batch_id).first()
        parsed = R.parse_requests(in_time(batch, last and last["latest"]))
        valid = validate_observations(R.observations_of(parsed)).where("valid").drop("reasons", "valid")
        if last:
            waiting = spark.read.schema(valid.schema.add("block", "long")).parquet(os.path.join(observations, f"batch_id={last['batch']}"))
            # A retry of a waiting request repeats its observations.
            valid = valid.unionByName(waiting.where(F.col("block") >= last["next_block"]).drop("block")).dropDuplicates(["request_id", "obs_index"])
        first = last["next_block"] if last else 0
        write_batch(D.count_blocks(valid, block, first), observations, batch_id)
        numbered = spark.read.schema(valid.schema.add("block", "long")).parquet(os.path.join(observations, f"batch_id={batch_id}"))

        latest = batch.agg(F.greatest(F.max(F.unix_micros("sent_at")), F.lit(last and last["latest"]).cast("long"))).first()[0]
        closed = D.full_blocks(numbered, block).where(F.unix_micros("last_sent_at") < F.lit(latest).cast("long") - LATEST_MICROS)
        end = closed.agg(F.max("block")).first()[0]
        if end is not None:
            # Blocks close in order, so all up to the last closed one are closed.
            rows = D.drift_rows(train, numbered.where(F.col("block") <= end), ["block"]).join(closed, "block")
            write_batch(rows.select("block", "first_sent_at", "last_sent_at", "feature", "metric", "n_cur", "value"), drift, batch_id)
        state = (batch_id, latest, first if end is None else end + 1)
        write_batch(spark.createDataFrame([state], PROGRESS_SCHEMA), progress, batch_id)

    arriving = read_table_stream(spark, base, "predict_requests", PREDICT_REQUESTS).select(
        "*", "_metadata.row_index", F.col("_metadata.file_modification_time").alias("_changed"), F.col("_metadata.file_path").alias("_path"))
    query = (
        arriving.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_output(spark, drift, DRIFT_SCHEMA).orderBy("block", "feature")
