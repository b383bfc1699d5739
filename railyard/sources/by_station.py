"""Trips and stations stored by station, so that joining them moves no trips.

Both tables are cut into the same buckets by station id. A station with more than a bucket's share
of the trips would fill its bucket; such stations, at most one for each bucket, are kept apart with
their trips and are few enough to send to every task.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.session import new_output_dir

STATION = "id_gare_depart"


@dataclass(frozen=True)
class TripsByStation:
    """Trips of ordinary and of busy departure stations, each with its stations."""

    trips: DataFrame
    stations: DataFrame
    busy_trips: DataFrame
    busy_stations: DataFrame

    def departures(self, stations) -> DataFrame:
        """Every trip whose departure station exists, joined with ``stations(table)`` by its ``depart_id_gare``."""
        near, busy = stations(self.stations), stations(self.busy_stations)
        return self.trips.join(near, self.trips[STATION] == near["depart_id_gare"]).unionByName(
            self.busy_trips.join(F.broadcast(busy), self.busy_trips[STATION] == busy["depart_id_gare"]))


def store_by_station(spark: SparkSession, trajet: DataFrame, gare: DataFrame, buckets: int = 64) -> TripsByStation:
    """Write both tables by departure station. Trips without one are left out."""
    counts = trajet.groupBy(STATION).count().where(F.col(STATION).isNotNull())
    total = counts.agg(F.sum("count")).first()[0] or 0
    busy = [r[STATION] for r in counts.where(F.col("count") * buckets > total).collect()]  # fewer than ``buckets``
    folder, run = new_output_dir(spark, "by_station"), uuid.uuid4().hex

    def bucketed(df: DataFrame, name: str, column: str) -> DataFrame:
        # One task for each bucket, so that each bucket is one file.
        df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column).option("path", os.path.join(folder, name)).saveAsTable(f"{name}_{run}")
        return spark.table(f"{name}_{run}")

    def apart(df: DataFrame, name: str, column: str) -> DataFrame:
        df.where(F.col(column).isin(busy)).write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    return TripsByStation(
        bucketed(trajet.where(~F.col(STATION).isin(busy)), "trips", STATION), bucketed(gare.where(~F.col("id_gare").isin(busy)), "stations", "id_gare"),
        apart(trajet, "busy_trips", STATION), apart(gare, "busy_stations", "id_gare"))
