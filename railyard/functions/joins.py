"""Join helpers.

Broadcast rules:

* Tables the store declares fixed in size (operators, cities, airport candidates, the
  model registry) are broadcast explicitly: their size does not grow with the data.
* Tables that grow (stations, lines, aggregates keyed by them) are joined plainly. Catalyst
  broadcasts them only when its size estimate is under ``spark.sql.autoBroadcastJoinThreshold``,
  and AQE re-checks the real shuffle size at run time; beyond that a sort-merge join runs,
  with AQE splitting skewed partitions (such as a hub station's trips).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_dimension(df: DataFrame) -> DataFrame:
    """Mark a table of bounded, data-independent size for broadcast."""
    return F.broadcast(df)


def station_fields(gare: DataFrame, prefix: str, extra: bool = False) -> DataFrame:
    """Station columns renamed for one role (``depart`` or ``arrivee``)."""
    cols = [
        F.col("id_gare").alias(f"{prefix}_id_gare"),
        F.col("nom_officiel").alias(f"{prefix}_nom"),
        F.col("ville").alias(f"{prefix}_ville"),
        F.col("code_pays").alias(f"{prefix}_code_pays"),
    ]
    if extra:
        cols += [
            F.col("type_liaison").alias(f"{prefix}_type_liaison"),
            F.col("latitude").cast("double").alias(f"{prefix}_latitude"),
            F.col("longitude").cast("double").alias(f"{prefix}_longitude"),
        ]
        if "nom_pays" in gare.columns:
            cols.append(F.col("nom_pays").alias(f"{prefix}_pays"))
    return gare.select(*cols)
