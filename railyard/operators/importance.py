"""Importance of stations by the trains that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.plans.output import persist_as_table

FOLLOWED = 0.85  # share of its importance that a station passes on along its trains
STEPS = 10  # between two written tables
PRECISION = 2e-4


def station_importance(spark: SparkSession, trajet: DataFrame, gare: DataFrame) -> DataFrame:
    """Every station with its ``importance``; all of them add up to 1.

    A station passes 85 % of its importance on to where its trips lead; the rest, and what stations
    without departures have, is spread evenly. Even shares only scale the result, so the steps leave
    them out: each adds 1 to what the trains bring, and the sum is scaled at the end. Trips are
    counted per pair of stations first.
    """
    pairs = trajet.groupBy("id_gare_depart", "id_gare_arrivee").count()
    known = pairs.join(gare.select(F.col("id_gare").alias("id_gare_depart")), "id_gare_depart").join(
        gare.select(F.col("id_gare").alias("id_gare_arrivee")), "id_gare_arrivee")
    departures = known.groupBy("id_gare_depart").agg(F.sum("count").alias("all"))
    links = persist_as_table(spark, known.join(departures, "id_gare_depart").select(
        F.col("id_gare_depart").alias("origin"), F.col("id_gare_arrivee").alias("id_gare"), (F.col("count") / F.col("all")).alias("share")), "station_links")
    # Stations that no train leads to keep the value 1 and need no row.
    values = links.select("id_gare", F.lit(1.0).alias("value")).distinct()
    while True:
        following = values
        for _ in range(STEPS):
            brought = links.join(following.select(F.col("id_gare").alias("origin"), "value"), "origin", "left")
            following = brought.groupBy("id_gare").agg((1 + FOLLOWED * F.sum(F.col("share") * F.coalesce("value", F.lit(1.0)))).alias("value"))
        following = persist_as_table(spark, following, "station_importance")
        change = following.join(values.select("id_gare", F.col("value").alias("before")), "id_gare").agg(
            F.max(F.abs(F.col("value") - F.col("before")) / F.col("value"))).first()[0] or 0.0
        values = following
        # What all later steps can still add shrinks by the followed share each time.
        if change * FOLLOWED**STEPS / (1 - FOLLOWED**STEPS) < PRECISION:
            break
    rated = gare.select("id_gare", "nom_officiel").join(values, "id_gare", "left").withColumn("value", F.coalesce("value", F.lit(1.0)))
    total = rated.agg(F.sum("value").alias("total"))  # one row
    return rated.crossJoin(F.broadcast(total)).select("id_gare", "nom_officiel", (F.col("value") / F.col("total")).alias("importance"))
