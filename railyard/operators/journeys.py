"""Fastest rail journeys between cities, direct or with one change of train.

Every trip runs every day, so times lie on a clock face. Of the trips between a city and a station
only useful ones matter: those that no other trip beats by leaving later and arriving no later.
Useful trips arrive in the order in which they leave, so the best train onward is the next one that
leaves after the change; each covers the stretch of the day since the one before. This keeps the
join at a busy station small, however many trips it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.plans.output import persist_as_table

DAY = 24 * 60 * 60  # seconds


def seconds_of_day(time: str | Column) -> Column:
    """An HH:mm:ss time as seconds since midnight."""
    hour, minute, second = (F.substring(time, at, 2).cast("long") for at in (1, 4, 7))
    return hour * 3600 + minute * 60 + second


def useful_trips(trips: DataFrame, ends: list[str]) -> DataFrame:
    """Of the trips (``ends``, leaves, takes; in seconds), those that none leaves after and arrives no later.

    ``since`` is how long before it the previous useful trip leaves, a day if there is no other.
    """
    quickest = trips.groupBy(*ends, "leaves").agg(F.min("takes").alias("takes"))
    days = quickest.select("*", F.explode(F.array(F.lit(0), F.lit(DAY))).alias("later"))
    line = days.withColumn("at", F.col("leaves") + F.col("later")).withColumn("arrives", F.col("at") + F.col("takes"))
    after = Window.partitionBy(*ends).orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    useful = line.withColumn("best", F.min("arrives").over(after)).where(
        (F.col("later") == 0) & (F.col("best").isNull() | (F.col("best") > F.col("arrives"))))
    before = Window.partitionBy(*ends).orderBy("leaves")
    last = Window.partitionBy(*ends)
    previous = F.coalesce(F.lag("leaves").over(before), F.max("leaves").over(last) - DAY)
    return useful.select(*ends, "leaves", "takes", (F.col("leaves") - previous).alias("since"))


def city_journeys(spark: SparkSession, trajet: DataFrame, gare: DataFrame, change_min: int = 10) -> DataFrame:
    """One row per directed pair of different cities that a trip, or two with a change, link.

    The change takes place at one station and needs ``change_min`` minutes at least; the wait may
    run past midnight. ``duree_min`` is the shortest journey, ``direct_min`` the shortest trip.
    """
    city = F.struct("code_pays", "ville")
    stations = gare.select("id_gare", city.alias("city"))
    trips = (
        trajet.where("duree_minutes > 0")
        .select("id_gare_depart", "id_gare_arrivee", seconds_of_day("heure_depart").alias("leaves"), F.col("duree_minutes").cast("long").alias("minutes"))
        # Repeated trips and those that differ in other fields alone count once.
        .groupBy("id_gare_depart", "id_gare_arrivee", "leaves").agg(F.min("minutes").alias("minutes"))
        .join(stations.toDF("id_gare_depart", "origin"), "id_gare_depart").join(stations.toDF("id_gare_arrivee", "target"), "id_gare_arrivee")
        .withColumn("takes", F.col("minutes") * 60)
    )
    trips = persist_as_table(spark, trips, "journey_trips")
    direct = trips.groupBy("origin", "target").agg(F.min("takes").alias("takes")).withColumn("direct", F.col("takes"))
    # Written first, so that Spark can split the rows of a busy station in the join.
    first = persist_as_table(spark, useful_trips(trips.withColumn("station", F.col("id_gare_arrivee")), ["origin", "station"]), "journey_first")
    then = persist_as_table(spark, useful_trips(trips.withColumn("station", F.col("id_gare_depart")), ["station", "target"]), "journey_then")
    ready = F.col("a.leaves") + F.col("a.takes") + change_min * 60
    wait = F.pmod(F.col("b.leaves") - ready, F.lit(DAY))
    changed = (
        first.alias("a").join(then.alias("b"), (F.col("a.station") == F.col("b.station")) & (wait < F.col("b.since")) & (F.col("origin") != F.col("target")))
        .groupBy("origin", "target").agg(F.min(F.col("a.takes") + change_min * 60 + wait + F.col("b.takes")).alias("takes"))
        .withColumn("direct", F.lit(None).cast("long"))
    )
    best = direct.unionByName(changed).where("origin <> target").groupBy("origin", "target").agg(F.min("takes").alias("takes"), F.min("direct").alias("direct"))
    return best.select(
        F.col("origin.code_pays").alias("depart_code_pays"), F.col("origin.ville").alias("depart_ville"),
        F.col("target.code_pays").alias("arrivee_code_pays"), F.col("target.ville").alias("arrivee_ville"),
        (F.col("takes") / 60).alias("duree_min"), (F.col("direct") / 60).cast("int").alias("direct_min"),
        F.when(F.col("direct") == F.col("takes"), 0).otherwise(1).alias("correspondances"))
