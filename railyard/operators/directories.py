"""Directories: operators, lines and their operators, stations, station traffic,
countries and locations.

Trip statistics are aggregated per key before they meet the dimension, and the
dimension is the preserved side of the left join, so idle operators, lines and
stations keep a row with zero counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions.expr import contains_ci, exact_mean, nonempty, round_to_long
from railyard.functions.joins import fixed_dimension
from railyard.sources.tables import RailTables


def operator_directory(tables: RailTables) -> DataFrame:
    """Every operator with its trips and distinct (non-null) lines, idle ones included."""
    stats = (
        tables.trajet.filter(F.col("id_operateur").isNotNull())
        .groupBy("id_operateur")
        .agg(F.count(F.lit(1)).alias("nb_trajets"), F.count_distinct("id_ligne").alias("nb_lignes"))
    )
    return (
        tables.operateur.select("id_operateur", "nom")
        .join(stats, "id_operateur", "left")
        .select(
            "id_operateur", "nom",
            F.coalesce(F.col("nb_trajets"), F.lit(0)).cast("long").alias("nb_trajets"),
            F.coalesce(F.col("nb_lignes"), F.lit(0)).cast("long").alias("nb_lignes"),
        )
        .orderBy(F.col("nb_trajets").desc(), F.col("id_operateur").asc())
    )


def _listed_lines(tables: RailTables, id_operateur: str | None, search: str | None) -> tuple[DataFrame, DataFrame, bool]:
    """Lines passing ``search`` and the trips that count for them."""
    lines = tables.ligne.select("id_ligne", "nom_ligne")
    cond = contains_ci(["id_ligne", "nom_ligne"], search)
    if cond is not None:
        lines = lines.filter(cond)
    trips = tables.trajet.filter(F.col("id_ligne").isNotNull())
    by_operator = nonempty(id_operateur)
    if by_operator:
        trips = trips.filter(F.col("id_operateur") == F.lit(id_operateur))
    return lines, trips, by_operator


def line_directory(tables: RailTables, id_operateur: str | None = None, search: str | None = None) -> DataFrame:
    """Lines with trip count, mean CO2 and mean duration.

    With an operator only its trips count and lines without any are left out; without
    one every matching line appears, idle lines with zeros.
    """
    lines, trips, by_operator = _listed_lines(tables, id_operateur, search)
    stats = trips.groupBy("id_ligne").agg(
        F.count(F.lit(1)).alias("nb_trajets"),
        exact_mean("emission_co2_kg").alias("co2_moyen_kg"),
        F.avg("duree_minutes").alias("_dur"),
    )
    joined = lines.join(stats, "id_ligne", "inner" if by_operator else "left")
    return joined.select(
        "id_ligne", "nom_ligne",
        F.coalesce(F.col("nb_trajets"), F.lit(0)).cast("long").alias("nb_trajets"),
        F.coalesce(F.col("co2_moyen_kg"), F.lit(0.0)).alias("co2_moyen_kg"),
        F.coalesce(round_to_long("_dur"), F.lit(0).cast("long")).alias("duree_moyenne_minutes"),
    ).orderBy(F.col("nb_trajets").desc(), F.col("nom_ligne").asc(), F.col("id_ligne").asc())


def line_operators(tables: RailTables, id_operateur: str | None = None, search: str | None = None) -> DataFrame:
    """For each line of ``line_directory``, the sorted distinct known operators on it."""
    lines, trips, by_operator = _listed_lines(tables, id_operateur, search)
    listed = lines
    if by_operator:
        listed = lines.join(trips.select("id_ligne").distinct(), "id_ligne", "left_semi")
    ops = fixed_dimension(tables.operateur.select("id_operateur", "nom"))
    pairs = trips.select("id_ligne", "id_operateur").distinct().join(ops, "id_operateur", "inner")
    # At most one entry per known operator, a table of fixed size.
    per_line = pairs.groupBy("id_ligne").agg(
        F.sort_array(F.collect_set(F.struct("id_operateur", "nom"))).alias("operateurs")
    )
    empty = F.array().cast("array<struct<id_operateur:string,nom:string>>")
    return (
        listed.join(per_line, "id_ligne", "left")
        .select("id_ligne", "nom_ligne", F.coalesce(F.col("operateurs"), empty).alias("operateurs"))
        .orderBy("id_ligne")
    )


def station_directory(
    tables: RailTables, code_pays: str | None = None, type_liaison: str | None = None, search: str | None = None
) -> DataFrame:
    """Stations with their country name, filtered, in country, city, name order."""
    g = tables.gare
    if nonempty(code_pays):
        g = g.filter(F.col("code_pays") == F.lit(code_pays.upper()))
    if nonempty(type_liaison):
        g = g.filter(F.col("type_liaison") == F.lit(type_liaison))
    cond = contains_ci(["id_gare", "nom_officiel", "ville"], search)
    if cond is not None:
        g = g.filter(cond)
    loc = fixed_dimension(
        tables.localisation.select(F.col("code_pays").alias("_c"), F.col("ville").alias("_v"), F.col("nom_pays").alias("pays"))
    )
    out = g.join(loc, (g["code_pays"] == loc["_c"]) & (g["ville"] == loc["_v"]), "left")
    return out.select(
        "id_gare", "nom_officiel", "ville", "code_pays", "pays", "type_liaison",
        F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"),
    ).orderBy("code_pays", "ville", "nom_officiel", "id_gare")


def stations_in_bbox(gare: DataFrame, lat_min: float, lng_min: float, lat_max: float, lng_max: float) -> DataFrame:
    """Stations inside an inclusive latitude-longitude box; no antimeridian wrap.

    Bounds compare as decimals against the stored decimals, so there is no binary
    rounding at the edges, and the comparisons reach the Parquet scan.
    """
    if lat_min > lat_max or lng_min > lng_max:
        raise ValueError("box minimum above maximum")

    def dec(v: float):
        return F.lit(Decimal(str(v)))

    lat, lng = F.col("latitude"), F.col("longitude")
    return gare.filter(
        (lat >= dec(lat_min)) & (lat <= dec(lat_max)) & (lng >= dec(lng_min)) & (lng <= dec(lng_max))
    ).select(
        "id_gare", "nom_officiel", "code_pays",
        lat.cast("double").alias("latitude"), lng.cast("double").alias("longitude"),
    )


def _role_counts(trajet: DataFrame) -> DataFrame:
    """Per station id: departures and arrivals, in one scan and one shuffle."""
    roles = trajet.select(
        F.explode(
            F.array(
                F.struct(F.col("id_gare_depart").alias("id_gare"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("id_gare_arrivee").alias("id_gare"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ).alias("r")
    ).select("r.*")
    return (
        roles.filter(F.col("id_gare").isNotNull())
        .groupBy("id_gare")
        .agg(F.sum("d").alias("D"), F.sum("a").alias("A"))
    )


def station_traffic(tables: RailTables, legacy_fanout: bool = False) -> DataFrame:
    """Departures and arrivals per station, idle stations included.

    ``legacy_fanout`` reproduces an old report that joined both roles at once and so
    reported D * max(A, 1) departures and A * max(D, 1) arrivals.
    """
    counts = _role_counts(tables.trajet)
    joined = tables.gare.select("id_gare").join(counts, "id_gare", "left")
    d = F.coalesce(F.col("D"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("A"), F.lit(0)).cast("long")
    if legacy_fanout:
        return joined.select(
            "id_gare",
            (d * F.greatest(a, F.lit(1).cast("long"))).alias("nb_departs"),
            (a * F.greatest(d, F.lit(1).cast("long"))).alias("nb_arrivees"),
        )
    return joined.select("id_gare", d.alias("nb_departs"), a.alias("nb_arrivees"))


def country_directory(tables: RailTables) -> DataFrame:
    """Per station country: greatest matching country name, stations, departing trips."""
    departures = (
        tables.trajet.filter(F.col("id_gare_depart").isNotNull())
        .groupBy(F.col("id_gare_depart").alias("id_gare"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    loc = fixed_dimension(
        tables.localisation.select(F.col("code_pays").alias("_c"), F.col("ville").alias("_v"), "nom_pays")
    )
    g = tables.gare.select("id_gare", "code_pays", "ville")
    stations = g.join(loc, (g["code_pays"] == loc["_c"]) & (g["ville"] == loc["_v"]), "left").join(
        departures, "id_gare", "left"
    )
    return (
        stations.groupBy("code_pays")
        .agg(
            F.max("nom_pays").alias("nom_pays"),
            F.count_distinct("id_gare").alias("nb_gares"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("nb_trajets_depart"),
        )
        .select("code_pays", "nom_pays", F.col("nb_gares").cast("long"), F.col("nb_trajets_depart").cast("long"))
        .orderBy("code_pays")
    )


def locations(localisation: DataFrame, code_pays: str | None = None) -> DataFrame:
    """Distinct (country, country name, city), optionally for one two-letter code."""
    df = localisation.select("code_pays", "nom_pays", "ville")
    if code_pays is not None and code_pays != "":
        if len(code_pays) != 2:
            raise ValueError(f"code_pays must have two characters, got {code_pays!r}")
        df = df.filter(F.col("code_pays") == F.lit(code_pays.upper()))
    return df.distinct().orderBy("code_pays", "ville", "nom_pays")
