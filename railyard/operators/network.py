"""Network statistics: KPIs, volumes and shares per operator, line, country and
day/night, CO2 totals and rankings, busiest links.

Every grouped statistic aggregates ``trajet`` first, on its own key, and joins the
dimension afterwards: the partial (map-side) aggregate absorbs hot keys such as a hub
station, and the join then sees one row per key instead of one row per trip. Shares use
a one-row total cross-joined back, never an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.expr import NIGHT_CUTOFF, day_night, exact_mean, exact_sum, round_half_even, round_to_long
from railyard.functions.joins import fixed_dimension, station_fields
from railyard.sources.tables import RailTables


def network_kpis(tables: RailTables, cutoff: str = NIGHT_CUTOFF) -> DataFrame:
    """One-row dashboard: sizes, day and night trips, CO2 total and mean, mean duration."""
    kind = day_night("heure_depart", cutoff)
    trips = tables.trajet.agg(
        F.count(F.lit(1)).alias("total_trajets"),
        F.count_if(kind == "jour").alias("trajets_jour"),
        F.count_if(kind == "nuit").alias("trajets_nuit"),
        exact_sum("emission_co2_kg").alias("co2_total_kg"),
        exact_mean("emission_co2_kg").alias("co2_moyen_kg"),
        F.coalesce(round_to_long(F.avg("duree_minutes")), F.lit(0).cast("long")).alias("duree_moyenne_minutes"),
    )
    ops = tables.operateur.agg(F.count(F.lit(1)).alias("total_operateurs"))
    lines = tables.ligne.agg(F.count(F.lit(1)).alias("total_lignes"))
    stations = tables.gare.agg(
        F.count(F.lit(1)).alias("total_gares"), F.count_distinct("code_pays").alias("total_pays")
    )
    one = trips.crossJoin(ops).crossJoin(lines).crossJoin(stations)
    return one.select(
        F.col("total_trajets").cast("long"), F.col("trajets_jour").cast("long"),
        F.col("trajets_nuit").cast("long"), F.col("total_operateurs").cast("long"),
        F.col("total_lignes").cast("long"), F.col("total_gares").cast("long"),
        F.col("total_pays").cast("long"), "co2_total_kg", "co2_moyen_kg", "duree_moyenne_minutes",
    )


def _trip_counts(trajet: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` (nulls dropped): trips and exact decimal CO2 sum."""
    return (
        trajet.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("trajets"), F.sum("emission_co2_kg").alias("_co2"))
    )


def _with_share(grouped: DataFrame, order: list) -> DataFrame:
    """Add ``total`` (sum of trajets over the rows) and ``part`` = trajets / total, 3 places."""
    total = grouped.agg(F.sum("trajets").alias("total"))
    out = grouped.crossJoin(F.broadcast(total))
    out = out.withColumn("co2_total_kg", F.coalesce(F.col("_co2").cast("double"), F.lit(0.0)))
    out = out.withColumn("part", round_half_even(F.col("trajets") / F.col("total"), 3))
    return out.orderBy(*order)


def volume_by_operator(tables: RailTables) -> DataFrame:
    """Trips, CO2 total and trip share per operator that runs trips."""
    counts = _trip_counts(tables.trajet, "id_operateur")
    ops = fixed_dimension(tables.operateur.select("id_operateur", "nom"))
    grouped = counts.join(ops, "id_operateur", "inner")
    out = _with_share(grouped, [F.col("trajets").desc(), F.col("id_operateur").asc()])
    return out.select("id_operateur", "nom", F.col("trajets").cast("long"), "co2_total_kg", "part",
                      F.col("total").cast("long"))


def volume_by_line(tables: RailTables) -> DataFrame:
    """Trips, CO2 total and trip share per line that has trips."""
    counts = _trip_counts(tables.trajet, "id_ligne")
    grouped = counts.join(tables.ligne.select("id_ligne", "nom_ligne"), "id_ligne", "inner")
    out = _with_share(grouped, [F.col("trajets").desc(), F.col("id_ligne").asc()])
    return out.select("id_ligne", "nom_ligne", F.col("trajets").cast("long"), "co2_total_kg", "part",
                      F.col("total").cast("long"))


def _volume_by_country(tables: RailTables, station_key: str) -> DataFrame:
    counts = _trip_counts(tables.trajet, station_key)
    stations = tables.gare.select(F.col("id_gare").alias(station_key), "code_pays")
    grouped = (
        counts.join(stations, station_key, "inner")
        .groupBy("code_pays")
        .agg(F.sum("trajets").alias("trajets"), F.sum("_co2").alias("_co2"))
    )
    out = _with_share(grouped, [F.col("trajets").desc(), F.col("code_pays").asc()])
    return out.select("code_pays", F.col("trajets").cast("long"), "co2_total_kg", "part", F.col("total").cast("long"))


def volume_by_origin_country(tables: RailTables) -> DataFrame:
    """Trips, CO2 total and share per country of the departure station."""
    return _volume_by_country(tables, "id_gare_depart")


def volume_by_destination_country(tables: RailTables) -> DataFrame:
    """Trips, CO2 total and share per country of the arrival station."""
    return _volume_by_country(tables, "id_gare_arrivee")


def volume_by_day_night(trajet: DataFrame, cutoff: str = NIGHT_CUTOFF) -> DataFrame:
    """Per day/night type with trips: count, mean duration, mean CO2 and share."""
    grouped = trajet.groupBy(day_night("heure_depart", cutoff).alias("type")).agg(
        F.count(F.lit(1)).alias("trajets"),
        F.avg("duree_minutes").alias("_dur"),
        exact_mean("emission_co2_kg").alias("_co2"),
    )
    total = trajet.agg(F.count(F.lit(1)).alias("_all"))
    return (
        grouped.crossJoin(F.broadcast(total))
        .select(
            "type",
            F.col("trajets").cast("long"),
            round_to_long("_dur").alias("duree_moyenne_minutes"),
            round_half_even("_co2", 2).alias("co2_moyen_kg"),
            round_half_even(F.col("trajets") / F.col("_all"), 3).alias("part"),
        )
        .orderBy("type")
    )


def compare_day_night(trajet: DataFrame, cutoff: str = NIGHT_CUTOFF) -> DataFrame:
    """Four rows comparing day and night: count, mean duration, mean and total CO2."""
    kind = day_night("heure_depart", cutoff)
    aggs = []
    for side in ("jour", "nuit"):
        on = kind == side
        co2 = F.when(on, F.col("emission_co2_kg"))
        aggs += [
            F.count_if(on).cast("double").alias(f"n_{side}"),
            F.coalesce(round_half_even(F.avg(F.when(on, F.col("duree_minutes"))), 0), F.lit(0.0)).alias(f"d_{side}"),
            F.coalesce(round_half_even(F.sum(co2).cast("double") / F.count(co2), 2), F.lit(0.0)).alias(f"m_{side}"),
            F.coalesce(round_half_even(F.sum(co2).cast("double"), 2), F.lit(0.0)).alias(f"t_{side}"),
        ]
    one = trajet.agg(*aggs)

    def row(seq: int, label: str, prefix: str, unit: str) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"), F.lit(label).alias("label"), F.col(f"{prefix}_jour").alias("jour"),
            F.col(f"{prefix}_nuit").alias("nuit"), F.lit(unit).alias("unite"),
        )

    rows = F.array(
        row(1, "Nombre de trajets", "n", ""),
        row(2, "Durée moyenne", "d", "min"),
        row(3, "Émission CO₂ moyenne", "m", "kg"),
        row(4, "Émission CO₂ totale", "t", "kg"),
    )
    return one.select(F.inline(rows)).select(F.col("seq").cast("int"), "label", "jour", "nuit", "unite")


def co2_totals(trajet: DataFrame) -> DataFrame:
    """One row: exact CO2 total and mean over trips with a CO2 value."""
    return trajet.agg(
        exact_sum("emission_co2_kg").alias("co2_total_kg"),
        exact_mean("emission_co2_kg").alias("co2_moyen_kg_par_trajet"),
    )


def co2_by_operator(tables: RailTables) -> DataFrame:
    """Total and mean CO2 per operator with trips, largest total first."""
    grouped = (
        tables.trajet.filter(F.col("id_operateur").isNotNull())
        .groupBy("id_operateur")
        .agg(exact_sum("emission_co2_kg").alias("co2_total_kg"), exact_mean("emission_co2_kg").alias("co2_moyen_kg"))
    )
    ops = fixed_dimension(tables.operateur.select("id_operateur", "nom"))
    return (
        grouped.join(ops, "id_operateur", "inner")
        .select("id_operateur", "nom", "co2_total_kg", "co2_moyen_kg")
        .orderBy(F.col("co2_total_kg").desc(), F.col("id_operateur").asc())
    )


def ranked(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based rank.

    The limit plans as a per-partition top-k; the window numbers only those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def co2_top_lines(tables: RailTables, k: int = 10) -> DataFrame:
    """The ``k`` lines with the largest CO2 total, with their trip counts."""
    if k < 1:
        raise ValueError("k must be >= 1")
    grouped = (
        tables.trajet.filter(F.col("id_ligne").isNotNull())
        .groupBy("id_ligne")
        .agg(exact_sum("emission_co2_kg").alias("co2_total_kg"), F.count(F.lit(1)).alias("trajets"))
    )
    lines = grouped.join(tables.ligne.select("id_ligne", "nom_ligne"), "id_ligne", "inner")
    out = ranked(lines, [F.col("co2_total_kg").desc(), F.col("id_ligne").asc()], k)
    return out.select("rank", "id_ligne", "nom_ligne", "co2_total_kg", F.col("trajets").cast("long")).orderBy("rank")


def top_links(tables: RailTables, limit: int = 10, cutoff: str = NIGHT_CUTOFF) -> DataFrame:
    """Busiest directed station pairs per operator name, with mean duration and dominant type."""
    if not 1 <= limit <= 100:
        raise ValueError(f"limit must be between 1 and 100, got {limit}")
    t = tables.trajet.filter(F.col("id_gare_depart").isNotNull() & F.col("id_gare_arrivee").isNotNull())
    # Partial aggregate per (from, to, operator id) before any join.
    per_id = t.groupBy("id_gare_depart", "id_gare_arrivee", "id_operateur").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duree_minutes").alias("dur"),
        F.count_if(day_night("heure_depart", cutoff) == "jour").alias("n_jour"),
    )
    ops = fixed_dimension(tables.operateur.select(F.col("id_operateur").alias("_oid"), F.col("nom").alias("operateur")))
    named = per_id.join(ops, per_id["id_operateur"] == ops["_oid"], "left")
    # Null and orphan operator ids merge into one group with a null name.
    links = named.groupBy("id_gare_depart", "id_gare_arrivee", "operateur").agg(
        F.sum("n").alias("trajets"), F.sum("dur").alias("dur"), F.sum("n_jour").alias("n_jour")
    )
    # Stations join the aggregated links (inner: both stations must exist). Catalyst
    # would push a semi join below the aggregate onto every trip; an inner join that
    # also brings the station fields stays above it.
    dep = station_fields(tables.gare, "depart")
    arr = station_fields(tables.gare, "arrivee")
    links = links.join(dep, links["id_gare_depart"] == dep["depart_id_gare"], "inner").join(
        arr, links["id_gare_arrivee"] == arr["arrivee_id_gare"], "inner"
    )
    order = [
        F.col("trajets").desc(), F.col("id_gare_depart").asc(), F.col("id_gare_arrivee").asc(),
        F.col("operateur").asc_nulls_last(),
    ]
    top = ranked(links, order, limit)
    return top.select(
        "rank", "depart_id_gare", "depart_nom", "depart_ville", "depart_code_pays",
        "arrivee_id_gare", "arrivee_nom", "arrivee_ville", "arrivee_code_pays", "operateur",
        F.col("trajets").cast("long"),
        round_to_long(F.col("dur") / F.col("trajets")).alias("duree_moyenne_minutes"),
        F.when(F.col("n_jour") >= F.col("trajets") - F.col("n_jour"), "jour").otherwise("nuit").alias("type_dominant"),
    ).orderBy("rank")


def legacy_emissions(tables: RailTables) -> DataFrame:
    """Older emissions report: trips per operator; the mean emission is always null."""
    return volume_by_operator(tables).select(
        "id_operateur",
        F.col("nom").alias("operateur"),
        F.col("trajets").alias("nb_trajets"),
        F.lit(None).cast("double").alias("emission_moyenne_kg"),
    )


def station_pair_emissions(tables: RailTables, cutoff: str = NIGHT_CUTOFF) -> DataFrame:
    """Trips and CO2 of every directed station pair, day and night departures apart.

    Trips are summed per pair before the stations are joined, so a busy station costs one row
    per pair and not one per trip.
    """
    pairs = tables.trajet.groupBy("id_gare_depart", "id_gare_arrivee", day_night("heure_depart", cutoff).alias("type")).agg(
        F.count(F.lit(1)).alias("trajets"), F.sum("emission_co2_kg").alias("_co2"), F.count("emission_co2_kg").alias("_known")
    )
    dep, arr = station_fields(tables.gare, "depart"), station_fields(tables.gare, "arrivee")
    total = F.coalesce(F.col("_co2").cast("double"), F.lit(0.0))
    return (
        pairs.join(dep, pairs["id_gare_depart"] == dep["depart_id_gare"])
        .join(arr, pairs["id_gare_arrivee"] == arr["arrivee_id_gare"])
        .select(*dep.columns, *arr.columns, "type", "trajets", total.alias("co2_total_kg"),
                F.coalesce(F.try_divide(total, F.col("_known")), F.lit(0.0)).alias("co2_moyen_kg"))
    )
