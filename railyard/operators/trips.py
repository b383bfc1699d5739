"""Trips: day/night tagging, enrichment with stations, line and operator, filtering,
search, paging, counting and per-trip detail.

Different views drop different orphans on purpose: the trip list keeps only trips whose
two stations exist, while the detail view keeps every trip and leaves missing dimensions
null. Nothing here is built on one shared enriched view for that reason.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.expr import NIGHT_CUTOFF, contains_ci, day_night, nonempty
from railyard.functions.joins import fixed_dimension, station_fields
from railyard.sources.by_station import TripsByStation
from railyard.sources.tables import RailTables

ENRICHED_COLUMNS = [
    "id_trajet", "id_service", "heure_depart", "heure_arrivee", "duree_minutes", "type_calcul",
    "emission_co2_kg", "id_ligne", "nom_ligne", "id_operateur", "operateur_nom",
    "depart_id_gare", "depart_nom", "depart_ville", "depart_code_pays",
    "arrivee_id_gare", "arrivee_nom", "arrivee_ville", "arrivee_code_pays",
]

MAX_PAGE_SIZE = 100


def classify_day_night(trajet: DataFrame, cutoff: str = NIGHT_CUTOFF) -> DataFrame:
    """Every trip with its departure time and 'jour' / 'nuit' type."""
    return trajet.select("id_trajet", "heure_depart", day_night("heure_depart", cutoff).alias("type_calcul"))


def _line_and_operator(trips: DataFrame, tables: RailTables) -> DataFrame:
    """Left-join line and operator; their ids come from the matched rows (null if none)."""
    ligne = tables.ligne.select(F.col("id_ligne").alias("_l_id"), F.col("nom_ligne"))
    operateur = fixed_dimension(
        tables.operateur.select(F.col("id_operateur").alias("_o_id"), F.col("nom").alias("operateur_nom"))
    )
    return (
        trips.join(ligne, trips["id_ligne"] == ligne["_l_id"], "left")
        .join(operateur, trips["id_operateur"] == operateur["_o_id"], "left")
        .drop("id_ligne", "id_operateur")
        .withColumnRenamed("_l_id", "id_ligne")
        .withColumnRenamed("_o_id", "id_operateur")
    )


def enrich_trips(tables: RailTables, **filters) -> DataFrame:
    """Trips whose two stations exist, with both stations, the line and the operator.

    ``filters`` (as in ``trip_filter``) are applied to the stored columns before the
    joins, so they reach the Parquet scans: times of day compare as text, the CO2 ceiling
    as a decimal, and the country codes filter the station tables.
    """
    conds = store_predicates(**filters)
    t = tables.trajet.select(
        "id_trajet", "id_service", "heure_depart", "heure_arrivee", "duree_minutes",
        "emission_co2_kg", "id_ligne", "id_operateur", "id_gare_depart", "id_gare_arrivee",
    )
    for c in conds["trajet"]:
        t = t.filter(c)
    dep = station_fields(tables.gare, "depart")
    arr = station_fields(tables.gare, "arrivee")
    for c in conds["depart"]:
        dep = dep.filter(c)
    for c in conds["arrivee"]:
        arr = arr.filter(c)
    return _with_arrival(t.join(dep, t["id_gare_depart"] == dep["depart_id_gare"], "inner"), arr, tables)


def _with_arrival(departures: DataFrame, arr: DataFrame, tables: RailTables) -> DataFrame:
    """Trips joined with their departure station, enriched with all the rest."""
    joined = departures.join(arr, departures["id_gare_arrivee"] == arr["arrivee_id_gare"], "inner")
    joined = _line_and_operator(joined, tables)
    return joined.select(
        *[
            day_night("heure_depart").alias(c) if c == "type_calcul"
            else F.col(c).cast("double").alias(c) if c == "emission_co2_kg"
            else F.col(c)
            for c in ENRICHED_COLUMNS
        ]
    )


def enrich_stored_trips(stored: TripsByStation, tables: RailTables) -> DataFrame:
    """``enrich_trips`` of trips stored by station: they meet their departure station where they lie."""
    return _with_arrival(stored.departures(lambda gare: station_fields(gare, "depart")), station_fields(tables.gare, "arrivee"), tables)


def store_predicates(
    id_operateur: str | None = None,
    id_ligne: str | None = None,
    id_gare_depart: str | None = None,
    id_gare_arrivee: str | None = None,
    code_pays_depart: str | None = None,
    code_pays_arrivee: str | None = None,
    type: str | None = None,
    co2_max: float | None = None,
    duree_min: int | None = None,
    duree_max: int | None = None,
    cutoff: str = NIGHT_CUTOFF,
) -> dict[str, list]:
    """The trip filters as predicates on the stored trip and station columns."""
    trip_filter(id_operateur, id_ligne, id_gare_depart, id_gare_arrivee, code_pays_depart, code_pays_arrivee,
                type, co2_max, duree_min, duree_max)  # validates the arguments
    out: dict[str, list] = {"trajet": [], "depart": [], "arrivee": []}
    for column, value in (
        ("id_operateur", id_operateur), ("id_ligne", id_ligne),
        ("id_gare_depart", id_gare_depart), ("id_gare_arrivee", id_gare_arrivee),
    ):
        if nonempty(value):
            out["trajet"].append(F.col(column) == F.lit(value))
    kind = normalize_type(type) if nonempty(type) else None
    if kind == "jour":
        out["trajet"].append(F.col("heure_depart") < F.lit(cutoff))
    elif kind == "nuit":
        out["trajet"].append((F.col("heure_depart") >= F.lit(cutoff)) | F.col("heure_depart").isNull())
    if co2_max is not None:
        out["trajet"].append(F.col("emission_co2_kg") <= F.lit(Decimal(str(co2_max))))
    if duree_min is not None:
        out["trajet"].append(F.col("duree_minutes") >= F.lit(duree_min))
    if duree_max is not None:
        out["trajet"].append(F.col("duree_minutes") <= F.lit(duree_max))
    if nonempty(code_pays_depart):
        out["depart"].append(F.col("depart_code_pays") == F.lit(code_pays_depart.upper()))
    if nonempty(code_pays_arrivee):
        out["arrivee"].append(F.col("arrivee_code_pays") == F.lit(code_pays_arrivee.upper()))
    return out


def _check_bound(name: str, value: float | None) -> None:
    if value is not None and value < 0:
        raise ValueError(f"{name} must be >= 0, got {value}")


def normalize_type(value: str | None) -> str | None:
    """Trim and lower-case a day/night filter; only 'jour' and 'nuit' are valid."""
    if value is None:
        return None
    v = value.strip().lower()
    if v not in ("jour", "nuit"):
        raise ValueError(f"type must be 'jour' or 'nuit', got {value!r}")
    return v


def trip_filter(
    id_operateur: str | None = None,
    id_ligne: str | None = None,
    id_gare_depart: str | None = None,
    id_gare_arrivee: str | None = None,
    code_pays_depart: str | None = None,
    code_pays_arrivee: str | None = None,
    type: str | None = None,
    co2_max: float | None = None,
    duree_min: int | None = None,
    duree_max: int | None = None,
):
    """The conjunction of the set filters over enriched trips, or None when none is set.

    Empty strings mean unset; numeric 0 is a real bound; negative bounds are errors.
    """
    for name, value in (("co2_max", co2_max), ("duree_min", duree_min), ("duree_max", duree_max)):
        _check_bound(name, value)
    kind = normalize_type(type) if type is not None and type != "" else None
    if type == "":
        raise ValueError("type must be 'jour' or 'nuit', got ''")
    conds = []
    for column, value in (
        ("id_operateur", id_operateur), ("id_ligne", id_ligne),
        ("depart_id_gare", id_gare_depart), ("arrivee_id_gare", id_gare_arrivee),
    ):
        if nonempty(value):
            conds.append(F.col(column) == F.lit(value))
    if nonempty(code_pays_depart):
        conds.append(F.col("depart_code_pays") == F.lit(code_pays_depart.upper()))
    if nonempty(code_pays_arrivee):
        conds.append(F.col("arrivee_code_pays") == F.lit(code_pays_arrivee.upper()))
    if kind is not None:
        conds.append(F.col("type_calcul") == F.lit(kind))
    if co2_max is not None:
        conds.append(F.col("emission_co2_kg") <= F.lit(float(co2_max)))
    if duree_min is not None:
        conds.append(F.col("duree_minutes") >= F.lit(duree_min))
    if duree_max is not None:
        conds.append(F.col("duree_minutes") <= F.lit(duree_max))
    cond = None
    for c in conds:
        cond = c if cond is None else (cond & c)
    return cond


def filter_trips(enriched: DataFrame, **filters) -> DataFrame:
    """Enriched trips passing every set filter (see ``trip_filter``)."""
    cond = trip_filter(**filters)
    return enriched if cond is None else enriched.filter(cond)


SEARCH_COLUMNS = ["id_trajet", "depart_nom", "arrivee_nom", "operateur_nom"]


def search_trips(enriched: DataFrame, search: str | None) -> DataFrame:
    """Enriched trips whose id, station names or operator name contain ``search``."""
    cond = contains_ci(SEARCH_COLUMNS, search)
    return enriched if cond is None else enriched.filter(cond)


def check_page(page: int, limit: int, max_limit: int = MAX_PAGE_SIZE) -> None:
    if page < 1:
        raise ValueError(f"page must be >= 1, got {page}")
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, got {limit}")


def page_by(df: DataFrame, order: list, page: int, limit: int) -> DataFrame:
    """One page of ``df`` in ``order`` with a 1-based ``position`` over all rows.

    ``orderBy().offset().limit()`` plans as a per-partition top-k merged once, so no global
    sort or single-partition window over the whole input; the window below only numbers
    the at most ``limit`` rows that survive.
    """
    skip = (page - 1) * limit
    rows = df.orderBy(*order).offset(skip).limit(limit)
    w = Window.orderBy(*order)
    return rows.withColumn("position", (F.row_number().over(w) + F.lit(skip)).cast("long"))


def page_trips(trips: DataFrame, page: int = 1, limit: int = 15) -> DataFrame:
    """One page of trips in binary ``id_trajet`` order, with each row's position."""
    check_page(page, limit)
    paged = page_by(trips, [F.col("id_trajet").asc()], page, limit)
    return paged.select("position", *ENRICHED_COLUMNS)


def count_trips(trips: DataFrame, limit: int = 15) -> DataFrame:
    """One row: total trips, pages of ``limit`` they fill (0 when none), the limit."""
    check_page(1, limit)
    return trips.agg(F.count(F.lit(1)).alias("total")).select(
        F.col("total").cast("long"),
        F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("total_pages"),
        F.lit(limit).cast("int").alias("limit"),
    )


def count_enriched(tables: RailTables, limit: int = 15) -> DataFrame:
    """``count_trips`` of all enriched trips, without enriching them.

    Only the stations decide which trips are kept, and trips are counted per station pair first.
    """
    check_page(1, limit)
    pairs = tables.trajet.groupBy("id_gare_depart", "id_gare_arrivee").agg(F.count(F.lit(1)).alias("n"))
    known = pairs.join(tables.gare.select(F.col("id_gare").alias("id_gare_depart")), "id_gare_depart").join(
        tables.gare.select(F.col("id_gare").alias("id_gare_arrivee")), "id_gare_arrivee")
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    return known.agg(total.alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("total_pages"), F.lit(limit).cast("int").alias("limit"))


def trip_list(enriched: DataFrame, search: str | None = None, page: int = 1, limit: int = 15, **filters) -> DataFrame:
    """Filter and search enriched trips, then one page with the total and page count."""
    check_page(page, limit)
    selected = search_trips(filter_trips(enriched, **filters), search)
    paged = page_trips(selected, page, limit)
    counts = count_trips(selected, limit).drop("limit")
    # The count is one row and the page at most ``limit`` rows.
    return paged.crossJoin(F.broadcast(counts))


DETAIL_COLUMNS = [
    "id_trajet", "id_service", "id_trajet_source", "heure_depart", "heure_arrivee", "duree_minutes",
    "type_calcul", "emission_co2_kg", "id_ligne", "nom_ligne", "id_operateur", "operateur_nom",
    "depart_id_gare", "depart_nom", "depart_ville", "depart_code_pays", "depart_pays",
    "depart_type_liaison", "depart_latitude", "depart_longitude",
    "arrivee_id_gare", "arrivee_nom", "arrivee_ville", "arrivee_code_pays", "arrivee_pays",
    "arrivee_type_liaison", "arrivee_latitude", "arrivee_longitude",
]


def stations_with_country(tables: RailTables) -> DataFrame:
    """Stations with the country name of their city row (null if none)."""
    loc = fixed_dimension(
        tables.localisation.select(
            F.col("code_pays").alias("_lc"), F.col("ville").alias("_lv"), F.col("nom_pays")
        )
    )
    g = tables.gare
    return g.join(loc, (g["code_pays"] == loc["_lc"]) & (g["ville"] == loc["_lv"]), "left").drop("_lc", "_lv")


def trip_details(tables: RailTables, ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Full detail of the trips in ``ids`` (all trips when None); every dimension optional.

    A list of ids becomes an ``isin`` filter that reaches the Parquet scan; a DataFrame
    of ids becomes a semi join.
    """
    t = tables.trajet
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("id_trajet")).distinct()
        t = t.join(wanted, "id_trajet", "left_semi")
    elif ids is not None:
        t = t.filter(F.col("id_trajet").isin(list(ids)))
    stations = stations_with_country(tables)
    dep = station_fields(stations, "depart", extra=True)
    arr = station_fields(stations, "arrivee", extra=True)
    joined = t.join(dep, t["id_gare_depart"] == dep["depart_id_gare"], "left").join(
        arr, t["id_gare_arrivee"] == arr["arrivee_id_gare"], "left"
    )
    joined = _line_and_operator(joined, tables)
    return joined.select(
        *[
            day_night("heure_depart").alias(c) if c == "type_calcul"
            else F.col(c).cast("double").alias(c) if c == "emission_co2_kg"
            else F.col(c)
            for c in DETAIL_COLUMNS
        ]
    )
