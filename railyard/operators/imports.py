"""Import-run history: filtered pages, outcome statistics and the latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.expr import iso_utc, nonempty, parse_instant_utc, round_half_even
from railyard.operators.trips import check_page

# Stored status spellings of each outcome, compared after lower-casing.
SUCCESS = ["succès", "succes"]
FAILURE = ["échec", "echec"]
PARTIAL = ["partiel"]

_GROUPS = {"succès": SUCCESS, "succes": SUCCESS, "échec": FAILURE, "echec": FAILURE, "partiel": PARTIAL}


def status_group(statut: str) -> list[str]:
    """The stored spellings matching a status argument (trimmed, lower-cased)."""
    key = statut.strip().lower()
    if key not in _GROUPS:
        raise ValueError(f"unknown statut {statut!r}")
    return _GROUPS[key]


def import_history(
    imports: DataFrame, statut: str | None = None, since: str | None = None, page: int = 1, limit: int = 20
) -> DataFrame:
    """Runs matching a status group and start time, newest first, one page, with the total."""
    check_page(page, limit)
    df = imports
    if statut is not None:
        df = df.filter(F.lower(F.col("statut")).isin(status_group(statut)))
    if nonempty(since):
        start = parse_instant_utc(since)
        df = df.filter(F.col("date_import") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    skip = (page - 1) * limit
    order = [F.col("date_import").desc(), F.col("id_import").desc()]
    rows = df.orderBy(*order).offset(skip).limit(limit)
    # The total is one row; the page at most ``limit`` rows.
    return (
        rows.crossJoin(F.broadcast(total))
        .orderBy(*order)
        .select(
            "id_import", iso_utc("date_import").alias("date_import_iso"), "nb_lignes_importees", "statut",
            "message", F.col("total").cast("long"),
        )
    )


def import_stats(imports: DataFrame) -> DataFrame:
    """One row: runs by outcome, success rate (3 places) and imported rows in total."""
    s = F.lower(F.col("statut"))
    one = imports.agg(
        F.count(F.lit(1)).alias("total_imports"),
        F.count_if(s.isin(SUCCESS)).alias("imports_reussis"),
        F.count_if(s.isin(FAILURE)).alias("imports_echoues"),
        F.count_if(s.isin(PARTIAL)).alias("imports_partiels"),
        F.coalesce(F.sum("nb_lignes_importees"), F.lit(0)).alias("lignes_importees_total"),
    )
    return one.select(
        F.col("total_imports").cast("long"), F.col("imports_reussis").cast("long"),
        F.col("imports_echoues").cast("long"), F.col("imports_partiels").cast("long"),
        F.coalesce(
            round_half_even(F.try_divide(F.col("imports_reussis"), F.col("total_imports")), 3), F.lit(0.0)
        ).alias("taux_reussite"),
        F.col("lignes_importees_total").cast("long"),
    )


def latest_import(imports: DataFrame) -> DataFrame:
    """One row: date, status and row count of the newest run; (null, null, 0) if none.

    A global ``max_by`` keeps one candidate per partition, so no sort of the whole log.
    """
    latest = imports.agg(
        F.max_by(
            F.struct("date_import", "statut", "nb_lignes_importees"), F.struct("date_import", "id_import")
        ).alias("r")
    )
    return latest.select(
        iso_utc("r.date_import").alias("date_import_iso"),
        F.col("r.statut").alias("statut"),
        F.coalesce(F.col("r.nb_lignes_importees"), F.lit(0)).cast("int").alias("nb_lignes_importees"),
    )


def import_gaps(imports: DataFrame, threshold_hours: float) -> DataFrame:
    """Pairs of consecutive successful runs more than ``threshold_hours`` apart.

    Runs are ordered month by month; the first run of each month, a short list, tells what
    follows the month before. So no task sorts the whole history.
    """
    run = F.struct(F.col("date_import").alias("fin"), F.col("id_import").alias("id"))
    runs = imports.filter(F.lower("statut").isin(SUCCESS)).select(
        "id_import", "date_import", F.trunc("date_import", "month").alias("_month"), run.alias("_run"))
    months = runs.groupBy("_month").agg(F.min("_run").alias("_first"))
    months = months.select("_month", F.lead("_first").over(Window.orderBy("_month")).alias("_after"))
    following = F.coalesce(F.lead("_run").over(Window.partitionBy("_month").orderBy("_run")), F.col("_after"))
    gaps = runs.join(F.broadcast(months), "_month").select("id_import", "date_import", following.alias("_next"))
    length = F.timestamp_diff("MICROSECOND", F.col("date_import"), F.col("_next.fin"))
    return gaps.filter(length > threshold_hours * 3_600_000_000).select(
        F.col("id_import").alias("id_import_avant"), F.col("_next.id").alias("id_import_apres"),
        F.col("date_import").alias("debut"), F.col("_next.fin").alias("fin"), (length / 3_600_000_000).alias("duree_heures"),
    )
