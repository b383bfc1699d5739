"""Import-history jobs: a filtered page, outcome statistics and the latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import imports as ops
from railyard.sources.tables import read_table

_ISO = """strftime(date_import, '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN microsecond(date_import) % 1000000 = 0 THEN '' ELSE '.' || strftime(date_import, '%f') END || 'Z'"""


def import_history(spark: SparkSession, base: str) -> DataFrame:
    """Failed runs since 2026-03-01T00:00Z, newest first, first page of 100, with the total."""
    imports = read_table(spark, base, "historique_import")
    return ops.import_history(imports, statut=" Echec ", since="2026-03-01T01:00:00+01:00", page=1, limit=100)


IMPORT_HISTORY_SQL = f"""
WITH f AS (
  SELECT * FROM historique_import
  WHERE lower(statut) IN ('échec', 'echec') AND date_import >= TIMESTAMP '2026-03-01 00:00:00'
)
SELECT id_import, {_ISO} AS date_import_iso, nb_lignes_importees, statut, message,
       (SELECT count(*) FROM f) AS total
FROM f ORDER BY date_import DESC, id_import DESC LIMIT 100
"""


def import_stats(spark: SparkSession, base: str) -> DataFrame:
    """Runs by outcome, success rate and imported rows in total."""
    return ops.import_stats(read_table(spark, base, "historique_import"))


IMPORT_STATS_SQL = """
SELECT count(*) AS total_imports,
       count(*) FILTER (WHERE lower(statut) IN ('succès', 'succes')) AS imports_reussis,
       count(*) FILTER (WHERE lower(statut) IN ('échec', 'echec')) AS imports_echoues,
       count(*) FILTER (WHERE lower(statut) = 'partiel') AS imports_partiels,
       coalesce(round_even(count(*) FILTER (WHERE lower(statut) IN ('succès', 'succes'))
                / nullif(count(*), 0)::DOUBLE * 1000, 0) / 1000, 0) AS taux_reussite,
       coalesce(sum(nb_lignes_importees), 0)::BIGINT AS lignes_importees_total
FROM historique_import
"""


def latest_import(spark: SparkSession, base: str) -> DataFrame:
    """Date, status and row count of the most recent import run."""
    return ops.latest_import(read_table(spark, base, "historique_import"))


LATEST_IMPORT_SQL = f"""
SELECT {_ISO} AS date_import_iso, statut, nb_lignes_importees
FROM historique_import ORDER BY date_import DESC, id_import DESC LIMIT 1
"""


def import_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Periods of more than 24 hours between consecutive successful import runs."""
    return ops.import_gaps(read_table(spark, base, "historique_import"), threshold_hours=24)


IMPORT_GAPS_SQL = """
WITH runs AS (
  SELECT id_import AS id_import_avant, lead(id_import) OVER w AS id_import_apres, date_import AS debut,
         lead(date_import) OVER w AS fin
  FROM historique_import WHERE lower(statut) IN ('succès', 'succes') WINDOW w AS (ORDER BY date_import, id_import)
)
SELECT *, date_diff('microsecond', debut, fin) / 3600000000.0::DOUBLE AS duree_heures FROM runs
WHERE date_diff('microsecond', debut, fin) > 24 * 3600000000
"""
