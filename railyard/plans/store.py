"""Rail store jobs: load the seven tables with their schemas, audit their constraints."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import quality, stations
from railyard.plans.output import write_parquet
from railyard.session import new_output_dir
from railyard.sources.tables import load_report, load_tables, read_table


def load_rail_tables(spark: SparkSession, base: str) -> DataFrame:
    """Read the rail store with declared schemas; one report row per table."""
    return load_report(load_tables(spark, base))


LOAD_RAIL_TABLES_SQL = """
SELECT 'trajet' AS table_name, count(*) AS n_rows, 11 AS n_columns, count(*) FILTER (WHERE id_trajet IS NULL) AS n_null_first FROM trajet
UNION ALL SELECT 'gare', count(*), 7, count(*) FILTER (WHERE id_gare IS NULL) FROM gare
UNION ALL SELECT 'localisation', count(*), 3, count(*) FILTER (WHERE code_pays IS NULL) FROM localisation
UNION ALL SELECT 'operateur', count(*), 2, count(*) FILTER (WHERE id_operateur IS NULL) FROM operateur
UNION ALL SELECT 'ligne', count(*), 2, count(*) FILTER (WHERE id_ligne IS NULL) FROM ligne
UNION ALL SELECT 'historique_import', count(*), 5, count(*) FILTER (WHERE id_import IS NULL) FROM historique_import
UNION ALL SELECT 'model_artifact', count(*), 9, count(*) FILTER (WHERE id_model IS NULL) FROM model_artifact
"""


def constraint_audit(spark: SparkSession, base: str) -> DataFrame:
    """Violations per (table, rule); violating rows are written to a quarantine table.

    The counts are computed from the written quarantine, so the tables are scanned
    once for both outputs.
    """
    run = new_output_dir(spark, "constraint_audit")
    tables = load_tables(spark, base)
    qpath = write_parquet(quality.quarantine_rows(tables), os.path.join(run, "quarantine"))
    counts = quality.violation_counts(spark, spark.read.parquet(qpath))
    cpath = write_parquet(counts, os.path.join(run, "violations"))
    return spark.read.parquet(cpath).orderBy("table_name", "rule")


def _pk(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'pk' AS rule, count(*) AS violations FROM (
  SELECT count(*) OVER (PARTITION BY {key}) AS c FROM {table}) WHERE c > 1"""


def _rule(table: str, rule: str, cond: str) -> str:
    return f"SELECT '{table}', '{rule}', count(*) FILTER (WHERE coalesce({cond}, false)) FROM {table}"


CONSTRAINT_AUDIT_SQL = "\nUNION ALL ".join(
    [
        _pk("trajet", "id_trajet"),
        _rule("trajet", "not_null", "id_trajet IS NULL OR id_service IS NULL OR heure_depart IS NULL "
              "OR heure_arrivee IS NULL OR duree_minutes IS NULL"),
        _rule("trajet", "length", "length(id_trajet) > 255 OR length(id_service) > 255 OR length(id_trajet_source) > 100 "
              "OR length(id_ligne) > 255 OR length(id_gare_depart) > 255 OR length(id_gare_arrivee) > 255 "
              "OR length(id_operateur) > 255"),
        _pk("gare", "id_gare"),
        _rule("gare", "not_null", "id_gare IS NULL OR nom_officiel IS NULL OR code_pays IS NULL "
              "OR type_liaison IS NULL OR ville IS NULL"),
        _rule("gare", "length", "length(id_gare) > 255 OR length(nom_officiel) > 200 OR length(code_pays) <> 2 "
              "OR length(type_liaison) > 50 OR length(ville) > 150"),
        _rule("gare", "type_liaison", "type_liaison NOT IN ('nationale', 'internationale', 'régionale')"),
        "SELECT 'gare', 'city_fk', count(*) FROM gare g WHERE NOT EXISTS "
        "(SELECT 1 FROM localisation l WHERE l.code_pays = g.code_pays AND l.ville = g.ville)",
        _pk("localisation", "code_pays, ville"),
        _rule("localisation", "not_null", "code_pays IS NULL OR nom_pays IS NULL OR ville IS NULL"),
        _rule("localisation", "length", "length(code_pays) <> 2 OR length(nom_pays) > 100 OR length(ville) > 150"),
        _pk("operateur", "id_operateur"),
        _rule("operateur", "not_null", "id_operateur IS NULL OR nom IS NULL"),
        _rule("operateur", "length", "length(id_operateur) > 255 OR length(nom) > 200"),
        "SELECT 'operateur', 'nom_unique', count(*) FROM (SELECT count(*) OVER (PARTITION BY nom) AS c FROM operateur) "
        "WHERE c > 1",
        _pk("ligne", "id_ligne"),
        _rule("ligne", "not_null", "id_ligne IS NULL OR nom_ligne IS NULL"),
        _rule("ligne", "length", "length(id_ligne) > 255 OR length(nom_ligne) > 200"),
        _pk("historique_import", "id_import"),
        _rule("historique_import", "not_null", "id_import IS NULL OR date_import IS NULL "
              "OR nb_lignes_importees IS NULL OR statut IS NULL"),
        _rule("historique_import", "length", "length(statut) > 20"),
        _rule("historique_import", "statut", "statut NOT IN ('succès', 'echec', 'partiel')"),
        _rule("historique_import", "nb_non_negative", "nb_lignes_importees < 0"),
        _pk("model_artifact", "id_model"),
        _rule("model_artifact", "not_null", "id_model IS NULL OR created_at IS NULL OR model_name IS NULL "
              "OR model_uri IS NULL OR is_active IS NULL"),
        _rule("model_artifact", "length", "length(model_name) > 50 OR length(sklearn_version) > 20"),
    ]
) + "\nORDER BY 1, 2"


def reimported_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips stored again under a new id with the same source id and fields."""
    return quality.reimported_trips(load_tables(spark, base).trajet)


_REIMPORT_KEY = ", ".join(quality.REIMPORT_KEY)
REIMPORTED_TRIPS_SQL = f"""
WITH t AS (SELECT * FROM trajet WHERE id_trajet_source IS NOT NULL),
g AS (
  SELECT {_REIMPORT_KEY}, count(*) AS n_copies, min(id_trajet) AS kept_id,
         count(DISTINCT emission_co2_kg) + max(CASE WHEN emission_co2_kg IS NULL THEN 1 ELSE 0 END)
           - min(CASE WHEN emission_co2_kg IS NULL THEN 1 ELSE 0 END) AS co2_values
  FROM t GROUP BY ALL HAVING count(*) > 1
)
SELECT t.id_trajet, t.id_trajet_source, g.kept_id, g.n_copies, g.co2_values > 1 AS co2_differs
FROM t JOIN g ON {" AND ".join(f"t.{k} IS NOT DISTINCT FROM g.{k}" for k in quality.REIMPORT_KEY)}
"""


def timetable_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Trips with an impossible duration or an arrival time that disagrees with it."""
    return quality.timetable_anomalies(load_tables(spark, base).trajet)


TIMETABLE_ANOMALIES_SQL = """
WITH t AS (
  SELECT *, (TRY_CAST(split_part(heure_depart, ':', 1) AS INTEGER) * 3600
             + TRY_CAST(split_part(heure_depart, ':', 2) AS INTEGER) * 60
             + TRY_CAST(split_part(heure_depart, ':', 3) AS INTEGER) + duree_minutes * 60) % 86400 AS s,
         duree_minutes > 0 AND duree_minutes <= 1440 AS plausible
  FROM trajet
), e AS (
  SELECT *, CASE WHEN plausible THEN printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) END AS expected
  FROM t
), r AS (
  SELECT id_trajet, heure_depart, heure_arrivee, duree_minutes, expected AS expected_arrivee,
         list_filter([CASE WHEN duree_minutes <= 0 THEN 'duration_not_positive' END,
                      CASE WHEN duree_minutes > 1440 THEN 'duration_over_day' END,
                      CASE WHEN plausible AND expected <> heure_arrivee THEN 'arrival_mismatch' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM e
)
SELECT * FROM r WHERE len(reasons) > 0
"""


def repair_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations that meet the store's constraints, mended where possible; the others are quarantined with reasons."""
    found = stations.repair_stations(read_table(spark, base, "gare"), read_table(spark, base, "localisation"))
    run = new_output_dir(spark, "repair_stations")
    write_parquet(found.where(F.size("reasons") > 0), os.path.join(run, "quarantine"))
    return spark.read.parquet(write_parquet(found.where(F.size("reasons") == 0).drop("reasons"), os.path.join(run, "gare")))
