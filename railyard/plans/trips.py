"""Trip jobs: day/night tags, the enriched trip table, filtered and searched lists,
pages, counts, the trip-list route and trip detail.

Each job takes ``(spark, base)``, reads the rail store under ``base`` and runs with the
parameters of its standard run. The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their store names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import trips as ops
from railyard.plans.output import persist_as_table
from railyard.sources.by_station import store_by_station
from railyard.sources.tables import load_tables

NIGHT = "CASE WHEN t.heure_depart < '18:00:00' THEN 'jour' ELSE 'nuit' END"


def classify_day_night(spark: SparkSession, base: str) -> DataFrame:
    """Every trip tagged 'jour' or 'nuit' by its departure time (cut-off 18:00:00)."""
    return ops.classify_day_night(load_tables(spark, base).trajet)


CLASSIFY_DAY_NIGHT_SQL = f"SELECT t.id_trajet, t.heure_depart, {NIGHT} AS type_calcul FROM trajet t"


def enrich_trips(spark: SparkSession, base: str) -> DataFrame:
    """The enriched trip table, written under the working folder and read back."""
    return persist_as_table(spark, ops.enrich_trips(load_tables(spark, base)), "enrich_trips")


ENRICH_TRIPS_SQL = f"""
SELECT t.id_trajet, t.id_service, t.heure_depart, t.heure_arrivee, t.duree_minutes,
       {NIGHT} AS type_calcul, CAST(t.emission_co2_kg AS DOUBLE) AS emission_co2_kg,
       l.id_ligne, l.nom_ligne, o.id_operateur, o.nom AS operateur_nom,
       d.id_gare AS depart_id_gare, d.nom_officiel AS depart_nom, d.ville AS depart_ville,
       d.code_pays AS depart_code_pays,
       a.id_gare AS arrivee_id_gare, a.nom_officiel AS arrivee_nom, a.ville AS arrivee_ville,
       a.code_pays AS arrivee_code_pays
FROM trajet t
JOIN gare d ON t.id_gare_depart = d.id_gare
JOIN gare a ON t.id_gare_arrivee = a.id_gare
LEFT JOIN ligne l ON t.id_ligne = l.id_ligne
LEFT JOIN operateur o ON t.id_operateur = o.id_operateur
"""

# Standard filter run: night departures from France, at most 50 kg, 0 to 600 minutes.
NIGHT_FROM_FRANCE = dict(type=" Nuit ", code_pays_depart="fr", co2_max=50, duree_min=0, duree_max=600)


def filter_trips(spark: SparkSession, base: str) -> DataFrame:
    """Night trips from France emitting at most 50 kg and lasting 0 to 600 minutes."""
    return ops.enrich_trips(load_tables(spark, base), **NIGHT_FROM_FRANCE)


FILTER_TRIPS_SQL = f"""
SELECT * FROM ({ENRICH_TRIPS_SQL}) e
WHERE e.type_calcul = 'nuit' AND e.depart_code_pays = 'FR' AND e.emission_co2_kg <= 50
  AND e.duree_minutes >= 0 AND e.duree_minutes <= 600
"""


def search_trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips whose id, station names or operator name contain 'hbf' in any case."""
    return ops.search_trips(ops.enrich_trips(load_tables(spark, base)), "hbf")


SEARCH_TRIPS_SQL = f"""
SELECT * FROM ({ENRICH_TRIPS_SQL}) e
WHERE coalesce(e.id_trajet ILIKE '%hbf%', false) OR coalesce(e.depart_nom ILIKE '%hbf%', false)
   OR coalesce(e.arrivee_nom ILIKE '%hbf%', false) OR coalesce(e.operateur_nom ILIKE '%hbf%', false)
"""


def page_trips(spark: SparkSession, base: str) -> DataFrame:
    """Page 3 of the enriched trips, 100 per page, in trip-id order."""
    return ops.page_trips(ops.enrich_trips(load_tables(spark, base)), page=3, limit=100)


PAGE_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY e.id_trajet) AS position, e.* FROM ({ENRICH_TRIPS_SQL}) e
) p WHERE position > 200 AND position <= 300
"""


def count_trips(spark: SparkSession, base: str) -> DataFrame:
    """Enriched trips and the pages of 15 they fill."""
    return ops.count_enriched(load_tables(spark, base), limit=15)


COUNT_TRIPS_SQL = f"""
SELECT count(*) AS total, CAST(ceil(count(*) / 15.0) AS BIGINT) AS total_pages, CAST(15 AS INTEGER) AS "limit"
FROM ({ENRICH_TRIPS_SQL}) e
"""


def trip_list(spark: SparkSession, base: str) -> DataFrame:
    """The trip-list route: day trips of at most 50 kg matching 'a', page 2 of 100."""
    enriched = ops.enrich_trips(load_tables(spark, base), type="jour", co2_max=50)
    return ops.trip_list(enriched, search="a", page=2, limit=100)


TRIP_LIST_SQL = f"""
WITH f AS (
  SELECT * FROM ({ENRICH_TRIPS_SQL}) e
  WHERE e.type_calcul = 'jour' AND e.emission_co2_kg <= 50
    AND (coalesce(e.id_trajet ILIKE '%a%', false) OR coalesce(e.depart_nom ILIKE '%a%', false)
      OR coalesce(e.arrivee_nom ILIKE '%a%', false) OR coalesce(e.operateur_nom ILIKE '%a%', false))
), n AS (SELECT count(*) AS total FROM f)
SELECT p.*, n.total, CAST(ceil(n.total / 100.0) AS BIGINT) AS total_pages
FROM (SELECT row_number() OVER (ORDER BY f.id_trajet) AS position, f.* FROM f) p, n
WHERE p.position > 100 AND p.position <= 200
"""


def trip_details(spark: SparkSession, base: str) -> DataFrame:
    """Full detail of every trip, missing dimensions left null."""
    return ops.trip_details(load_tables(spark, base))


TRIP_DETAILS_SQL = f"""
SELECT t.id_trajet, t.id_service, t.id_trajet_source, t.heure_depart, t.heure_arrivee, t.duree_minutes,
       {NIGHT} AS type_calcul, CAST(t.emission_co2_kg AS DOUBLE) AS emission_co2_kg,
       l.id_ligne, l.nom_ligne, o.id_operateur, o.nom AS operateur_nom,
       d.id_gare AS depart_id_gare, d.nom_officiel AS depart_nom, d.ville AS depart_ville,
       d.code_pays AS depart_code_pays, ld.nom_pays AS depart_pays, d.type_liaison AS depart_type_liaison,
       CAST(d.latitude AS DOUBLE) AS depart_latitude, CAST(d.longitude AS DOUBLE) AS depart_longitude,
       a.id_gare AS arrivee_id_gare, a.nom_officiel AS arrivee_nom, a.ville AS arrivee_ville,
       a.code_pays AS arrivee_code_pays, la.nom_pays AS arrivee_pays, a.type_liaison AS arrivee_type_liaison,
       CAST(a.latitude AS DOUBLE) AS arrivee_latitude, CAST(a.longitude AS DOUBLE) AS arrivee_longitude
FROM trajet t
LEFT JOIN gare d ON t.id_gare_depart = d.id_gare
LEFT JOIN localisation ld ON d.code_pays = ld.code_pays AND d.ville = ld.ville
LEFT JOIN gare a ON t.id_gare_arrivee = a.id_gare
LEFT JOIN localisation la ON a.code_pays = la.code_pays AND a.ville = la.ville
LEFT JOIN ligne l ON t.id_ligne = l.id_ligne
LEFT JOIN operateur o ON t.id_operateur = o.id_operateur
"""


def enrich_stored_trips(spark: SparkSession, base: str) -> DataFrame:
    """The enriched trips, from trips and stations first stored by station."""
    tables = load_tables(spark, base)
    return ops.enrich_stored_trips(store_by_station(spark, tables.trajet, tables.gare), tables)


ENRICH_STORED_TRIPS_SQL = ENRICH_TRIPS_SQL
