"""Directory jobs: operators, lines, line operators, stations, station traffic,
countries and locations, each with its standard run's parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import directories as ops
from railyard.sources.tables import load_tables


def operator_directory(spark: SparkSession, base: str) -> DataFrame:
    """Every operator with trips and distinct lines, idle operators included."""
    return ops.operator_directory(load_tables(spark, base))


OPERATOR_DIRECTORY_SQL = """
SELECT o.id_operateur, o.nom, coalesce(s.nb_trajets, 0) AS nb_trajets, coalesce(s.nb_lignes, 0) AS nb_lignes
FROM operateur o LEFT JOIN (
  SELECT id_operateur, count(*) AS nb_trajets, count(DISTINCT id_ligne) AS nb_lignes FROM trajet GROUP BY 1
) s ON o.id_operateur = s.id_operateur
ORDER BY nb_trajets DESC, o.id_operateur
"""


def line_directory(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose id or name contains 'via', with trips, mean CO2 and mean duration."""
    return ops.line_directory(load_tables(spark, base), id_operateur="", search="via")


LINE_DIRECTORY_SQL = """
SELECT l.id_ligne, l.nom_ligne, coalesce(s.n, 0) AS nb_trajets, coalesce(s.co2, 0) AS co2_moyen_kg,
       coalesce(CAST(round_even(s.dur, 0) AS BIGINT), 0) AS duree_moyenne_minutes
FROM ligne l LEFT JOIN (
  SELECT id_ligne, count(*) AS n, CAST(sum(emission_co2_kg) AS DOUBLE) / count(emission_co2_kg) AS co2,
         avg(duree_minutes) AS dur
  FROM trajet GROUP BY 1
) s ON l.id_ligne = s.id_ligne
WHERE l.id_ligne ILIKE '%via%' OR l.nom_ligne ILIKE '%via%'
ORDER BY nb_trajets DESC, l.nom_ligne, l.id_ligne
"""


def line_operators(spark: SparkSession, base: str) -> DataFrame:
    """For each line matching 'via', the distinct known operators running it."""
    return ops.line_operators(load_tables(spark, base), id_operateur="", search="via")


LINE_OPERATORS_SQL = """
SELECT l.id_ligne, l.nom_ligne,
       coalesce(
         (SELECT list({'id_operateur': p.id_operateur, 'nom': p.nom} ORDER BY p.id_operateur, p.nom)
          FROM (SELECT DISTINCT o.id_operateur, o.nom FROM trajet t JOIN operateur o ON t.id_operateur = o.id_operateur
                WHERE t.id_ligne = l.id_ligne) p),
         []) AS operateurs
FROM ligne l
WHERE l.id_ligne ILIKE '%via%' OR l.nom_ligne ILIKE '%via%'
"""


def station_directory(spark: SparkSession, base: str) -> DataFrame:
    """French stations (code given as 'fr') whose id, name or city contains 'nord'."""
    return ops.station_directory(load_tables(spark, base), code_pays="fr", type_liaison="", search="nord")


STATION_DIRECTORY_SQL = """
SELECT g.id_gare, g.nom_officiel, g.ville, g.code_pays, l.nom_pays AS pays, g.type_liaison,
       CAST(g.latitude AS DOUBLE) AS latitude, CAST(g.longitude AS DOUBLE) AS longitude
FROM gare g LEFT JOIN localisation l ON g.code_pays = l.code_pays AND g.ville = l.ville
WHERE g.code_pays = 'FR'
  AND (g.id_gare ILIKE '%nord%' OR g.nom_officiel ILIKE '%nord%' OR g.ville ILIKE '%nord%')
ORDER BY g.code_pays, g.ville, g.nom_officiel, g.id_gare
"""


def stations_in_bbox(spark: SparkSession, base: str) -> DataFrame:
    """Stations between latitudes 40 and 60 and longitudes 0 and 20."""
    return ops.stations_in_bbox(load_tables(spark, base).gare, 40, 0, 60, 20)


STATIONS_IN_BBOX_SQL = """
SELECT id_gare, nom_officiel, code_pays, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude
FROM gare WHERE latitude BETWEEN 40 AND 60 AND longitude BETWEEN 0 AND 20
"""


def station_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Departures and arrivals at every station."""
    return ops.station_traffic(load_tables(spark, base))


_TRAFFIC = """
SELECT g.id_gare,
       coalesce((SELECT count(*) FROM trajet t WHERE t.id_gare_depart = g.id_gare), 0) AS d,
       coalesce((SELECT count(*) FROM trajet t WHERE t.id_gare_arrivee = g.id_gare), 0) AS a
FROM gare g
"""

STATION_TRAFFIC_SQL = f"SELECT id_gare, d AS nb_departs, a AS nb_arrivees FROM ({_TRAFFIC})"


def station_traffic_legacy(spark: SparkSession, base: str) -> DataFrame:
    """Station counts as the old report inflated them: D * max(A, 1), A * max(D, 1)."""
    return ops.station_traffic(load_tables(spark, base), legacy_fanout=True)


STATION_TRAFFIC_LEGACY_SQL = f"""
SELECT id_gare, d * greatest(a, 1) AS nb_departs, a * greatest(d, 1) AS nb_arrivees FROM ({_TRAFFIC})
"""


def country_directory(spark: SparkSession, base: str) -> DataFrame:
    """Per station country: country name, stations and departing trips."""
    return ops.country_directory(load_tables(spark, base))


COUNTRY_DIRECTORY_SQL = """
SELECT g.code_pays, max(l.nom_pays) AS nom_pays, count(DISTINCT g.id_gare) AS nb_gares,
       coalesce(sum(d.n), 0)::BIGINT AS nb_trajets_depart
FROM gare g
LEFT JOIN localisation l ON g.code_pays = l.code_pays AND g.ville = l.ville
LEFT JOIN (SELECT id_gare_depart, count(*) AS n FROM trajet GROUP BY 1) d ON d.id_gare_depart = g.id_gare
GROUP BY g.code_pays ORDER BY g.code_pays
"""


def locations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct German country and city entries (code given as 'de')."""
    return ops.locations(load_tables(spark, base).localisation, code_pays="de")


LOCATIONS_SQL = """
SELECT DISTINCT code_pays, nom_pays, ville FROM localisation WHERE code_pays = 'DE'
ORDER BY code_pays, ville, nom_pays
"""
