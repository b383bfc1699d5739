"""Network statistics jobs: KPIs, volumes and shares, day/night, CO2, busiest links.

``*_SQL`` constants state each result in plain SQL over the store tables. Rounding there
is ``round_even`` on the scaled double, the same half-to-even rule as the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import importance, journeys
from railyard.operators import network as ops
from railyard.sources.tables import load_tables

NIGHT = "CASE WHEN heure_depart < '18:00:00' THEN 'jour' ELSE 'nuit' END"


def network_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One-row dashboard of network size, day/night trips, CO2 and mean duration."""
    return ops.network_kpis(load_tables(spark, base))


NETWORK_KPIS_SQL = f"""
SELECT t.total_trajets, t.trajets_jour, t.trajets_nuit,
       (SELECT count(*) FROM operateur) AS total_operateurs,
       (SELECT count(*) FROM ligne) AS total_lignes,
       (SELECT count(*) FROM gare) AS total_gares,
       (SELECT count(DISTINCT code_pays) FROM gare) AS total_pays,
       t.co2_total_kg, t.co2_moyen_kg, t.duree_moyenne_minutes
FROM (
  SELECT count(*) AS total_trajets,
         count(*) FILTER (WHERE {NIGHT} = 'jour') AS trajets_jour,
         count(*) FILTER (WHERE {NIGHT} = 'nuit') AS trajets_nuit,
         coalesce(CAST(sum(emission_co2_kg) AS DOUBLE), 0) AS co2_total_kg,
         coalesce(CAST(sum(emission_co2_kg) AS DOUBLE) / count(emission_co2_kg), 0) AS co2_moyen_kg,
         coalesce(CAST(round_even(avg(duree_minutes), 0) AS BIGINT), 0) AS duree_moyenne_minutes
  FROM trajet
) t
"""


def volume_by_operator(spark: SparkSession, base: str) -> DataFrame:
    """Trips, CO2 and share of trips per operator with trips."""
    return ops.volume_by_operator(load_tables(spark, base))


def _volume_sql(key_select: str, joins: str, group: str, order_key: str) -> str:
    return f"""
WITH g AS (
  SELECT {key_select}, count(*) AS trajets, coalesce(CAST(sum(t.emission_co2_kg) AS DOUBLE), 0) AS co2_total_kg
  FROM trajet t {joins} GROUP BY {group}
), s AS (SELECT sum(trajets) AS total FROM g)
SELECT g.*, round_even(CAST(g.trajets AS DOUBLE) / s.total * 1000, 0) / 1000 AS part, CAST(s.total AS BIGINT) AS total
FROM g, s ORDER BY g.trajets DESC, g.{order_key}
"""


VOLUME_BY_OPERATOR_SQL = _volume_sql(
    "o.id_operateur, o.nom", "JOIN operateur o ON t.id_operateur = o.id_operateur", "o.id_operateur, o.nom",
    "id_operateur",
)


def volume_by_line(spark: SparkSession, base: str) -> DataFrame:
    """Trips, CO2 and share of trips per line with trips."""
    return ops.volume_by_line(load_tables(spark, base))


VOLUME_BY_LINE_SQL = _volume_sql(
    "l.id_ligne, l.nom_ligne", "JOIN ligne l ON t.id_ligne = l.id_ligne", "l.id_ligne, l.nom_ligne", "id_ligne"
)


def volume_by_origin_country(spark: SparkSession, base: str) -> DataFrame:
    """Trips, CO2 and share per departure-station country."""
    return ops.volume_by_origin_country(load_tables(spark, base))


VOLUME_BY_ORIGIN_COUNTRY_SQL = _volume_sql(
    "g.code_pays", "JOIN gare g ON t.id_gare_depart = g.id_gare", "g.code_pays", "code_pays"
)


def volume_by_destination_country(spark: SparkSession, base: str) -> DataFrame:
    """Trips, CO2 and share per arrival-station country."""
    return ops.volume_by_destination_country(load_tables(spark, base))


VOLUME_BY_DESTINATION_COUNTRY_SQL = _volume_sql(
    "g.code_pays", "JOIN gare g ON t.id_gare_arrivee = g.id_gare", "g.code_pays", "code_pays"
)


def volume_by_day_night(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean duration, mean CO2 and share for day and night departures."""
    return ops.volume_by_day_night(load_tables(spark, base).trajet)


VOLUME_BY_DAY_NIGHT_SQL = f"""
SELECT {NIGHT} AS type, count(*) AS trajets,
       CAST(round_even(avg(duree_minutes), 0) AS BIGINT) AS duree_moyenne_minutes,
       coalesce(round_even(CAST(sum(emission_co2_kg) AS DOUBLE) / count(emission_co2_kg) * 100, 0) / 100, 0)
         AS co2_moyen_kg,
       round_even(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM trajet) * 1000, 0) / 1000 AS part
FROM trajet GROUP BY 1 ORDER BY 1
"""


def compare_day_night(spark: SparkSession, base: str) -> DataFrame:
    """Four indicator rows comparing day and night trips."""
    return ops.compare_day_night(load_tables(spark, base).trajet)


def _side(expr: str, side: str) -> str:
    return expr.replace("SIDE", f"{NIGHT} = '{side}'")


_MEAN_DUR = "coalesce(round_even(avg(duree_minutes) FILTER (WHERE SIDE), 0), 0)"
_MEAN_CO2 = (
    "coalesce(round_even(CAST(sum(emission_co2_kg) FILTER (WHERE SIDE) AS DOUBLE)"
    " / count(emission_co2_kg) FILTER (WHERE SIDE) * 100, 0) / 100, 0)"
)
_SUM_CO2 = "coalesce(round_even(CAST(sum(emission_co2_kg) FILTER (WHERE SIDE) AS DOUBLE) * 100, 0) / 100, 0)"
_COUNT = "CAST(count(*) FILTER (WHERE SIDE) AS DOUBLE)"

COMPARE_DAY_NIGHT_SQL = f"""
WITH a AS (
  SELECT {_side(_COUNT, 'jour')} AS n_j, {_side(_COUNT, 'nuit')} AS n_n,
         {_side(_MEAN_DUR, 'jour')} AS d_j, {_side(_MEAN_DUR, 'nuit')} AS d_n,
         {_side(_MEAN_CO2, 'jour')} AS m_j, {_side(_MEAN_CO2, 'nuit')} AS m_n,
         {_side(_SUM_CO2, 'jour')} AS t_j, {_side(_SUM_CO2, 'nuit')} AS t_n
  FROM trajet
)
SELECT 1 AS seq, 'Nombre de trajets' AS label, n_j AS jour, n_n AS nuit, '' AS unite FROM a
UNION ALL SELECT 2, 'Durée moyenne', d_j, d_n, 'min' FROM a
UNION ALL SELECT 3, 'Émission CO₂ moyenne', m_j, m_n, 'kg' FROM a
UNION ALL SELECT 4, 'Émission CO₂ totale', t_j, t_n, 'kg' FROM a
"""


def co2_totals(spark: SparkSession, base: str) -> DataFrame:
    """Network-wide CO2 total and mean per trip with a CO2 value."""
    return ops.co2_totals(load_tables(spark, base).trajet)


CO2_TOTALS_SQL = """
SELECT coalesce(CAST(sum(emission_co2_kg) AS DOUBLE), 0) AS co2_total_kg,
       coalesce(CAST(sum(emission_co2_kg) AS DOUBLE) / count(emission_co2_kg), 0) AS co2_moyen_kg_par_trajet
FROM trajet
"""


def co2_by_operator(spark: SparkSession, base: str) -> DataFrame:
    """Total and mean CO2 per operator, largest total first."""
    return ops.co2_by_operator(load_tables(spark, base))


CO2_BY_OPERATOR_SQL = """
SELECT o.id_operateur, o.nom,
       coalesce(CAST(sum(t.emission_co2_kg) AS DOUBLE), 0) AS co2_total_kg,
       coalesce(CAST(sum(t.emission_co2_kg) AS DOUBLE) / count(t.emission_co2_kg), 0) AS co2_moyen_kg
FROM trajet t JOIN operateur o ON t.id_operateur = o.id_operateur
GROUP BY o.id_operateur, o.nom ORDER BY co2_total_kg DESC, o.id_operateur
"""


def co2_top_lines(spark: SparkSession, base: str) -> DataFrame:
    """The ten lines emitting the most CO2."""
    return ops.co2_top_lines(load_tables(spark, base), k=10)


CO2_TOP_LINES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY co2_total_kg DESC, id_ligne) AS INTEGER) AS rank, *
  FROM (
    SELECT l.id_ligne, l.nom_ligne, coalesce(CAST(sum(t.emission_co2_kg) AS DOUBLE), 0) AS co2_total_kg,
           count(*) AS trajets
    FROM trajet t JOIN ligne l ON t.id_ligne = l.id_ligne GROUP BY l.id_ligne, l.nom_ligne
  ) g
) r WHERE rank <= 10 ORDER BY rank
"""


def top_links(spark: SparkSession, base: str) -> DataFrame:
    """The ten busiest directed station pairs per operator name."""
    return ops.top_links(load_tables(spark, base), limit=10)


TOP_LINKS_SQL = f"""
WITH g AS (
  SELECT t.id_gare_depart, t.id_gare_arrivee, o.nom AS operateur, count(*) AS trajets,
         avg(t.duree_minutes) AS dur,
         count(*) FILTER (WHERE t.heure_depart < '18:00:00') AS n_jour
  FROM trajet t
  JOIN gare d ON t.id_gare_depart = d.id_gare
  JOIN gare a ON t.id_gare_arrivee = a.id_gare
  LEFT JOIN operateur o ON t.id_operateur = o.id_operateur
  GROUP BY 1, 2, 3
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY trajets DESC, id_gare_depart, id_gare_arrivee, operateur NULLS LAST)
         AS INTEGER) AS rank, * FROM g
)
SELECT r.rank, d.id_gare AS depart_id_gare, d.nom_officiel AS depart_nom, d.ville AS depart_ville,
       d.code_pays AS depart_code_pays, a.id_gare AS arrivee_id_gare, a.nom_officiel AS arrivee_nom,
       a.ville AS arrivee_ville, a.code_pays AS arrivee_code_pays, r.operateur, r.trajets,
       CAST(round_even(r.dur, 0) AS BIGINT) AS duree_moyenne_minutes,
       CASE WHEN r.n_jour >= r.trajets - r.n_jour THEN 'jour' ELSE 'nuit' END AS type_dominant
FROM r JOIN gare d ON r.id_gare_depart = d.id_gare JOIN gare a ON r.id_gare_arrivee = a.id_gare
WHERE r.rank <= 10 ORDER BY r.rank
"""


def legacy_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Trips per operator with the always-null legacy mean emission."""
    return ops.legacy_emissions(load_tables(spark, base))


LEGACY_EMISSIONS_SQL = """
SELECT o.id_operateur, o.nom AS operateur, count(*) AS nb_trajets, CAST(NULL AS DOUBLE) AS emission_moyenne_kg
FROM trajet t JOIN operateur o ON t.id_operateur = o.id_operateur
GROUP BY o.id_operateur, o.nom ORDER BY nb_trajets DESC, o.id_operateur
"""


def station_pair_emissions(spark: SparkSession, base: str) -> DataFrame:
    """Trips and CO2 of every directed station pair, split into day and night departures."""
    return ops.station_pair_emissions(load_tables(spark, base))


STATION_PAIR_EMISSIONS_SQL = """
SELECT d.id_gare AS depart_id_gare, d.nom_officiel AS depart_nom, d.ville AS depart_ville, d.code_pays AS depart_code_pays,
       a.id_gare AS arrivee_id_gare, a.nom_officiel AS arrivee_nom, a.ville AS arrivee_ville, a.code_pays AS arrivee_code_pays,
       CASE WHEN heure_depart < '18:00:00' THEN 'jour' ELSE 'nuit' END AS type, count(*) AS trajets,
       coalesce(sum(emission_co2_kg)::DOUBLE, 0) AS co2_total_kg,
       coalesce(sum(emission_co2_kg)::DOUBLE / nullif(count(emission_co2_kg), 0), 0) AS co2_moyen_kg
FROM trajet t JOIN gare d ON d.id_gare = t.id_gare_depart JOIN gare a ON a.id_gare = t.id_gare_arrivee
GROUP BY ALL
"""


def city_journeys(spark: SparkSession, base: str) -> DataFrame:
    """Fastest journey between every two cities, direct or with one change of at least ten minutes."""
    tables = load_tables(spark, base)
    return journeys.city_journeys(spark, tables.trajet, tables.gare)


CITY_JOURNEYS_SQL = """
WITH t AS (
  SELECT DISTINCT d.code_pays AS dp, d.ville AS dv, a.code_pays AS ap, a.ville AS av, id_gare_depart AS s, id_gare_arrivee AS e,
         epoch(CAST(heure_depart AS TIME))::BIGINT AS leaves, duree_minutes::BIGINT * 60 AS takes
  FROM trajet JOIN gare d ON id_gare_depart = d.id_gare JOIN gare a ON id_gare_arrivee = a.id_gare WHERE duree_minutes > 0
), j AS (
  SELECT dp, dv, ap, av, takes, takes AS direct FROM t
  UNION ALL
  SELECT x.dp, x.dv, y.ap, y.av,
         x.takes + 600 + (((y.leaves - x.leaves - x.takes - 600) % 86400) + 86400) % 86400 + y.takes, NULL
  FROM t x JOIN t y ON x.e = y.s
)
SELECT dp AS depart_code_pays, dv AS depart_ville, ap AS arrivee_code_pays, av AS arrivee_ville, min(takes) / 60.0::DOUBLE AS duree_min,
       CAST(min(direct) / 60 AS INTEGER) AS direct_min, CASE WHEN min(direct) = min(takes) THEN 0 ELSE 1 END AS correspondances
FROM j WHERE dp <> ap OR dv <> av GROUP BY ALL
"""


def station_importance(spark: SparkSession, base: str) -> DataFrame:
    """Stations by the importance of the stations whose trains lead to them."""
    tables = load_tables(spark, base)
    return importance.station_importance(spark, tables.trajet, tables.gare)
