"""Hand-worked answers on a six-trip network with orphans, idle rows and edge times.

Stations A (Paris, FR), B (Lyon, FR), C (Berlin, DE), D (Rome, IT; no trips).
Operators O1, O2, O3 (no trips); lines L1, L2, L3 (no trips). Station X and operator O9
do not exist. t2 leaves at exactly 18:00:00 (night), t3 at 02:00:00 (day).
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from railyard.operators import directories as G
from railyard.operators import network as N
from railyard.operators import trips as T
from railyard.sources import schemas as S
from railyard.sources.tables import RailTables


@pytest.fixture(scope="module")
def net(spark) -> RailTables:
    def dec(x):
        return None if x is None else Decimal(x)

    trips = [
        ("t1", "s1", "src1", "17:59:59", "19:59:59", 120, "L1", dec("6.00"), "A", "B", "O1"),
        ("t2", "s1", "src2", "18:00:00", "20:05:00", 125, "L1", None, "A", "B", "O1"),
        ("t3", "s2", "src3", "02:00:00", "04:10:00", 130, "L1", dec("7.00"), "B", "A", "O2"),
        ("t4", "s3", None, "22:00:00", "08:00:00", 600, "L2", dec("30.00"), "A", "C", None),
        ("t5", "s4", "src5", "08:00:00", "16:20:00", 500, None, dec("25.00"), "C", "A", "O9"),
        ("t6", "s5", "src6", "09:00:00", "10:00:00", 60, "L2", dec("2.00"), "B", "X", "O1"),
    ]
    gares = [
        ("A", "Paris Nord", "FR", "nationale", "Paris", dec("48.880000"), dec("2.355000")),
        ("B", "Lyon Part-Dieu", "FR", "nationale", "Lyon", dec("45.760000"), dec("4.860000")),
        ("C", "Berlin Hbf", "DE", "internationale", "Berlin", dec("52.525000"), dec("13.369000")),
        ("D", "Roma Termini", "IT", "internationale", "Rome", None, None),
    ]
    locs = [("FR", "France", "Paris"), ("FR", "France", "Lyon"), ("DE", "Allemagne", "Berlin"), ("IT", "Italie", "Rome")]
    return RailTables(
        trajet=spark.createDataFrame(trips, S.TRAJET),
        gare=spark.createDataFrame(gares, S.GARE),
        localisation=spark.createDataFrame(locs, S.LOCALISATION),
        operateur=spark.createDataFrame([("O1", "Rail Un"), ("O2", "Rail Deux"), ("O3", "Rail Trois")], S.OPERATEUR),
        ligne=spark.createDataFrame([("L1", "Paris - Lyon"), ("L2", "Paris - Berlin"), ("L3", "Idle")], S.LIGNE),
        historique_import=spark.createDataFrame([], S.HISTORIQUE_IMPORT),
        model_artifact=spark.createDataFrame([], S.MODEL_ARTIFACT),
    )


def test_kpis(net):
    r = N.network_kpis(net).first()
    assert (r.total_trajets, r.trajets_jour, r.trajets_nuit) == (6, 4, 2)
    assert (r.total_operateurs, r.total_lignes, r.total_gares, r.total_pays) == (3, 3, 4, 3)
    assert r.co2_total_kg == 70.0 and r.co2_moyen_kg == 14.0
    assert r.duree_moyenne_minutes == 256  # 255.83 rounds to 256


def test_day_night_cutoff(net):
    kinds = {r.id_trajet: r.type_calcul for r in T.classify_day_night(net.trajet).collect()}
    assert kinds["t1"] == "jour" and kinds["t2"] == "nuit" and kinds["t3"] == "jour"


def test_list_drops_orphan_station_detail_keeps_it(net):
    listed = {r.id_trajet for r in T.enrich_trips(net).collect()}
    assert listed == {"t1", "t2", "t3", "t4", "t5"}
    detail = {r.id_trajet: r for r in T.trip_details(net, ["t6", "t5", "nope"]).collect()}
    assert set(detail) == {"t5", "t6"}
    assert detail["t6"].arrivee_id_gare is None and detail["t6"].arrivee_nom is None
    assert detail["t5"].id_operateur is None and detail["t5"].operateur_nom is None
    assert detail["t5"].id_ligne is None and detail["t5"].depart_pays == "Allemagne"


def test_volume_by_operator_shares(net):
    rows = [(r.id_operateur, r.trajets, r.part, r.total) for r in N.volume_by_operator(net).collect()]
    assert rows == [("O1", 3, 0.75, 4), ("O2", 1, 0.25, 4)]


def test_volume_by_day_night_rounds_half_even(net):
    rows = {r.type: r for r in N.volume_by_day_night(net.trajet).collect()}
    assert rows["jour"].trajets == 4 and rows["jour"].duree_moyenne_minutes == 202  # 202.5 -> 202
    assert rows["jour"].co2_moyen_kg == 10.0
    assert rows["nuit"].trajets == 2 and rows["nuit"].duree_moyenne_minutes == 362
    assert rows["nuit"].co2_moyen_kg == 30.0


def test_compare_day_night_four_rows(net):
    rows = N.compare_day_night(net.trajet).collect()
    assert [r.seq for r in rows] == [1, 2, 3, 4]
    assert (rows[0].jour, rows[0].nuit) == (4.0, 2.0)
    assert (rows[3].jour, rows[3].nuit) == (40.0, 30.0)


def test_top_links_first_row(net):
    first = N.top_links(net, limit=10).first()
    assert (first.depart_id_gare, first.arrivee_id_gare, first.operateur) == ("A", "B", "Rail Un")
    assert (first.trajets, first.duree_moyenne_minutes, first.type_dominant) == (2, 122, "jour")


def test_top_links_merges_null_and_orphan_operators(spark, net):
    extra = spark.createDataFrame(
        [("t7", "s9", None, "10:00:00", "12:00:00", 120, None, None, "C", "A", None)], S.TRAJET
    )
    tables = RailTables(**{**{k: getattr(net, k) for k, _ in net.items()}, "trajet": net.trajet.unionByName(extra)})
    rows = {(r.depart_id_gare, r.arrivee_id_gare, r.operateur): r.trajets for r in N.top_links(tables).collect()}
    assert rows[("C", "A", None)] == 2  # O9 (orphan) and null merge


def test_operator_directory(net):
    rows = {r.id_operateur: (r.nb_trajets, r.nb_lignes) for r in G.operator_directory(net).collect()}
    assert rows == {"O1": (3, 2), "O2": (1, 1), "O3": (0, 0)}


def test_station_traffic_both_modes(net):
    rows = {r.id_gare: (r.nb_departs, r.nb_arrivees) for r in G.station_traffic(net).collect()}
    assert rows == {"A": (3, 2), "B": (2, 2), "C": (1, 1), "D": (0, 0)}
    legacy = {r.id_gare: (r.nb_departs, r.nb_arrivees) for r in G.station_traffic(net, legacy_fanout=True).collect()}
    assert legacy == {"A": (6, 6), "B": (4, 4), "C": (1, 1), "D": (0, 0)}


def test_filters_and_errors(net):
    enriched = T.enrich_trips(net)
    night_fr = T.filter_trips(enriched, type=" Nuit ", code_pays_depart="fr")
    assert {r.id_trajet for r in night_fr.collect()} == {"t2", "t4"}
    assert {r.id_trajet for r in T.filter_trips(enriched, co2_max=6).collect()} == {"t1"}  # null CO2 drops
    assert {r.id_trajet for r in T.filter_trips(enriched, duree_min=0, duree_max=120).collect()} == {"t1"}
    with pytest.raises(ValueError):
        T.filter_trips(enriched, type="soir")
    with pytest.raises(ValueError):
        T.filter_trips(enriched, duree_max=-1)
    with pytest.raises(ValueError):
        T.page_trips(enriched, page=1, limit=0)


def test_search_wildcards_and_case(net):
    enriched = T.enrich_trips(net)
    assert {r.id_trajet for r in T.search_trips(enriched, "HBF").collect()} == {"t4", "t5"}
    assert {r.id_trajet for r in T.search_trips(enriched, "rail_un").collect()} == {"t1", "t2"}  # '_' is any char
    assert {r.id_trajet for r in T.search_trips(enriched, "p%dieu").collect()} == {"t1", "t2", "t3"}
    assert {r.id_trajet for r in T.search_trips(enriched, "\\Berlin").collect()} == {"t4", "t5"}


def test_paging_positions(net):
    page = T.page_trips(T.enrich_trips(net), page=2, limit=2).collect()
    assert [(r.position, r.id_trajet) for r in page] == [(3, "t3"), (4, "t4")]
    counts = T.count_trips(T.enrich_trips(net), limit=2).first()
    assert (counts.total, counts.total_pages, counts.limit) == (5, 3, 2)


def test_empty_tables(spark, net):
    empty = RailTables(**{k: spark.createDataFrame([], df.schema) for k, df in net.items()})
    r = N.network_kpis(empty).first()
    assert (r.total_trajets, r.co2_total_kg, r.co2_moyen_kg, r.duree_moyenne_minutes) == (0, 0.0, 0.0, 0)
    assert N.compare_day_night(empty.trajet).count() == 4
    assert N.co2_totals(empty.trajet).first() == (0.0, 0.0)
    assert T.count_trips(T.enrich_trips(empty)).first() == (0, 0, 15)


def test_line_directory_and_operators(net):
    all_lines = {r.id_ligne: (r.nb_trajets, r.duree_moyenne_minutes) for r in G.line_directory(net).collect()}
    assert all_lines == {"L1": (3, 125), "L2": (2, 330), "L3": (0, 0)}
    by_op = {r.id_ligne: r.nb_trajets for r in G.line_directory(net, id_operateur="O1").collect()}
    assert by_op == {"L1": 2, "L2": 1}  # lines without O1 trips drop out
    ops = {r.id_ligne: [o.id_operateur for o in r.operateurs] for r in G.line_operators(net).collect()}
    assert ops == {"L1": ["O1", "O2"], "L2": ["O1"], "L3": []}
    assert {r.id_ligne for r in G.line_directory(net, search="BERLIN").collect()} == {"L2"}


def test_station_and_country_directories(net):
    fr = [r.id_gare for r in G.station_directory(net, code_pays="fr").collect()]
    assert fr == ["B", "A"]  # ordered by city: Lyon before Paris
    countries = {r.code_pays: (r.nom_pays, r.nb_gares, r.nb_trajets_depart) for r in G.country_directory(net).collect()}
    assert countries == {"DE": ("Allemagne", 1, 1), "FR": ("France", 2, 5), "IT": ("Italie", 1, 0)}
    box = {r.id_gare for r in G.stations_in_bbox(net.gare, 45, 0, 50, 5).collect()}
    assert box == {"A", "B"}
    with pytest.raises(ValueError):
        G.locations(net.localisation, code_pays="FRA")
    assert [r.ville for r in G.locations(net.localisation, code_pays="fr").collect()] == ["Lyon", "Paris"]
