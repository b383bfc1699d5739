"""Constraint audit, re-imported trips and timetable anomalies on invented rows."""

from __future__ import annotations

from decimal import Decimal

from railyard.operators import quality as Q
from railyard.sources import schemas as S
from railyard.sources.tables import RailTables


def _tables(spark, trips, gares=None, locs=None, ops=None):
    gares = gares or [("A", "Gare A", "FR", "nationale", "Paris", None, None)]
    locs = locs or [("FR", "France", "Paris")]
    ops = ops or [("O1", "Rail"), ("O2", "Rail")]
    return RailTables(
        trajet=spark.createDataFrame(trips, S.TRAJET),
        gare=spark.createDataFrame(gares, S.GARE),
        localisation=spark.createDataFrame(locs, S.LOCALISATION),
        operateur=spark.createDataFrame(ops, S.OPERATEUR),
        ligne=spark.createDataFrame([], S.LIGNE),
        historique_import=spark.createDataFrame([], S.HISTORIQUE_IMPORT),
        model_artifact=spark.createDataFrame([], S.MODEL_ARTIFACT),
    )


def test_constraint_counts(spark):
    trips = [
        ("t1", "s", "x" * 101, "08:00:00", "09:00:00", 60, None, None, "A", "A", "O1"),
        ("t1", "s", "src", "08:00:00", "09:00:00", 60, None, None, "A", "A", "O1"),
        ("t2", "s", "src", "08:00:00", "09:00:00", 60, None, None, "A", "A", "O1"),
    ]
    gares = [("A", "Gare A", "FR", "nationale", "Paris", None, None),
             ("B", "Gare B", "fra", "intl", "Lyon", None, None)]
    tables = _tables(spark, trips, gares=gares)
    counts = {(r.table_name, r.rule): r.violations for r in Q.violation_counts(spark, Q.quarantine_rows(tables)).collect()}
    assert len(counts) == 26
    assert counts[("trajet", "pk")] == 2 and counts[("trajet", "length")] == 1
    assert counts[("gare", "length")] == 1 and counts[("gare", "type_liaison")] == 1 and counts[("gare", "city_fk")] == 1
    assert counts[("operateur", "nom_unique")] == 2 and counts[("operateur", "pk")] == 0


def test_reimports_and_anomalies(spark):
    trips = [
        ("t1", "s", "src", "23:30:00", "00:30:00", 60, "L", Decimal("3.00"), "A", "B", "O1"),
        ("t9", "s", "src", "23:30:00", "00:30:00", 60, "L", Decimal("4.00"), "A", "B", "O1"),  # a re-import
        ("t3", "s", "other", "08:00:00", "09:05:00", 60, None, None, "A", "B", None),
        ("t4", "s", None, "08:00:00", "08:00:00", 0, None, None, "A", "B", None),
        ("t5", "s", None, "08:00:00", "08:00:00", 1500, None, None, "A", "B", None),
    ]
    trajet = spark.createDataFrame(trips, S.TRAJET)
    re = {r.id_trajet: (r.kept_id, r.n_copies, r.co2_differs) for r in Q.reimported_trips(trajet).collect()}
    assert re == {"t1": ("t1", 2, True), "t9": ("t1", 2, True)}
    bad = {r.id_trajet: (r.expected_arrivee, r.reasons) for r in Q.timetable_anomalies(trajet).collect()}
    assert bad == {
        "t3": ("09:00:00", ["arrival_mismatch"]),
        "t4": (None, ["duration_not_positive"]),
        "t5": (None, ["duration_over_day"]),
    }
