"""Latency history, incidents, station importance and metric intervals against plain computations.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.ml.intervals import metric_intervals
from railyard.operators.history import latency_periods, latency_summary
from railyard.operators.importance import station_importance
from railyard.operators.incidents import service_incidents
from railyard.sources.by_station import store_by_station
from railyard.operators import trips
from railyard.sources.tables import load_tables

UTC = timezone.utc


def test_percentiles_of_merged_sketches(spark):
    rng = np.random.default_rng(5)
    start = datetime(2026, 1, 30, tzinfo=UTC)
    rows = [(start + timedelta(minutes=float(m)), "predict", float(v)) for m, v in zip(rng.uniform(0, 5 * 1440, 20_000), rng.exponential(200, 20_000))]
    events = spark.createDataFrame(rows, "ts timestamp, event string, latency_ms double")
    found = latency_periods(latency_summary(events)).withColumn("second", F.unix_seconds("period_start")).collect()
    calls = {unit: sum(r["calls"] for r in found if r["period"] == unit) for unit in ("day", "week", "month")}
    assert calls == dict.fromkeys(calls, 20_000)
    starts = {unit: sorted(datetime.fromtimestamp(r["second"], UTC).date().isoformat() for r in found if r["period"] == unit) for unit in calls}
    assert starts["week"] == ["2026-01-26", "2026-02-02"] and starts["month"] == ["2026-01-01", "2026-02-01"]
    for r in found:
        if r["period"] == "month":
            first = datetime.fromtimestamp(r["second"], UTC)
            own = np.sort([v for t, _, v in rows if t.month == first.month])
            assert r["slow_calls"] == (own > 500).sum()
            for p in (50, 95, 99):
                assert abs(np.searchsorted(own, r[f"p{p}_ms"], "right") / len(own) - p / 100) < 0.01


def test_alerts_become_incidents(spark):
    t = datetime(2026, 3, 1, 23, 0)

    def alert(kind, minute, value, minutes=5):
        return kind, "", t + timedelta(minutes=minute), t + timedelta(minutes=minute + minutes), value, 1.0

    # Exactly 15 minutes apart counts; one more minute does not. A longer window bridges two others.
    rows = [alert("a", 0, 2.0), alert("a", 20, 5.0), alert("a", 41, 3.0), alert("b", 20, 9.0), alert("c", 0, 1.5, 60), alert("c", 5, 1.5), alert("c", 75, 2.5)]
    alerts = spark.createDataFrame(rows, "alert string, subject string, window_start timestamp, window_end timestamp, value double, threshold double")
    found = sorted(tuple(r)[:1] + tuple(r)[2:6] for r in service_incidents(alerts).collect())

    def incident(kind, start, end, windows, worst):
        return kind, t + timedelta(minutes=start), t + timedelta(minutes=end), windows, worst

    assert found == [incident("a", 0, 25, 2, 5.0), incident("a", 41, 46, 1, 3.0), incident("b", 20, 25, 1, 9.0), incident("c", 0, 80, 3, 2.5)]


def test_importance_matches_dense_solution(spark):
    rng = np.random.default_rng(2)
    names = [f"s{i}" for i in range(12)]
    # Station 11 has no departures, station 10 no trips at all, and one id is unknown.
    ends = [(int(a), int(b)) for a, b in zip(rng.integers(0, 9, 200), rng.choice([0, 1, 2, 3, 4, 5, 6, 7, 8, 11], 200))] + [(3, 3)]
    trajet = spark.createDataFrame([(names[a], names[b]) for a, b in ends] + [("s1", "gone"), (None, "s1")], "id_gare_depart string, id_gare_arrivee string")
    gare = spark.createDataFrame([(n, "same name") for n in names], "id_gare string, nom_officiel string")
    found = {r["id_gare"]: r["importance"] for r in station_importance(spark, trajet, gare).collect()}
    moves = np.zeros((12, 12))
    for a, b in ends:
        moves[b, a] += 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / 12)
    exact = np.linalg.solve(np.eye(12) - 0.85 * moves, np.full(12, 0.15 / 12))
    assert sum(found.values()) == pytest.approx(1)
    assert [found[n] for n in names] == pytest.approx(exact, rel=1e-3)


def test_intervals_are_close_to_a_plain_bootstrap(spark):
    rng = np.random.default_rng(4)
    truth = rng.choice(["x", "y"], 400, p=[0.3, 0.7])
    score = np.round(np.clip(0.4 + 0.3 * (truth == "x") + rng.normal(0, 0.2, 400), 0, 1), 1)
    guess = np.where(score > 0.5, "x", "y")
    rows = [(str(t), str(g), float(s), float(1 - s)) for t, g, s in zip(truth, guess, score)]
    scored = spark.createDataFrame(rows, "y_true string, y_pred string, px double, py double")
    found = {r["metric"]: r for r in metric_intervals(scored, ["x", "y"], ["px", "py"]).collect()}
    again = {r["metric"]: r for r in metric_intervals(scored.orderBy("px").repartition(5), ["x", "y"], ["px", "py"]).collect()}
    assert found == again
    accuracy = truth == guess
    low, high = np.quantile([accuracy[rng.integers(0, 400, 400)].mean() for _ in range(4000)], [0.025, 0.975])
    r = found["accuracy"]
    assert r["value"] == pytest.approx(accuracy.mean())
    assert abs(r["low"] - low) < 0.15 * (high - low) and abs(r["high"] - high) < 0.15 * (high - low)
    assert all(0 <= r["low"] <= r["value"] <= r["high"] <= 1 for r in found.values())


def test_trips_stored_by_station_are_not_shuffled_to_their_departure(spark, tiny):
    tables = load_tables(spark, tiny)
    stored = store_by_station(spark, tables.trajet, tables.gare, buckets=8)
    assert stored.busy_stations.count() > 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stored.departures(lambda gare: gare.withColumnRenamed("id_gare", "depart_id_gare"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    got, want = trips.enrich_stored_trips(stored, tables), trips.enrich_trips(tables)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
