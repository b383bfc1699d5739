"""Request parsing and validation, registry resolution, log parsing, monitoring windows
and drift statistics against brute-force computations."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.operators import drift as D
from railyard.operators import monitoring as MO
from railyard.operators import scoring as SC
from railyard.sources import logs as L
from railyard.sources import schemas as S

T0 = datetime(2026, 3, 1, 10, 0, 0)

# Payloads made up for the test.
GOOD = '{"duree_minutes": 120.0, "heure_decimale": 8.5, "is_nuit": 0, "is_transfrontalier": 0, "code_pays_dep": "FR", "code_pays_arr": "FR"}'
LIST = ('[{"duree_minutes": "400", "heure_decimale": 22.0, "is_nuit": 1, "is_transfrontalier": 1, "code_pays_dep": "FR",'
        ' "code_pays_arr": "DE", "note": "free text"}, {"duree_minutes": 90.0, "heure_decimale": NaN, "is_nuit": 2,'
        ' "is_transfrontalier": null, "code_pays_dep": "FRA", "code_pays_arr": "de"}]')
MISSING = '{"duree_minutes": 120.0, "heure_decimale": 8.5}'
BROKEN = '{"duree_minutes": 120.0, "heure_dec'
SCALAR = '42'


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(1, T0, T0, GOOD), (2, T0, T0, LIST), (2, T0, T0, LIST), (3, T0, T0, MISSING), (4, T0, T0, BROKEN),
            (5, T0, T0, SCALAR)]
    return spark.createDataFrame(rows, S.PREDICT_REQUESTS)


def test_active_model_rolls_back(spark):
    ts = datetime(2026, 1, 1)
    reg = spark.createDataFrame(
        [(1, ts, "lr", None, None, None, None, "m/1", True), (2, ts, "rf", None, None, None, None, "m/2", True),
         (3, ts, "gb", None, None, None, None, "m/3", False)],
        S.MODEL_ARTIFACT,
    )
    r = SC.active_model(reg).first()
    assert (r.loaded, r.id_model, r.source) == (True, 2, "database")
    none = SC.active_model(reg.filter("id_model = 3")).first()
    assert (none.loaded, none.id_model, none.source) == (False, None, None)
    assert SC.active_model(reg.filter("id_model = 3"), fallback_uri="m/fallback").first().source == "file"


# Log lines made up for the test.
LINES = [
    '{"timestamp": "2026-03-01T10:01:00Z", "level": "INFO", "event": "predict", "n_observations": 2, "latency_ms": 12.5, "model_name": "rf", "status": 200, "model_load_status": 1, "predictions_dist": {"non_pertinent": 2}}',
    '{"timestamp": "2026-03-01T10:02:00Z", "level": "INFO", "event": "model_load", "model_load_status": 0}',
    "2026-03-01 10:03:00,250 INFO routers.predict POST /predict | n=3 | latence=600.0ms | model=rf",
    "2026-03-01 10:04:00,000 ERROR routers.predict predict failed: NaN in input",
    "2026-03-01 10:04:30,000 ERROR other.logger something else",
    "GET /health 200",
    "",
    '{"timestamp": "2026-03-01T10:05',
]


@pytest.fixture(scope="module")
def events(spark):
    log = spark.createDataFrame([(T0, v) for v in LINES + LINES[:1]], S.PREDICTION_LOG)
    return L.load_prediction_log(log).cache()


def test_log_parsing(spark, events):
    rows = sorted(events.collect(), key=lambda r: r.ts)
    assert [(r.event, r.status) for r in rows] == [("predict", 200), ("model_load", None), ("predict", 200),
                                                     ("predict", 500)]
    assert rows[2].latency_ms == 600.0 and rows[2].n_observations == 3
    assert rows[1].predictions_dist == {}
    log = spark.createDataFrame([(T0, v) for v in LINES], S.PREDICTION_LOG)
    assert L.rejected_lines(log).count() == 4


def test_latency_window_and_reliability(events):
    lat = MO.latency_profile(events, "1 hour").first()
    assert (lat.calls, lat.p99_ms, lat.slow_calls, lat.le_500, lat.le_1000) == (2, 600.0, 1, 1, 2)
    rel = {r.window_start.minute: r for r in MO.reliability(events, "5 minutes").collect()}
    assert (rel[0].requests, rel[0].errors, rel[0].model_load_status) == (3, 1, 0)
    alerts = {r.alert for r in MO.monitoring_alerts(events, None).collect()}
    assert {"error_rate", "model_load", "class_dominance"} <= alerts


def test_nearest_rank_p99_brute_force(spark):
    rng = np.random.default_rng(3)
    lat = rng.exponential(50, 537).round(1)
    df = spark.createDataFrame([(1, float(v)) for v in lat], "g int, v double").groupBy("g", "v").count()
    got = MO.nearest_rank(df, ["g"], "v", "count", 99, 100).first().v
    s = np.sort(lat)
    want = min(x for x in s if 100 * np.sum(s <= x) >= 99 * len(s))
    assert got == want


def test_drift_statistics_brute_force(spark):
    rng = np.random.default_rng(11)
    base_rows = [(float(rng.normal(200, 50)), float(rng.integers(0, 24)), int(rng.integers(0, 2)),
                  str(rng.choice(["FR", "DE", "IT"])), str(rng.choice(["FR", "DE"]))) for _ in range(700)]
    cur_rows = [(float(rng.normal(230, 50)), float(rng.integers(0, 24)), int(rng.integers(0, 2)),
                 str(rng.choice(["FR", "DE", "ES"])), str(rng.choice(["FR", "DE"]))) for _ in range(300)]
    schema = "duree_minutes double, heure_decimale double, is_transfrontalier int, code_pays_dep string, code_pays_arr string"
    base = spark.createDataFrame(base_rows, schema)
    cur = spark.createDataFrame(cur_rows, schema)
    ks = {r.feature: r.d for r in D.ks_distance(base, cur).collect()}
    for i, f in enumerate(["duree_minutes", "heure_decimale"]):
        b = np.sort([r[i] for r in base_rows])
        c = np.sort([r[i] for r in cur_rows])
        xs = np.union1d(b, c)
        want = np.abs(np.searchsorted(b, xs, "right") / len(b) - np.searchsorted(c, xs, "right") / len(c)).max()
        assert ks[f] == pytest.approx(want, abs=1e-12)
    chi = D.chi2_counts(base, cur).first()
    obs = np.array([[sum(r[2] == v for r in rows) for v in (0, 1)] for rows in (base_rows, cur_rows)], float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert chi.chi2 == pytest.approx(((obs - exp) ** 2 / exp).sum())
    psi = D.psi_shares(base, cur).filter(F.col("feature") == "code_pays_dep").collect()
    assert {r.code for r in psi} == {"FR", "DE", "IT", "ES"}
    assert all(r.contribution >= 0 for r in psi)
    total = sum(r.contribution for r in psi)
    assert all(r.psi == pytest.approx(total) for r in psi)
