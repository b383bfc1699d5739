"""Streams agree with the batch jobs on closed windows and resume without repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from railyard.operators import monitoring as MO
from railyard.plans import monitoring as PM
from railyard.streaming import monitoring as SM


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_latency_stream_equals_batch_on_closed_windows(spark, tiny):
    stream = SM.latency_profile_stream(spark, tiny)
    batch = MO.latency_profile(PM._events(spark, tiny), "5 minutes")
    closed = batch.join(stream.select("window_start"), "window_start", "left_semi")
    counts = ["window_start", "calls", "slow_calls", "le_50", "le_100", "le_250", "le_500", "le_1000", "le_2500"]
    assert stream.count() > 0
    assert _rows(stream, counts) == _rows(closed, counts)
    # Only the last windows (within the lateness of the end) may still be open.
    assert batch.count() - stream.count() <= 3
    again = SM.latency_profile_stream(spark, tiny)
    assert again.count() == stream.count()


def test_health_stream_counts(spark, tiny):
    stream = SM.monitor_predictions_stream(spark, tiny)
    events = PM._events(spark, tiny)
    rel = MO.reliability(events, "5 minutes")
    joined = stream.join(rel, "window_start").select(
        stream.requests, rel.requests.alias("r2"), stream.errors, rel.errors.alias("e2")
    ).collect()
    assert joined and all(r.requests == r.r2 and r.errors == r.e2 for r in joined)


def test_drift_stream_equals_batch_on_closed_windows(spark, tiny):
    stream = SM.drift_by_window_stream(spark, tiny)
    batch = PM.drift_by_window(spark, tiny)
    closed = batch.join(stream.select("window_start").distinct(), "window_start", "left_semi")
    cols = ["window_start", "feature", "metric", "n_cur"]
    assert stream.count() > 0
    assert _rows(stream, cols) == _rows(closed, cols)
    got = {(r.window_start, r.feature): r.value for r in stream.collect()}
    for r in closed.collect():
        v = got[(r.window_start, r.feature)]
        assert (v is None and r.value is None) or v == pytest.approx(r.value, abs=1e-12)


def test_observation_counts_are_not_dropped(spark, tiny):
    served = PM.served_sample(spark, tiny).select(F.window("sent_at", "1 hour").start.alias("w")).distinct().count()
    stream_windows = SM.drift_by_window_stream(spark, tiny).select("window_start").distinct().count()
    assert served - stream_windows <= 1


def test_incident_stream_equals_batch(spark, tiny):
    from railyard.operators.incidents import service_incidents

    stream = SM.service_incidents_stream(spark, tiny)
    kinds = ["latency_p99", "error_rate", "model_load"]
    batch = service_incidents(MO.monitoring_alerts(PM._events(spark, tiny), None).filter(F.col("alert").isin(kinds)))
    cols = ["alert", "subject", "incident_start", "incident_end", "windows", "threshold"]
    assert stream.count() > 0
    assert _rows(stream, cols) == _rows(batch, cols)
    assert _rows(SM.service_incidents_stream(spark, tiny), cols) == _rows(batch, cols)
