"""Prediction-service monitoring over parsed log events, per tumbling time window.

Windows are aligned to midnight UTC (``window`` counts from the epoch). Percentiles are
exact nearest-rank values: the smallest latency v with at least 99% of the window's
latencies <= v, found from per-latency counts and a running count inside each window
(integer comparison, no floating rank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.sources.schemas import CLASSES

LATENCY_BOUNDS = [50, 100, 250, 500, 1000, 2500]
SLOW_MS = 500

# Alert thresholds.
P99_LIMIT_MS = 1000.0
ERROR_RATE_LIMIT = 0.05
DOMINANT_SHARE = 0.95
PSI_LIMIT = 0.2
MODEL_LOAD_FAILED = 0


def _windowed(df: DataFrame, every: str) -> DataFrame:
    w = F.window("ts", every)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def nearest_rank(counts: DataFrame, group_cols: list[str], value: str, count: str, num: int, den: int) -> DataFrame:
    """Per group, the smallest ``value`` whose running count reaches num/den of the total.

    ``counts`` has one row per (group, distinct value); each group is one window
    partition of distinct values, not of raw rows.
    """
    w = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group_cols)
    ranked = counts.withColumn("_cum", F.sum(count).over(w)).withColumn("_tot", F.sum(count).over(total))
    return ranked.groupBy(*group_cols).agg(
        F.min(F.when(F.col("_cum") * den >= F.col("_tot") * num, F.col(value))).alias(value)
    )


def latency_profile(events: DataFrame, every: str = "1 hour") -> DataFrame:
    """Per window: calls, exact p99, slow calls and a cumulative latency histogram."""
    calls = _windowed(
        events.filter((F.col("event") == "predict") & F.col("latency_ms").isNotNull()), every
    )
    keys = ["window_start", "window_end"]
    stats = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("latency_ms") > SLOW_MS).alias("slow_calls"),
        *[F.count_if(F.col("latency_ms") <= b).alias(f"le_{b}") for b in LATENCY_BOUNDS],
    )
    per_value = calls.groupBy(*keys, "latency_ms").agg(F.count(F.lit(1)).alias("n"))
    p99 = nearest_rank(per_value, keys, "latency_ms", "n", 99, 100).withColumnRenamed("latency_ms", "p99_ms")
    return stats.join(p99, keys).select(
        "window_start", "window_end", F.col("calls").cast("long"), "p99_ms", F.col("slow_calls").cast("long"),
        *[F.col(f"le_{b}").cast("long") for b in LATENCY_BOUNDS],
    ).orderBy("window_start")


def class_distribution(events: DataFrame, every: str = "1 hour") -> DataFrame:
    """Per window and standard class: predictions counted and share of the three."""
    ok = events.filter(
        (F.col("event") == "predict") & (F.col("status") == 200) & (F.size(F.col("predictions_dist")) > 0)
    )
    w = _windowed(ok, every)
    sums = w.groupBy("window_start").agg(
        *[F.sum(F.coalesce(F.col("predictions_dist")[c], F.lit(0))).alias(f"n{i}") for i, c in enumerate(CLASSES)]
    )
    total = sum([F.col(f"n{i}") for i in range(1, len(CLASSES))], F.col("n0"))
    rows = F.array(
        *[F.struct(F.lit(c).alias("classe"), F.col(f"n{i}").cast("long").alias("n"), F.lit(i).alias("_k"))
          for i, c in enumerate(CLASSES)]
    )
    return sums.select("window_start", total.alias("_total"), F.inline(rows)).select(
        "window_start", "classe", "n", F.when(F.col("_total") > 0, F.col("n") / F.col("_total")).alias("share"), "_k"
    ).orderBy("window_start", "_k").drop("_k")


def latest_load_status():
    """Aggregate: model-load status of the latest event carrying one (ts, then ingestion)."""
    s = F.col("model_load_status")
    return F.max(F.when(s.isNotNull(), F.struct("ts", "ingested_at", s.alias("s"))))["s"]


def reliability(events: DataFrame, every: str = "5 minutes") -> DataFrame:
    """Per window: prediction requests, server errors, error rate, latest load status."""
    return _reliability(events, every).drop("window_end")


def _reliability(events: DataFrame, every: str) -> DataFrame:
    w = _windowed(events, every)
    predict = F.col("event") == "predict"
    out = w.groupBy("window_start", "window_end").agg(
        F.count_if(predict).alias("requests"),
        F.count_if(predict & (F.col("status") >= 500)).alias("errors"),
        latest_load_status().alias("model_load_status"),
    )
    return out.select(
        "window_start", F.col("requests").cast("long"), F.col("errors").cast("long"),
        F.when(F.col("requests") > 0, F.col("errors") / F.col("requests")).alias("error_rate"),
        F.col("model_load_status").cast("int"), "window_end",
    ).orderBy("window_start")


ALERT_COLUMNS = ["alert", "subject", "window_start", "window_end", "value", "threshold"]


def _alert(df: DataFrame, name: str, value: str, threshold: float, subject=None) -> DataFrame:
    return df.select(
        F.lit(name).alias("alert"),
        (F.col(subject) if subject else F.lit("")).alias("subject"),
        "window_start", "window_end",
        F.col(value).cast("double").alias("value"),
        F.lit(float(threshold)).alias("threshold"),
    )


def model_load_failures(events: DataFrame, every: str = "5 minutes") -> DataFrame:
    """Per window: events reporting a failed model load."""
    w = _windowed(events.filter(F.col("model_load_status") == MODEL_LOAD_FAILED), every)
    return w.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("failures"))


def monitoring_alerts(events: DataFrame, drift_hourly: DataFrame | None) -> DataFrame:
    """Every window breaking a threshold: slow p99, error rate, dominant class, drifted
    country shares, failed model load."""
    lat = latency_profile(events, "5 minutes").filter(F.col("p99_ms") > P99_LIMIT_MS)
    rel = _reliability(events, "5 minutes").filter(F.col("error_rate") > ERROR_RATE_LIMIT)
    cls = class_distribution(events, "1 hour").filter(F.col("share") > DOMINANT_SHARE).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    )
    loads = model_load_failures(events, "5 minutes")
    parts = [
        _alert(lat, "latency_p99", "p99_ms", P99_LIMIT_MS),
        _alert(rel, "error_rate", "error_rate", ERROR_RATE_LIMIT),
        _alert(cls, "class_dominance", "share", DOMINANT_SHARE, subject="classe"),
        _alert(loads, "model_load", "failures", MODEL_LOAD_FAILED),
    ]
    if drift_hourly is not None:
        psi = drift_hourly.filter((F.col("metric") == "psi") & (F.col("value") > PSI_LIMIT)).withColumn(
            "window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        )
        parts.append(_alert(psi, "psi", "value", PSI_LIMIT, subject="feature"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("alert", "subject", "window_start")
