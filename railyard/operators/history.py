"""Latency over any period from a small stored summary.

Every five-minute window keeps its number of calls and a mergeable quantile sketch of their
latencies. Sketches of a day, a week or a month merge into one, so the log itself can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.operators.monitoring import SLOW_MS

# With this size a quantile's rank is off by about 0.3 % of the calls, merged sketches included.
SKETCH_SIZE = 1024
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def latency_summary(events: DataFrame, every: str = "5 minutes") -> DataFrame:
    """Per window with calls: ``calls``, ``slow_calls`` and the ``latencies`` sketch."""
    calls = events.filter((F.col("event") == "predict") & F.col("latency_ms").isNotNull())
    return calls.groupBy(F.window("ts", every).alias("w")).agg(
        F.count("*").alias("calls"), F.count_if(F.col("latency_ms") > SLOW_MS).alias("slow_calls"),
        F.kll_sketch_agg_double("latency_ms", SKETCH_SIZE).alias("latencies"),
    ).select(F.col("w.start").alias("window_start"), "calls", "slow_calls", "latencies")


def _period_start(ts: Column, unit: str) -> Column:
    """First instant of the UTC day, week (from Monday) or month, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    first = day if unit == "day" else F.trunc(day, unit)
    return F.timestamp_seconds(F.unix_date(first).cast("long") * 86400)


def latency_periods(summary: DataFrame) -> DataFrame:
    """Calls and latency percentiles of every day, week and month, from the summary alone."""
    starts = F.array(*[
        F.struct(F.lit(unit).alias("period"), _period_start(F.col("window_start"), unit).alias("period_start")) for unit in ("day", "week", "month")])
    merged = summary.select(F.inline(starts), "calls", "slow_calls", "latencies").groupBy("period", "period_start").agg(
        F.sum("calls").alias("calls"), F.sum("slow_calls").alias("slow_calls"), F.kll_merge_agg_double("latencies", SKETCH_SIZE).alias("latencies"))
    return merged.select(
        "period", "period_start", "calls", "slow_calls",
        *[F.kll_sketch_get_quantile_double("latencies", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])
