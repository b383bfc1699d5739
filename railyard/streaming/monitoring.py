"""Continuous monitoring: latency profile, five-minute service health with alerts, and
hourly drift, each over its table read as a stream.

Log lines are parsed as in the batch jobs and de-duplicated on their text within the
event-time watermark (identical texts carry identical times). A line or request is only
dropped when its event time is more than 10 minutes behind the greatest seen; windows
are emitted once, when the watermark closes them (append mode), and never change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import drift as D
from railyard.operators import incidents as I
from railyard.operators import monitoring as M
from railyard.operators.scoring import validate_observations
from railyard.plans.monitoring import training_sample
from railyard.sources import logs as L
from railyard.sources import requests as R
from railyard.sources.schemas import CLASSES, PREDICTION_LOG, PREDICT_REQUESTS
from railyard.streaming.common import LATENESS, read_newest, read_output, read_table_stream, stream_folder, write_batch

P99_ACCURACY = 10000

LATENCY_SCHEMA = (
    "window_start timestamp, window_end timestamp, calls long, p99_ms double, slow_calls long, le_50 long, "
    "le_100 long, le_250 long, le_500 long, le_1000 long, le_2500 long"
)
HEALTH_SCHEMA = (
    "window_start timestamp, requests long, errors long, error_rate double, model_load_status int, calls long, "
    "p99_ms double, n_non_pertinent long, n_substitution_difficile long, n_substitution_possible long"
)
ALERT_SCHEMA = "alert string, subject string, window_start timestamp, window_end timestamp, value double, threshold double"
DRIFT_SCHEMA = "window_start timestamp, feature string, metric string, n_cur long, value double"


def event_stream(spark: SparkSession, base: str) -> DataFrame:
    """Parsed, de-duplicated log events with a 10-minute event-time watermark."""
    lines = read_table_stream(spark, base, "prediction_log", PREDICTION_LOG)
    parsed = L.parse_lines(lines).filter(F.col("is_event"))
    return parsed.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["value"])


def _run(query_builder, folder: str) -> None:
    query = (
        query_builder.option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latency_profile_stream(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute latency profiles of closed windows, with an approximate p99."""
    folder = stream_folder(spark, "latency_profile", base)
    calls = event_stream(spark, base).filter((F.col("event") == "predict") & F.col("latency_ms").isNotNull())
    w = F.window("ts", "5 minutes")
    agg = calls.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("latency_ms", 0.99, P99_ACCURACY).alias("p99_ms"),
        F.count_if(F.col("latency_ms") > M.SLOW_MS).alias("slow_calls"),
        *[F.count_if(F.col("latency_ms") <= b).alias(f"le_{b}") for b in M.LATENCY_BOUNDS],
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("calls").cast("long"),
        F.col("p99_ms").cast("double"), F.col("slow_calls").cast("long"),
        *[F.col(f"le_{b}").cast("long") for b in M.LATENCY_BOUNDS],
    )
    out = os.path.join(folder, "profiles")
    _run(agg.writeStream.outputMode("append").format("parquet").option("path", out), folder)
    return read_output(spark, out, LATENCY_SCHEMA).orderBy("window_start")


def _health_alerts(rows: DataFrame) -> DataFrame:
    end = F.col("window_start") + F.expr("INTERVAL 5 MINUTES")

    def alert(name: str, cond, value, threshold: float) -> DataFrame:
        return rows.filter(cond).select(
            F.lit(name).alias("alert"), F.lit("").alias("subject"), "window_start", end.alias("window_end"),
            value.cast("double").alias("value"), F.lit(float(threshold)).alias("threshold"),
        )

    return (
        alert("latency_p99", F.col("p99_ms") > M.P99_LIMIT_MS, F.col("p99_ms"), M.P99_LIMIT_MS)
        .unionByName(alert("error_rate", F.col("error_rate") > M.ERROR_RATE_LIMIT, F.col("error_rate"), M.ERROR_RATE_LIMIT))
        .unionByName(alert("model_load", F.col("_load_failures") > 0, F.col("_load_failures"), M.MODEL_LOAD_FAILED))
    )


def monitor_predictions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute service health of closed windows; alerts appended as windows close."""
    folder = stream_folder(spark, "monitor_predictions", base)
    events = event_stream(spark, base)
    predict = F.col("event") == "predict"
    has_latency = predict & F.col("latency_ms").isNotNull()
    counted = predict & (F.col("status") == 200)
    agg = events.groupBy(F.window("ts", "5 minutes").alias("w")).agg(
        F.count_if(predict).alias("requests"),
        F.count_if(predict & (F.col("status") >= 500)).alias("errors"),
        M.latest_load_status().alias("model_load_status"),
        F.count_if(has_latency).alias("calls"),
        F.percentile_approx(F.when(has_latency, F.col("latency_ms")), 0.99, P99_ACCURACY).alias("p99_ms"),
        *[F.sum(F.when(counted, F.coalesce(F.col("predictions_dist")[c], F.lit(0))).otherwise(0)).alias(f"n_{c}")
          for c in CLASSES],
        F.count_if(F.col("model_load_status") == M.MODEL_LOAD_FAILED).alias("_load_failures"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("requests").cast("long"), F.col("errors").cast("long"),
        F.when(F.col("requests") > 0, F.col("errors") / F.col("requests")).alias("error_rate"),
        F.col("model_load_status").cast("int"), F.col("calls").cast("long"),
        F.col("p99_ms").cast("double"), *[F.col(f"n_{c}").cast("long") for c in CLASSES], "_load_failures",
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        write_batch(batch.drop("_load_failures"), os.path.join(folder, "metrics"), batch_id)
        write_batch(_health_alerts(batch), os.path.join(folder, "alerts"), batch_id)
        batch.unpersist()

    _run(agg.writeStream.outputMode("append").foreachBatch(sink), folder)
    return read_output(spark, os.path.join(folder, "metrics"), HEALTH_SCHEMA).orderBy("window_start")


def _observation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per hourly window of closed requests: counts of each feature value of the valid
    observations (drift only needs each feature's marginal values)."""
    requests = (
        read_table_stream(spark, base, "predict_requests", PREDICT_REQUESTS)
        .withWatermark("sent_at", LATENESS)
        .dropDuplicatesWithinWatermark(["request_id"])
    )
    obs = R.observations_of(R.parse_payloads(requests))
    valid = validate_observations(obs).filter(F.col("valid"))
    numeric = D.KS_FEATURES + [D.CHI2_FEATURE]
    entries = [
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("dv"), F.lit(None).cast("string").alias("sv"))
        for f in numeric
    ] + [
        F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("dv"), F.col(f).alias("sv"))
        for f in D.PSI_FEATURES
    ]
    long = valid.select("sent_at", F.explode(F.array(*entries)).alias("e")).select("sent_at", "e.*")
    return long.groupBy(F.window("sent_at", "1 hour").alias("w"), "feature", "dv", "sv").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), "feature", "dv", "sv", "n")


def drift_batch(base_sample: DataFrame, counts: DataFrame) -> DataFrame:
    """Drift rows of closed windows from their per-value counts."""
    cur = counts.select(
        "window_start", "n",
        *[F.when(F.col("feature") == f, F.col("dv")).alias(f) for f in D.KS_FEATURES + [D.CHI2_FEATURE]],
        *[F.when(F.col("feature") == f, F.col("sv")).alias(f) for f in D.PSI_FEATURES],
    )
    return D.drift_rows(base_sample, cur, ["window_start"]).drop("_o")


def drift_by_window_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly drift of served observations, appended as windows close."""
    folder = stream_folder(spark, "drift_by_window", base)
    counts = _observation_counts(spark, base)
    base_sample = training_sample(spark, base)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The metrics read the counts many times; as a table, the stream's windows are worked out once.
        write_batch(batch, os.path.join(folder, "counts"), batch_id)
        closed = spark.read.schema(batch.schema).parquet(os.path.join(folder, "counts", f"batch_id={batch_id}"))
        write_batch(drift_batch(base_sample, closed), os.path.join(folder, "drift"), batch_id)

    _run(counts.writeStream.outputMode("append").foreachBatch(sink), folder)
    return read_output(spark, os.path.join(folder, "drift"), DRIFT_SCHEMA).orderBy("window_start", "feature")


INCIDENT_LATENESS = "24 hours"
INCIDENT_SCHEMA = (
    "alert string, subject string, incident_start timestamp, incident_end timestamp, windows long, worst_value double, threshold double"
)
WINDOW_SCHEMA = (
    "window_start timestamp, requests long, error_rate double, calls long, calls_in_time long, p99_ms double, _load_failures long, batch_id int"
)


def _window_alerts(rows: DataFrame) -> DataFrame:
    """Alerts of the windows; whether the p99 is too high is told exactly by the number of calls in time."""
    slow = F.col("calls_in_time") * 100 < F.col("calls") * 99
    p99 = F.when(slow, F.greatest("p99_ms", F.lit(M.P99_LIMIT_MS + 0.001)))
    return _health_alerts(rows.withColumn("p99_ms", p99))


def service_incidents_stream(spark: SparkSession, base: str) -> DataFrame:
    """Incidents of the service log while they happen; late lines of up to a day correct them.

    Every batch of arrivals appends the windows it changed. The incidents table is made anew from the
    latest state of each window, as a folder of its own, so readers always find one whole table.
    """
    folder = stream_folder(spark, "service_incidents", base)
    windows, incidents = os.path.join(folder, "windows"), os.path.join(folder, "incidents")
    lines = L.parse_lines(read_table_stream(spark, base, "prediction_log", PREDICTION_LOG)).filter(F.col("is_event"))
    events = lines.withWatermark("ts", INCIDENT_LATENESS).dropDuplicatesWithinWatermark(["value"])
    predict = F.col("event") == "predict"
    latency = F.when(predict, F.col("latency_ms"))
    changed = events.groupBy(F.window("ts", "5 minutes").alias("w")).agg(
        F.count_if(predict).alias("requests"), F.count_if(predict & (F.col("status") >= 500)).alias("errors"),
        F.count(latency).alias("calls"), F.count_if(latency <= M.P99_LIMIT_MS).alias("calls_in_time"),
        F.percentile_approx(latency, 0.99, P99_ACCURACY).alias("p99_ms"),
        F.count_if(F.col("model_load_status") == M.MODEL_LOAD_FAILED).alias("_load_failures"),
    ).select(
        F.col("w.start").alias("window_start"), "requests", F.try_divide("errors", "requests").alias("error_rate"),
        "calls", "calls_in_time", "p99_ms", "_load_failures")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, windows, batch_id)
        seen = spark.read.schema(WINDOW_SCHEMA).parquet(windows).where(F.col("batch_id") <= batch_id)
        latest = seen.groupBy("window_start").agg(F.max_by(F.struct(*[c for c in seen.columns if c != "window_start"]), "batch_id").alias("now"))
        write_batch(I.service_incidents(_window_alerts(latest.select("window_start", "now.*"))), incidents, batch_id)

    _run(changed.writeStream.outputMode("update").foreachBatch(sink), folder)
    return read_newest(spark, incidents, INCIDENT_SCHEMA)
