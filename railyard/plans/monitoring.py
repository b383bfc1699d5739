"""Monitoring jobs: parse the service log, latency, class mix, reliability, alerts,
and drift of served observations against the training sample.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.ml.prepare import SPLIT, conform_features, split_features
from railyard.operators import drift as D
from railyard.operators import history, incidents
from railyard.operators import monitoring as ops
from railyard.operators.scoring import validate_observations
from railyard.plans.output import persist_as_table, write_parquet
from railyard.session import new_output_dir
from railyard.sources import logs as L
from railyard.sources import requests as R
from railyard.sources.tables import read_table, table_path

BLOCK_SIZE = 1000


def _events(spark: SparkSession, base: str) -> DataFrame:
    return L.load_prediction_log(read_table(spark, base, "prediction_log"))


def load_prediction_log(spark: SparkSession, base: str) -> DataFrame:
    """Typed events of the service log; lines that are not events are quarantined."""
    log = read_table(spark, base, "prediction_log")
    run = new_output_dir(spark, "load_prediction_log")
    write_parquet(L.rejected_lines(log), os.path.join(run, "quarantine"))
    path = write_parquet(L.load_prediction_log(log), os.path.join(run, "events"))
    return spark.read.parquet(path)


def latency_profile(spark: SparkSession, base: str) -> DataFrame:
    """Hourly prediction calls, exact p99, slow calls and latency histogram."""
    return ops.latency_profile(_events(spark, base), "1 hour")


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Hourly predicted-class counts and shares."""
    return ops.class_distribution(_events(spark, base), "1 hour")


def reliability(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute request counts, error rate and latest model-load status."""
    return ops.reliability(_events(spark, base), "5 minutes")


def training_sample(spark: SparkSession, base: str) -> DataFrame:
    """The drift baseline: train rows of the checked training table."""
    feats = conform_features(spark.read.parquet(table_path(base, "substitution_features")))
    return split_features(feats).filter(F.col(SPLIT) == "train")


def served_sample(spark: SparkSession, base: str) -> DataFrame:
    """Valid observations of the whole request table, retries once.

    Payloads are parsed once and the observations written as a table; every drift
    metric then reads that compact table instead of re-parsing the requests.
    """
    obs = R.load_observations(read_table(spark, base, "predict_requests"))
    valid = validate_observations(obs).filter(F.col("valid")).drop("reasons", "valid")
    return persist_as_table(spark, valid, "served_sample")


def baseline_stats(spark: SparkSession, base: str) -> DataFrame:
    """Training mean and sample deviation of each numeric feature."""
    return D.baseline_stats(training_sample(spark, base))


BASELINE_STATS_SQL = """
SELECT feature, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std FROM (
  SELECT f.feature, f.o, CASE f.feature WHEN 'duree_minutes' THEN CAST(duree_minutes AS DOUBLE)
    WHEN 'heure_decimale' THEN CAST(heure_decimale AS DOUBLE) WHEN 'is_nuit' THEN CAST(is_nuit AS DOUBLE)
    ELSE CAST(is_transfrontalier AS DOUBLE) END AS v
  FROM substitution_features,
       (VALUES ('duree_minutes', 1), ('heure_decimale', 2), ('is_nuit', 3), ('is_transfrontalier', 4)) f(feature, o)
  WHERE split_classif = 'train'
) GROUP BY feature, o ORDER BY o
"""


def drift_ks(spark: SparkSession, base: str) -> DataFrame:
    """KS distance between training and served duration and hour."""
    out = D.ks_distance(training_sample(spark, base), served_sample(spark, base))
    return out.select("feature", "n_base", "n_cur", "d").orderBy("feature")


def drift_chi2(spark: SparkSession, base: str) -> DataFrame:
    """Chi-squared test of the served cross-border share against training."""
    out = D.chi2_counts(training_sample(spark, base), served_sample(spark, base))
    return out.select("n_base", "n_cur", "chi2", D.chi2_sf_1df(F.col("chi2")).alias("p_value"))


def drift_psi(spark: SparkSession, base: str) -> DataFrame:
    """Population stability index of served country codes against training."""
    out = D.psi_shares(training_sample(spark, base), served_sample(spark, base))
    return out.select("feature", "code", "base_share", "cur_share", "contribution", "psi").orderBy("feature", "code")


def drift_by_window(spark: SparkSession, base: str) -> DataFrame:
    """Hourly KS, chi-squared and PSI of served observations against training."""
    cur = served_sample(spark, base).withColumn("window_start", F.window("sent_at", "1 hour").start)
    out = D.drift_rows(training_sample(spark, base), cur, ["window_start"])
    return out.orderBy("window_start", "_o").drop("_o")


def full_blocks(spark: SparkSession, base: str, block: int) -> tuple[DataFrame, DataFrame]:
    """Served observations with their ``block``, and the blocks of exactly ``block`` observations."""
    numbered = persist_as_table(spark, D.count_blocks(served_sample(spark, base), block), "served_blocks")
    return numbered, D.full_blocks(numbered, block)


def drift_by_count(spark: SparkSession, base: str, block: int = BLOCK_SIZE) -> DataFrame:
    """Drift per block of ``block`` consecutive valid observations (last partial block left out)."""
    numbered, full = full_blocks(spark, base, block)
    blocks = numbered.join(full.select("block"), "block", "left_semi")
    out = D.drift_rows(training_sample(spark, base), blocks, ["block"]).join(full, "block")
    return out.select("block", "first_sent_at", "last_sent_at", "feature", "metric", "n_cur", "value", "_o").orderBy(
        "block", "_o"
    ).drop("_o")


def monitoring_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every window breaking an alert threshold; the alerts table is written and read back."""
    events = persist_as_table(spark, _events(spark, base), "monitoring_events")
    hourly = drift_by_window(spark, base)
    alerts = ops.monitoring_alerts(events, hourly)
    run = new_output_dir(spark, "monitoring_alerts")
    path = write_parquet(alerts, os.path.join(run, "alerts"))
    return spark.read.parquet(path).orderBy("alert", "subject", "window_start")


def latency_history(spark: SparkSession, base: str) -> DataFrame:
    """Latency percentiles of every day, week and month, from a stored five-minute summary."""
    summary = persist_as_table(spark, history.latency_summary(_events(spark, base)), "latency_summary")
    return history.latency_periods(summary)


def service_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Alerts at most 15 minutes apart as one incident each; the incidents table is written and read back."""
    return persist_as_table(spark, incidents.service_incidents(monitoring_alerts(spark, base)), "service_incidents")


# Reference SQL for the log-based jobs: the log parsed independently in SQL.
_EVENTS = r"""
lines AS (SELECT value, min(ingested_at) AS ingested_at FROM prediction_log GROUP BY value),
parsed AS (
  SELECT value, ingested_at,
         ltrim(value) LIKE '{%' AND json_valid(value) AS is_json,
         regexp_matches(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) (\S+) (\S+) (.*)$') AS is_text
  FROM lines
), json_ev AS (
  SELECT TRY_CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMPTZ) AS ts,
         json_extract_string(value, '$.event') AS event,
         TRY_CAST(json_extract_string(value, '$.status') AS INTEGER) AS status,
         TRY_CAST(json_extract_string(value, '$.latency_ms') AS DOUBLE) AS latency_ms,
         TRY_CAST(json_extract_string(value, '$.model_load_status') AS INTEGER) AS model_load_status,
         coalesce(TRY_CAST(json_extract(value, '$.predictions_dist.non_pertinent') AS BIGINT), 0) AS n0,
         coalesce(TRY_CAST(json_extract(value, '$.predictions_dist.substitution_difficile') AS BIGINT), 0) AS n1,
         coalesce(TRY_CAST(json_extract(value, '$.predictions_dist.substitution_possible') AS BIGINT), 0) AS n2,
         coalesce(json_array_length(json_keys(json_extract(value, '$.predictions_dist'))), 0) AS n_keys,
         ingested_at
  FROM parsed WHERE is_json
), text_ev AS (
  SELECT strptime(regexp_extract(value, '^(\S+ \S+),(\d{3})', 1) || '.' || regexp_extract(value, '^(\S+ \S+),(\d{3})', 2)
                  || ' +0000', '%Y-%m-%d %H:%M:%S.%g %z') AS ts,
         regexp_extract(value, '^\S+ \S+ (\S+) (\S+) (.*)$', 1) AS level,
         regexp_extract(value, '^\S+ \S+ (\S+) (\S+) (.*)$', 2) AS logger,
         regexp_extract(value, '^\S+ \S+ (\S+) (\S+) (.*)$', 3) AS message,
         ingested_at
  FROM parsed WHERE is_text
), events AS (
  SELECT ts, event, status, latency_ms, model_load_status, n0, n1, n2, n_keys, ingested_at FROM json_ev
  WHERE ts IS NOT NULL AND event IN ('predict', 'model_load')
  UNION ALL
  SELECT ts, 'predict', 200,
         TRY_CAST(regexp_extract(message, '^POST /predict \| n=(\d+) \| latence=([0-9]+(?:\.[0-9]+)?)ms \| model=(.*)$', 2)
              AS DOUBLE), NULL, 0, 0, 0, 0, ingested_at
  FROM text_ev WHERE level = 'INFO'
    AND regexp_matches(message, '^POST /predict \| n=(\d+) \| latence=([0-9]+(?:\.[0-9]+)?)ms \| model=(.*)$')
  UNION ALL
  SELECT ts, 'predict', 500, NULL, NULL, 0, 0, 0, 0, ingested_at FROM text_ev
  WHERE level = 'ERROR' AND logger = 'routers.predict'
)"""


def _bucket(seconds: int) -> str:
    return f"to_timestamp(floor(epoch(ts) / {seconds}) * {seconds})"


LATENCY_PROFILE_SQL = f"""
WITH {_EVENTS}, calls AS (
  SELECT {_bucket(3600)} AS window_start, latency_ms FROM events WHERE event = 'predict' AND latency_ms IS NOT NULL
), ranked AS (
  SELECT window_start, latency_ms,
         count(*) OVER (PARTITION BY window_start ORDER BY latency_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
         count(*) OVER (PARTITION BY window_start) AS n
  FROM calls
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS calls,
       min(latency_ms) FILTER (WHERE 100 * le >= 99 * n) AS p99_ms,
       count(*) FILTER (WHERE latency_ms > 500) AS slow_calls,
       count(*) FILTER (WHERE latency_ms <= 50) AS le_50, count(*) FILTER (WHERE latency_ms <= 100) AS le_100,
       count(*) FILTER (WHERE latency_ms <= 250) AS le_250, count(*) FILTER (WHERE latency_ms <= 500) AS le_500,
       count(*) FILTER (WHERE latency_ms <= 1000) AS le_1000, count(*) FILTER (WHERE latency_ms <= 2500) AS le_2500
FROM ranked GROUP BY window_start ORDER BY window_start
"""

RELIABILITY_SQL = f"""
WITH {_EVENTS}, w AS (SELECT {_bucket(300)} AS window_start, * FROM events)
SELECT window_start, count(*) FILTER (WHERE event = 'predict') AS requests,
       count(*) FILTER (WHERE event = 'predict' AND status >= 500) AS errors,
       CASE WHEN count(*) FILTER (WHERE event = 'predict') > 0
            THEN (count(*) FILTER (WHERE event = 'predict' AND status >= 500))::DOUBLE
                 / count(*) FILTER (WHERE event = 'predict') END AS error_rate,
       arg_max(model_load_status, (ts, ingested_at)) FILTER (WHERE model_load_status IS NOT NULL) AS model_load_status
FROM w GROUP BY window_start ORDER BY window_start
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {_EVENTS}, s AS (
  SELECT {_bucket(3600)} AS window_start, sum(n0) AS n0, sum(n1) AS n1, sum(n2) AS n2
  FROM events WHERE event = 'predict' AND status = 200 AND n_keys > 0 GROUP BY 1
)
SELECT window_start, classe, n, CASE WHEN n0 + n1 + n2 > 0 THEN n::DOUBLE / (n0 + n1 + n2) END AS share FROM (
  SELECT window_start, 'non_pertinent' AS classe, n0 AS n, n0, n1, n2 FROM s
  UNION ALL SELECT window_start, 'substitution_difficile', n1, n0, n1, n2 FROM s
  UNION ALL SELECT window_start, 'substitution_possible', n2, n0, n1, n2 FROM s
) ORDER BY window_start, classe
"""
