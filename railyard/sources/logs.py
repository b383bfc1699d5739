"""Scoring-service log lines: JSON records or text lines, parsed into typed events.

JSON records carry ``timestamp`` and ``event`` ('predict' or 'model_load') and any of
``n_observations``, ``latency_ms``, ``model_name``, ``status``, ``model_load_status`` and
``predictions_dist``. Text lines are ``YYYY-MM-DD HH:MM:SS,mmm LEVEL logger message`` in
UTC: an INFO ``POST /predict | n=N | latence=Xms | model=M`` message is a successful
prediction call; an ERROR from ``routers.predict`` is a failed one. Anything else (blank,
truncated or foreign lines) is not an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = [
    "ts", "event", "status", "n_observations", "latency_ms", "model_name", "model_load_status",
    "predictions_dist", "ingested_at",
]
EVENTS = ["predict", "model_load"]

JSON_RECORD = (
    "struct<timestamp: string, level: string, event: string, n_observations: int, latency_ms: double, "
    "model_name: string, status: int, model_load_status: int, predictions_dist: map<string,int>>"
)
TEXT_LINE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),(\d{3}) (\S+) (\S+) (.*)$"
PREDICT_MESSAGE = r"^POST /predict \| n=(\d+) \| latence=([0-9]+(?:\.[0-9]+)?)ms \| model=(.*)$"
PREDICT_LOGGER = "routers.predict"


def _utc_text_time(date_time: Column, millis: Column) -> Column:
    return F.try_to_timestamp(F.concat(date_time, F.lit("."), millis, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed event fields; ``is_event`` tells events from the rest."""
    v = F.col("value")
    j = F.from_json(v, JSON_RECORD)
    is_json = F.ltrim(v).startswith("{") & j.isNotNull()
    json_ts = F.try_to_timestamp(j["timestamp"])
    json_ok = is_json & json_ts.isNotNull() & j["event"].isin(EVENTS)

    date_time = F.regexp_extract(v, TEXT_LINE, 1)
    millis = F.regexp_extract(v, TEXT_LINE, 2)
    level = F.regexp_extract(v, TEXT_LINE, 3)
    logger = F.regexp_extract(v, TEXT_LINE, 4)
    message = F.regexp_extract(v, TEXT_LINE, 5)
    is_text = v.rlike(TEXT_LINE)
    text_ts = _utc_text_time(date_time, millis)
    ok_call = is_text & (level == "INFO") & message.rlike(PREDICT_MESSAGE)
    failed_call = is_text & (level == "ERROR") & (logger == PREDICT_LOGGER)
    text_ok = (ok_call | failed_call) & text_ts.isNotNull()

    def pick(json_value: Column, ok_value: Column, failed_value: Column) -> Column:
        return F.when(json_ok, json_value).when(ok_call, ok_value).when(failed_call, failed_value)

    null_int, null_dbl, null_str = F.lit(None).cast("int"), F.lit(None).cast("double"), F.lit(None).cast("string")
    empty = F.create_map().cast("map<string,int>")
    null_map = F.lit(None).cast("map<string,int>")
    return lines.select(
        pick(json_ts, text_ts, text_ts).alias("ts"),
        pick(j["event"], F.lit("predict"), F.lit("predict")).alias("event"),
        pick(j["status"], F.lit(200), F.lit(500)).cast("int").alias("status"),
        pick(j["n_observations"], F.regexp_extract(message, PREDICT_MESSAGE, 1).try_cast("int"), null_int)
        .alias("n_observations"),
        pick(j["latency_ms"], F.regexp_extract(message, PREDICT_MESSAGE, 2).try_cast("double"), null_dbl)
        .alias("latency_ms"),
        pick(j["model_name"], F.regexp_extract(message, PREDICT_MESSAGE, 3), null_str).alias("model_name"),
        pick(j["model_load_status"], null_int, null_int).alias("model_load_status"),
        pick(F.coalesce(j["predictions_dist"], empty), null_map, null_map).alias("predictions_dist"),
        "ingested_at",
        (json_ok | text_ok).alias("is_event"),
        "value",
    )


def unique_lines(log: DataFrame) -> DataFrame:
    """Identical line texts once, with their earliest ingestion time (partially aggregated)."""
    return log.groupBy("value").agg(F.min("ingested_at").alias("ingested_at"))


def load_prediction_log(log: DataFrame) -> DataFrame:
    """One typed row per prediction or model-load event."""
    return parse_lines(unique_lines(log)).filter(F.col("is_event")).select(*EVENT_COLUMNS)


def rejected_lines(log: DataFrame) -> DataFrame:
    """Lines that are not events, for quarantine."""
    return parse_lines(unique_lines(log)).filter(~F.col("is_event")).select("value", "ingested_at")
