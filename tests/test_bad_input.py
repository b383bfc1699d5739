"""Broken lines and payloads go to quarantine, and tables may be folders. All inputs are made up for the test."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from railyard.sources.logs import load_prediction_log, rejected_lines


def test_malformed_times_are_rejected(spark):
    lines = [
        json.dumps({"timestamp": "yesterday", "event": "predict"}), "2026-13-01 10:00:00,000 ERROR routers.predict failed",
        json.dumps({"timestamp": "2026-01-01T10:00:00Z", "event": "predict"}), "2026-01-01 10:00:00,000 ERROR routers.predict failed",
    ]
    log = spark.createDataFrame([(v,) for v in lines], "value string").withColumn("ingested_at", F.current_timestamp())
    assert load_prediction_log(log).count() == 2
    assert {r["value"] for r in rejected_lines(log).collect()} == set(lines[:2])
