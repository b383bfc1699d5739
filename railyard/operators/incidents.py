"""Incidents: neighbouring alerts of one kind as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def service_incidents(alerts: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Alerts of one kind and subject, at most ``gap_minutes`` apart, joined from window to window.

    Each alert opens a session that lasts as long as its window and the gap; sessions that overlap
    are one incident. The added microsecond lets windows exactly that far apart meet.
    """
    length = F.unix_seconds("window_end") - F.unix_seconds("window_start") + gap_minutes * 60
    lasting = F.concat(length.cast("string"), F.lit(" seconds 1 microsecond"))
    return alerts.groupBy("alert", "subject", F.session_window("window_start", lasting).alias("session")).agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"), F.count("*").alias("windows"),
        F.max("value").alias("worst_value"), F.max("threshold").alias("threshold"),
    ).drop("session")
