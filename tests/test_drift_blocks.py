"""Drift by block as a stream: equal to the batch job, whatever the division into files and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railyard.plans.monitoring import drift_by_count
from railyard.streaming.drift_blocks import drift_by_count_stream, in_order_of_arrival, in_time

BLOCK = 40
KEY = ["block", "first_sent_at", "last_sent_at", "feature", "metric", "n_cur"]


def _values(df) -> dict:
    return {tuple(r[c] for c in KEY): r["value"] for r in df.collect()}


def _folder(tiny: str) -> str:
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(tiny, "substitution_features.parquet"), base)
    os.mkdir(os.path.join(base, "predict_requests.parquet"))
    return base


def test_closed_blocks_equal_the_batch_job_after_restarts(spark, tiny):
    requests = pq.read_table(os.path.join(tiny, "predict_requests.parquet"))
    base, cuts = _folder(tiny), [0, 31, len(requests) // 2, len(requests)]
    sizes = []
    for n, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        # The last row of each file arrives again with the next one.
        part = requests.slice(max(start - 1, 0), stop - max(start - 1, 0))
        pq.write_table(part, os.path.join(base, "predict_requests.parquet", f"part-{n}.parquet"))
        sizes.append(drift_by_count_stream(spark, base, BLOCK).count())
    assert sizes == sorted(sizes) and sizes[-1] > sizes[1] > 0

    got = _values(drift_by_count_stream(spark, base, BLOCK))
    latest = spark.read.parquet(os.path.join(tiny, "predict_requests.parquet")).agg(F.max("sent_at")).first()[0]
    closed = drift_by_count(spark, tiny, BLOCK).where(F.col("last_sent_at") < F.lit(latest) - F.expr("INTERVAL 24 HOURS"))
    expected = _values(closed)
    assert got.keys() == expected.keys() and len(got) == sizes[-1]
    assert all(got[k] == pytest.approx(v, abs=1e-12) for k, v in expected.items())
    assert {k[0] for k in got} == set(range(len(got) // 5))


def test_only_requests_more_than_a_day_late_are_dropped(spark):
    hours = [0, 30, 6, 5, 31, 6, 40]
    rows = spark.createDataFrame(list(enumerate(hours)), "row_index long, hour int").withColumn(
        "sent_at", F.timestamp_seconds(F.col("hour") * 3600))
    hour = 3600 * 1_000_000
    assert [r.row_index for r in in_time(rows, None).orderBy("row_index").collect()] == [0, 1, 2, 4, 6]
    assert [r.row_index for r in in_time(rows, 55 * hour).orderBy("row_index").collect()] == [4, 6]
    assert in_time(rows.limit(0), None).count() == 0


def test_files_arrive_one_after_the_other(spark):
    rows = spark.createDataFrame([(2, "a", 0, "c"), (1, "b", 1, "b"), (1, "b", 0, "a"), (2, "a", 1, "d")],
                                 "_changed int, _path string, row_index long, name string")
    assert [r["name"] for r in in_order_of_arrival(rows).orderBy("row_index").collect()] == list("abcd")
