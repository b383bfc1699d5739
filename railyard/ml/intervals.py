"""Confidence intervals of classification metrics, by resampling."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.ml.metrics import headline_metrics_by

METRICS = ["accuracy", "f1_macro", "roc_auc_ovr_weighted"]


def metric_intervals(scored: DataFrame, classes: list[str], score_cols: list[str], resamples: int = 1000, level: float = 0.95) -> DataFrame:
    """``value``, ``low`` and ``high`` of accuracy, macro F1 and AUC of a scored set.

    In a resample each row counts as often as it is drawn, which is close to a Poisson number with
    mean 1. Equal rows are counted together first: n of them are drawn a Poisson number with mean n.
    The numbers follow from the rows' values alone, so neither order nor a rerun changes them.
    """
    kinds = ["y_true", "y_pred", *score_cols]

    @F.pandas_udf("array<long>")
    def drawn(seeds: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng(s & (2**63 - 1)).poisson(n, resamples) for s, n in zip(seeds, counts, strict=True)])

    cells = scored.groupBy(*kinds).count()
    times = cells.withColumn("draws", F.concat(F.array("count"), drawn(F.xxhash64(*kinds), F.col("count"))))
    rows = times.select(*kinds, F.posexplode("draws").alias("resample", "n")).where("n > 0")
    metrics = headline_metrics_by(rows, ["resample"], classes, score_cols, "n")
    long = metrics.select("resample", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])))
    tail = (1 - level) / 2
    resampled = F.when(F.col("resample") > 0, F.col("value"))  # number 0 is the set itself
    return long.groupBy("metric").agg(
        F.max(F.when(F.col("resample") == 0, F.col("value"))).alias("value"),
        F.percentile(resampled, tail).alias("low"), F.percentile(resampled, 1 - tail).alias("high"))
