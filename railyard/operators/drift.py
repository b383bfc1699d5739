"""Drift of served observations against the training sample.

* Kolmogorov-Smirnov distance on duration and hour, exact: the largest gap between the
  two empirical distribution functions. Between two consecutive served values the
  served CDF is flat and the training CDF monotone, so the supremum is reached at a
  served value (the training CDF at it, or just below it, against the served CDF there
  or at the previous served value). The training CDF at served values comes from one
  running count over the union of training and served distinct values, so training
  rows are never copied per window.
* Chi-squared on the cross-border flag: the 2 x 2 table of sample by value, no
  continuity correction; the p-value is that of one degree of freedom.
* Population stability index of the two country codes: shares floored at 1e-6,
  summed (p - q) * ln(p / q).

Every metric accepts group columns (an hourly window, a block of observations), so the
same code serves the whole table, hourly windows and count blocks. Served observations may also
come as counts: a column ``n`` then says for how many observations a row stands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions.ranking import global_row_number, running_sums

KS_FEATURES = ["duree_minutes", "heure_decimale"]
CHI2_FEATURE = "is_transfrontalier"
PSI_FEATURES = ["code_pays_dep", "code_pays_arr"]
SHARE_FLOOR = 1e-6
NUMERIC = ["duree_minutes", "heure_decimale", "is_nuit", "is_transfrontalier"]


def baseline_stats(train: DataFrame) -> DataFrame:
    """Per numeric feature: non-null count, mean and sample deviation (null below 2)."""
    long = _long_numeric(train, NUMERIC)
    out = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("_sd")
    )
    order = F.array_position(F.array(*[F.lit(f) for f in NUMERIC]), F.col("feature"))
    return out.select(
        "feature", F.col("n").cast("long"), "mean", F.when(F.col("n") >= 2, F.col("_sd")).alias("std"), order.alias("_o")
    ).orderBy("_o").drop("_o")


def _counted(cur: DataFrame) -> DataFrame:
    """Served observations with ``n``, the number each row stands for."""
    return cur if "n" in cur.columns else cur.withColumn("n", F.lit(1).cast("long"))


def _long_numeric(df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *group_cols,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        .alias("kv"),
    ).select(*group_cols, "kv.*").filter(F.col("value").isNotNull())


def _long_text(df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *group_cols,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("code")) for f in features]))
        .alias("kv"),
    ).select(*group_cols, "kv.*").filter(F.col("code").isNotNull())


def ks_distance(base: DataFrame, cur: DataFrame, group_cols: Sequence[str] = (), n_buckets: int = 64) -> DataFrame:
    """Per (group, feature): n_base, n_cur and the exact two-sample KS distance ``d``."""
    g = list(group_cols)
    base_counts = _long_numeric(base, KS_FEATURES).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("nb"))
    cur_counts = _long_numeric(_counted(cur), KS_FEATURES, [*g, "n"]).groupBy(*g, "feature", "value").agg(F.sum("n").alias("nc"))
    n_base = base_counts.groupBy("feature").agg(F.sum("nb").alias("n_base"))
    # Training count at or below each served value: running count over the union, with
    # training rows ordered before served rows at an equal value.
    union = base_counts.select(
        *[F.lit(None).cast(cur_counts.schema[c].dataType).alias(c) for c in g],
        "feature", "value", "nb", F.lit(0).cast("long").alias("nc"), F.lit(0).alias("_is_cur"),
    ).unionByName(
        cur_counts.select(*g, "feature", "value", F.lit(0).cast("long").alias("nb"), "nc", F.lit(1).alias("_is_cur"))
    )
    cum_b = running_sums(union, "value", ["nb"], ["feature"], tiebreak=[F.col("_is_cur"), *g], n_buckets=n_buckets)
    at_cur = cum_b.filter(F.col("_is_cur") == 1).drop("nb", "_is_cur").withColumnRenamed("cum_nb", "b_le")
    at_cur = at_cur.join(base_counts.withColumnRenamed("nb", "b_eq"), ["feature", "value"], "left").withColumn(
        "b_lt", F.col("b_le") - F.coalesce(F.col("b_eq"), F.lit(0))
    )
    # Served running count inside each group.
    buckets = n_buckets if not g else 1
    cum_c = running_sums(at_cur, "value", ["nc"], g + ["feature"], n_buckets=buckets)
    n_cur = cur_counts.groupBy(*g, "feature").agg(F.sum("nc").alias("n_cur"))
    gaps = cum_c.join(F.broadcast(n_base), "feature", "left").join(n_cur, g + ["feature"])
    fb_le = F.col("b_le") / F.col("n_base")
    fb_lt = F.col("b_lt") / F.col("n_base")
    fc = F.col("cum_nc") / F.col("n_cur")
    fc_prev = (F.col("cum_nc") - F.col("nc")) / F.col("n_cur")
    gap = F.greatest(F.abs(fb_le - fc), F.abs(fb_lt - fc_prev))
    d = gaps.groupBy(*g, "feature").agg(F.max(gap).alias("d"), F.first("n_cur").alias("n_cur"))
    # Features with no served value in a group still report n_base and a null distance.
    out = d.join(F.broadcast(n_base), "feature", "left").select(
        *g, "feature", F.coalesce(F.col("n_base"), F.lit(0)).cast("long").alias("n_base"),
        F.col("n_cur").cast("long"), F.when(F.col("n_base") > 0, F.col("d")).alias("d"),
    )
    return out


def _chi2_expr(b0, b1, c0, c1):
    n = b0 + b1 + c0 + c1
    nb, nc = b0 + b1, c0 + c1
    t0, t1 = b0 + c0, b1 + c1
    cells = [(b0, nb, t0), (b1, nb, t1), (c0, nc, t0), (c1, nc, t1)]
    expected = [r * t / n for _, r, t in cells]
    any_zero = None
    total = None
    for (o, _, _), e in zip(cells, expected):
        z = e == 0
        any_zero = z if any_zero is None else (any_zero | z)
        term = (o - e) * (o - e) / e
        total = term if total is None else total + term
    return F.when(n > 0, F.when(~any_zero, total))


def chi2_counts(base: DataFrame, cur: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: n_base, n_cur and the chi-squared statistic of the 2 x 2 table."""
    g = list(group_cols)
    f = F.col(CHI2_FEATURE)
    b = base.agg(F.count_if(f == 0).alias("b0"), F.count_if(f == 1).alias("b1"))
    c = _counted(cur).groupBy(*g).agg(*[
        F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(name)
        for name, cond in (("c0", f == 0), ("c1", f == 1), ("n_nonnull", f.isNotNull()))])
    joined = c.crossJoin(F.broadcast(b))
    b0, b1, c0, c1 = (F.col(x).cast("double") for x in ("b0", "b1", "c0", "c1"))
    return joined.select(
        *g, (F.col("b0") + F.col("b1")).cast("long").alias("n_base"), (F.col("c0") + F.col("c1")).cast("long").alias("n_cur"),
        F.col("n_nonnull").cast("long").alias("n_nonnull"), _chi2_expr(b0, b1, c0, c1).alias("chi2"),
    )


@F.pandas_udf(T.DoubleType())
def chi2_sf_1df(chi2: pd.Series) -> pd.Series:
    """Upper tail of the chi-squared distribution with one degree of freedom."""
    return chi2.map(lambda x: math.erfc(math.sqrt(x / 2.0)) if pd.notna(x) and x >= 0 else None).astype("float64")


def psi_shares(base: DataFrame, cur: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, feature, code present in either sample): shares, contribution and the
    feature's PSI. Country codes are a small set; the training shares are broadcast."""
    g = list(group_cols)
    bc = _long_text(base, PSI_FEATURES).groupBy("feature", "code").agg(F.count(F.lit(1)).alias("nb"))
    bt = bc.groupBy("feature").agg(F.sum("nb").alias("tb"))
    bshare = bc.join(bt, "feature").select("feature", "code", (F.col("nb") / F.col("tb")).alias("base_share"))
    cc = _long_text(_counted(cur), PSI_FEATURES, [*g, "n"]).groupBy(*g, "feature", "code").agg(F.sum("n").alias("nc"))
    ct = cc.groupBy(*g, "feature").agg(F.sum("nc").alias("n_cur"))
    cshare = cc.join(ct, g + ["feature"]).select(*g, "feature", "code", (F.col("nc") / F.col("n_cur")).alias("cur_share"))
    groups = ct.select(*g, "feature", "n_cur")
    # Every training code appears in every group that has served values for the feature.
    grid = groups.join(F.broadcast(bshare), "feature").select(*g, "feature", "code")
    codes = grid.unionByName(cshare.select(*g, "feature", "code")).distinct()
    out = (
        codes.join(F.broadcast(bshare), ["feature", "code"], "left")
        .join(cshare, g + ["feature", "code"], "left")
        .join(groups, g + ["feature"], "left")
        .select(
            *g, "feature", "code", F.coalesce(F.col("base_share"), F.lit(0.0)).alias("base_share"),
            F.coalesce(F.col("cur_share"), F.lit(0.0)).alias("cur_share"), "n_cur",
        )
    )
    p = F.greatest(F.col("cur_share"), F.lit(SHARE_FLOOR))
    q = F.greatest(F.col("base_share"), F.lit(SHARE_FLOOR))
    out = out.withColumn("contribution", (p - q) * F.log(p / q))
    w = Window.partitionBy(*g, "feature")
    return out.withColumn("psi", F.sum("contribution").over(w))


def drift_rows(base: DataFrame, cur: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group with served values: the five (feature, metric, n_cur, value) rows."""
    g = list(group_cols)
    groups = cur.select(*g).distinct()
    ks = ks_distance(base, cur, g).select(*g, "feature", F.lit("ks").alias("metric"), "n_cur",
                                          F.col("d").alias("value"))
    chi = chi2_counts(base, cur, g).select(
        *g, F.lit(CHI2_FEATURE).alias("feature"), F.lit("chi2").alias("metric"),
        F.col("n_nonnull").alias("n_cur"), F.col("chi2").alias("value"),
    )
    psi = psi_shares(base, cur, g).groupBy(*g, "feature").agg(
        F.first("n_cur").cast("long").alias("n_cur"), F.first("psi").alias("value")
    ).select(*g, "feature", F.lit("psi").alias("metric"), "n_cur", "value")
    # Features absent from a group (all values null) still get their row, with n_cur 0.
    spec = [(f, "ks") for f in KS_FEATURES] + [(CHI2_FEATURE, "chi2")] + [(f, "psi") for f in PSI_FEATURES]
    spark = cur.sparkSession
    grid = groups.crossJoin(
        F.broadcast(spark.createDataFrame([(f, m, i) for i, (f, m) in enumerate(spec)], "feature string, metric string, _o int"))
    )
    metrics = ks.unionByName(chi).unionByName(psi)
    return grid.join(metrics, g + ["feature", "metric"], "left").select(
        *g, "feature", "metric", F.coalesce(F.col("n_cur"), F.lit(0)).cast("long").alias("n_cur"),
        F.when(F.coalesce(F.col("n_cur"), F.lit(0)) > 0, F.col("value")).alias("value"), "_o",
    )


def count_blocks(observations: DataFrame, size: int, first: int = 0) -> DataFrame:
    """Observations with their ``block`` of ``size``, numbered from ``first``.

    They are ordered by (sent_at, request_id, obs_index) with bucketed running counts, not in a
    single-partition window.
    """
    timed = observations.withColumn("_t", F.unix_micros("sent_at").cast("double"))
    numbered = global_row_number(timed, "_t", tiebreak=[F.col("request_id"), F.col("obs_index")], name="_rn")
    return numbered.withColumn("block", F.floor((F.col("_rn") - 1) / size).cast("long") + first).drop("_t", "_rn")


def full_blocks(numbered: DataFrame, size: int) -> DataFrame:
    """The blocks of exactly ``size`` observations, with their first and last ``sent_at``."""
    sizes = numbered.groupBy("block").agg(
        F.count(F.lit(1)).alias("_size"), F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")
    )
    return sizes.filter(F.col("_size") == size).drop("_size")
