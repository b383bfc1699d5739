"""Running sums and exact order statistics without a single-partition window.

A window ordered over a whole table (or over one large group) runs in one task. Here the
order column is first cut into range buckets from approximate quantiles (a bounded
sketch per group); each bucket is one window partition, and a small table of per-bucket
totals, turned into offsets, is broadcast back. The result is exact; only the bucket
sizes depend on the sketch. Callers pre-aggregate to distinct values where they can, so
a value repeated in a third of the rows is a single row here.

Group keys must have bounded cardinality (features, classes): the bucket bounds and offsets
hold one row per (group, bucket). Many small groups (time windows, blocks) take one bucket each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bucketed(df: DataFrame, group_cols: Sequence[str], order_col: str, n_buckets: int) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    key = F.col(order_col).cast("double")
    bound_agg = F.percentile_approx(key, probs, 10000).alias("_bounds")
    if group_cols:
        bounds = df.groupBy(*group_cols).agg(bound_agg)
        out = df.join(F.broadcast(bounds), list(group_cols), "left")
    else:
        out = df.crossJoin(F.broadcast(df.agg(bound_agg)))
    # Bucket = number of bounds at or below the value: equal values share a bucket.
    bucket = F.size(F.filter(F.coalesce(F.col("_bounds"), F.array().cast("array<double>")), lambda b: b <= key))
    return out.withColumn("_bucket", bucket).drop("_bounds")


def running_sums(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    tiebreak: Sequence[str | Column] = (),
    n_buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group ordered at or before
    this row by (``order_col``, ``tiebreak``...). ``order_col`` must be numeric.

    With one bucket each group is a single window partition and nothing is broadcast: for any
    number of small groups.
    """
    if n_buckets == 1:
        whole = Window.partitionBy(*group_cols).orderBy(order_col, *tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumns({f"{prefix}{v}": F.sum(v).over(whole) for v in value_cols})
    b = _bucketed(df, group_cols, order_col, n_buckets)
    part = list(group_cols) + ["_bucket"]
    totals = b.groupBy(*part).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    wt = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[F.coalesce(F.sum(f"_tot_{v}").over(wt), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    w = Window.partitionBy(*part).orderBy(F.col(order_col), *tiebreak).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = b.join(F.broadcast(offsets), part, "left")
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(w))
    return out.drop("_bucket", *[f"_off_{v}" for v in value_cols])


def global_row_number(
    df: DataFrame, order_col: str, tiebreak: Sequence[str | Column] = (), group_cols: Sequence[str] = (),
    n_buckets: int = DEFAULT_BUCKETS, name: str = "row_number",
) -> DataFrame:
    """1-based row number per group in (``order_col``, ``tiebreak``) order."""
    out = running_sums(
        df.withColumn("_one", F.lit(1).cast("long")), order_col, ["_one"], group_cols, tiebreak, n_buckets, prefix="_rn"
    )
    return out.withColumnRenamed("_rn_one", name).drop("_one")


def exact_medians(long_df: DataFrame, group_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Exact median of the non-null values per group; the mean of the two middle values
    for an even count. Input is long: one (group, value) per row.
    """
    counts = long_df.filter(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("n"))
    cum = running_sums(counts, value_col, ["n"], [group_col])
    totals = counts.groupBy(group_col).agg(F.sum("n").alias("_total"))
    cum = cum.join(F.broadcast(totals), group_col)
    # 1-based ranks of the two middle values.
    k1 = F.floor((F.col("_total") - 1) / 2) + 1
    k2 = F.floor(F.col("_total") / 2) + 1
    # The value at rank k is the smallest value whose cumulative count reaches k.
    return cum.groupBy(group_col).agg(
        F.min(F.when(F.col("cum_n") >= k1, F.col(value_col))).alias("_v1"),
        F.min(F.when(F.col("cum_n") >= k2, F.col(value_col))).alias("_v2"),
    ).select(group_col, ((F.col("_v1") + F.col("_v2")) / 2).alias("median"))
