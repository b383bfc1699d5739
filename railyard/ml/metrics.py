"""Classification metrics over a scored set, computed as Spark aggregates.

A scored set has ``y_true``, ``y_pred`` and one score column per class. Nothing is
collected: the confusion matrix is a grouped count joined to the class grid, and the
one-versus-rest AUC is a Mann-Whitney count over distinct scores with exact running sums
(ties count one half).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.ranking import running_sums


def argmax_label(scores: list[Column], classes: list[str]) -> Column:
    """The class of the highest score, the first in class order on a tie."""
    arr = F.array(*[s.cast("double") for s in scores])
    idx = F.array_position(arr, F.array_max(arr))
    return F.element_at(F.array(*[F.lit(c) for c in classes]), idx.cast("int"))


def _class_grid(spark: SparkSession, classes: list[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(classes)], "label string, _order int")


def confusion_matrix(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Counts of (true, predicted) over the K x K class grid, zeros included."""
    spark = scored.sparkSession
    grid = _class_grid(spark, classes)
    pairs = grid.select(F.col("label").alias("y_true"), F.col("_order").alias("_t")).crossJoin(
        grid.select(F.col("label").alias("y_pred"), F.col("_order").alias("_p"))
    )
    counts = scored.groupBy("y_true", "y_pred").agg(F.count(F.lit(1)).alias("n"))
    return (
        F.broadcast(pairs)
        .join(counts, ["y_true", "y_pred"], "left")
        .select("y_true", "y_pred", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "_t", "_p")
        .orderBy("_t", "_p")
        .drop("_t", "_p")
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def per_class_scores(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Per class: precision, recall, F1 (0 where undefined), support and predicted count."""
    spark = scored.sparkSession
    agg = scored.agg(
        *[F.count_if((F.col("y_true") == c) & (F.col("y_pred") == c)).alias(f"tp{i}") for i, c in enumerate(classes)],
        *[F.count_if(F.col("y_true") == c).alias(f"t{i}") for i, c in enumerate(classes)],
        *[F.count_if(F.col("y_pred") == c).alias(f"p{i}") for i, c in enumerate(classes)],
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("y_true") == F.col("y_pred")).alias("correct"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("label"), F.lit(i).alias("_order"), F.col(f"tp{i}").alias("tp"),
                F.col(f"t{i}").alias("support"), F.col(f"p{i}").alias("predicted"),
            )
            for i, c in enumerate(classes)
        ]
    )
    long = agg.select(F.inline(rows), "n", "correct")
    p = _safe_div(F.col("tp"), F.col("predicted"))
    r = _safe_div(F.col("tp"), F.col("support"))
    return long.select(
        "label", "_order", p.alias("precision"), r.alias("recall"),
        _safe_div(2 * p * r, p + r).alias("f1"), F.col("support").cast("long"), F.col("predicted").cast("long"),
        "n", "correct",
    )


def classification_report(scored: DataFrame, classes: list[str]) -> DataFrame:
    """Per-class rows, then 'accuracy', 'macro avg' (all classes) and 'weighted avg'."""
    pc = per_class_scores(scored, classes)
    per = pc.select("label", "precision", "recall", "f1", "support", "_order")
    summary = pc.agg(
        F.first("n").alias("n"), F.first("correct").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        F.sum("support").alias("s"),
    )
    k = len(classes)

    def row(label: str, p: Column, r: Column, f: Column, order: int) -> Column:
        return F.struct(
            F.lit(label).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), F.col("n").cast("long").alias("support"), F.lit(order).alias("_order"),
        )

    null = F.lit(None).cast("double")
    extra = summary.select(
        F.inline(
            F.array(
                row("accuracy", null, null, _safe_div(F.col("correct"), F.col("n")), k),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), k + 1),
                row("weighted avg", _safe_div(F.col("wp"), F.col("s")), _safe_div(F.col("wr"), F.col("s")),
                    _safe_div(F.col("wf"), F.col("s")), k + 2),
            )
        )
    )
    return per.unionByName(extra).orderBy("_order").drop("_order")


def roc_auc_ovr(scored: DataFrame, classes: list[str], score_cols: list[str]) -> DataFrame:
    """One-versus-rest AUC per class and the support-weighted mean ('weighted')."""
    long = scored.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("label"), F.lit(i).alias("_order"), F.col(s).cast("double").alias("score"),
                             (F.col("y_true") == c).alias("pos"))
                    for i, (c, s) in enumerate(zip(classes, score_cols))
                ]
            )
        )
    )
    by_score = long.groupBy("label", "_order", "score").agg(
        F.count_if(F.col("pos")).cast("long").alias("npos"), F.count_if(~F.col("pos")).cast("long").alias("nneg")
    )
    cum = running_sums(by_score, "score", ["nneg"], ["label"])
    per = cum.groupBy("label", "_order").agg(
        F.sum("npos").alias("P"), F.sum("nneg").alias("N"),
        F.sum(F.col("npos") * (F.col("cum_nneg") - F.col("nneg") + 0.5 * F.col("nneg"))).alias("U"),
    )
    spark = scored.sparkSession
    grid = _class_grid(spark, classes)
    per = F.broadcast(grid).join(per.drop("_order"), "label", "left").select(
        "label", "_order",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("support"),
    )
    total = scored.agg(F.count(F.lit(1)).cast("long").alias("n"))
    weighted = per.agg(
        (F.sum(F.when(F.col("auc").isNotNull(), F.col("auc") * F.col("support")))
         / F.sum(F.when(F.col("auc").isNotNull(), F.col("support")))).alias("auc")
    ).crossJoin(total).select(
        F.lit("weighted").alias("label"), F.lit(len(classes)).alias("_order"), "auc", F.col("n").alias("support")
    )
    return per.unionByName(weighted).orderBy("_order").drop("_order")


def headline_metrics(scored: DataFrame, classes: list[str], score_cols: list[str]) -> DataFrame:
    """Accuracy, macro F1 over classes seen in truth or prediction, weighted OvR AUC."""
    pc = per_class_scores(scored, classes)
    f1 = pc.agg(
        F.first(_safe_div(F.col("correct"), F.col("n"))).alias("accuracy"),
        F.coalesce(F.avg(F.when((F.col("support") > 0) | (F.col("predicted") > 0), F.col("f1"))), F.lit(0.0)).alias(
            "f1_macro"
        ),
    )
    auc = roc_auc_ovr(scored, classes, score_cols).filter(F.col("label") == "weighted").select(
        F.col("auc").alias("roc_auc_ovr_weighted")
    )
    return f1.crossJoin(auc)


def metric_values(scored: DataFrame, classes: list[str], score_cols: list[str]) -> dict[str, float]:
    """The three headline metrics as numbers (one small row to the driver).

    The metrics read the scores several times, so they are kept meanwhile and not worked out anew.
    """
    scored = scored.select("y_true", "y_pred", *score_cols).cache()
    try:
        row = headline_metrics(scored, classes, score_cols).first()
    finally:
        scored.unpersist()
    return {k: (float(row[k]) if row[k] is not None else None) for k in ("accuracy", "f1_macro", "roc_auc_ovr_weighted")}


def headline_metrics_by(scored: DataFrame, keys: list[str], classes: list[str], score_cols: list[str], weight: str | None = None) -> DataFrame:
    """``headline_metrics`` of every group of ``keys``, for many groups of bounded size.

    With ``weight`` a row counts that often.
    """
    true, pred, n = F.col("y_true"), F.col("y_pred"), F.col(weight) if weight else F.lit(1)

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    counts = scored.groupBy(*keys).agg(
        (total(true == pred) / F.sum(n)).alias("accuracy"),
        F.array(*[
            F.when(total((true == c) | (pred == c)) > 0, 2 * total((true == c) & (pred == c)) / (total(true == c) + total(pred == c)))
            for c in classes
        ]).alias("_f1"),
    )
    seen = F.array_compact("_f1")
    f1 = F.aggregate(seen, F.lit(0.0), lambda a, b: a + b) / F.size(seen)
    long = scored.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(s).alias("score"), F.when(true == c, n).otherwise(0).alias("pos"), F.when(true == c, 0).otherwise(n).alias("neg"))
        for c, s in zip(classes, score_cols)
    ])))
    by_score = long.groupBy(*keys, "label", "score").agg(F.sum("pos").alias("npos"), F.sum("neg").alias("nneg"))
    below = F.sum("nneg").over(Window.partitionBy(*keys, "label").orderBy("score")) - F.col("nneg") / 2
    per = by_score.withColumn("_u", F.col("npos") * below).groupBy(*keys, "label").agg(
        F.sum("npos").alias("p"), F.sum("nneg").alias("n"), F.sum("_u").alias("u"))
    # A class that is absent, or alone, has no AUC.
    auc = per.filter((F.col("p") > 0) & (F.col("n") > 0)).groupBy(*keys).agg(
        (F.sum(F.col("u") / F.col("n")) / F.sum("p")).alias("roc_auc_ovr_weighted"))
    return counts.select(*keys, "accuracy", f1.alias("f1_macro")).join(auc, keys, "left")
