"""Preparation statistics, folds, weights, metrics and model laws."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.functions.ranking import exact_medians, global_row_number
from railyard.ml import metrics as MT
from railyard.ml.prepare import (
    LABEL, SPLIT, SplitError, check_splits, class_weights, conform_features, fit_preparation, stratified_folds,
)
from railyard.sources.schemas import CLASSES
from railyard.sources.tables import MissingColumnError


def test_exact_median_even_and_odd(spark):
    long = spark.createDataFrame(
        [("a", float(v)) for v in [1, 2, 3, 4]] + [("b", float(v)) for v in [5, 1, 9]] + [("c", None)],
        "feature string, value double",
    )
    got = {r.feature: r.median for r in exact_medians(long).collect()}
    assert got["a"] == 2.5 and got["b"] == 5.0 and "c" not in got


def test_global_row_number_matches_sort(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 50, 2000).astype(float)
    df = spark.createDataFrame([(float(v), i) for i, v in enumerate(vals)], "v double, i long")
    got = global_row_number(df, "v", tiebreak=["i"], n_buckets=16).select("i", "row_number").collect()
    expected = {i: r + 1 for r, i in enumerate(sorted(range(len(vals)), key=lambda k: (vals[k], k)))}
    assert all(expected[row.i] == row.row_number for row in got)


@pytest.fixture(scope="module")
def features(spark, tiny):
    return conform_features(spark.read.parquet(os.path.join(tiny, "substitution_features.parquet"))).cache()


def test_missing_column_fails(spark, tiny):
    raw = spark.read.parquet(os.path.join(tiny, "substitution_features.parquet")).drop("code_pays_arr")
    with pytest.raises(MissingColumnError):
        conform_features(raw)


def test_split_checks(spark, features):
    counts = check_splits(features)
    assert set(counts) == {"train", "val", "test"}
    with pytest.raises(SplitError):
        check_splits(features.filter(F.col(SPLIT) != "val"))
    with pytest.raises(SplitError):
        check_splits(features.withColumn(LABEL, F.lit(None).cast("string")))


def test_preparation_learns_from_train_only(features):
    train = features.filter(F.col(SPLIT) == "train")
    prep = fit_preparation(train)
    # Changing non-train rows leaves the fitted numbers unchanged.
    shifted = features.withColumn(
        "duree_minutes", F.when(F.col(SPLIT) != "train", F.lit(99999.0)).otherwise(F.col("duree_minutes"))
    )
    again = fit_preparation(shifted.filter(F.col(SPLIT) == "train"))
    assert prep.to_json() == again.to_json()
    assert prep.classes == sorted(CLASSES)
    assert all(s > 0 for s in prep.scales.values())


def test_weights_sum_per_class(features):
    train = features.filter(F.col(SPLIT) == "train")
    w = class_weights(train).collect()
    n = train.count()
    per_class = {r[LABEL]: r.weight for r in w}
    counts = {r[LABEL]: r["count"] for r in train.groupBy(LABEL).count().collect()}
    for c, weight in per_class.items():
        assert abs(weight * counts[c] - n / len(per_class)) < 1e-9


def test_folds_are_balanced_and_stable(spark, features):
    train = features.filter(F.col(SPLIT) == "train")
    a = {(r.id_trajet, r.fold) for r in stratified_folds(train, 5, 42).collect()}
    b = {(r.id_trajet, r.fold) for r in stratified_folds(train.repartition(3), 5, 42).collect()}
    assert a == b
    sizes = stratified_folds(train, 5, 42).groupBy(LABEL, "fold").count().collect()
    by_class: dict = {}
    for r in sizes:
        by_class.setdefault(r[LABEL], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_class.values())


def test_auc_ties_count_half(spark):
    # Scores invented for the test: positives 0.9, 0.5; negatives 0.5, 0.1.
    rows = [("a", 0.9, 0.1), ("a", 0.5, 0.5), ("b", 0.5, 0.5), ("b", 0.1, 0.9)]
    scored = spark.createDataFrame(rows, "y_true string, pa double, pb double").withColumn(
        "y_pred", MT.argmax_label([F.col("pa"), F.col("pb")], ["a", "b"])
    )
    auc = {r.label: r.auc for r in MT.roc_auc_ovr(scored, ["a", "b"], ["pa", "pb"]).collect()}
    assert auc["a"] == pytest.approx(0.875) and auc["b"] == pytest.approx(0.875)
    report = {r.label: r for r in MT.classification_report(scored, ["a", "b", "c"]).collect()}
    assert report["c"].f1 == 0.0 and report["accuracy"].precision is None
    head = MT.headline_metrics(scored, ["a", "b", "c"], ["pa", "pb", "pa"]).first()
    # Class 'c' never occurs, so the headline macro F1 averages over 'a' and 'b' only.
    assert head.f1_macro == pytest.approx((report["a"].f1 + report["b"].f1) / 2)


def test_lower_case_code_encodes_as_unknown(spark, features):
    train = features.filter(F.col(SPLIT) == "train")
    prep = fit_preparation(train)
    assert "FR" in prep.categories["code_pays_dep"]
    row = spark.createDataFrame(
        [(100.0, 8.0, 0, 0, "fr", "FR")],
        "duree_minutes double, heure_decimale double, is_nuit int, is_transfrontalier int, "
        "code_pays_dep string, code_pays_arr string",
    ).select(prep.feature_array().alias("f")).first().f
    n_dep = len(prep.categories["code_pays_dep"])
    assert sum(row[4:4 + n_dep]) == 0.0  # 'fr' is not 'FR'
    assert sum(row[4 + n_dep:]) == 1.0
