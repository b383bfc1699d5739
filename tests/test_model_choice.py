"""Best settings and the leaderboard from a few made-up scores, ties included, and the cross-validation's tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.ml import logistic, models
from railyard.ml.prepare import conform_features, fit_preparation


def test_penalties_fitted_together_give_the_models_of_single_fits(spark, tiny, monkeypatch):
    passes = []
    evaluate = logistic._evaluate
    monkeypatch.setattr(logistic, "_evaluate", lambda *args: passes.append(1) or evaluate(*args))
    train = conform_features(spark.read.parquet(f"{tiny}/substitution_features.parquet")).filter("split_classif = 'train'").cache()
    prep = fit_preparation(train)
    together = models.fit_model("logistic_regression", {"C": [0.1, 1.0]}, prep, train)
    assert len(passes) < 20
    for strength, found in zip([0.1, 1.0], together.models):
        single = models.fit_model("logistic_regression", {"C": strength}, prep, train).models[0]
        assert np.allclose(found[:, :-1], single.coefficientMatrix.toArray(), atol=2e-3)
        assert np.allclose(found[:, -1], single.interceptVector.toArray(), atol=2e-3)
    scored = logistic.score_penalties(train, prep.feature_array(), together.models, "classe_substitution")
    assert scored.filter(F.abs(F.aggregate("proba", F.lit(0.0), lambda a, b: a + b) - 1) > 1e-9).count() == 0
    assert scored.count() == 2 * train.count()


def test_many_rows_take_few_whole_passes_to_the_same_optimum(spark, monkeypatch):
    # Made-up rows; the third class is so rare that some rows may miss it.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40_000, 2))
    label = (x[:, 0] + rng.normal(size=len(x)) > 0).astype(float)
    label[[7, 1_003]] = 2.0
    rows = spark.createDataFrame([([float(a), float(b)], float(c), 1.0) for (a, b), c in zip(x, label)], "x array<double>, label double, weight double")
    common = rows.filter("label < 2")
    passes = []
    evaluate = logistic._evaluate
    monkeypatch.setattr(logistic, "_evaluate", lambda *args: passes.append(1) or evaluate(*args))
    rare = logistic.fit_penalties(rows, [0.1, 1.0], 2, 3)
    passes.clear()
    from_nothing = logistic.fit_penalties(common, [0.1, 1.0], 2, 2)
    all_whole = len(passes)
    monkeypatch.setattr(logistic, "START_ROWS", 2_000)
    monkeypatch.setattr(logistic, "BLOCK_NUMBERS", 1_000)
    assert np.allclose(logistic.fit_penalties(rows, [0.1, 1.0], 2, 3), rare, atol=1e-4)
    passes.clear()
    assert np.allclose(logistic.fit_penalties(common, [0.1, 1.0], 2, 2), from_nothing, atol=1e-4)
    assert len(passes) < all_whole
