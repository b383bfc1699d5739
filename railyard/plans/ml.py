"""Substitution-model jobs: feature reading and checks, preparation steps, single fits,
the model search and training run, reports, bundle round trip, importance, and metrics.

Metric jobs score the test set with a fixed rule on duration (a stand-in model), so
the metric code is checked on scores whose results are known exactly.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.ml import metrics as MT
from railyard.ml import models as M
from railyard.ml import intervals
from railyard.ml.bundle import load_bundle, save_bundle
from railyard.ml.prepare import (
    LABEL, SPLIT, check_labels, conform_features, fit_preparation, profile_features as profile,
    split_features as split_sets, stratified_folds as folds, with_weights,
)
from railyard.ml.training import TrainingRun
from railyard.session import work_dir
from railyard.sources.schemas import CATEGORICAL_FEATURES, CLASSES, NUMERIC_FEATURES
from railyard.sources.tables import table_path

FEATURE_COLUMNS = ["id_trajet", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL, SPLIT]


def _features(spark: SparkSession, base: str) -> DataFrame:
    return conform_features(spark.read.parquet(table_path(base, "substitution_features")))


def load_features(spark: SparkSession, base: str) -> DataFrame:
    """The training table by column name: six features, label and split."""
    return _features(spark, base)


LOAD_FEATURES_SQL = """
SELECT id_trajet, CAST(duree_minutes AS DOUBLE) AS duree_minutes, CAST(heure_decimale AS DOUBLE) AS heure_decimale,
       CAST(is_nuit AS INTEGER) AS is_nuit, CAST(is_transfrontalier AS INTEGER) AS is_transfrontalier,
       code_pays_dep, code_pays_arr, classe_substitution, split_classif
FROM substitution_features
"""


def profile_features(spark: SparkSession, base: str) -> DataFrame:
    """Rows, labelled rows, share of labelled rows without label, leakage columns present."""
    return profile(spark.read.parquet(table_path(base, "substitution_features")))


def split_features(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the train, val and test sets, after checking them."""
    return split_sets(_features(spark, base))


SPLIT_FEATURES_SQL = f"SELECT * FROM ({LOAD_FEATURES_SQL}) WHERE split_classif IN ('train', 'val', 'test')"


def _prep(spark: SparkSession, base: str):
    feats = _features(spark, base)
    train = split_sets(feats).filter(F.col(SPLIT) == "train")
    return feats, fit_preparation(train)


def impute_features(spark: SparkSession, base: str) -> DataFrame:
    """Every row with missing features filled from train medians and modes."""
    feats, prep = _prep(spark, base)
    out = prep.impute(feats)
    return out.select(*[F.col(c).cast("double").alias(c) if c in NUMERIC_FEATURES else F.col(c) for c in FEATURE_COLUMNS])


_MODE = """(SELECT {c} FROM (SELECT {c}, count(*) AS n FROM substitution_features
            WHERE split_classif = 'train' AND {c} IS NOT NULL GROUP BY 1) ORDER BY n DESC, {c} LIMIT 1)"""
_MEDIAN = "(SELECT median(CAST({c} AS DOUBLE)) FROM substitution_features WHERE split_classif = 'train')"
_FILLED = ",\n".join(
    [f"coalesce(CAST({c} AS DOUBLE), {_MEDIAN.format(c=c)}) AS {c}" for c in NUMERIC_FEATURES]
    + [f"coalesce({c}, {_MODE.format(c=c)}) AS {c}" for c in CATEGORICAL_FEATURES]
)
IMPUTE_FEATURES_SQL = f"""
SELECT id_trajet, {_FILLED}, classe_substitution, split_classif FROM substitution_features
"""


def scale_features(spark: SparkSession, base: str) -> DataFrame:
    """Filled numerics standardised with train mean and population deviation."""
    feats, prep = _prep(spark, base)
    return prep.scale(feats).select(*FEATURE_COLUMNS)


_STATS = ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in NUMERIC_FEATURES
)
SCALE_FEATURES_SQL = f"""
WITH f AS ({IMPUTE_FEATURES_SQL}), s AS (SELECT {_STATS} FROM f WHERE split_classif = 'train')
SELECT id_trajet, {", ".join(f"(f.{c} - s.m_{c}) / s.s_{c} AS {c}" for c in NUMERIC_FEATURES)},
       code_pays_dep, code_pays_arr, classe_substitution, split_classif
FROM f, s
"""


def encode_features(spark: SparkSession, base: str) -> DataFrame:
    """Every row as the model's feature vector, with the names of its entries."""
    feats, prep = _prep(spark, base)
    names = F.array(*[F.lit(n) for n in prep.feature_names()])
    return feats.select("id_trajet", prep.feature_array().alias("features"), names.alias("feature_names"), LABEL, SPLIT)


def encode_labels(spark: SparkSession, base: str) -> DataFrame:
    """Class numbers, alphabetical from the train labels, for the three sets."""
    feats, prep = _prep(spark, base)
    sets = split_sets(feats)
    check_labels(prep, sets)
    return sets.select("id_trajet", SPLIT, LABEL, prep.label_index().alias("label_index"))


ENCODE_LABELS_SQL = """
SELECT id_trajet, split_classif, classe_substitution,
       CAST((SELECT count(DISTINCT t.classe_substitution) FROM substitution_features t
             WHERE t.split_classif = 'train' AND t.classe_substitution < f.classe_substitution) AS INTEGER) AS label_index
FROM substitution_features f WHERE split_classif IN ('train', 'val', 'test')
"""


def balance_classes(spark: SparkSession, base: str) -> DataFrame:
    """Per train row, the weight n / (K * n_class)."""
    sets = split_sets(_features(spark, base)).filter(F.col(SPLIT) == "train")
    return with_weights(sets).select("id_trajet", SPLIT, LABEL, "weight")


BALANCE_CLASSES_SQL = """
WITH t AS (SELECT * FROM substitution_features WHERE split_classif = 'train'),
c AS (SELECT classe_substitution, count(*) AS n_c FROM t GROUP BY 1)
SELECT t.id_trajet, t.split_classif, t.classe_substitution,
       (SELECT count(*) FROM t)::DOUBLE / ((SELECT count(*) FROM c) * c.n_c) AS weight
FROM t JOIN c USING (classe_substitution)
"""


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Train rows in five stratified, seeded folds."""
    train = split_sets(_features(spark, base)).filter(F.col(SPLIT) == "train")
    return folds(train, 5, M.SEED).select("id_trajet", LABEL, "fold")


def _single_fit(spark: SparkSession, base: str, family: str, params: dict) -> DataFrame:
    feats, prep = _prep(spark, base)
    sets = split_sets(feats)
    model = M.fit_model(family, params, prep, sets.filter(F.col(SPLIT) == "train"))
    scored = model.score(sets.filter(F.col(SPLIT) == "test"))
    return scored.select("id_trajet", LABEL, "prediction", *M.standard_probabilities(F.col("proba"), model.classes))


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Weighted multinomial logistic regression (C = 1) fitted on train, test scored."""
    return _single_fit(spark, base, "logistic_regression", M.LOGISTIC_DEFAULT)


def fit_forest(spark: SparkSession, base: str) -> DataFrame:
    """Weighted random forest (300 trees, depth up to 30) fitted on train, test scored."""
    return _single_fit(spark, base, "random_forest", M.FOREST_DEFAULT)


def fit_boosted(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees (200 rounds, rate 0.1, depth 5) fitted on train, test scored."""
    return _single_fit(spark, base, "boosted", M.BOOSTED_DEFAULT)


def fit_mlp(spark: SparkSession, base: str) -> DataFrame:
    """A small neural network fitted on class-balanced train rows, test scored."""
    return _single_fit(spark, base, "mlp", M.MLP_DEFAULT)


def _run(spark: SparkSession, base: str) -> TrainingRun:
    return TrainingRun(spark, table_path(base, "substitution_features"))


def tune_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold cross-validation of the logistic model's five penalties: 25 fits and their held-out metrics."""
    return _run(spark, base).cv()


def train_substitution_model(spark: SparkSession, base: str) -> DataFrame:
    """The training run end to end; returns the test predictions of the final model."""
    run = _run(spark, base)
    run.write_reports()
    return run.test_predictions().select(
        "id_trajet", "y_true", "y_pred", *[f"proba_{c}" for c in CLASSES]
    )


def write_reports(spark: SparkSession, base: str) -> DataFrame:
    """Writes leaderboard, summary and test predictions; returns the predictions file's rows."""
    path = _run(spark, base).write_reports()
    return spark.read.option("header", True).csv(os.path.join(path, "test_predictions")).select(
        F.col("duree_minutes").cast("double"), F.col("heure_decimale").cast("double"),
        F.col("is_nuit").cast("int"), F.col("is_transfrontalier").cast("int"),
        "code_pays_dep", "code_pays_arr", "y_true", "y_pred",
    )


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """The final model's twenty most important encoded features."""
    model, _ = _run(spark, base).final_model()
    return importance_table(spark, model, top_n=20)


def importance_table(spark: SparkSession, model: M.FittedModel, top_n: int = 20) -> DataFrame:
    """Importance per encoded feature, top ``top_n``; none for models without one.

    The values come from the fitted model (one number per encoded feature), so they are
    already on the driver.
    """
    names = model.prep.feature_names()
    values: list[float] | None = None
    if model.family == "logistic_regression":
        coef = model.models[0].coefficientMatrix.toArray()
        values = [float(abs(coef[:, j]).mean()) for j in range(coef.shape[1])]
    elif model.family == "random_forest":
        values = model.models[0].featureImportances.toArray().tolist()
    elif model.family == "boosted":
        values = (sum(m.featureImportances.toArray() for m in model.models) / len(model.models)).tolist()
    schema = "rank int, feature string, importance double"
    if values is None:
        return spark.createDataFrame([], schema)
    ranked = sorted(zip(names, values), key=lambda kv: (-kv[1], kv[0]))[:top_n]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)], schema)


def persist_model(spark: SparkSession, base: str) -> DataFrame:
    """Save the final model as a bundle, load it back, compare predictions on test rows."""
    run = _run(spark, base)
    model, meta = run.final_model()
    path = os.path.join(work_dir(spark), "bundles", uuid.uuid4().hex)
    save_bundle(spark, model, path, {k: meta[k] for k in ("metrics", "row_counts")})
    loaded, _ = load_bundle(spark, path)
    test = run.split("test").withColumn("_row", F.monotonically_increasing_id()).cache()
    before = model.score(test).select("_row", "id_trajet", F.col("prediction").alias("prediction_before"),
                                      F.col("proba").alias("_pb"))
    after = loaded.score(test).select("_row", F.col("prediction").alias("prediction_after"), F.col("proba").alias("_pa"))
    diff = F.array_max(F.zip_with("_pb", "_pa", lambda a, b: F.abs(a - b)))
    return before.join(after, "_row").select("id_trajet", "prediction_before", "prediction_after",
                                             diff.alias("max_proba_diff"))


# Metrics on a stand-in scorer -----------------------------------------------------------

def stand_in_scores(test: DataFrame) -> DataFrame:
    """Test rows scored by a fixed rule on duration d: null or >= 360 min gives
    (0.1, 0.5, 0.4), below 120 min (0.6, 0.1, 0.3), otherwise (0.2, 0.2, 0.6)."""
    d = F.col("duree_minutes")
    long_or_missing = d.isNull() | (d >= 360)
    short = d < 120

    def pick(a: float, b: float, c: float):
        return F.when(long_or_missing, F.lit(a)).when(short, F.lit(b)).otherwise(F.lit(c))

    scored = test.select(
        F.col(LABEL).alias("y_true"),
        pick(0.1, 0.6, 0.2).alias("proba_non_pertinent"),
        pick(0.5, 0.1, 0.2).alias("proba_substitution_difficile"),
        pick(0.4, 0.3, 0.6).alias("proba_substitution_possible"),
    )
    return scored.withColumn("y_pred", MT.argmax_label([F.col(f"proba_{c}") for c in CLASSES], CLASSES))


def _stand_in(spark: SparkSession, base: str) -> DataFrame:
    return stand_in_scores(split_sets(_features(spark, base)).filter(F.col(SPLIT) == "test"))


SCORE_COLUMNS = [f"proba_{c}" for c in CLASSES]


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """True against predicted class counts of the stand-in scorer on the test set."""
    return MT.confusion_matrix(_stand_in(spark, base), CLASSES)


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return MT.classification_report(_stand_in(spark, base), CLASSES)


def roc_auc_ovr(spark: SparkSession, base: str) -> DataFrame:
    """One-versus-rest AUC per class and its support-weighted mean."""
    return MT.roc_auc_ovr(_stand_in(spark, base), CLASSES, SCORE_COLUMNS)


def headline_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, macro F1 over classes seen, weighted one-versus-rest AUC."""
    return MT.headline_metrics(_stand_in(spark, base), CLASSES, SCORE_COLUMNS)


def metric_intervals(spark: SparkSession, base: str) -> DataFrame:
    """95% confidence intervals of the stand-in scorer's headline metrics on the test set."""
    return intervals.metric_intervals(_stand_in(spark, base), CLASSES, SCORE_COLUMNS)


_SCORED = """
WITH s AS (
  SELECT classe_substitution AS y_true,
         CASE WHEN duree_minutes IS NULL OR duree_minutes >= 360 THEN 'substitution_difficile'
              WHEN duree_minutes < 120 THEN 'non_pertinent' ELSE 'substitution_possible' END AS y_pred,
         CASE WHEN duree_minutes IS NULL OR duree_minutes >= 360 THEN 0.1 WHEN duree_minutes < 120 THEN 0.6 ELSE 0.2 END AS p0,
         CASE WHEN duree_minutes IS NULL OR duree_minutes >= 360 THEN 0.5 WHEN duree_minutes < 120 THEN 0.1 ELSE 0.2 END AS p1,
         CASE WHEN duree_minutes IS NULL OR duree_minutes >= 360 THEN 0.4 WHEN duree_minutes < 120 THEN 0.3 ELSE 0.6 END AS p2
  FROM substitution_features WHERE split_classif = 'test'
), classes AS (
  SELECT * FROM (VALUES ('non_pertinent', 0), ('substitution_difficile', 1), ('substitution_possible', 2)) v(label, k)
)"""

CONFUSION_MATRIX_SQL = f"""
{_SCORED}
SELECT a.label AS y_true, b.label AS y_pred,
       (SELECT count(*) FROM s WHERE s.y_true = a.label AND s.y_pred = b.label) AS n
FROM classes a, classes b ORDER BY a.k, b.k
"""

_PER_CLASS = f"""
{_SCORED}, pc AS (
  SELECT c.label, c.k,
         (SELECT count(*) FROM s WHERE y_true = c.label AND y_pred = c.label)::DOUBLE AS tp,
         (SELECT count(*) FROM s WHERE y_true = c.label) AS support,
         (SELECT count(*) FROM s WHERE y_pred = c.label) AS predicted
  FROM classes c
), m AS (
  SELECT label, k, support, predicted,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM pc
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m
), tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE y_true = y_pred) AS correct FROM s)"""

CLASSIFICATION_REPORT_SQL = f"""
{_PER_CLASS}
SELECT label, precision, recall, f1, support FROM (
  SELECT label, precision, recall, f1, support, k FROM f
  UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN correct::DOUBLE / n ELSE 0 END, n, 3 FROM tot
  UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot), 4 FROM f
  UNION ALL SELECT 'weighted avg',
         CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0 END,
         CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0 END,
         CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END, (SELECT n FROM tot), 5 FROM f
) ORDER BY k
"""

_AUC = f"""
{_SCORED}, long AS (
  SELECT 'non_pertinent' AS label, p0 AS score, y_true = 'non_pertinent' AS pos FROM s
  UNION ALL SELECT 'substitution_difficile', p1, y_true = 'substitution_difficile' FROM s
  UNION ALL SELECT 'substitution_possible', p2, y_true = 'substitution_possible' FROM s
), per AS (
  SELECT c.label, c.k,
         (SELECT count(*) FROM long WHERE label = c.label AND pos) AS P,
         (SELECT count(*) FROM long WHERE label = c.label AND NOT pos) AS N,
         (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END)
          FROM long a JOIN long b ON a.label = b.label AND a.pos AND NOT b.pos WHERE a.label = c.label) AS U
  FROM classes c
), auc AS (
  SELECT label, k, CASE WHEN P > 0 AND N > 0 THEN U / (P * N) END AS auc, P AS support FROM per
)"""

ROC_AUC_OVR_SQL = f"""
{_AUC}
SELECT label, auc, support FROM (
  SELECT label, auc, support, k FROM auc
  UNION ALL SELECT 'weighted', sum(auc * support) FILTER (WHERE auc IS NOT NULL)
                   / sum(support) FILTER (WHERE auc IS NOT NULL), (SELECT count(*) FROM s), 3 FROM auc
) ORDER BY k
"""

HEADLINE_METRICS_SQL = f"""
{_AUC}, {_PER_CLASS.split(f"{_SCORED}, ", 1)[1]}
SELECT (SELECT CASE WHEN n > 0 THEN correct::DOUBLE / n ELSE 0 END FROM tot) AS accuracy,
       coalesce((SELECT avg(f1) FROM f WHERE support > 0 OR predicted > 0), 0) AS f1_macro,
       (SELECT sum(auc * support) FILTER (WHERE auc IS NOT NULL) / sum(support) FILTER (WHERE auc IS NOT NULL) FROM auc)
         AS roc_auc_ovr_weighted
"""
