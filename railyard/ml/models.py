"""Model families for the substitution classifier, fitted with MLlib.

* ``logistic_regression``: weighted multinomial L2 regression. The penalty is stated as
  an inverse strength C on the summed loss; MLlib averages the loss over the summed
  weights, so ``regParam = 1 / (C * sum(w))`` gives the same optimum. A list of strengths
  is fitted in the same passes over the rows (``railyard.ml.logistic``), for choosing among them,
  and so is the chosen one on all rows (``fit_chosen``).
* ``random_forest``: weighted forest; an unbounded depth is MLlib's maximum of 30, and
  the minimum rows to split has no MLlib counterpart (the leaf minimum applies).
* ``boosted``: MLlib's gradient-boosted trees are binary, so one booster per class is
  fitted on class-versus-rest labels and the class probabilities are normalised to sum
  to 1. The per-class boosters are fitted concurrently.
* ``mlp``: a small neural network; MLlib's perceptron takes no row weights, so classes are
  balanced by repeating the rows of smaller ones.

Every fitted model keeps its ``Preparation`` and scores any DataFrame with the six
feature columns, adding ``proba`` (model class order) and ``prediction``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.ml.logistic import LogisticModel, fit_penalties
from railyard.ml.prepare import LABEL, Preparation, with_weights
from railyard.sources.schemas import CLASSES

FAMILIES = ["logistic_regression", "random_forest", "boosted", "mlp"]
SEED = 42

# Inverse penalties that the model search chooses from.
LOGISTIC_C = [0.1, 0.3, 1.0, 3.0, 10.0]
# Default settings of single fits.
LOGISTIC_DEFAULT = {"C": 1.0}
FOREST_DEFAULT = {"n_estimators": 300, "max_depth": None, "min_samples_split": 2, "min_samples_leaf": 1,
                  "max_features": "sqrt"}
BOOSTED_DEFAULT = {"n_estimators": 200, "learning_rate": 0.1, "max_depth": 5, "subsample": 1.0, "colsample": 1.0}
MLP_DEFAULT = {"hidden": [16, 8], "max_iter": 200}

MLLIB_MAX_DEPTH = 30
# A step of a logistic fit takes some milliseconds over so many rows; smaller tasks cost more to start than to run.
ROWS_PER_TASK = 100_000
FEATURES_VEC = "_fv"


def training_frame(prep: Preparation, train: DataFrame) -> DataFrame:
    """Encoded features as a vector, label index and balancing weight.

    The frame keeps the input's partitioning: per-class boosters and search folds are
    fitted concurrently, so small inputs already fill the cores fit by fit.
    """
    weighted = with_weights(train)
    return weighted.select(
        array_to_vector(prep.feature_array()).alias(FEATURES_VEC),
        prep.label_index().cast("double").alias("label"),
        F.col("weight"),
    )


@dataclass
class FittedModel:
    family: str
    params: dict
    prep: Preparation
    models: list = field(default_factory=list)

    @property
    def classes(self) -> list[str]:
        return self.prep.classes

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` plus ``proba`` (array in model class order) and ``prediction``."""
        if isinstance(self.models[0], LogisticModel):
            scored = self.models[0].score(df, self.prep.feature_array())
            return scored.withColumn("prediction", argmax(F.col("proba"), self.classes))
        scored = df.withColumn(FEATURES_VEC, array_to_vector(self.prep.feature_array()))
        if self.family == "boosted":
            cols = []
            for i, m in enumerate(self.models):
                scored = m.transform(scored).withColumn(
                    f"_p{i}", vector_to_array("probability")[1]
                ).drop("probability", "rawPrediction", "prediction")
                cols.append(F.col(f"_p{i}"))
            total = sum(cols[1:], cols[0])
            n = float(len(cols))
            proba = F.array(*[F.when(total > 0, c / total).otherwise(F.lit(1.0 / n)) for c in cols])
            scored = scored.withColumn("proba", proba).drop(*[f"_p{i}" for i in range(len(cols))])
        else:
            m = self.models[0]
            scored = m.transform(scored).withColumn("proba", vector_to_array("probability")).drop(
                "probability", "rawPrediction", "prediction"
            )
        scored = scored.drop(FEATURES_VEC)
        return scored.withColumn("prediction", argmax(F.col("proba"), self.classes))


def argmax(proba: Column, classes: list[str]) -> Column:
    """The class of the highest probability, the first in class order on a tie."""
    idx = F.array_position(proba, F.array_max(proba))
    return F.element_at(F.array(*[F.lit(c) for c in classes]), idx.cast("int"))


def standard_probabilities(proba: Column, classes: list[str]) -> list[Column]:
    """One ``proba_<class>`` column per standard class; 0.0 for a class the model lacks."""
    out = []
    for c in CLASSES:
        if c in classes:
            out.append(proba[classes.index(c)].alias(f"proba_{c}"))
        else:
            out.append(F.lit(0.0).alias(f"proba_{c}"))
    return out


def _fit_logistic(data: DataFrame, params: dict, n_classes: int):
    total_weight, rows = data.agg(F.sum("weight"), F.count(F.lit(1))).first()
    lr = LogisticRegression(
        featuresCol=FEATURES_VEC, labelCol="label", weightCol="weight", family="multinomial",
        regParam=1.0 / (float(params["C"]) * total_weight), elasticNetParam=0.0, maxIter=2000,
        standardization=False, tol=1e-8,
    )
    return [lr.fit(data.coalesce(max(rows // ROWS_PER_TASK, 1)))]


def _forest_features(value) -> str:
    return "sqrt" if value == "sqrt" else str(float(value))


def _fit_forest(data: DataFrame, params: dict, n_classes: int):
    depth = params.get("max_depth")
    # Forest levels are compute-bound (histograms for every tree): spread the rows over
    # at least the cluster's default parallelism. Node ids are cached so deep trees do
    # not re-walk every row from the root at each level.
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    if data.rdd.getNumPartitions() < parallelism:
        data = data.repartition(parallelism)
    rf = RandomForestClassifier(
        featuresCol=FEATURES_VEC, labelCol="label", weightCol="weight",
        numTrees=int(params["n_estimators"]),
        maxDepth=MLLIB_MAX_DEPTH if depth is None else min(int(depth), MLLIB_MAX_DEPTH),
        minInstancesPerNode=int(params.get("min_samples_leaf", 1)),
        featureSubsetStrategy=_forest_features(params.get("max_features", "sqrt")),
        seed=SEED, maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10,
    )
    return [rf.fit(data)]


def _fit_boosted(data: DataFrame, params: dict, n_classes: int):
    col = float(params.get("colsample", 1.0))

    def one(k: int):
        gbt = GBTClassifier(
            featuresCol=FEATURES_VEC, labelCol="_bin", weightCol="weight",
            maxIter=int(params["n_estimators"]), stepSize=float(params["learning_rate"]),
            maxDepth=int(params["max_depth"]), subsamplingRate=float(params.get("subsample", 1.0)),
            featureSubsetStrategy="all" if col >= 1.0 else str(col), seed=SEED + k, maxMemoryInMB=512,
        )
        return gbt.fit(data.withColumn("_bin", (F.col("label") == float(k)).cast("double")))

    with ThreadPoolExecutor(max_workers=n_classes) as pool:
        return list(pool.map(one, range(n_classes)))


def _fit_mlp(data: DataFrame, params: dict, n_classes: int):
    counts = {int(r["label"]): r["count"] for r in data.groupBy("label").count().collect()}
    largest = max(counts.values())
    # Every row stays; those of smaller classes are repeated until the classes are equally large.
    times = F.element_at(F.create_map(*[F.lit(x) for k, v in counts.items() for x in (float(k), largest / v)]), F.col("label"))
    chance = F.pmod(F.xxhash64(F.lit(SEED), vector_to_array(FEATURES_VEC)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(times + chance).cast("int")
    balanced = data.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")
    n_features = len(data.first()[FEATURES_VEC])
    mlp = MultilayerPerceptronClassifier(
        featuresCol=FEATURES_VEC, labelCol="label", layers=[n_features, *params["hidden"], n_classes],
        maxIter=int(params["max_iter"]), seed=SEED,
    )
    return [mlp.fit(balanced)]


_FITTERS = {
    "logistic_regression": _fit_logistic,
    "random_forest": _fit_forest,
    "boosted": _fit_boosted,
    "mlp": _fit_mlp,
}


def fit_model(family: str, params: dict, prep: Preparation, train: DataFrame) -> FittedModel:
    """Fit one family with ``params`` on ``train`` (raw feature columns and label).

    With a list of logistic strengths ``models`` holds the coefficients of each.
    """
    train = train.filter(F.col(LABEL).isNotNull())
    if family == "logistic_regression" and isinstance(params["C"], list):
        data = with_weights(train).select(prep.feature_array().alias("x"), prep.label_index().cast("double").alias("label"), "weight")
        models = fit_penalties(data, params["C"], len(prep.feature_names()), len(prep.classes))
        return FittedModel(family=family, params=params, prep=prep, models=models)
    data = training_frame(prep, train)
    if family != "logistic_regression":  # keeps the rows in its own form while it fits
        data = data.cache()
    try:
        models = _FITTERS[family](data, params, len(prep.classes))
    finally:
        data.unpersist()
    return FittedModel(family=family, params=params, prep=prep, models=models)


def fit_chosen(family: str, params: dict, prep: Preparation, train: DataFrame) -> FittedModel:
    """``fit_model`` for many rows: a logistic regression takes about ten passes, not one per step of MLlib."""
    if family != "logistic_regression":
        return fit_model(family, params, prep, train)
    found = fit_model(family, {"C": [float(params["C"])]}, prep, train).models[0]
    return FittedModel(family=family, params=params, prep=prep, models=[LogisticModel.of(found)])
