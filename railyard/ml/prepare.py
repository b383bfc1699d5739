"""Feature preparation for the substitution classifier.

The classifier predicts, from a trip's duration, departure hour, night and cross-border
flags and two country codes, whether the train can replace a flight
(``substitution_possible``), hardly can (``substitution_difficile``) or the question does
not apply (``non_pertinent``).

Every statistic (medians, modes, means, deviations, categories, classes, weights) is
learned from the training rows only and applied as plain column expressions, so the
fitted preparation is a handful of numbers that travel with the model and score rows
without another pass over the training data.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.ranking import exact_medians, global_row_number
from railyard.sources.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from railyard.sources.tables import MissingColumnError

LABEL = "classe_substitution"
SPLIT = "split_classif"
SPLITS = ["train", "val", "test"]
REQUIRED = NUMERIC_FEATURES + CATEGORICAL_FEATURES + [LABEL, SPLIT]
# Columns that must not reach a model: they leak the label or the protocol.
LEAKAGE = ["distance_km", "vitesse_kmh", "id_trajet", "split", SPLIT, LABEL]

FEATURE_TYPES = {
    "id_trajet": "string",
    "duree_minutes": "double",
    "heure_decimale": "double",
    "is_nuit": "int",
    "is_transfrontalier": "int",
    "code_pays_dep": "string",
    "code_pays_arr": "string",
    LABEL: "string",
    SPLIT: "string",
}


class SplitError(ValueError):
    """A split is empty or holds a missing label."""


def check_required(df: DataFrame) -> None:
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise MissingColumnError(f"substitution features: missing column(s) {', '.join(missing)}")


def conform_features(raw: DataFrame) -> DataFrame:
    """Select the feature table's columns by name with their types; others are ignored."""
    check_required(raw)
    return raw.select(
        *[F.col(c).cast(t).alias(c) if c in raw.columns else F.lit(None).cast(t).alias(c) for c, t in FEATURE_TYPES.items()]
    )


def load_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the training table (Parquet, or CSV with a header) by column name."""
    if fmt == "csv":
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    return conform_features(raw)


def profile_features(raw: DataFrame) -> DataFrame:
    """One row: rows, labelled rows, percentage of labelled rows without label, leakage columns."""
    check_required(raw)
    present = [c for c in LEAKAGE if c in raw.columns]
    labelled = F.col(SPLIT).isin(SPLITS)
    row = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(labelled).alias("n_labelled"),
        F.count_if(labelled & F.col(LABEL).isNull()).alias("_missing"),
    ).first()
    if not row["n_labelled"]:
        raise SplitError("no row has split_classif train, val or test")
    spark = raw.sparkSession
    return spark.createDataFrame(
        [(int(row["n_rows"]), int(row["n_labelled"]), 100.0 * row["_missing"] / row["n_labelled"], present)],
        "n_rows long, n_labelled long, pct_target_missing double, leakage_present array<string>",
    )


def check_splits(features: DataFrame) -> dict[str, int]:
    """Row counts of the three sets; fails on an empty set or a missing label.

    One small grouped aggregate; only three rows reach the driver.
    """
    stats = (
        features.filter(F.col(SPLIT).isin(SPLITS))
        .groupBy(SPLIT)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL).isNull()).alias("nulls"))
        .collect()
    )
    found = {r[SPLIT]: (r["n"], r["nulls"]) for r in stats}
    for s in SPLITS:
        if s not in found or found[s][0] == 0:
            raise SplitError(f"split {s} is empty")
        if found[s][1]:
            raise SplitError(f"split {s} has {found[s][1]} row(s) without label")
    return {s: int(found[s][0]) for s in SPLITS}


def split_features(features: DataFrame) -> DataFrame:
    """Rows of the train, val and test sets, after checking them."""
    check_splits(features)
    return features.filter(F.col(SPLIT).isin(SPLITS))


@dataclass
class Preparation:
    """Fitted preparation: fill values, scaling, categories and classes."""

    medians: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)
    classes: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        return cls(**json.loads(text))

    def feature_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        for c in CATEGORICAL_FEATURES:
            names += [f"{c}_{v}" for v in self.categories[c]]
        return names

    # Column expressions -------------------------------------------------------------

    def filled(self, name: str) -> Column:
        if name in NUMERIC_FEATURES:
            med = self.medians.get(name)
            base = F.col(name).cast("double")
            return base if med is None else F.coalesce(base, F.lit(float(med)))
        mode = self.modes.get(name)
        return F.col(name) if mode is None else F.coalesce(F.col(name), F.lit(mode))

    def scaled(self, name: str) -> Column:
        return (self.filled(name) - F.lit(self.means[name])) / F.lit(self.scales[name])

    def feature_array(self) -> Column:
        entries = [self.scaled(c) for c in NUMERIC_FEATURES]
        for c in CATEGORICAL_FEATURES:
            value = self.filled(c)
            entries += [F.when(value == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in self.categories[c]]
        return F.array(*entries)

    def label_index(self, label: str | Column = LABEL) -> Column:
        col = F.col(label) if isinstance(label, str) else label
        idx = F.array_position(F.array(*[F.lit(c) for c in self.classes]), col) - 1
        return F.when(idx >= 0, idx.cast("int"))

    # Transforms ---------------------------------------------------------------------

    def impute(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[self.filled(c).alias(c) if c in NUMERIC_FEATURES + CATEGORICAL_FEATURES else F.col(c) for c in df.columns]
        )

    def scale(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[self.scaled(c).alias(c) if c in NUMERIC_FEATURES else
              self.filled(c).alias(c) if c in CATEGORICAL_FEATURES else F.col(c) for c in df.columns]
        )

    def encode(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = [c for c in (keep if keep is not None else ["id_trajet", LABEL, SPLIT]) if c in df.columns]
        return df.select(*keep, self.feature_array().alias("features"))


def fill_statistics(train: DataFrame) -> tuple[dict[str, float], dict[str, str | None]]:
    """Exact medians of the numeric features and modes of the country columns over ``train``."""
    long = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])
        ).alias("kv")
    ).select("kv.*")
    medians = {r["feature"]: r["median"] for r in exact_medians(long).collect()}
    cats = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES]))
        .alias("kv")
    ).select("kv.*").filter(F.col("value").isNotNull())
    counts = cats.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent value, ties to the smallest in binary text order.
    modes = {
        r["feature"]: r["mode"]
        for r in counts.groupBy("feature").agg(F.min_by("value", F.struct((-F.col("n")).alias("m"), "value")).alias("mode")).collect()
    }
    return ({c: medians.get(c) for c in NUMERIC_FEATURES}, {c: modes.get(c) for c in CATEGORICAL_FEATURES})


def fit_preparation(train: DataFrame, classes: list[str] | None = None) -> Preparation:
    """Learn fill values, scaling (population deviation), categories and classes on ``train``."""
    medians, modes = fill_statistics(train)
    prep = Preparation(medians=medians, modes=modes)
    filled = train.select(*[prep.filled(c).alias(c) for c in NUMERIC_FEATURES + CATEGORICAL_FEATURES], F.col(LABEL))
    aggs = []
    for c in NUMERIC_FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    for c in CATEGORICAL_FEATURES:
        # Distinct codes: a small set (it is the width of the encoded vector).
        aggs.append(F.sort_array(F.collect_set(c)).alias(f"k_{c}"))
    aggs.append(F.sort_array(F.collect_set(LABEL)).alias("classes"))
    row = filled.agg(*aggs).first()
    for c in NUMERIC_FEATURES:
        prep.means[c] = float(row[f"m_{c}"] or 0.0)
        sd = row[f"s_{c}"]
        prep.scales[c] = float(sd) if sd else 1.0
    for c in CATEGORICAL_FEATURES:
        prep.categories[c] = sorted(row[f"k_{c}"], key=lambda s: s.encode("utf-8"))
    prep.classes = classes if classes is not None else sorted(row["classes"], key=lambda s: s.encode("utf-8"))
    return prep


def check_labels(prep: Preparation, df: DataFrame) -> None:
    """Fail when a labelled row carries a class unseen in train."""
    unseen = df.filter(F.col(LABEL).isNotNull() & prep.label_index().isNull()).select(LABEL).distinct().limit(5).collect()
    if unseen:
        raise ValueError(f"label(s) unseen in train: {sorted(r[0] for r in unseen)}")


def class_weights(df: DataFrame) -> DataFrame:
    """Per label: weight n / (K * n_c), so every class weighs n / K in total."""
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_c"))
    totals = counts.agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        LABEL, (F.col("n") / (F.col("k") * F.col("n_c"))).alias("weight")
    )


def with_weights(df: DataFrame) -> DataFrame:
    """``df`` with each row's balancing weight; the class table is bounded by the classes."""
    return df.join(F.broadcast(class_weights(df)), LABEL, "left")


def stratified_folds(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign rows to ``k`` folds: within each class, rows ranked by a seeded hash of their
    values go to folds in turn, so fold sizes per class differ by at most one.
    """
    values = [F.col(c) for c in train.columns]
    hashed = train.withColumn("_h", F.xxhash64(F.lit(seed), *values).cast("double"))
    ranked = global_row_number(hashed, "_h", tiebreak=values, group_cols=[LABEL], name="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_h")
