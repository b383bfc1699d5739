"""Scoring: input rules, the served model from the registry, and predictions.

The registry (``model_artifact``) names the served model: the active row with the
greatest ``id_model``. Deactivating the newest active row therefore rolls back to the
previous active one. The row's ``model_uri`` is resolved under the model root, a folder
named by ``railyard.models.root`` (default: ``models`` under the working folder).
Publishing a model adds a row; deleting or deactivating that row undoes it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.ml.models import FittedModel, standard_probabilities
from railyard.session import work_dir
from railyard.sources.schemas import FEATURES, MODEL_ARTIFACT

MODEL_ROOT_CONF = "railyard.models.root"
FALLBACK_CONF = "railyard.models.fallback_uri"


def validation_reasons() -> Column:
    """The broken input rules of an observation, in rule order; empty when none."""
    reasons: list[Column] = []
    for f in FEATURES:
        reasons.append(F.when(F.col(f).isNull(), F.lit(f"{f}_missing")))

    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))

    d, h = "duree_minutes", "heure_decimale"
    reasons.append(F.when(F.col(d).isNotNull() & ~(finite(d) & (F.col(d) >= 0)), F.lit("duree_minutes_range")))
    reasons.append(
        F.when(F.col(h).isNotNull() & ~(finite(h) & (F.col(h) >= 0) & (F.col(h) < 24)), F.lit("heure_decimale_range"))
    )
    for flag in ("is_nuit", "is_transfrontalier"):
        reasons.append(F.when(F.col(flag).isNotNull() & ~F.col(flag).isin(0, 1), F.lit(f"{flag}_range")))
    for code in ("code_pays_dep", "code_pays_arr"):
        reasons.append(F.when(F.col(code).isNotNull() & (F.length(F.col(code)) != 2), F.lit(f"{code}_length")))
    return F.array_compact(F.array(*reasons))


def validate_observations(observations: DataFrame) -> DataFrame:
    """Every observation with its reasons and ``valid`` (no reason)."""
    r = validation_reasons()
    return observations.select("*", r.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def active_model(registry: DataFrame, fallback_uri: str | None = None) -> DataFrame:
    """One row naming the served model; ``loaded`` is false when no row is active.

    A global ``max_by`` over the active rows: one candidate per partition, no sort.
    """
    best = registry.filter(F.col("is_active")).agg(
        F.max_by(F.struct("id_model", "model_name", "created_at", "metrics", "model_uri"), F.col("id_model")).alias("m")
    )
    loaded = F.col("m").isNotNull()
    fallback = F.lit("file") if fallback_uri else F.lit(None).cast("string")
    return best.select(
        loaded.alias("loaded"),
        F.col("m.id_model").alias("id_model"),
        F.col("m.model_name").alias("model_name"),
        F.col("m.created_at").alias("created_at"),
        F.col("m.metrics").alias("metrics"),
        F.col("m.model_uri").alias("model_uri"),
        F.when(loaded, F.lit("database")).otherwise(fallback).alias("source"),
    )


def model_root(spark: SparkSession) -> str:
    return spark.conf.get(MODEL_ROOT_CONF, None) or os.path.join(work_dir(spark), "models")


def resolve_uri(spark: SparkSession, uri: str) -> str:
    """A registry URI as a location: absolute URIs as they are, others under the model root."""
    if "://" in uri or uri.startswith("/"):
        return uri
    return os.path.join(model_root(spark), uri)


def predict_substitution(model: FittedModel, observations: DataFrame, model_name: str, id_model: int | None) -> DataFrame:
    """Predicted class, per-class probabilities and the model used, per observation.

    Country codes are encoded as given, so 'fr' is an unknown code for a model trained
    on 'FR'.
    """
    scored = model.score(observations)
    classes = model.classes
    probs = F.map_from_arrays(F.array(*[F.lit(c) for c in classes]), F.col("proba"))
    return scored.select(
        "request_id", "obs_index", *[c for c in ("sent_at",) if c in observations.columns],
        "prediction", *standard_probabilities(F.col("proba"), classes),
        probs.alias("probabilities"),
        F.lit(model_name).alias("model_name"),
        F.lit(id_model).cast("long").alias("id_model"),
    )


def with_published(registry: DataFrame, model_name: str, model_uri: str, n_rows_train: int, metrics: str) -> DataFrame:
    """The registry with one more active row, whose id follows the greatest one."""
    new = registry.agg((F.coalesce(F.max("id_model"), F.lit(0)) + 1).alias("id_model")).select(
        "id_model", F.current_timestamp().alias("created_at"), F.lit(model_name).alias("model_name"),
        F.lit(None).alias("sklearn_version"), F.lit(None).alias("trained_on_import_date"), F.lit(n_rows_train).alias("n_rows_train"),
        F.lit(metrics).alias("metrics"), F.lit(model_uri).alias("model_uri"), F.lit(True).alias("is_active"))
    return registry.unionByName(new.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MODEL_ARTIFACT.fields]))


def score_features(model: FittedModel, rows: DataFrame, keep: list[str], id_model: int | None) -> DataFrame:
    """``keep`` of every row, the predicted class, one probability per standard class and the model's id."""
    return model.score(rows).select(
        *keep, "prediction", *standard_probabilities(F.col("proba"), model.classes), F.lit(id_model).cast("long").alias("id_model"))
