"""Multinomial logistic regression, for one penalty or several in the same passes over the rows.

The rows are packed into blocks once. Each pass sums the loss, its gradient and its curvature
over the blocks, for every penalty at its own coefficients; from these sums come the next Newton
steps. The loss is convex, so the result is the optimum that any other solver finds, after about
ten passes instead of one per step and penalty. Over many rows, the first steps use a few
thousand of them; from where they end, some three passes over all rows reach the optimum of all rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.session import new_output_dir

MAX_PASSES = 200
# A fit ends when a further step would lower its loss by less than this share.
TOLERANCE = 1e-10
# Numbers that a block's largest intermediate array holds.
BLOCK_NUMBERS = 1 << 18
# About so many rows are enough to find where the passes over all rows start; each block offers one in SPACING.
START_ROWS = 20_000
SPACING = 16


@dataclass
class LogisticModel:
    """A fitted regression: coefficients by class and feature, and one intercept a class."""

    coefficientMatrix: DenseMatrix
    interceptVector: DenseVector

    @classmethod
    def of(cls, coefficients: np.ndarray) -> LogisticModel:
        """From classes x features, the intercept last."""
        weights = coefficients[:, :-1]
        return cls(DenseMatrix(*weights.shape, weights.ravel(order="F")), DenseVector(coefficients[:, -1]))

    def score(self, df: DataFrame, features: Column) -> DataFrame:
        """``df`` with the class probabilities ``proba``; each row's depend on that row alone."""
        margins = F.array(*[
            F.aggregate(F.zip_with("_x", F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(intercept), lambda a, b: a + b)
            for weights, intercept in zip(self.coefficientMatrix.toArray().tolist(), self.interceptVector.toArray().tolist())])
        scored = df.withColumn("_x", features).withColumn("_margins", margins).withColumn("_greatest", F.array_max("_margins"))
        scored = scored.withColumn("_odds", F.transform("_margins", lambda m: F.exp(m - F.col("_greatest"))))
        scored = scored.withColumn("_total", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b))
        return scored.withColumn("proba", F.transform("_odds", lambda o: o / F.col("_total"))).drop(
            "_x", "_margins", "_greatest", "_odds", "_total")

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, [*weights, intercept]) for i, (weights, intercept) in enumerate(
            zip(self.coefficientMatrix.toArray().tolist(), self.interceptVector.toArray().tolist()))]
        spark.createDataFrame(rows, "class int, coefficients array<double>").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        return cls.of(np.array([r["coefficients"] for r in spark.read.parquet(path).orderBy("class").collect()]))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _probabilities(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Rows x penalties x classes."""
    margins = (x @ coefficients.reshape(-1, x.shape[1]).T).reshape(len(x), *coefficients.shape[:2])
    margins -= margins.max(axis=2, keepdims=True)
    np.exp(margins, out=margins)
    margins /= margins.sum(axis=2, keepdims=True)
    return margins


def _pack(rows_per_block: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            rows = np.column_stack([x, np.ones(len(x)), batch.column("label").to_numpy(), batch.column("weight").to_numpy()])
            for start in range(0, len(rows), rows_per_block):
                block = rows[start:start + rows_per_block]
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.array([block.tobytes()], pa.binary()), "some": pa.array([block[::SPACING].tobytes()], pa.binary()),
                    "n": pa.array([len(block)], pa.int64())})

    return pack


def _sums(coefficients: np.ndarray):
    """Per partition: weight, loss, gradient, and curvature between each two classes, one after the other."""
    m, k, d = coefficients.shape
    first, second = map(list, zip(*combinations(range(k), 2)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, loss, gradient, curvature = 0.0, np.zeros(m), np.zeros((m, k, d)), np.zeros((d, m * len(first) * d))
        for batch in batches:
            for block in batch.column("rows"):
                rows = np.frombuffer(block.as_buffer()).reshape(-1, d + 2)
                x, label, weight = np.ascontiguousarray(rows[:, :d]), rows[:, d].astype(int), rows[:, d + 1]
                p = _probabilities(x, coefficients)
                at = np.arange(len(x))
                total += weight.sum()
                loss -= weight @ np.log(np.maximum(p[at, :, label], np.finfo(float).tiny))
                spread = (p[:, :, first] * p[:, :, second] * weight[:, None, None]).reshape(len(x), -1, 1)
                curvature += x.T @ (spread * x[:, None, :]).reshape(len(x), -1)
                p[at, :, label] -= 1.0
                p *= weight[:, None, None]
                gradient += (p.reshape(len(x), -1).T @ x).reshape(m, k, d)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([np.concatenate([[total], loss, gradient.ravel(), curvature.ravel()]).tobytes()], pa.binary())})

    return add


def _evaluate(blocks: DataFrame, coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """One pass over all rows."""
    sums = blocks.select("rows").mapInArrow(_sums(coefficients), "sums binary").collect()
    return _split(sum(np.frombuffer(r["sums"]) for r in sums), coefficients)


def _split(total: np.ndarray, coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    m, k, d = coefficients.shape
    pairs = list(combinations(range(k), 2))
    weight, loss, gradient, between = np.split(total, [1, 1 + m, 1 + m + m * k * d])
    between = between.reshape(d, m, len(pairs), d)
    curvature = np.zeros((m, k, d, k, d))
    for i, (a, b) in enumerate(pairs):
        part = between[:, :, i].transpose(1, 0, 2)
        curvature[:, a, :, b] -= part
        curvature[:, b, :, a] -= part
        curvature[:, a, :, a] += part
        curvature[:, b, :, b] += part
    return float(weight[0]), loss, gradient.reshape(m, k, d), curvature.reshape(m, k * d, k * d)


def _optimum(evaluate: Callable, strengths: list[float], start: np.ndarray) -> np.ndarray:
    """Newton steps from ``start`` (penalties x classes x features) until no further step lowers a loss."""
    _, n_classes, d = start.shape
    ridge = np.tile(np.append(np.ones(d - 1), 0.0), n_classes)
    # Adding the same number to all intercepts changes no probability: their sum is held at zero.
    intercepts = 1.0 - ridge
    trial = start.reshape(len(strengths), -1).copy()
    found, step, size = trial.copy(), np.zeros_like(trial), np.ones(len(strengths))
    best = np.full(len(strengths), np.inf)
    active = list(range(len(strengths)))
    for _ in range(MAX_PASSES):
        weight, loss, gradient, curvature = evaluate(trial[active].reshape(-1, n_classes, d))
        going = []
        for i, value, slope, bend in zip(active, loss, gradient.reshape(len(active), -1), curvature):
            penalty = ridge / strengths[i]
            value += 0.5 * penalty @ trial[i] ** 2
            if best[i] == np.inf and value > weight * np.log(n_classes) * (1 + 1e-6):
                trial[i] = 0.0  # the start is worse than none
                going.append(i)
                continue
            if value > best[i]:
                size[i] /= 2
                trial[i] = found[i] + size[i] * step[i]
                going.append(i)
                continue
            slope = slope + penalty * trial[i]
            found[i], best[i], size[i] = trial[i], value, 1.0
            step[i] = -np.linalg.solve(bend + np.diag(penalty) + np.outer(intercepts, intercepts), slope)
            trial[i] = found[i] + step[i]
            if -slope @ step[i] > 2 * TOLERANCE * value:
                going.append(i)
        active = going
        if not active:
            break
    return trial.reshape(start.shape)


def fit_penalties(data: DataFrame, strengths: list[float], n_features: int, n_classes: int) -> list[np.ndarray]:
    """Coefficients (classes x features, the intercept last) for every inverse penalty strength.

    ``data`` has the features ``x`` as an array, the ``label`` number and the ``weight``. The penalty
    is half the squared coefficients without intercepts, over the strength; the loss is summed.
    """
    d = n_features + 1
    if n_classes < 2:
        return [np.zeros((n_classes, d)) for _ in strengths]
    n_pairs = n_classes * (n_classes - 1) // 2
    rows_per_block = max(BLOCK_NUMBERS // (len(strengths) * n_pairs * d), 16)
    # A table, not a cache: the passes need no memory for the rows, and no task runs a packing and a summing worker at once.
    path = os.path.join(new_output_dir(data.sparkSession, "logistic_rows"), "result")
    data.mapInArrow(_pack(rows_per_block), "rows binary, some binary, n long").write.parquet(path)
    blocks = data.sparkSession.read.parquet(path)
    start = np.zeros((len(strengths), n_classes, d))
    n = blocks.agg(F.sum("n")).first()[0] or 0
    if n > SPACING * START_ROWS:
        start = _start(blocks.sample(SPACING * START_ROWS / n, seed=0), n, strengths, start)
    return list(_optimum(lambda coefficients: _evaluate(blocks, coefficients), strengths, start))


def _start(blocks: DataFrame, n: int, strengths: list[float], start: np.ndarray) -> np.ndarray:
    """The optimum for some rows of ``blocks``, each standing for its share of all ``n`` rows."""
    rows = np.frombuffer(b"".join(r["some"] for r in blocks.select("some").collect())).reshape(-1, start.shape[2] + 2).copy()
    if not len(rows):
        return start
    rows[:, -1] *= n / len(rows)
    batch = pa.RecordBatch.from_pydict({"rows": pa.array([rows[i:i + 500].tobytes() for i in range(0, len(rows), 500)], pa.binary())})

    def evaluate(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        sums = next(_sums(coefficients)(iter([batch])))
        return _split(np.frombuffer(sums.column("sums")[0].as_py()), coefficients)

    return _optimum(evaluate, strengths, start)


def score_penalties(df: DataFrame, features: Column, coefficients: list[np.ndarray], truth: str) -> DataFrame:
    """Every row once per set of coefficients: its number ``setting``, ``y_true`` and the class probabilities ``proba``."""
    stacked = np.stack(coefficients)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            p = _probabilities(np.column_stack([x, np.ones(len(x))]), stacked)
            for i in range(len(stacked)):
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * p.shape[2])
                yield pa.RecordBatch.from_pydict({
                    "setting": pa.array(np.full(len(x), i, np.int32)), "y_true": batch.column("y_true"),
                    "proba": pa.ListArray.from_arrays(ends, pa.array(p[:, i].ravel()))})

    return df.select(features.alias("x"), F.col(truth).alias("y_true")).mapInArrow(score, "setting int, y_true string, proba array<double>")
