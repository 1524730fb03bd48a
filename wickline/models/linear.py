"""Linear forecaster: exact least squares on full input windows, in a single pass over the data.

Each fold is aggregated into the Gram matrix of (1, window, target). Gram matrices are additive and
determine both the optimal weights and the squared error of any model, so refitting on an expanding
training set needs no additional pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.models.forecasting import (
    SPLIT_FOLD,
    Samples,
    gather_windows,
    pack_samples,
)
from wickline.models.shards import sum_over_partitions
from wickline.operators.sequences import WINDOW_BARS
from wickline.operators.timeline import Timeline

_FOLD_SUMS_SCHEMA = "fold long, line int, own binary, past binary"
_FOLD_METRICS_SCHEMA = (
    "fold long, n_train long, n_test long, mse double, naive_mse double"
)


@dataclass(frozen=True)
class LinearForecaster:
    """Linear model with an intercept and one weight per time step and input, oldest step first."""

    intercept: float
    weights: np.ndarray

    def predict(self, rows: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Return the prediction for the window of `length` rows before each index in `ends`."""
        by_step = enumerate(np.reshape(self.weights, (length, -1)))
        return self.intercept + sum(
            rows[ends - length + n] @ weights for n, weights in by_step
        )


@dataclass(frozen=True)
class GramMatrix:
    """Outer product of (1, window, target) with itself, summed over a set of samples."""

    matrix: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes) -> GramMatrix:
        """Deserialize a square matrix of doubles stored in row-major order."""
        values = np.frombuffer(data)
        return cls(values.reshape(isqrt(len(values)), -1))

    @property
    def n_samples(self) -> int:
        """Number of samples in the sum."""
        return int(self.matrix[0, 0])

    def best_model(self) -> LinearForecaster:
        """Solve the normal equations for a least-squares model. Handles collinear inputs."""
        xtx = self.matrix[:-1, :-1]
        xty = self.matrix[:-1, -1]
        norms = np.sqrt(np.where(xtx.diagonal() > 0, xtx.diagonal(), 1))
        solution = np.linalg.lstsq(xtx / np.outer(norms, norms), xty / norms)[0] / norms
        return LinearForecaster(float(solution[0]), solution[1:])

    def mean_squared_error(self, model: LinearForecaster | None = None) -> float:
        """Return the MSE of `model` on the samples, or of the no-change baseline if it is None."""
        if model is None:
            return float(self.matrix[-1, -1]) / self.n_samples
        residual_coefs = np.r_[model.intercept, model.weights, -1]
        return (
            max(float(residual_coefs @ self.matrix @ residual_coefs), 0.0)
            / self.n_samples
        )


def compute_gram_by_split(
    df: DataFrame, timeline: Timeline, inputs: Sequence[str], length: int = WINDOW_BARS
) -> dict[int, GramMatrix]:
    """Compute the training and validation Gram matrices of a table with a `split` column."""
    gram_df = _compute_gram_by_fold(df, timeline, inputs, SPLIT_FOLD, length)
    return {fold: GramMatrix.from_bytes(vector) for fold, vector in gram_df.collect()}


def walk_forward(
    df: DataFrame,
    timeline: Timeline,
    inputs: Sequence[str],
    fold: str,
    length: int = WINDOW_BARS,
) -> DataFrame:
    """Run walk-forward validation, testing each fold on a model fitted to all earlier folds.

    Folds are defined and ordered by the SQL expression `fold`. Returns `fold`, `n_train`, `n_test`,
    `mse` and `naive_mse`. The first fold has no training data, so its model predicts no change.
    Each matrix row is accumulated across folds in one task, and each fold is solved in one task, so
    no matrix is collected to the driver.
    """
    width = length * len(inputs) + 2
    row_sql = f"substring(vector, 1 + i * {8 * width}, {8 * width})"
    matrix_rows = _compute_gram_by_fold(df, timeline, inputs, fold, length).selectExpr(
        "key as fold",
        f"posexplode(transform(sequence(0, {width - 1}), i -> {row_sql})) as (line, own)",
    )
    accumulated = matrix_rows.groupBy("line").applyInArrow(
        _add_prior_fold_sums, _FOLD_SUMS_SCHEMA
    )
    return accumulated.groupBy("fold").applyInArrow(
        _evaluate_fold, _FOLD_METRICS_SCHEMA
    )


def _add_prior_fold_sums(lines: pa.Table) -> pa.Table:
    lines = lines.sort_by("fold")
    fold_sums = [np.frombuffer(row) for row in lines["own"].to_pylist()]
    prior_sums = np.cumsum([np.zeros_like(fold_sums[0]), *fold_sums[:-1]], axis=0)
    return lines.append_column("past", pa.array([row.tobytes() for row in prior_sums]))


def _evaluate_fold(lines: pa.Table) -> pa.Table:
    columns = lines.sort_by("line").to_pydict()
    test, train = (
        GramMatrix.from_bytes(b"".join(columns[name])) for name in ("own", "past")
    )
    metrics = {
        "fold": columns["fold"][0],
        "n_train": train.n_samples,
        "n_test": test.n_samples,
        "mse": test.mean_squared_error(train.best_model()),
        "naive_mse": test.mean_squared_error(),
    }
    return pa.Table.from_pylist([metrics])


def _compute_gram_by_fold(
    df: DataFrame, timeline: Timeline, inputs: Sequence[str], fold: str, length: int
) -> DataFrame:
    """Return the `GramMatrix` of each fold's samples (see `pack_samples`) as `key` and `vector`."""

    def compute_partial_grams(shard, chunks):
        sums = defaultdict(float)
        for chunk in chunks:
            rows, ends, targets = Samples.of([chunk])
            windows = gather_windows(rows, ends, length).reshape(len(ends), -1)
            augmented = np.column_stack([np.ones(len(ends)), windows, targets])
            sums[chunk["fold"]] += augmented.T @ augmented
        return sums

    packed_df = pack_samples(df, timeline, inputs, fold, length=length)
    return sum_over_partitions(packed_df, compute_partial_grams)
