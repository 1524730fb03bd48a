"""A regime model with its scaler, and its serialization to and from table rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.models.markov import GaussianHmm

# Matrices are stored in row-major order and in standardized units.
HMM_SCHEMA = """n_states int, start_probs array<double>, transitions array<double>,
    means array<double>, covariances array<double>"""
MODEL_SCHEMA = """model_name string, n_states int, input_means array<double>,
    input_scales array<double>, start_probs array<double>, transitions array<double>,
    means array<double>, covariances array<double>"""

_MAX_MODELS = 1_000


@dataclass(frozen=True)
class RegimeModel:
    """A hidden Markov model over inputs that are standardized as (input - mean) / scale."""

    hmm: GaussianHmm
    input_means: np.ndarray
    input_scales: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> RegimeModel:
        """Deserialize a `MODEL_SCHEMA` row, validating its array lengths."""
        k, d = row["n_states"], len(row["input_means"])
        sizes = {
            "start_probs": k,
            "transitions": k * k,
            "means": k * d,
            "covariances": k * d * d,
        }
        for column, size in (sizes | {"input_scales": d}).items():
            if len(row[column]) != size:
                raise ValueError(
                    f"A regime model with {k} states and {d} inputs needs {size} values in "
                    f"{column}, not {len(row[column])}"
                )
        hmm = GaussianHmm.from_vector(
            np.concatenate([row[column] for column in sizes]), k, d
        )
        return cls(hmm, np.array(row["input_means"]), np.array(row["input_scales"]))

    def to_row(self, name: str) -> dict[str, Any]:
        """Serialize the model to a `MODEL_SCHEMA` row."""
        scaler = {
            "input_means": list(self.input_means),
            "input_scales": list(self.input_scales),
        }
        return {"model_name": name, **scaler, **hmm_to_row(self.hmm)}

    def standardize(self, inputs: np.ndarray) -> np.ndarray:
        """Scale input rows to the standardized units that the HMM expects."""
        return (inputs - self.input_means) / self.input_scales


def hmm_to_row(hmm: GaussianHmm) -> dict[str, Any]:
    """Serialize the HMM parameters to an `HMM_SCHEMA` row."""
    return {
        "n_states": hmm.n_states,
        "start_probs": hmm.start.tolist(),
        "transitions": hmm.transitions.ravel().tolist(),
        "means": hmm.means.ravel().tolist(),
        "covariances": hmm.covariances.ravel().tolist(),
    }


def load_regime_models(models_df: DataFrame, n_inputs: int) -> dict[str, RegimeModel]:
    """Load all models, keyed by name and sorted by state count. Each must take `n_inputs` inputs."""
    rows = models_df.limit(_MAX_MODELS + 1).collect()
    if len(rows) > _MAX_MODELS:
        raise ValueError(
            f"Cannot send more than {_MAX_MODELS} regime models to every task"
        )
    rows.sort(key=lambda row: (row["n_states"], row["model_name"]))
    models = {row["model_name"]: RegimeModel.from_row(row) for row in rows}
    for name, model in models.items():
        if len(model.input_means) != n_inputs:
            raise ValueError(
                f"Model {name} takes {len(model.input_means)} inputs, not {n_inputs}"
            )
    return models


def load_regime_model(models_df: DataFrame, name: str, n_inputs: int) -> RegimeModel:
    """Load a single model by name."""
    models = load_regime_models(models_df.where(col("model_name") == name), n_inputs)
    if not models:
        raise ValueError(f"There is no regime model named {name!r}")
    return models[name]
