"""Slow and obvious versions of what SQL cannot state: one row and one step at a time."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pandas as pd

from tests.comparison import query, stated

SERIES = ["provider", "symbol", "bar_interval"]
INPUTS = ["close_pct_change", "close_volatility_24h", "volume_momentum_24h"]


@cache
def bars_with_inputs(data_dir: str) -> pd.DataFrame:
    """All bars in time order, indexed by row_id, with the model inputs and `oi_available`."""
    bars = stated(data_dir, "flagged_bars").to_pandas()
    inputs = stated(data_dir, "model_inputs").to_pandas()
    return bars.merge(inputs).sort_values(["start_time", "row_id"]).set_index("row_id")


def each_series(
    data_dir: str, usable_only: bool = False
) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """The key and the ordered bars of every series."""
    bars = bars_with_inputs(data_dir)
    return iter((bars[bars.usable] if usable_only else bars).groupby(SERIES))


def windows_of(
    bars: pd.DataFrame, names: Sequence[str] = INPUTS, length: int = 24
) -> Iterator[tuple[int, np.ndarray, float]]:
    """The row_id, window and previous close of each bar whose predecessors have all inputs."""
    inputs = bars[list(names)].to_numpy(float)
    closes = bars.close.to_numpy()
    for end in range(length, len(bars)):
        if not np.isnan(inputs[end - length : end]).any():
            yield bars.index[end], inputs[end - length : end], closes[end - 1]


class Hmm:
    """A Gaussian hidden Markov model from a stored row, computed in logarithms."""

    def __init__(self, row: Mapping) -> None:
        k = row["n_states"]
        self.shift = np.array(row["input_means"])
        self.scale = np.array(row["input_scales"])
        self.start = np.array(row["start_probs"])
        self.transitions = np.reshape(row["transitions"], (k, k))
        self.means = np.reshape(row["means"], (k, -1))
        self.covariances = np.reshape(row["covariances"], (k, len(self.shift), -1))

    @classmethod
    def stored(cls, data_dir: str) -> dict[str, Hmm]:
        """The models of the raw table, by name."""
        rows = query(data_dir, "SELECT * FROM regime_models").to_pylist()
        return {row["model_name"]: cls(row) for row in rows}

    def logs(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The logarithms of the start, transition and (rows by states) emission probabilities."""
        densities = []
        for mean, covariance in zip(self.means, self.covariances):
            gaps = (raw - self.shift) / self.scale - mean
            distances = (gaps * np.linalg.solve(covariance, gaps.T).T).sum(axis=1)
            densities.append(
                -(distances + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
            )
        with np.errstate(divide="ignore"):
            return np.log(self.start), np.log(self.transitions), np.transpose(densities)

    def forward(self, raw: np.ndarray, scaled: bool = False) -> np.ndarray:
        """The joint log-probability of each row's state and the rows up to it.

        `scaled` drops a constant per row, so that extreme rows cost later ones no precision.
        """
        start, moves, emitted = self.logs(raw)
        emitted -= emitted.max(axis=1, keepdims=True) if scaled else 0
        alpha = [start + emitted[0]]
        for row in emitted[1:]:
            alpha.append(np.logaddexp.reduce(alpha[-1][:, None] + moves, axis=0) + row)
        return np.array(alpha)

    def log_likelihood(self, raw: np.ndarray) -> float:
        """The log-density of a sequence."""
        return np.logaddexp.reduce(self.forward(raw)[-1])

    def best_path(self, raw: np.ndarray) -> list[int]:
        """The Viterbi path."""
        if not len(raw):
            return []
        start, moves, emitted = self.logs(raw)
        scores, pointers = start + emitted[0], []
        for row in emitted[1:]:
            options = scores[:, None] + moves
            pointers.append(options.argmax(axis=0))
            scores = options.max(axis=0) + (row - row.max())
        path = [scores.argmax()]
        for pointer in reversed(pointers):
            path.append(pointer[path[-1]])
        return path[::-1]

    def path_ends(self, raw: np.ndarray) -> list[int]:
        """For each row, the last state of the Viterbi path of the rows up to it."""
        start, moves, emitted = self.logs(raw)
        ends, entering = [], start
        for row in emitted - emitted.max(axis=1, keepdims=True):
            ends.append((entering + row).argmax())
            entering = ((entering + row)[:, None] + moves).max(axis=0)
        return ends

    def reestimate(self, sequences: list[np.ndarray]) -> None:
        """One plain Baum-Welch step."""
        firsts, pairs, weights = [], 0, []
        for raw in sequences:
            start, moves, emitted = self.logs(raw)
            emitted -= emitted.max(axis=1, keepdims=True)
            alpha, beta = [_log_shares(start + emitted[0])], [np.zeros(len(start))]
            for earlier, later in zip(emitted[1:], emitted[:0:-1]):
                reached = np.logaddexp.reduce(alpha[-1][:, None] + moves, axis=0)
                alpha.append(_log_shares(reached + earlier))
                beta.insert(
                    0, _log_shares(np.logaddexp.reduce(moves + later + beta[0], axis=1))
                )
            posterior = [np.exp(_log_shares(a + b)) for a, b in zip(alpha, beta)]
            for a, row, b in zip(alpha, emitted[1:], beta[1:]):
                pairs = pairs + np.exp(_log_shares(a[:, None] + moves + row + b))
            firsts.append(posterior[0])
            weights += posterior
        rows, weights = (
            np.concatenate(sequences) - self.shift
        ) / self.scale, np.transpose(weights)
        self.start = np.mean(firsts, axis=0)
        self.transitions = pairs / pairs.sum(axis=1, keepdims=True)
        self.means = np.array([np.average(rows, axis=0, weights=w) for w in weights])
        self.covariances = np.array(
            [np.cov(rows.T, aweights=w, bias=True) for w in weights]
        )


def single_gaussian_log_likelihood(
    rows: np.ndarray, least_variance: float = 0.0
) -> float:
    """What the best Gaussian achieves on standardized rows."""
    variances = np.linalg.eigvalsh(np.cov(rows.T, bias=True))
    floored = np.maximum(variances, least_variance)
    return -len(rows) / 2 * (np.log(2 * np.pi * floored) + variances / floored).sum()


def network_layers(tensors: list[dict], name: str) -> list[tuple[str, dict]]:
    """The kind and tensors of each layer of a stored network."""
    layers = {}
    for row in tensors:
        if row["network"] == name:
            _, found = layers.setdefault(row["layer_no"], (row["layer_kind"], {}))
            found[row["tensor"]] = np.reshape(row["weights"], row["shape"])
    return [layers[number] for number in sorted(layers)]


def network_outputs(layers: list[tuple[str, dict]], windows: np.ndarray) -> np.ndarray:
    """The output for (windows, steps, inputs). Every layer sees every step; the last one counts."""
    x = windows
    for kind, t in layers:
        if kind == "scale":
            x = (x - t["mean"]) / t["scale"]
        elif kind == "norm":
            x = (
                t["gamma"] * (x - t["mean"]) / np.sqrt(t["variance"] + 0.001)
                + t["beta"]
            )
        elif kind == "lstm":
            x = _lstm(t, x)
        else:
            x = x @ t["kernel"] + t["bias"]
            x = np.maximum(x, 0) if kind == "relu" else x
    return x[:, -1, 0]


def network_forecasts(data_dir: str, layers: list[tuple[str, dict]]) -> pd.Series:
    """The forecast of every bar by row_id, NaN without a complete window."""
    return forecasts_of(bars_with_inputs(data_dir), layers)


def forecasts_of(
    bars: pd.DataFrame,
    layers: list[tuple[str, dict]],
    names: Sequence[str] = INPUTS,
    length: int = 24,
) -> pd.Series:
    """The same for any bars in time order, indexed by row_id."""
    samples = [
        one for _, own in bars.groupby(SERIES) for one in windows_of(own, names, length)
    ]
    ids, windows, closes = map(np.array, zip(*samples))
    forecasts = pd.Series(closes * (1 + network_outputs(layers, windows) / 100), ids)
    return forecasts.reindex(bars.index).sort_index()


def _lstm(t: dict, x: np.ndarray) -> np.ndarray:
    def sigmoid(z):
        return (1 + np.tanh(z / 2)) / 2

    hidden = cell = np.zeros((len(x), len(t["recurrent"])))
    steps = []
    for step in range(x.shape[1]):
        i, f, g, o = np.hsplit(
            x[:, step] @ t["kernel"] + hidden @ t["recurrent"] + t["bias"], 4
        )
        cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
        hidden = sigmoid(o) * np.tanh(cell)
        steps.append(hidden)
    return np.stack(steps, axis=1)


def _log_shares(logs: np.ndarray) -> np.ndarray:
    return logs - np.logaddexp.reduce(logs, axis=None)
