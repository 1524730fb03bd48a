"""Gaussian hidden Markov model and the computations that a task runs on one block of rows.

A block depends on the rest of its series only through its boundary conditions (`edges`): the
forward message for the state of its first row, and the backward message for the state after its
last row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wickline.models.chains import (
    LANE_STEPS,
    LEAST_LANES,
    MatrixChain,
    VectorizedChain,
    max_sum,
    sum_product,
)

# Probability floor, so that even an extreme outlier bar has a nonzero likelihood.
_MIN_PROBABILITY = 1e-100


@dataclass(frozen=True)
class GaussianHmm:
    """Gaussian HMM with K states and D inputs.

    Shapes: start (K), transitions (K, K), means (K, D), covariances (K, D, D).
    """

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_vector(
        cls, vector: np.ndarray, n_states: int, n_inputs: int
    ) -> GaussianHmm:
        """Build a model from flattened parameters. Inverse of `vector`."""
        k, d = n_states, n_inputs
        start, trans, means, covs = np.split(
            np.asarray(vector), np.cumsum([k, k * k, k * d])
        )
        return cls(
            start, trans.reshape(k, k), means.reshape(k, d), covs.reshape(k, d, d)
        )

    @property
    def vector(self) -> np.ndarray:
        """All parameters flattened into one array, with matrices in row-major order."""
        return np.concatenate(
            [self.start, self.transitions, self.means, self.covariances], None
        )

    @property
    def n_states(self) -> int:
        """Number of hidden states."""
        return len(self.start)

    def ranked_by(self, input_index: int) -> GaussianHmm:
        """Relabel the states by their mean of the given input.

        State 1 has the highest mean and state 2 the lowest (state 0 in a two-state model).
        """
        lowest, *middle, highest = np.argsort(self.means[:, input_index], kind="stable")
        order = (
            [middle[0], highest, lowest, *middle[1:]] if middle else [lowest, highest]
        )
        trans = self.transitions[np.ix_(order, order)]
        return GaussianHmm(
            self.start[order], trans, self.means[order], self.covariances[order]
        )

    def transfer(self, rows: np.ndarray) -> np.ndarray:
        """Return a block's transfer matrix as K*K values followed by their log scale factor.

        The matrix holds the block's likelihood by entry state and by the state after its last row.
        """
        emissions, log_offset = self._log_emissions(rows)
        chain = self._chain(np.exp(emissions))
        return np.append(
            chain.total, log_offset + sum(np.log(scale).sum() for scale in chain.scales)
        )

    def link(self, transfers: np.ndarray) -> tuple[np.ndarray, float]:
        """Compute each block's boundary conditions and the log-likelihood of the series.

        `transfers` holds the `transfer` of every block in the series. Boundary conditions consist
        of a first-block flag, a last-block flag, and the forward and backward messages.
        """
        matrices = self._as_chain(transfers[:, :-1])
        index = np.arange(len(transfers))
        chain = MatrixChain(matrices, sum_product)
        forward = chain.before(self._opening)
        backward = chain.after(np.ones(self.n_states))
        log_probs = np.log(np.einsum("in,ijn->n", forward, matrices)) + transfers[:, -1]
        return np.vstack([index == 0, index == index[-1], forward, backward]).T, float(
            log_probs.sum()
        )

    def filtered(self, rows: np.ndarray, edges: np.ndarray | None = None) -> np.ndarray:
        """Return state probabilities (K, n) conditioned only on the series up to each row."""
        initial = self._opening if edges is None else edges[2 : 2 + self.n_states]
        emissions = np.exp(self._log_emissions(rows)[0])
        joint = self._chain(emissions).before(initial) * emissions
        return joint / joint.sum(axis=0)

    def expected_counts(
        self, rows: np.ndarray, edges: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute Baum-Welch sufficient statistics for a block, or a whole series without `edges`.

        The statistics are additive across blocks: the log-likelihood, the initial state posterior
        (K), the expected transition counts (K, K), and for each state the posterior-weighted sum of
        the outer products of (1, row - mean) with itself.
        """
        k, rows = self.n_states, np.asfortranarray(rows)
        edges = (
            np.r_[1, 1, self._opening, np.ones(k)]
            if edges is None
            else np.asarray(edges)
        )
        emissions, log_offset = self._log_emissions(rows)
        emissions = np.exp(emissions)
        chain = self._chain(emissions)
        alpha = chain.before(edges[2:-k]) * emissions
        backward = chain.after(edges[-k:])
        log_likelihood = log_offset + np.log(alpha.sum(axis=0)).sum()

        beta = self._moves @ backward
        alpha /= (alpha * beta).sum(axis=0)
        posterior = alpha * beta
        n_transitions = len(rows) - int(edges[1])
        trans_counts = self._moves * (
            alpha[:, :n_transitions] @ backward[:, :n_transitions].T
        )
        moments = []
        weighted = np.empty((1 + rows.shape[1], len(rows)))
        for responsibilities, mean in zip(posterior, self.means):
            np.subtract(rows.T, mean[:, None], out=weighted[1:])
            weighted[1:] *= np.sqrt(responsibilities, out=weighted[0])
            moments.append(weighted @ weighted.T)
        return np.concatenate(
            [log_likelihood, edges[0] * posterior[:, 0], trans_counts, moments], None
        )

    def no_counts(self) -> np.ndarray:
        """Return all-zero statistics in the layout of `expected_counts`."""
        k, d = self.means.shape
        return np.zeros(1 + k + k * k + k * (d + 1) ** 2)

    def best_transfer(self, rows: np.ndarray) -> np.ndarray:
        """Return a block's K*K Viterbi scores by entry state and the state after its last row."""
        if not len(rows):
            return np.where(np.eye(self.n_states), 0.0, -np.inf).ravel()
        return self._best_chain(self._log_emissions(rows)[0]).total.ravel()

    def best_entries(
        self, transfers: np.ndarray, entry_scores: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each block's entry scores, given the `best_transfer` of all blocks in a series."""
        initial = np.log(self._opening) if entry_scores is None else entry_scores
        return MatrixChain(self._as_chain(transfers), max_sum).before(initial).T

    def best_scores(
        self, rows: np.ndarray, entry_scores: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the Viterbi scores (K, n) of the best path ending in each state at each row."""
        if not len(rows):
            return np.empty((self.n_states, 0))
        emissions, _ = self._log_emissions(rows)
        initial = np.log(self._opening) if entry_scores is None else entry_scores
        return self._best_chain(emissions).before(initial) + emissions

    def entry_after(self, scores: np.ndarray) -> np.ndarray:
        """Return the entry scores of the next row, given the current row's `best_scores`."""
        return (np.asarray(scores)[:, None] + np.log(self._moves)).max(axis=0)

    def best_choices(
        self, rows: np.ndarray, entry_scores: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the Viterbi backpointers: each row's best state for each possible next state.

        Next state K is a sentinel for the end of the series.
        """
        log_trans = np.column_stack([np.log(self._moves), np.zeros(self.n_states)])
        return (
            self.best_scores(rows, entry_scores)[:, :, None] + log_trans[:, None]
        ).argmax(axis=0)

    @cached_property
    def _opening(self) -> np.ndarray:
        return np.maximum(self.start, _MIN_PROBABILITY)

    @cached_property
    def _moves(self) -> np.ndarray:
        return np.maximum(self.transitions, _MIN_PROBABILITY)

    @cached_property
    def _whitening(self) -> tuple[np.ndarray, np.ndarray]:
        chol = np.linalg.cholesky(self.covariances)
        log_normalizers = np.log(
            np.diagonal(chol, axis1=1, axis2=2) * np.sqrt(2 * np.pi)
        ).sum(axis=1)
        return np.linalg.inv(chol), log_normalizers

    def _log_emissions(self, rows: np.ndarray) -> tuple[np.ndarray, float]:
        """Return log-densities (K, n) minus each row's maximum, and the sum of those maxima."""
        inv_chol, log_normalizers = self._whitening
        columns = np.ascontiguousarray(rows.T)
        log_probs = np.empty((self.n_states, len(rows)))
        for state, mean in enumerate(self.means):
            whitened = inv_chol[state] @ (columns - mean[:, None])
            log_probs[state] = (
                -0.5 * np.einsum("dn,dn->n", whitened, whitened)
                - log_normalizers[state]
            )
        row_max = log_probs.max(axis=0)
        log_probs -= row_max
        return log_probs, row_max.sum()

    def _chain(self, emissions: np.ndarray) -> MatrixChain | VectorizedChain:
        if emissions.shape[1] >= LANE_STEPS * LEAST_LANES:
            return VectorizedChain(emissions, self._moves)
        return MatrixChain(emissions[:, None] * self._moves[..., None], sum_product)

    def _best_chain(self, log_emissions: np.ndarray) -> MatrixChain:
        return MatrixChain(
            log_emissions[:, None] + np.log(self._moves)[..., None], max_sum
        )

    def _as_chain(self, matrices: np.ndarray) -> np.ndarray:
        return matrices.T.reshape(self.n_states, self.n_states, -1)


def backtrack(backpointers: np.ndarray, next_state: int | np.ndarray) -> np.ndarray:
    """Trace `backpointers` from the last row. Returns each row's state, followed by `next_state`.

    An array of next states yields one path per column. The backpointers of two adjacent rows can be
    composed, so the rows are halved recursively instead of being visited one at a time.
    """
    n = len(backpointers)
    next_state = np.asarray(next_state)
    path = np.empty((n + 1, next_state.size), np.int64)
    path[n] = next_state
    if n % 2:
        n -= 1
        path[n] = backpointers[n, path[n + 1]]
    if n:
        even_rows = backpointers[:n:2]
        odd_rows = backpointers[1:n:2]
        path[: n + 1 : 2] = backtrack(
            np.take_along_axis(even_rows, odd_rows, 1), path[n]
        )
        path[1:n:2] = np.take_along_axis(odd_rows, path[2 : n + 1 : 2], 1)
    return path.reshape(-1, *next_state.shape)
