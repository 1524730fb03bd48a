"""Products of long chains of small matrices, used for hidden Markov model inference.

The product is associative, so it is computed as a pairwise tree reduction. Within a block, this
replaces a per-row loop with a few vectorized operations. The same code then combines the blocks of
a partitioned series (Hassan, Särkkä and García-Fernández, "Temporal Parallelization of Inference
in Hidden Markov Models", 2021). A chain is an array of shape (K, K, n).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Multiplies two batches of matrices. Returns the normalized products and their scale factors.
MatrixProduct = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Vectorizing across lanes only helps with enough lanes to amortize the cost of an array operation.
LANE_STEPS, LEAST_LANES = 8, 64


def sum_product(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multiply probability matrices with the standard product, summing over all paths."""
    product = np.einsum("ijn,jkn->ikn", left, right)
    scale = product.sum(axis=(0, 1))
    return product / scale, scale


def max_sum(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multiply log-probability matrices with the max-plus product, keeping only the best path."""
    product = (left[:, :, None] + right[None]).max(axis=1)
    scale = product.max(axis=(0, 1))
    return product - scale, scale


class MatrixChain:
    """Partial products of a non-empty sequence of matrices, each stored up to a scale factor."""

    def __init__(self, steps: np.ndarray, product: MatrixProduct) -> None:
        self._product = product
        self._levels = [steps]
        self.scales: list[np.ndarray] = []
        while (n := steps.shape[-1]) > 1:
            pairs, scale = product(steps[..., : n - 1 : 2], steps[..., 1::2])
            steps = (
                np.concatenate([pairs, steps[..., -1:]], axis=-1) if n % 2 else pairs
            )
            self._levels.append(steps)
            self.scales.append(scale)

    @property
    def total(self) -> np.ndarray:
        """The product of the whole chain, with `scales` factored out."""
        return self._levels[-1][..., 0]

    def before(self, initial: np.ndarray) -> np.ndarray:
        """For each step, return the row vector `initial` times all earlier steps; shape (K, n)."""
        vectors = np.asarray(initial, dtype=np.float64)[None, :, None]
        for steps in reversed(self._levels[:-1]):
            n = steps.shape[-1]
            vectors = np.repeat(vectors, 2, axis=-1)[..., :n]
            vectors[..., 1::2] = self._product(
                vectors[..., 1::2], steps[..., : n - 1 : 2]
            )[0]
        return vectors[0]

    def after(self, final: np.ndarray) -> np.ndarray:
        """For each step, return all later steps times the column vector `final`; shape (K, n)."""
        vectors = np.asarray(final, dtype=np.float64)[:, None, None]
        for steps in reversed(self._levels[:-1]):
            n = steps.shape[-1]
            vectors = np.repeat(vectors, 2, axis=-1)[..., :n]
            vectors[..., : n - 1 : 2] = self._product(
                steps[..., 1::2], vectors[..., 1::2]
            )[0]
        return vectors[:, 0]


class VectorizedChain:
    """A `sum_product` `MatrixChain` whose steps are row-scaled copies of one transition matrix.

    Step t is `weights[:, t, None] * transitions`, but is never materialized. Lanes of `LANE_STEPS`
    consecutive steps advance in lockstep with one matrix product across all lanes, and only the
    lane totals enter the tree reduction.
    """

    def __init__(self, weights: np.ndarray, transitions: np.ndarray) -> None:
        n_lanes = weights.shape[1] // LANE_STEPS
        lane_weights, remainder = np.hsplit(weights, [n_lanes * LANE_STEPS])
        self._weights = (
            lane_weights.reshape(-1, n_lanes, LANE_STEPS).transpose(2, 0, 1).copy()
        )
        self._moves = transitions
        self._n_lanes = n_lanes
        scales = []
        totals = self._weights[0][:, None] * transitions[..., None]
        for step_weights in self._weights[1:]:
            totals *= step_weights
            totals = transitions.T @ totals
            scales.append(totals.sum(axis=(0, 1)))
            totals *= 1 / scales[-1]
        steps = np.concatenate(
            [totals, remainder[:, None] * transitions[..., None]], axis=-1
        )
        self._chain = MatrixChain(steps, sum_product)
        self.total, self.scales = self._chain.total, scales + self._chain.scales

    def before(self, initial: np.ndarray) -> np.ndarray:
        """See `MatrixChain.before`."""
        boundary_vectors = self._chain.before(initial)
        vectors = np.empty_like(self._weights)
        vectors[0] = boundary_vectors[:, : self._n_lanes]
        for step in range(1, LANE_STEPS):
            propagated = self._moves.T @ (vectors[step - 1] * self._weights[step - 1])
            np.divide(propagated, propagated.sum(axis=0), out=vectors[step])
        return self._in_order(vectors, boundary_vectors)

    def after(self, final: np.ndarray) -> np.ndarray:
        """See `MatrixChain.after`."""
        boundary_vectors = self._chain.after(final)
        vectors = np.empty_like(self._weights)
        vectors[-1] = boundary_vectors[:, : self._n_lanes]
        for step in reversed(range(1, LANE_STEPS)):
            propagated = self._weights[step] * (self._moves @ vectors[step])
            np.divide(propagated, propagated.sum(axis=0), out=vectors[step - 1])
        return self._in_order(vectors, boundary_vectors)

    def _in_order(
        self, vectors: np.ndarray, boundary_vectors: np.ndarray
    ) -> np.ndarray:
        lane_vectors = vectors.transpose(1, 2, 0).reshape(len(boundary_vectors), -1)
        return np.hstack([lane_vectors, boundary_vectors[:, self._n_lanes :]])
