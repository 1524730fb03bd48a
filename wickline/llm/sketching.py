"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from wickline.llm.words import GOLDEN_GAMMA, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40
_BIN_BITS = 64 - _VALUE_BITS
_MAX_BINS = 256


def sketch(elements: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty set of hashes.

    Two sketches match in a given bin with probability equal to the sets' Jaccard similarity.

    In round r, each element draws a value in [r, r + 1) and a bin, and each bin keeps its minimum.
    The bin is random for the first `n_bins` rounds; in round `n_bins` + j all elements go to bin j,
    so even a singleton set fills every bin. Later rounds cannot change a filled bin, so the loop
    exits once all bins are filled, after O(n + n_bins log n_bins) draws. The fraction of matching
    bins satisfies Chernoff bounds, as it would with independent permutations.
    """
    bins = np.full(n_bins, _EMPTY_BIN)
    rounds_per_batch = math.ceil(n_bins * (math.log(n_bins) + 2) / len(elements))
    for start in range(0, 2 * n_bins, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * n_bins), dtype=np.uint64
        )[:, None]
        draws = mix64(elements + rounds * GOLDEN_GAMMA)
        bin_indices = ((draws >> _VALUE_BITS) * n_bins) >> _BIN_BITS
        if start + rounds_per_batch > n_bins:
            bin_indices = np.where(rounds < n_bins, bin_indices, rounds - n_bins)
        values = (rounds << _VALUE_BITS) | (draws & (2**_VALUE_BITS - 1))
        np.minimum.at(bins, bin_indices.ravel().view(np.int64), values.ravel())
        if bins.max() != _EMPTY_BIN:
            break
    return bins


@dataclass(frozen=True)
class LshBanding:
    """LSH band parameters. Two sets are a candidate pair if all bins match in at least one band."""

    n_bands: int
    band_size: int

    @classmethod
    def for_recall(cls, similarity: float, miss_rate: float) -> LshBanding:
        """Return the most selective banding missing at most `miss_rate` of pairs at `similarity`."""
        for band_size in range(16, 0, -1):
            mismatch_prob = 1 - similarity**band_size
            if mismatch_prob ** (_MAX_BINS // band_size) <= miss_rate:
                break
        n_bands = (
            math.ceil(math.log(miss_rate) / math.log(mismatch_prob))
            if mismatch_prob
            else 1
        )
        return cls(n_bands, band_size)

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per band of the set's sketch, or no keys for an empty set."""
        if not len(elements):
            return np.empty(0, np.int64)
        n_bins = self.n_bands * self.band_size
        bin_hashes = mix64(
            sketch(elements, n_bins) + np.arange(n_bins, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return bin_hashes.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)
