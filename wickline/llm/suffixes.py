"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

# A 63-bit sort key must fit a position and at least two bucket pointers.
_KEY_BITS = 63
MAX_INPUT_BYTES = 2 ** (_KEY_BITS // 3) - 1


def pack_ngrams(data: bytes, n_bytes: int, width: int = 1) -> np.ndarray:
    """Pack the `n_bytes` (at most 8) from each symbol into a zero-padded, order-preserving integer."""
    words = np.ndarray(len(data) // width, ">u8", data + bytes(8), strides=width)
    return words.astype(np.uint64) >> (64 - 8 * n_bytes)


def sort_suffixes(
    data: bytes, depth: int, width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted to `depth` symbols, and each suffix's bucket pointer.

    Symbols are `width` bytes wide (1 to 5). A bucket is a range of suffixes that compare equal so
    far, and a suffix's pointer is the end of its bucket. Suffixes are initially bucketed by q-gram.
    Each refinement pass sorts every bucket by the pointers at later offsets, then updates the
    pointers. The next pass reuses those updates, so its offsets can be as far apart as the depth
    already sorted. Singleton buckets need no further refinement. On return, two suffixes of at
    least `depth` symbols share a pointer if and only if their first `depth` symbols are equal.
    """
    if len(data) > MAX_INPUT_BYTES:
        raise ValueError(
            f"A block holds at most {MAX_INPUT_BYTES} bytes, not {len(data)}"
        )
    n_symbols = len(data) // width
    index_bits = n_symbols.bit_length() or 1
    suffix_array = np.arange(n_symbols)
    pointers = np.zeros(n_symbols + depth, np.int64)

    def split_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes at `indices` by key and return the indices that still share a bucket."""
        packed = np.sort((keys << index_bits) | suffix_array[indices])
        suffix_array[indices] = suffixes = packed & (2**index_bits - 1)
        bucket_ends = np.flatnonzero(np.diff(packed >> index_bits, append=-1))
        bucket_sizes = np.diff(bucket_ends, prepend=-1)
        pointers[suffixes] = np.repeat(indices[bucket_ends] + 1, bucket_sizes)
        return indices[np.repeat(bucket_sizes > 1, bucket_sizes)]

    def refine_buckets(indices: np.ndarray, sorted_depth: int) -> None:
        if len(indices) and sorted_depth < depth:
            suffixes = suffix_array[indices]
            next_depth = sorted_depth
            keys = pointers[suffixes]
            for _ in range(_KEY_BITS // index_bits - 2):
                next_depth = min(next_depth + sorted_depth, depth)
                keys = (keys << index_bits) | pointers[next_depth - sorted_depth :][
                    suffixes
                ]
            refine_buckets(split_buckets(indices, keys), next_depth)

    q = min((_KEY_BITS - index_bits) // (8 * width), depth)
    refine_buckets(
        split_buckets(
            np.arange(n_symbols), pack_ngrams(data, q * width, width).view(np.int64)
        ),
        q,
    )
    return suffix_array, pointers[:n_symbols]
