"""Word tokenization, shingling and 64-bit hashing for a single text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_WORD_TRANSLATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_NON_WHITESPACE_TABLE = bytes(not bytes([code]).isspace() for code in range(256))
_PREFIX_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return the start and end offsets of each word produced by `split_on_whitespace`."""
    return find_true_runs(np.frombuffer(text.translate(_NON_WHITESPACE_TABLE), bool))


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and end indices of each maximal run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def hash_words_at_offsets(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Hash the words at `offsets`, ignoring ASCII case, without splitting the text.

    The first and last eight bytes cover most words. Only longer words are hashed individually.
    """
    lowered, (starts, ends) = text.lower() + bytes(8), offsets.T
    lengths = ends - starts
    windows = np.ndarray(len(text), "<u8", lowered, strides=1)
    masks = _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    prefixes = windows[starts] & masks
    suffixes = windows[np.maximum(ends - 8, starts)] & masks
    hashes = mix64(mix64(prefixes + lengths.view(np.uint64) * GOLDEN_GAMMA) + suffixes)
    for index in np.flatnonzero(lengths > 16).tolist():
        hashes[index] = xxh3_64_intdigest(lowered[starts[index] : ends[index]])
    return hashes


def split_alphanumeric(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def shingles(words: Sequence[bytes], size: int) -> set[bytes]:
    """Return the distinct `size`-word shingles. Shorter input yields one, and empty input none."""
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


def hash_shingles(words: Sequence[bytes], size: int) -> np.ndarray:
    """Return one hash per distinct shingle (see `shingles`), in ascending order."""
    hashes = np.sort(hash_windows(hash_words(words), min(size, len(words))))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return one 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of `size` words."""
    if not 0 < size <= len(hashes):
        return hashes[:0]
    return np.convolve(hashes, np.cumprod(np.full(size, GOLDEN_GAMMA)), "valid")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
