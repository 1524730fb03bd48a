"""Prefilter wide rows before a shuffle join using a blocked Bloom filter (Putze et al., 2007).

The filter is a table of 64-bit words. A key's hash selects one word and three of its bits, so
the filter is built with an aggregation and probed with a broadcast join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from wickline.session import BROADCAST_ROWS_KEY, get_setting

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3
# Number of hash bits needed to index a bit in a 64-bit word.
_BIT_INDEX_BITS = 6


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows of `df` whose `key` is in `keys_df` (null-safe), with about 1% false positives.

    `df` is not shuffled, and `keys_df` is read twice. The filter is capped at
    `spark.wickline.broadcastRows` words. Above four keys per word the false positive rate rises,
    but there are never false negatives. Both key columns must have the same type.
    """
    n_words = min(
        1 + keys_df.count() // _KEYS_PER_WORD,
        get_setting(df.sparkSession, BROADCAST_ROWS_KEY),
    )
    *bit_hashes, word_hash = (
        shiftrightunsigned(xxhash64(key), _BIT_INDEX_BITS * n)
        for n in range(_BITS_PER_KEY + 1)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, (bit_hash % 64).cast("int"))
        for bit_hash in bit_hashes
    )
    word_index = word_hash % n_words
    mask = reduce(Column.bitwiseOR, bits)

    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "semi")
