"""Count n-grams using stripes (Lin and Dyer, 2010), which map a prefix to its next-word counts.

The end of a text segment also counts as a next word, so a stripe's total equals the frequency of
its prefix, and the total for the empty prefix equals the word count.

1. Each task converts its blocks of text to stripes and emits one batch per target partition.
2. If there are too many partitions to send a batch to each, stripes go through intermediate
   shuffles in which each receiver serves a range of partitions. This keeps batches large
   regardless of corpus size.
3. Each partition's stripes are summed element-wise. Infrequent words are pruned from the merged
   stripes and infrequent prefixes are dropped entirely, so little data returns to Spark.

A hot prefix such as 'the' would far exceed the size of a partition. Its stripe is split into slices
by the hash of the next word, and the slices go to different partitions. Hot prefixes are estimated
from a random sample of words. Sampling affects only the partitioning, never the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nvl

from wickline.llm.tasks import map_blocks, sanitize_utf8
from wickline.llm.words import mix64, hash_words
from wickline.sources.scratch import ScratchDirectory

UNDETERMINED = "und"
# Characters that end a text segment. All are normalized to the first one.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"

_END_MARKER = SEGMENT_DELIMITERS[0]
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (ascii_lowercase + _END_MARKER * len(SEGMENT_DELIMITERS)).encode(),
)
_BLOCK_BYTES = 2**21
_MAX_BATCHES_PER_SENDER = 1024
_MAX_TASKS = 2**17
_BATCH_SCHEMA = "receiver int, stripes binary"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
    "column_encoding": {
        "key": "DELTA_BYTE_ARRAY",
        "counter.key_value.key": "DELTA_LENGTH_BYTE_ARRAY",
    },
}
_MARKS_PER_PART, _MARKS_PER_SLICE = 128, 16
# Caps the size of the hot prefix broadcast, which takes 16 bytes per prefix.
_MAX_SPLIT_PREFIXES = 2**22


def build_merged_stripes(
    docs: DataFrame,
    max_n: int,
    min_count: int,
    words_per_partition: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return stripes for n-grams of up to `max_n` words: `lang`, `prefix`, `total`, `extensions`.

    `extensions` maps each word that follows the prefix at least `min_count` times to its count.
    A hot prefix can span several rows, with disjoint words and totals that must be summed. A prefix
    below `min_count` may be omitted. Each merge task handles the stripes of about
    `words_per_partition` words.
    """
    texts = docs.select(
        nvl(sanitize_utf8(), lit("")).cast("binary").alias("text"),
        nvl(sanitize_utf8("lang"), lit(UNDETERMINED)).alias("lang"),
    )
    plan = _plan_partitions(texts, max_n, words_per_partition, scratch)
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(tuple(plan))

    n_hops = max(1, math.ceil(math.log(plan.n_parts, _MAX_BATCHES_PER_SENDER)))
    fan_out = math.ceil(plan.n_parts ** (1 / n_hops))
    first_span, *later_spans = (fan_out**hop for hop in reversed(range(n_hops)))

    def build_batches(rows: Sequence[tuple]) -> list[pa.RecordBatch]:
        block = _TokenBlock(rows)
        local_plan = _PartitionPlan(*broadcast_plan.value)
        levels = islice(block.levels(block.starts), max_n)
        stripes = [_build_stripes(level, block, local_plan) for level in levels]
        sender = TaskContext.get().partitionId() + int(block.hashes.sum())
        return _batch_stripes(
            pa.concat_tables(stripes), sender, first_span
        ).to_batches()

    def make_rebatcher(span: int) -> Callable[[tuple, pa.Table], pa.Table]:
        return lambda key, batches: _batch_stripes(
            _deserialize_stripes(batches), key[0].as_py(), span
        )

    def group_by_receiver(batches: DataFrame) -> GroupedData:
        n_tasks = min(plan.n_parts, _MAX_TASKS)
        return batches.repartitionById(n_tasks, "receiver").groupBy("receiver")

    def merge_batches(batches: pa.Table) -> pa.Table:
        return _merged(_deserialize_stripes(batches), min_count)

    batches = map_blocks(texts, build_batches, _BATCH_SCHEMA, _BLOCK_BYTES)
    for span in later_spans:
        batches = group_by_receiver(batches).applyInArrow(
            make_rebatcher(span), _BATCH_SCHEMA
        )
    schema = "key string, total long, extensions map<string, long>"
    prefix_expr = r"substring_index(key, '\n', -1)"
    merged_stripes = (
        group_by_receiver(batches)
        .applyInArrow(merge_batches, schema)
        .selectExpr(
            f"left(key, length(key) - length({prefix_expr}) - 1) as lang",
            f"substr({prefix_expr}, 2) as prefix",
            "total",
            "extensions",
        )
    )
    return scratch.keep(merged_stripes)


class _PartitionPlan(NamedTuple):
    """The partition count, the sorted hashes of the hot prefixes, and the slice count of each."""

    n_parts: int
    hashes: np.ndarray
    n_slices: np.ndarray

    def slices_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones_like(hashes)
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return np.where(self.hashes[indices] == hashes, self.n_slices[indices], 1)


class _PrefixLevel(NamedTuple):
    """Stripes for all prefixes of one length. Entries are sorted by prefix index (`owners`)."""

    keys: pa.Array
    hashes: np.ndarray
    owners: np.ndarray
    words: np.ndarray
    counts: np.ndarray


class _TokenBlock:
    """A block of texts encoded as one array of token ids, with an end marker after each segment."""

    def __init__(self, rows: Sequence[tuple[bytes, str]]) -> None:
        end = _END_MARKER.encode()
        normalized = (
            (text.translate(_NORMALIZATION_TABLE) + end).replace(end, b" %s " % end)
            for text, _ in rows
        )
        tokens = pc.ascii_split_whitespace(
            pa.array(map(bytes.strip, normalized), pa.string())
        )
        words = tokens.flatten().dictionary_encode()
        self.words = words.dictionary
        self.codes = words.indices.to_numpy()
        self.hashes = _hash_words(self.words)
        self.starts = np.flatnonzero(self.codes != self.codes[-1])
        # Key format: language, newline, then each word preceded by a space. Words never contain
        # either separator.
        self._roots = pa.array(f"{lang}\n" for _, lang in rows).dictionary_encode()
        self._root_of = np.repeat(
            self._roots.indices.to_numpy(), tokens.value_lengths().to_numpy()
        )

    def levels(self, starts: np.ndarray) -> Iterator[_PrefixLevel]:
        """Yield stripes for the n-grams beginning at `starts`, for prefix lengths 0, 1, 2, ..."""
        keys, positions = self._roots.dictionary, starts
        hashes = _hash_words(keys)
        prefix_ids = self._root_of[starts].astype(np.int64)
        while True:
            next_codes = self.codes[positions]
            entries, next_prefix_ids, counts = np.unique(
                prefix_ids * len(self.words) + next_codes,
                return_inverse=True,
                return_counts=True,
            )
            entry_prefix_ids, word_ids = np.divmod(entries, len(self.words))
            yield _PrefixLevel(keys, hashes, entry_prefix_ids, word_ids, counts)
            keys = pc.binary_join_element_wise(
                keys.take(entry_prefix_ids), self.words.take(word_ids), " "
            )
            hashes = mix64(hashes[entry_prefix_ids] + self.hashes[word_ids])
            in_segment = next_codes != self.codes[-1]
            prefix_ids = next_prefix_ids[in_segment]
            positions = positions[in_segment] + 1


def _hash_words(words: pa.Array) -> np.ndarray:
    return hash_words(words.cast(pa.binary()).to_numpy(zero_copy_only=False))


def _plan_partitions(
    texts: DataFrame, max_n: int, words_per_partition: int, scratch: ScratchDirectory
) -> _PartitionPlan:
    """Choose partition and slice counts from the prefixes starting at randomly sampled words."""

    def sample_prefixes(rows: Sequence[tuple]) -> Iterator[pa.RecordBatch]:
        block = _TokenBlock(rows)
        draws = np.random.default_rng(block.hashes.sum()).random(len(block.starts))
        sampled_starts = block.starts[draws * words_per_partition < _MARKS_PER_PART]
        for level in islice(block.levels(sampled_starts), max_n):
            yield pa.record_batch(
                [level.hashes[level.owners].view(np.int64), level.counts], column_names
            )

    column_names = ["hash", "n"]
    samples = map_blocks(texts, sample_prefixes, "hash long, n long", _BLOCK_BYTES)
    samples = scratch.keep(samples.groupBy("hash").agg(F.sum("n").alias("n")))
    n_samples = samples.selectExpr("nvl(sum(n), 0)").first()[0]
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_samples / (max_n * _MARKS_PER_PART)))
    hot_prefixes = samples.where(col("n") > _MARKS_PER_SLICE).orderBy(desc("n"))
    hashes, counts = map(
        np.asarray, hot_prefixes.limit(_MAX_SPLIT_PREFIXES).toArrow().columns
    )
    order = np.argsort(hashes.view(np.uint64))
    n_slices = np.minimum(-(-counts // _MARKS_PER_SLICE), n_partitions)
    return _PartitionPlan(
        n_partitions, hashes[order].view(np.uint64), n_slices[order].view(np.uint64)
    )


def _build_stripes(
    level: _PrefixLevel, block: _TokenBlock, plan: _PartitionPlan
) -> pa.Table:
    """Return one row per stripe or slice, with its target partition in `part`."""
    n_slices = plan.slices_of(level.hashes)
    slice_ids = block.hashes[level.words] % n_slices[level.owners]
    partition_ids = (level.hashes[level.owners] + slice_ids) % np.uint64(plan.n_parts)
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(plan.n_parts)), kind="stable"
    )
    partition_ids = partition_ids[order].view(np.int64)
    prefix_ids = level.owners[order]
    starts = np.flatnonzero(
        np.diff(partition_ids, prepend=-1) | np.diff(prefix_ids, prepend=-1)
    )
    partition_ids = partition_ids[starts]
    prefix_ids = prefix_ids[starts]
    counters = _build_map_array(
        starts, block.words.take(level.words[order]), level.counts[order], pa.int32()
    )
    columns = [
        level.keys.take(prefix_ids),
        n_slices[prefix_ids] > 1,
        counters,
        partition_ids.astype(np.int32),
    ]
    return pa.table(columns, names=["key", "is_slice", "counter", "part"])


def _batch_stripes(stripes: pa.Table, sender: int, span: int) -> pa.Table:
    """Build one compressed batch per range of `span` partitions, for a receiver in that range.

    Most stripes contain a single word, so shuffling them as separate rows would be mostly overhead.
    """
    receivers = stripes["part"].to_numpy() // span * span + sender % span
    order = np.argsort(receivers, kind="stable")
    stripes, receivers = stripes.take(order), receivers[order]
    boundaries = np.flatnonzero(np.diff(receivers, prepend=-1, append=-1))
    payloads = (
        _serialize_stripes(stripes[start:end])
        for start, end in pairwise(boundaries.tolist())
    )
    return pa.table(
        {
            "receiver": receivers[boundaries[:-1]],
            "stripes": pa.array(payloads, pa.binary()),
        }
    )


def _serialize_stripes(stripes: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(stripes, sink, **_PARQUET_OPTIONS)
    return sink.getvalue().to_pybytes()


def _deserialize_stripes(batches: pa.Table) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(batch.as_buffer()))
        for batch in batches["stripes"]
    )
    stripes = pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()
    # Arrow's pool would retain the freed chunks' memory, which later NumPy allocations can't reuse.
    pa.default_memory_pool().release_unused()
    return stripes


def _merged(stripes: pa.Table, min_count: int) -> pa.Table:
    """Sum stripes by key, pruning counts below `min_count`.

    Slices are always kept, however small, because they contribute to their prefix's total.
    """
    keys, is_slice, counters, _ = (column.chunk(0) for column in stripes.columns)
    keys = keys.dictionary_encode()
    prefix_ids = np.repeat(keys.indices.to_numpy(), np.diff(counters.offsets))
    totals = np.bincount(prefix_ids, counters.items).astype(np.int64)
    is_frequent = totals >= min_count
    retained_ids = np.union1d(
        np.flatnonzero(is_frequent), keys.indices.filter(is_slice)
    )

    entries = pa.table(
        {"owner": prefix_ids, "word": counters.keys, "n": counters.items}
    )
    by_word = entries.filter(is_frequent[prefix_ids]).group_by(
        ["owner", "word"], use_threads=False
    )
    sums = by_word.aggregate([("n", "sum")])
    is_word = pc.not_equal(sums["word"], _END_MARKER)
    frequent = sums.filter(pc.and_(is_word, pc.greater_equal(sums["n_sum"], min_count)))
    frequent = frequent.sort_by("owner")
    starts = np.searchsorted(frequent["owner"].to_numpy(), retained_ids)
    counts = frequent["n_sum"].to_numpy()
    extensions = _build_map_array(
        starts, frequent["word"].combine_chunks(), counts, pa.int64()
    )
    return pa.table(
        {
            "key": keys.dictionary.take(retained_ids),
            "total": totals[retained_ids],
            "extensions": extensions,
        }
    )


def _build_map_array(
    starts: np.ndarray, words: pa.Array, counts: np.ndarray, value_type: pa.DataType
) -> pa.Array:
    offsets = pa.array(np.append(starts, len(words)), pa.int32())
    return pa.MapArray.from_arrays(offsets, words, pa.array(counts, value_type))
