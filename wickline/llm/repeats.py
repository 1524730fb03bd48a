"""Exact substring deduplication: remove long byte strings that repeat in a corpus, by suffix sorting.

A window is the substring of `length` bytes at a given offset. Sorting all suffixes of a corpus
would shuffle several integers per byte, so the suffix array is built in independent partitions:

1. Each window has a core, a substring chosen by content alone (it starts at the window's
   minimizer). Equal windows have equal cores. Adjacent windows usually share a core, and are
   shuffled together as one segment.
2. A segment whose core occurs once in the corpus has no duplicates, so its bytes are not shuffled.
3. The remaining segments are deduplicated with a count and partitioned by core. The segments of an
   oversized core are split again with longer cores, until each group fits in a block.
4. Bucket-pointer refinement sorts the suffixes of each block to depth `length`. A window is unique
   if it is the only one in its bucket and its segment has a count of 1.

Only unique windows are emitted, and each belongs to one document, so no join is keyed on a frequent
string. Hashes are used only for partitioning; equality is checked on the bytes.

Passages of short words can fall below the byte threshold. The same steps therefore run a second
time, with each word encoded as one symbol, to find passages shared between documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit
from xxhash import xxh3_64_intdigest

from wickline.llm.ranges import Range, merge_ranges, complement_ranges
from wickline.llm.suffixes import MAX_INPUT_BYTES, pack_ngrams, sort_suffixes
from wickline.llm.tasks import Rows, map_rows, text_bytes
from wickline.llm.words import (
    GOLDEN_GAMMA,
    hash_words_at_offsets,
    find_true_runs,
    hash_windows,
    find_word_offsets,
)
from wickline.operators.lookup import lookup_join, salted_join
from wickline.session import materialize
from wickline.sources.scratch import ScratchDirectory

# `version` is the text hash, which distinguishes rows with duplicate or null ids.
_ROW_KEYS = ["id", "version"]
_RANGES_SCHEMA = "id long, version long, start int, end int"
_SEGMENTS_SCHEMA = "core long, bytes binary, n long, id long, version long, start int"
_RESULT_SCHEMA = """doc_id long, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>,
    kept binary, n_shared_words long, shared array<struct<start: int, end: int>>"""
# Sentinel for the end of a text's last window, because Spark cannot compute that offset in words.
_MAX_OFFSET = 2**31 - 1
_WORD_SYMBOL_BYTES = 5
_SEGMENT_BATCH_SIZE = 2**18
# Small blocks have shorter pointers, so more fit in a sort key and sorting takes fewer rounds.
_SORT_BATCH_SIZE = 2**13


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    block_bytes: int = 2**18,
    passage_words: int | None = 51,
) -> DataFrame:
    """Remove duplicate substrings, returning one row per document.

    The result has `doc_id`, `n_bytes`, `n_removed`, `spans` and `kept`. A byte of the UTF-8 text is
    removed if it is part of a `length`-byte substring that also occurs at another offset, in the
    same document or another. All occurrences are removed, including overlapping ones, and
    duplicates are detected on the original input. `spans` holds the maximal removed byte ranges.
    `kept` holds the remaining bytes, as binary because a span can end inside a character.
    `block_bytes` limits how much a task sorts at once and does not affect the result.

    `n_shared_words` and `shared` give the word count and byte ranges covered by sequences of
    `passage_words` words that also occur in another document. Words are split on ASCII whitespace
    and compared by a 40-bit hash, ignoring ASCII case. Pass None to skip passage detection.

    Null text is treated as empty, and texts are never truncated. Ids may be duplicated or null.
    Rows with the same id and text count as duplicates for byte removal, but as one document for
    passage detection. Other columns are ignored, and empty input produces empty output.
    """
    byte_cutter = _Segmenter.of(length)
    word_cutter = (
        None if passage_words is None else _Segmenter.of(passage_words, of_words=True)
    )
    cutters = {"singles": byte_cutter} | (
        {"unshared": word_cutter} if word_cutter else {}
    )
    for cutter in cutters.values():
        if (
            not 1
            <= 2 * cutter.length * cutter.width
            <= block_bytes
            <= MAX_INPUT_BYTES // 2
        ):
            raise ValueError(
                f"block_bytes must hold two windows, and at most {MAX_INPUT_BYTES // 2}"
            )
    texts_df = docs.select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    ).selectExpr("nvl(doc_id, -1) as id", "xxhash64(text) as version", "doc_id", "text")
    range_dfs = [
        _find_unique_ranges(texts_df, cutter, block_bytes).withColumnRenamed(
            "singles", name
        )
        for name, cutter in cutters.items()
    ]
    unique_ranges_df = reduce(
        partial(DataFrame.join, on=_ROW_KEYS, how="full"), range_dfs
    )
    joined_df = salted_join(
        texts_df, unique_ranges_df.hint("shuffle_hash"), _ROW_KEYS, "left"
    )

    def deduplicate_texts(rows: Rows) -> Iterator[tuple]:
        for doc_id, text, *range_lists in rows:
            unique_ranges, *unshared = (
                [tuple(span.values()) for span in ranges or ()]
                for ranges in range_lists
            )
            shared = (
                _find_shared_passages(text, *unshared, passage_words)
                if unshared
                else (0, [])
            )
            yield doc_id, len(text), *_remove_repeated_bytes(
                text, unique_ranges, length
            ), *shared

    return map_rows(
        joined_df.select("doc_id", "text", *cutters), deduplicate_texts, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Segmenter:
    """Split symbols into segments. A core starts at the minimizer of the first `n_choices` n-grams.

    A byte window is unique if it occurs once. With `of_words`, a window is unique if it occurs in
    only one document, and at least one of its offsets is reported.
    """

    length: int
    n_choices: int
    of_words: bool

    @classmethod
    def of(cls, length: int, of_words: bool = False) -> _Segmenter:
        return cls(length, max(1, length * 4 // 5), of_words)

    @property
    def width(self) -> int:
        return _WORD_SYMBOL_BYTES if self.of_words else 1

    def symbols(self, text: bytes) -> bytes:
        if not self.of_words:
            return text
        hashes = hash_words_at_offsets(text, find_word_offsets(text))
        return hashes.view(np.uint8).reshape(-1, 8)[:, : self.width].tobytes()

    def cores(self, data: bytes, window_range: Range) -> Iterator[tuple[int, int, int]]:
        """Yield (core hash, start window, end window) for each segment in `window_range`."""
        width = self.width
        core_bytes = (self.length - self.n_choices + 1) * width
        for batch_start in range(*window_range, _SEGMENT_BATCH_SIZE):
            n_windows = min(_SEGMENT_BATCH_SIZE, window_range[1] - batch_start)
            batch = data[
                batch_start
                * width : (batch_start + n_windows + self.length - 1)
                * width
            ]
            hashes = (pack_ngrams(batch, min(8, core_bytes), width) + 1) * GOLDEN_GAMMA
            minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
            covered = 1
            while covered < self.n_choices:
                step = min(covered, self.n_choices - covered)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            anchors = minimizers[:n_windows].astype(np.uint32)
            bounds = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
                n_windows,
            ]
            for offset, start, end in zip(
                (anchors[bounds[:-1]] * width).tolist(), bounds, bounds[1:]
            ):
                core = xxh3_64_intdigest(batch[offset : offset + core_bytes]) - 2**63
                yield core, batch_start + start, batch_start + end

    def segments(
        self, data: bytes, window_ranges: Iterable[Range]
    ) -> Iterator[tuple[int, bytes, int, int]]:
        """Return (core, bytes, count, start of one occurrence) for each distinct segment."""
        counts, starts, width = Counter(), {}, self.width
        for window_range in window_ranges:
            for core, start, end in self.cores(data, window_range):
                segment = core, data[start * width : (end + self.length - 1) * width]
                counts[segment] = 1 if self.of_words else counts[segment] + 1
                starts[segment] = start
        return ((*segment, n, starts[segment]) for segment, n in counts.items())

    def copies(self) -> Column:
        """Aggregate the counts of identical segments. Only whether the result exceeds 1 matters."""
        if not self.of_words:
            return F.sum("n")
        return expr("max(n) + int(min(id) < max(id) or min(version) < max(version))")

    def n_windows(self, data: bytes) -> int:
        return len(data) // self.width - self.length + 1


def _find_unique_ranges(
    texts_df: DataFrame, cutter: _Segmenter, block_bytes: int
) -> DataFrame:
    """Return the ranges of unique windows as `singles`, for each document that has any."""
    with ScratchDirectory(texts_df.sparkSession, "repeats") as scratch:
        long_texts_df = texts_df.where(F.length("text") >= cutter.length).drop("doc_id")
        unique_cores_df = scratch.keep(
            _collect_ranges_by_document(_find_unique_core_ranges(long_texts_df, cutter))
        )
        segments = _remaining_segments(long_texts_df, unique_cores_df, cutter)
        blocks_df = _split_oversized_groups(segments, cutter, block_bytes, scratch)
        unique_windows_df = map_rows(
            blocks_df.repartition("core").sortWithinPartitions("core"),
            partial(_find_unique_windows, cutter=cutter),
            _RANGES_SCHEMA,
        )
        ranges_df = unique_cores_df.selectExpr(*_ROW_KEYS, "inline(singles)").union(
            unique_windows_df
        )
        return materialize(scratch.keep(_collect_ranges_by_document(ranges_df)))


def _find_unique_core_ranges(texts_df: DataFrame, cutter: _Segmenter) -> DataFrame:
    """Return the ranges of windows whose core occurs only once in the corpus."""

    def extract_cores(rows: Rows) -> Iterator[tuple]:
        for *row_key, text in rows:
            data = cutter.symbols(text)
            if cutter.n_windows(data) > 0:
                cores, starts, ends = zip(
                    *cutter.cores(data, (0, cutter.n_windows(data)))
                )
                yield *row_key, cores, starts, (*ends[:-1], _MAX_OFFSET)

    schema = "id long, version long, core array<long>, start array<int>, end array<int>"
    location_cols = [*_ROW_KEYS, "start", "end"]
    return (
        map_rows(texts_df, extract_cores, schema)
        .selectExpr(*_ROW_KEYS, "inline(arrays_zip(core, start, end))")
        .groupBy("core")
        .agg(
            count("*").alias("n"), *(F.min(name).alias(name) for name in location_cols)
        )
        .where("n = 1")
        .select(*location_cols)
    )


def _collect_ranges_by_document(ranges_df: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges into the array `singles`, merging adjacent ones."""
    bounds_df = ranges_df.groupBy(*_ROW_KEYS).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    return bounds_df.selectExpr(
        *_ROW_KEYS,
        "sort_array(array_except(starts, ends)) as start",
        "sort_array(array_except(ends, starts)) as end",
    ).selectExpr(*_ROW_KEYS, "arrays_zip(start, end) as singles")


def _remaining_segments(
    texts_df: DataFrame, unique_ranges_df: DataFrame, cutter: _Segmenter
) -> DataFrame:
    """Return the segments of all windows not yet known to be unique."""

    def extract_segments(rows: Rows) -> Iterator[tuple]:
        for *row_key, text, starts, ends in rows:
            symbols = cutter.symbols(text)
            window_ranges = complement_ranges(
                zip(starts or (), ends or ()), cutter.n_windows(symbols)
            )
            for core, data, n, start in cutter.segments(symbols, window_ranges):
                yield core, data, n, *row_key, start

    all_unique = f"singles[0].start = 0 and singles[0].end = {_MAX_OFFSET}"
    joined_df = salted_join(
        texts_df, unique_ranges_df.hint("shuffle_hash"), _ROW_KEYS, "left"
    )
    candidates_df = joined_df.where(f"singles is null or not ({all_unique})")
    return map_rows(
        candidates_df.select(*_ROW_KEYS, "text", "singles.start", "singles.end"),
        extract_segments,
        _SEGMENTS_SCHEMA,
    )


def _split_oversized_groups(
    segments: DataFrame, cutter: _Segmenter, block_bytes: int, scratch: ScratchDirectory
) -> DataFrame:
    """Deduplicate segments and split them until each core's group fits in `block_bytes`.

    When `n_choices` reaches 1 the core is the whole window, so the loop always terminates.
    """
    completed_dfs = []
    while True:
        location_aggs = (F.min(name).alias(name) for name in (*_ROW_KEYS, "start"))
        count_agg = cutter.copies().alias("n")
        distinct_df = scratch.keep(
            segments.groupBy("core", "bytes").agg(count_agg, *location_aggs)
        )
        sizes_df = distinct_df.groupBy("core").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        oversized_cores_df = scratch.keep(
            sizes_df.where(col("size") > block_bytes).select("core")
        )
        if cutter.n_choices == 1 or oversized_cores_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs, distinct_df)
        flagged_df = lookup_join(
            distinct_df,
            oversized_cores_df.withColumn("crowded", lit(True)),
            ["core"],
            "left",
            ["bytes"],
        )
        completed_dfs.append(flagged_df.where("crowded is null").drop("crowded"))
        cutter = replace(cutter, n_choices=max(1, cutter.n_choices // 6))
        pending_df = flagged_df.where("crowded").drop("core", "crowded")
        segments = map_rows(
            pending_df, partial(_resegment, cutter=cutter), _SEGMENTS_SCHEMA
        )


def _resegment(rows: Rows, cutter: _Segmenter) -> Iterator[tuple]:
    for parent_data, parent_count, *row_key, offset in rows:
        for core, data, n, start in cutter.segments(
            parent_data, [(0, cutter.n_windows(parent_data))]
        ):
            yield core, data, n * parent_count, *row_key, offset + start


def _find_unique_windows(segments: Rows, cutter: _Segmenter) -> Iterator[tuple]:
    """Batch whole core groups into blocks, suffix-sort each and yield the unique window ranges.

    A group in which every segment is duplicated has no unique windows and is skipped.
    """
    block, block_size = [], 0
    for _, group in groupby(segments, itemgetter(0)):
        group = list(group)
        if min(map(itemgetter(2), group)) == 1:
            block += group
            block_size += sum(len(segment[1]) for segment in group)
        if block_size >= _SORT_BATCH_SIZE * cutter.width:
            yield from _find_unique_windows_in_block(block, cutter)
            block, block_size = [], 0
    if block:
        yield from _find_unique_windows_in_block(block, cutter)


def _find_unique_windows_in_block(
    block: Sequence[tuple], cutter: _Segmenter
) -> Iterator[tuple]:
    _, segment_data, counts, ids, versions, base_offsets = zip(*block)
    sizes = np.array([len(data) for data in segment_data]) // cutter.width
    segment_ids = np.repeat(np.arange(len(segment_data)), sizes)
    offsets = np.arange(len(segment_ids)) - (np.cumsum(sizes) - sizes)[segment_ids]
    occurrences = np.where(
        offsets <= (sizes - cutter.length)[segment_ids],
        np.array(counts)[segment_ids],
        0,
    )

    _, buckets = sort_suffixes(b"".join(segment_data), cutter.length, cutter.width)
    duplicate_counts = np.bincount(buckets, occurrences) - 1
    if cutter.of_words:
        index_by_key = {
            row_key: index for index, row_key in enumerate(zip(ids, versions))
        }
        doc_indices = np.array(
            [index_by_key[row_key] for row_key in zip(ids, versions)]
        )[segment_ids]
        doc_by_bucket = np.zeros(len(duplicate_counts), int)
        doc_by_bucket[buckets[occurrences > 0]] = doc_indices[occurrences > 0]
        duplicate_counts = np.bincount(
            buckets, occurrences > (doc_indices == doc_by_bucket[buckets])
        )
    is_unique = (occurrences == 1) & (duplicate_counts[buckets] == 0)
    continues_run = np.concatenate(
        [[False], is_unique[:-1] & is_unique[1:] & (offsets[1:] > 0), [False]]
    )
    run_starts = np.flatnonzero(is_unique & ~continues_run[:-1])
    run_ends = np.flatnonzero(is_unique & ~continues_run[1:])
    for i, first, last in np.stack(
        [segment_ids[run_starts], offsets[run_starts], offsets[run_ends]], 1
    ).tolist():
        yield ids[i], versions[i], base_offsets[i] + first, base_offsets[i] + last + 1


def _covered_ranges(window_ranges: Iterable[Range], length: int) -> list[Range]:
    return merge_ranges((start, end + length - 1) for start, end in window_ranges)


def _remove_repeated_bytes(
    text: bytes, unique_ranges: list[Range], length: int
) -> tuple[int, list[Range], bytes]:
    spans = _covered_ranges(
        complement_ranges(unique_ranges, len(text) - length + 1), length
    )
    deduplicated = b"".join(
        text[start:end] for start, end in complement_ranges(spans, len(text))
    )
    return len(text) - len(deduplicated), spans, deduplicated


def _find_shared_passages(
    text: bytes, unshared: list[Range], length: int
) -> tuple[int, list[Range]]:
    """Return the word count and byte ranges covered by windows that match no `unshared` window."""
    word_offsets = () if unshared == [(0, _MAX_OFFSET)] else find_word_offsets(text)
    if len(word_offsets) < length:
        return 0, []
    is_shared = np.ones(len(word_offsets) - length + 1, bool)
    for start, end in unshared:
        is_shared[start:end] = False
    if unshared and is_shared.any():
        hashes = hash_windows(hash_words_at_offsets(text, word_offsets), length)
        unshared_hashes = np.sort(hashes[~is_shared])
        candidates = hashes[is_shared]
        is_shared[is_shared] = (
            unshared_hashes[
                np.searchsorted(unshared_hashes, candidates) % len(unshared_hashes)
            ]
            != candidates
        )
    word_ranges = _covered_ranges(find_true_runs(is_shared).tolist(), length)
    spans = [
        (int(word_offsets[start, 0]), int(word_offsets[end - 1, 1]))
        for start, end in word_ranges
    ]
    return sum(end - start for start, end in word_ranges), spans
