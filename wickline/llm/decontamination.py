"""Detect and remove benchmark contamination in training text.

The hashes of all benchmark windows (word n-grams) are broadcast. Each task hashes the windows of
its documents, looks them up, and verifies each match against the words to rule out hash collisions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    flatten,
    length,
    lit,
    pmod,
    xxhash64,
)

from wickline.llm.ranges import Range, merge_ranges, complement_ranges
from wickline.llm.rows import unwrap_row, wrap_row
from wickline.llm.tasks import make_row_udf, text_bytes
from wickline.llm.words import split_alphanumeric, hash_windows, hash_words
from wickline.session import materialize
from wickline.sources.scratch import ScratchDirectory

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
)
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds and the benchmark broadcast size limit.

    A window is `window_words` consecutive words of a benchmark item, or the entire item if it is
    shorter. A document word matches if it falls within an occurrence of a window. A document is
    contaminated if at least one word, and at least `percent` percent of its words, match. A
    benchmark with more than about `broadcast_bytes` of text is split into slices, each requiring
    one scan of the documents.
    """

    window_words: int = 13
    percent: int = 5
    broadcast_bytes: int = 2**24


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add an `overlap` struct with `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated`.

    `spans` holds the maximal runs of matched words, as word indices. `item_ids` holds the IDs of
    items with a matching window, as sorted strings. Words are runs of ASCII letters, digits and
    non-ASCII characters, with ASCII letters lowercased.

    Null or empty documents and items have no words; long ones are not truncated. Items that share
    an `item_id` count as one, and items with a null ID still match but are not listed. An empty
    benchmark matches nothing. All document rows are preserved, including duplicates, and an
    existing `overlap` column is replaced.
    """
    return unwrap_row(_compute_overlap(docs, benchmark, config), overlap=col("overlap"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that `find_overlap` flags as contaminated, leaving the rest unchanged."""
    return unwrap_row(
        _compute_overlap(docs, benchmark, config).where("not overlap.contaminated")
    )


def remove_overlap_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Remove each span of matched words from `text`, preserving all rows and other columns.

    Spans are computed on the input; words that become adjacent after a removal are not rescanned.
    All other bytes are preserved, including invalid UTF-8, and null text stays null.
    """

    def remove_spans(
        text: bytes | None, starts: list[int], ends: list[int]
    ) -> bytes | None:
        if not starts:
            return text
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
        spans = (
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in zip(starts, ends)
        )
        return b"".join(
            text[start:end] for start, end in complement_ranges(spans, len(text))
        )

    span_cols = ("overlap.spans.start", "overlap.spans.end")
    cleaned_text = make_row_udf(lambda: remove_spans, "binary")(
        col("row.text").cast("binary"), *span_cols
    )
    return unwrap_row(
        _compute_overlap(docs, benchmark, config), text=cleaned_text.cast("string")
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each document as a `row` struct alongside its `overlap` struct."""
    rows = wrap_row(docs, text_bytes().alias("text"))
    *earlier_slices, last_slice = _split_benchmark(benchmark, config.broadcast_bytes)
    if earlier_slices:
        keyed_docs = rows.withColumn(
            "key", expr("struct(row.doc_id, xxhash64(text) as version)")
        )
        rows = keyed_docs.join(
            _find_slice_hits(keyed_docs, earlier_slices, config), "key", "left"
        )
        overlap = _make_overlap_udf(last_slice, config)("text", "spans", "item_ids")
    else:
        overlap = _make_overlap_udf(last_slice, config)("text")
    n_hit = overlap["n_hit"]
    n_words = overlap["n_words"]
    is_contaminated = (n_hit > 0) & (100 * n_hit >= config.percent * n_words)
    return rows.select(
        "row", overlap.withField("contaminated", is_contaminated).alias("overlap")
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into slices of at most `max_bytes`, unless a single item is larger."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))

    def split_by_hash(df: DataFrame, depth: int) -> Iterator[DataFrame]:
        bucket = pmod(xxhash64(lit(depth), "item_id", "text"), _NUM_BUCKETS)
        bucket_sizes = (
            df.groupBy(bucket).agg(F.sum(length("text") + 1), count("*")).collect()
        )
        slice_buckets, slice_bytes = [], 0
        for bucket_id, size, n_items in sorted(bucket_sizes):
            if size > max_bytes and n_items > 1:
                yield from split_by_hash(df.where(bucket == bucket_id), depth + 1)
                continue
            if slice_buckets and slice_bytes + size > max_bytes:
                yield df.where(bucket.isin(slice_buckets))
                slice_buckets, slice_bytes = [], 0
            slice_buckets.append(bucket_id)
            slice_bytes += size
        yield (
            df
            if len(slice_buckets) == len(bucket_sizes)
            else df.where(bucket.isin(slice_buckets))
        )

    n_bytes = items.selectExpr("nvl(sum(length(text) + 1), 0)").first()[0]
    return [items] if n_bytes <= max_bytes else list(split_by_hash(items.distinct(), 0))


def _find_slice_hits(
    keyed_docs: DataFrame, slices: list[DataFrame], config: ContaminationConfig
) -> DataFrame:
    """Collect `spans` and `item_ids` across the slices for each document with a match."""

    def scan_slice(items: DataFrame) -> DataFrame:
        overlaps = keyed_docs.select(
            "key", _make_overlap_udf(items, config)("text").alias("overlap")
        )
        return scratch.keep(overlaps.where("overlap.n_hit > 0"))

    with ScratchDirectory(keyed_docs.sparkSession, "overlap") as scratch:
        array_fields = ("spans", "item_ids")
        aggregates = (
            flatten(collect_set(f"overlap.{name}")).alias(name) for name in array_fields
        )
        return materialize(
            reduce(DataFrame.union, map(scan_slice, slices))
            .groupBy("key")
            .agg(*aggregates)
        )


def _make_overlap_udf(
    items: DataFrame, config: ContaminationConfig
) -> Callable[..., Column]:
    index = WindowIndex.of(items.collect(), config.window_words)
    broadcast_index = items.sparkSession.sparkContext.broadcast(vars(index))

    def make_scanner() -> Callable[..., tuple]:
        local_index = WindowIndex(**broadcast_index.value)

        def scan(
            text: bytes,
            prior_spans: list[dict] | None = None,
            prior_ids: list | None = None,
        ) -> tuple:
            words = split_alphanumeric(text)
            ranges, item_ids = local_index.occurrences(words)
            merged_spans = merge_ranges(
                [*ranges, *((span["start"], span["end"]) for span in prior_spans or ())]
            )
            n_hit = sum(end - start for start, end in merged_spans)
            return (
                len(words),
                n_hit,
                merged_spans,
                sorted(item_ids.union(prior_ids or ()) - {None}),
            )

        return scan

    return make_row_udf(make_scanner, _OVERLAP_SCHEMA)


@dataclass(frozen=True)
class WindowIndex:
    """Array-backed hash index of benchmark windows, about five times the size of the text.

    `hashes` is sorted. The corresponding row of `places` holds the window's item index and its byte
    offsets in `text`. `present` is a bitmap over the leading hash bits that rejects most lookups
    early.
    """

    sizes: list[int]
    hashes: np.ndarray
    places: np.ndarray
    present: np.ndarray
    text: bytes
    item_ids: list[str | None]

    @classmethod
    def of(
        cls, items: Iterable[tuple[str | None, bytes]], window_words: int
    ) -> WindowIndex:
        """Build an index from (id, text) rows."""
        sizes, item_ids, text = set(), [], bytearray()
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.int32)]
        for item_id, item_text in items:
            if words := split_alphanumeric(bytes(item_text)):
                sizes.add(size := min(window_words, len(words)))
                offsets = np.cumsum([len(text), *(len(word) + 1 for word in words)])
                item_indices = np.full(len(offsets) - size, len(item_ids))
                hashes.append(hash_windows(hash_words(words), size))
                columns = [item_indices, offsets[:-size], offsets[size:] - 1]
                locations.append(np.stack(columns, 1, dtype=np.int32))
                item_ids.append(item_id)
                text += b" ".join(words) + b" "
        all_hashes = np.concatenate(hashes)
        order = np.argsort(all_hashes)
        prefix_bits = max(22, (4 * len(all_hashes)).bit_length())
        bitmap = np.zeros(2**prefix_bits, bool)
        bitmap[all_hashes >> (64 - prefix_bits)] = True
        sorted_locations = np.concatenate(locations)[order]
        return cls(
            sorted(sizes),
            all_hashes[order],
            sorted_locations,
            bitmap,
            bytes(text),
            item_ids,
        )

    def occurrences(self, words: list[bytes]) -> tuple[list[Range], set[str | None]]:
        """Return the word ranges that match an indexed window, and the IDs of the matched items."""
        ranges, item_ids, match_cache = [], set(), {}
        word_hashes = hash_words(words)
        shift = 65 - len(self.present).bit_length()
        for size in self.sizes:
            hashes = hash_windows(word_hashes, size)
            starts = np.flatnonzero(self.present[(hashes >> shift).view(np.int64)])
            if not len(starts):
                continue
            lower_bounds = self.hashes.searchsorted(hashes[starts], "left")
            upper_bounds = self.hashes.searchsorted(hashes[starts], "right")
            for start, lo, hi in np.stack([starts, lower_bounds, upper_bounds], 1)[
                lower_bounds < upper_bounds
            ].tolist():
                window = b" ".join(words[start : start + size])
                if window not in match_cache:
                    locations = self.places[lo:hi].tolist()
                    item_indices = [
                        idx
                        for idx, begin, end in locations
                        if self.text[begin:end] == window
                    ]
                    item_ids.update(self.item_ids[idx] for idx in item_indices)
                    match_cache[window] = bool(item_indices)
                if match_cache[window]:
                    ranges.append((start, start + size))
        return ranges, item_ids
