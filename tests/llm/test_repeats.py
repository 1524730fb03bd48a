"""Test suffix sorting against sorted(), and passage removal against brute-force window counts."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    documents,
    replace_words,
    max_group_size,
    prose,
    has_same_rows,
)
from wickline.llm.repeats import remove_repeats
from wickline.llm.suffixes import sort_suffixes
from wickline.llm.words import (
    hash_words_at_offsets,
    split_on_whitespace,
    find_word_offsets,
)
from wickline.session import BLOCK_ROWS_KEY


def brute_force_repeated_bytes(ids, texts, length):
    encoded = [(text or "").encode() for text in texts]
    doc_windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for windows in doc_windows for window in windows)
    for doc_id, data, windows in zip(ids, encoded, doc_windows):
        removal_mask = bytearray(len(data))
        for i in (i for i, window in enumerate(windows) if counts[window] > 1):
            removal_mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), kept_bytes


def brute_force_shared_passages(ids, texts, n_words):
    doc_words = [
        list(re.finditer(rb"\S+", (text or "").encode().lower())) for text in texts
    ]
    doc_ngrams = [
        list(zip(*([match[0] for match in words[n:]] for n in range(n_words))))
        for words in doc_words
    ]
    docs_by_ngram = defaultdict(set)
    for row, ngrams in zip(zip(ids, texts), doc_ngrams):
        for ngram in ngrams:
            docs_by_ngram[ngram].add(row)
    for doc_id, words, ngrams in zip(ids, doc_words, doc_ngrams):
        ngram_starts = [
            i for i, ngram in enumerate(ngrams) if len(docs_by_ngram[ngram]) > 1
        ]
        shared_positions = {i + n for i in ngram_starts for n in range(n_words)}
        starts = [
            words[i].start()
            for i in sorted(shared_positions)
            if i - 1 not in shared_positions
        ]
        ends = [
            words[i].end()
            for i in sorted(shared_positions)
            if i + 1 not in shared_positions
        ]
        yield doc_id, len(shared_positions), *zip(starts, ends)


def assert_removes_repeats(session, texts, ids, length, block_bytes, n_words=51):
    results = remove_repeats(
        documents(session, texts, ids), length, block_bytes, n_words
    ).collect()
    rows = ((*row[:3], len(row.spans), bytes(row.kept)) for row in results)
    assert has_same_rows(rows, brute_force_repeated_bytes(ids, texts, length))
    shared_passages = [
        (row.doc_id, row.n_shared_words, *map(tuple, row.shared)) for row in results
    ]
    assert has_same_rows(
        shared_passages, brute_force_shared_passages(ids, texts, n_words)
    )
    return {row.doc_id: row for row in results}


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.text("ab\xff", min_size=1, max_size=80).map(str.encode),
    st.integers(1, 45),
    st.sampled_from([1, 2, 5]),
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(data, depth, width):
    suffix_array, buckets = sort_suffixes(
        b"".join(symbol.to_bytes(width) for symbol in data), depth, width
    )
    prefixes = [data[i : i + depth] for i in range(len(data))]
    assert [prefixes[i] for i in suffix_array] == sorted(prefixes)
    assert all(
        (buckets[i] == buckets[j]) == (prefixes[i] == prefixes[j])
        for i, j in pairwise(suffix_array)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*"aAb\0é \n", "a" * 7, "a" * 8]), max_size=60).map(
        "".join
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(text):
    words = split_on_whitespace(text.encode())
    hashes = hash_words_at_offsets(
        text.encode(), find_word_offsets(text.encode())
    ).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_removes_only_repeats_of_at_least_400_bytes(session):
    passage = prose(300, 0)
    other_passage = prose(300, 1)
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{other_passage[:399]}>",
        f"({other_passage[:399]})",
    ]
    texts += [prose(50_000, 2) + passage[500:], passage[450:1200] + "é" + prose(90, 3)]
    texts += [
        "a" * 400,
        "b" * 401,
        "line of a refrain\n" * 90,
        "ä" * 250 + "ö",
        "ü" + "ä" * 250,
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        prose(99, 4),
        prose(99, 4),
        prose(99, 5),
        prose(99, 6),
    ]
    ids = [*range(len(texts) - 4), 77, 77, 77, None]
    assert_removes_repeats(session, texts, ids, 400, 2**18)


def test_passage_common_to_all_documents_is_split_to_fit_block_size(session):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 40)))

    texts = [f"{generate_noise()}the common line{generate_noise()}" for _ in range(150)]
    texts += [
        f"{' '.join(generate_noise())} one more common line {' '.join(generate_noise())}"
        for _ in range(150)
    ]
    assert_removes_repeats(session, texts, list(range(300)), 20, 100, n_words=8)


def test_shared_passages_detect_short_words_and_exclude_within_document_repeats(
    session,
):
    def generate_short_words(n, seed):
        return " ".join(word[:3] for word in prose(n, seed).split())

    long_passage = generate_short_words(51, 0)
    short_passage = generate_short_words(50, 1)
    repeated_passage = generate_short_words(70, 2)
    texts = [
        f"{prose(40, n)} {passage} {prose(30, -n)}"
        for n, passage in enumerate([long_passage, short_passage] * 2, 5)
    ]
    texts[2] = texts[2].upper().replace(" ", "\n\t")
    texts += [
        " - ".join([repeated_passage] * 4),
        prose(300, 3),
        replace_words(prose(300, 3), [60, 100, 200], ""),
    ]
    rows_by_id = assert_removes_repeats(session, texts, list(range(7)), 400, 2**18)
    assert [rows_by_id[n].n_shared_words for n in range(6)] == [51, 0, 51, 0, 0, 258]
    assert [rows_by_id[n].n_removed > 0 for n in range(5)] == [False] * 4 + [True]


def test_identical_rows_do_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(0, 1600, 1, 16).selectExpr(
        "bigint(null) doc_id", f"'{prose(99, 0)}' text"
    )
    result_df = remove_repeats(docs, passage_words=None).withColumn(
        "task", spark_partition_id()
    )
    assert result_df.where("n_removed = n_bytes").count() == 1600
    assert max_group_size(result_df, ["task"]) <= 600


def test_handles_empty_input_and_rejects_undersized_blocks(session):
    assert remove_repeats(documents(session, [])).isEmpty()
    with pytest.raises(ValueError, match="block_bytes"):
        remove_repeats(documents(session, []), length=400, block_bytes=500)
