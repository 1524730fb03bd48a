"""Test importance resampling against a reference implementation that hashes each joined n-gram."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import endswith, lit, spark_partition_id

from tests.llm.corpora import (
    inject_invalid_utf8,
    documents,
    max_group_size,
    prose,
    has_same_rows,
)
from wickline.llm.ranking import numbered
from wickline.llm.resampling import (
    Features,
    add_weights,
    sample_by_weight,
    fit_importance,
    resample,
)
from wickline.llm.words import split_alphanumeric
from wickline.session import create_small_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def reference_buckets(text, max_ngram, n_buckets):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    ngrams = (
        words[i : i + n]
        for n in range(1, max_ngram + 1)
        for i in range(len(words) - n + 1)
    )
    return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def reference_gumbel_noise(doc_id, seed):
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def reference_resample(
    ids, texts, targets, max_ngram, n_buckets, percent, min_words, seed
):
    doc_buckets = [reference_buckets(text, max_ngram, n_buckets) for text in texts]
    raw_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in targets
        for bucket in reference_buckets(text, max_ngram, n_buckets)
    )
    scale = (raw_counts.total() + n_buckets) / (target_counts.total() + n_buckets)
    log_ratios = {
        b: math.floor(
            1000 * math.log((target_counts[b] + 1) / (raw_counts[b] + 1) * scale)
        )
        for b in raw_counts
    }
    weights = [sum(map(log_ratios.get, buckets)) for buckets in doc_buckets]
    scores = [
        weight + reference_gumbel_noise(doc_id, seed)
        for doc_id, weight in zip(ids, weights)
    ]
    eligible = [
        n
        for n, text in enumerate(texts)
        if len(reference_buckets(text, 1, 1)) >= min_words
    ]
    eligible.sort(key=lambda n: (-scores[n], math.inf if ids[n] is None else ids[n]))
    ranks = {
        n: rank for rank, n in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return zip(
        ids, map(len, doc_buckets), weights, scores, map(ranks.get, range(len(ids)))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("aZé9 _\n-É\0\x7f語"), st.integers(1, 4))
def test_incremental_checksums_match_joined_ngram_checksums(text, max_ngram):
    actual = Features(max_ngram, 1009).buckets(split_alphanumeric(text.encode()))
    assert actual == reference_buckets(text, max_ngram, 1009)


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 100)])
def test_weights_and_sample_match_reference_on_edge_cases(session, longest, percent):
    texts = [prose(n % 9, n % 40) for n in range(90)]
    texts += [None, "", "?!", prose(30_000, 0), *[prose(8, 1).upper()] * 3, prose(8, 2)]
    ids = [*range(94), 7, 7, 7, None]
    targets = [prose(8, 1), prose(5, 2), None, prose(5, 2)]
    docs = documents(
        session, texts, ids, weight=["x"] * 98, rank=["x"] * 98, eligible=["x"] * 98
    )
    importance = fit_importance(
        docs, documents(session, targets), Features(longest, 211)
    )
    sampled_df = sample_by_weight(
        add_weights(docs, importance), percent, least_words=3, seed=5
    )
    assert sampled_df.columns == [*docs.columns, "n_words", "n_features"]
    actual_df = sampled_df.where("eligible = 'x'").select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
    assert has_same_rows(
        actual_df.collect(),
        reference_resample(ids, texts, targets, longest, 211, percent, 3, 5),
    )


def test_ties_prefer_smaller_id_and_null_weights_are_never_sampled(session):
    rows = [
        {"doc_id": n, "n_words": 20, "weight": -reference_gumbel_noise(n, 0)}
        for n in (5, None, 3, 4)
    ]
    rows += [{"doc_id": 1, "n_words": 20}, {"doc_id": 2, "weight": 10**6}]
    weighted_df = create_small_df(
        session, rows, "doc_id long, n_words long, weight long"
    )
    ranks = dict(
        sample_by_weight(weighted_df, percent=75).select("doc_id", "rank").collect()
    )
    assert ranks == {3: 1, 4: 2, 5: 3, None: None, 1: None, 2: None}


def test_documents_similar_to_target_are_sampled_without_truncation(session):
    target_text = prose(40, 1000)
    texts = [
        f"{prose(30, n)} ~ {target_text if n % 10 == 3 else ''}" for n in range(100)
    ]
    sampled_df = resample(
        inject_invalid_utf8(documents(session, texts)),
        documents(session, [target_text] * 50),
    )
    actual = sampled_df.select("doc_id", endswith("text", lit(target_text))).collect()
    assert has_same_rows(actual, [(n, True) for n in range(3, 100, 10)])


def test_empty_inputs_and_invalid_settings(session):
    empty_df = documents(session, [])
    docs = documents(session, [prose(30, n) for n in range(10)])
    assert resample(empty_df, docs).isEmpty() and resample(docs, empty_df).count() == 1
    with pytest.raises(ValueError, match="buckets"):
        Features(n_buckets=2**40)
    with pytest.raises(ValueError, match="percent"):
        sample_by_weight(docs, percent=101)


def test_tied_rows_are_numbered_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = numbered(
        session.range(0, 4000, 1, 8).selectExpr("0 as same"), ["same"], "place"
    )
    assert sorted(row.place for row in numbered_df.collect()) == list(range(1, 4001))
    assert (
        max_group_size(numbered_df.withColumn("task", spark_partition_id()), ["task"])
        <= 1000
    )
