"""Test near-duplicate clusters against all-pairs comparison, and the MinHash sketch guarantees."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_words,
    max_group_size,
    prose,
    has_same_rows,
)
from wickline.llm import near_duplicates
from wickline.llm.components import connected_components
from wickline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from wickline.llm.sketching import LshBanding, sketch
from wickline.llm.tasks import map_groups
from wickline.llm.words import mix64
from wickline.session import create_small_df
from wickline.sources.scratch import ScratchDirectory


def brute_force_components(texts, shingle_size, threshold_pct):
    doc_words = [(text or "").encode().lower().split() for text in texts]
    doc_starts = [range(max(len(words) - shingle_size, 0) + 1) for words in doc_words]
    shingles = [
        {tuple(words[i : i + shingle_size]) for i in starts} - {()}
        for words, starts in zip(doc_words, doc_starts)
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


@pytest.mark.parametrize("n_elements", [1, 2, 30, 5000])
def test_sketch_fills_all_bins_and_union_is_elementwise_minimum(n_elements):
    left, right = mix64(np.arange(2 * n_elements, dtype=np.uint64) + 1).reshape(2, -1)
    assert sketch(left, 128).max() < np.iinfo(np.uint64).max
    union_sketch = sketch(np.concatenate([left, right]), 128)
    assert np.array_equal(
        union_sketch, np.minimum(sketch(left, 128), sketch(right, 128))
    )


@pytest.mark.parametrize("third", [1, 10, 400])
def test_matching_bin_fraction_estimates_jaccard_similarity(third):
    hash_sets = mix64(np.arange(200 * 3 * third, dtype=np.uint64) + 1).reshape(200, -1)
    estimates = [
        np.mean(sketch(row[third:], 128) == sketch(row[:-third], 128))
        for row in hash_sets
    ]
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.01)
    assert np.std(estimates) < 1.15 * (2 / 9 / 128) ** 0.5


@pytest.mark.parametrize("similarity", [0.05, 0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(similarity):
    banding = LshBanding.for_recall(similarity, 1e-6)
    assert (1 - similarity**banding.band_size) ** banding.n_bands <= 1e-6


def test_connected_components_of_path_and_star_graphs(session):
    path = random.Random(0).sample(range(40), 40)
    pairs = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 130))]
    edges = [{"node": max(pair), "root": min(pair)} for pair in pairs]
    with ScratchDirectory(session, "test") as scratch:
        components_df = connected_components(
            create_small_df(session, edges, "node long, root long"), scratch
        )
        roots = dict(components_df.collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )


@pytest.mark.parametrize(
    ("which", "block_shingles"), [("session", 2**19), ("cramped", 3000)]
)
def test_components_match_brute_force(request, which, block_shingles):
    session = request.getfixturevalue(which)
    rng = random.Random(1)
    base_text = prose(120, 1)
    long_text = prose(30_000, 2)
    variants = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 6)), n)
        for n in range(40)
    ]
    chain = [replace_words(prose(200, 3), range(0, 15 * n, 5), "") for n in range(8)]
    threshold_cases = [prose(22, 4), prose(19, 4), prose(22, 5), prose(18, 5)]
    edge_cases = [
        None,
        "",
        " \n",
        "",
        "One",
        "one\t",
        "one two",
        "ÄB c d",
        "äb c d",
        long_text,
        long_text + " end",
    ]
    texts = [*variants, base_text, base_text, *chain, *threshold_cases, *edge_cases]
    rng.shuffle(texts)
    config = SimilarityConfig(3, 85, block_shingles=block_shingles)
    components_df = near_duplicate_components(documents(session, texts), config)
    assert sorted(map(tuple, components_df.collect())) == brute_force_components(
        texts, 3, 85
    )


def test_duplicate_id_with_different_text_preserves_existing_edges(session):
    chain = [replace_words(prose(200, 3), range(0, 15 * n, 5), "") for n in range(10)]
    docs = documents(
        session, [*chain, *(prose(300, 10 + n) for n in range(10))], [*range(10)] * 2
    )
    components_df = near_duplicate_components(
        docs, SimilarityConfig(3, 85, block_shingles=500)
    )
    assert {row.component_id for row in components_df.collect()} == {0}


def test_shared_id_merges_components_of_its_texts(session):
    text, other_text = prose(100, 1), prose(100, 2)
    docs = documents(
        session,
        [text, text, other_text, other_text + " x", prose(100, 3)],
        [2, 5, 5, 7, 8],
    )
    components_df = near_duplicate_components(docs).select("doc_id", "component_id")
    assert has_same_rows(
        components_df.collect(), [(2, 2), (5, 2), (5, 2), (7, 2), (8, 8)]
    )


def test_hot_id_does_not_skew_comparison_groups(session, monkeypatch):
    def spy_map_groups(df, keys, *args):
        group_sizes.append(max_group_size(df, keys))
        return map_groups(df, keys, *args)

    group_sizes = []
    originals = [prose(100, n) for n in range(40)]
    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    texts = [*originals, *[originals[0]] * 200, *(text + " x" for text in originals)]
    components_df = near_duplicate_components(
        documents(session, texts, [0] * 240 + [*range(1, 41)])
    )
    assert [row.component_id for row in components_df.collect()] == [0] * 280
    assert group_sizes == [2]


@pytest.mark.parametrize("which", ["session", "cramped"])
def test_keeps_one_row_per_component_with_all_columns(request, which):
    session = request.getfixturevalue(which)
    text = prose(100, 1)
    other_text = prose(100, 2)
    rows = [
        (5, text),
        (3, text + " x"),
        (7, other_text),
        (7, other_text),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = documents(
        session, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert has_same_rows(
        (row[:2] for row in deduped_df.collect()), [*rows[1:3], *rows[4:]]
    )


def test_deduplication_with_unique_ids_avoids_window_and_shuffle(session, capsys):
    deduped_df = drop_near_duplicates(
        documents(session, [prose(100, 1), prose(101, 1), None])
    )
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]


def test_empty_input_has_no_components(session):
    assert near_duplicate_components(documents(session, [])).isEmpty()
