"""Test k-d tree inner product search against brute-force search."""

from math import inf, nan

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import max_group_size
from wickline.llm import search
from wickline.llm.kd_tree import NO_SCORE, KDTree
from wickline.llm.search import quantize_embeddings, top_inner_products
from wickline.session import create_small_df


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def vectors(session, rows):
    records = [
        {"vec_id": vec_id, "vector": vector, "shard": "x", "score": "x"}
        for vec_id, vector in rows
    ]
    schema = "vec_id long, vector array<long>, shard string, score string"
    return create_small_df(session, records, schema)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 60),
    st.integers(1, 5),
    st.sampled_from([2, 50, 10**9]),
)
def test_tree_finds_top_k_and_breaks_ties_by_smaller_id(seed, n, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n)
    values = rng.integers(-max_abs, max_abs, (n, n_dims))
    neighbor_ids, scores = KDTree(ids, values, 3).search(
        ids, values, np.full(n, NO_SCORE), 4
    )
    actual = [
        (ids[q], r + 1, neighbor_ids[q, r], scores[q, r])
        for q, r in np.argwhere(scores > NO_SCORE)
    ]
    rows = list(zip(ids.tolist(), values.tolist()))
    assert actual == list(brute_force_top_k(rows, rows, 4))


def test_bounding_boxes_and_score_lower_bounds_prune_most_candidates():
    values = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(20_000)
    tree = KDTree(np.arange(20_000), values, 32)
    _, scores = tree.search(ids[:50], values[:50], np.full(50, NO_SCORE), 5)
    baseline_count = tree.n_scored
    tree.search(ids[:50], values[:50], scores[:, -1], 5)
    assert tree.n_scored - baseline_count < baseline_count < 0.1 * 50 * 20_000


def test_shards_and_blocks_do_not_change_the_result(session):
    values = np.random.default_rng(1).integers(-3, 4, (300, 4)).tolist()
    rows = list(enumerate(values[:200] + [[3, 3, 3, 3]] * 100))
    actual_df = top_inner_products(
        vectors(session, rows), vectors(session, rows[::7]), 5, 250, 15
    )
    assert sorted(map(tuple, actual_df.collect())) == list(
        brute_force_top_k(rows, rows[::7], 5)
    )


def test_trees_are_built_once_and_hot_id_does_not_skew_shards(session, monkeypatch):
    def spy_trees(shards, *args):
        max_shard_sizes.append(max_group_size(shards, ["shard"]))
        return original_trees(shards, *args)

    max_shard_sizes = []
    original_trees = search._trees
    monkeypatch.setattr(search, "_trees", spy_trees)
    values = np.random.default_rng(2).integers(-9, 10, (200, 4)).tolist()
    rows = [
        *enumerate(values[:100]),
        *((7, value) for value in values[100:] + [[9] * 4] * 100),
    ]
    actual_df = top_inner_products(
        vectors(session, rows), vectors(session, rows[:20]), 5, 100, 3
    )
    assert sorted(map(tuple, actual_df.collect())) == list(
        brute_force_top_k(rows, rows[:20], 5)
    )
    assert len(max_shard_sizes) == 1 and max_shard_sizes[0] < 50


def test_edge_case_vectors(session):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, [])]
    df = vectors(session, [*valid_rows, (None, [9, 9]), (4, None), (5, [9, None])])
    actual = top_inner_products(df, df, 5).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force_top_k(valid_rows, dict(valid_rows).items(), 5)
    )
    overflow_df = vectors(session, [(1, [2**62]), (2, [2**62])])
    assert {
        row.score for row in top_inner_products(overflow_df, overflow_df, 1).collect()
    } == {2**63 - 1}
    assert top_inner_products(vectors(session, []), df, 5).isEmpty()
    assert top_inner_products(df, vectors(session, []), 5).isEmpty()


def test_quantization_rounds_down_and_drops_invalid_vectors(session):
    embeddings = [[0.5, -0.001], None, [nan], [1.0, -inf], [None]]
    rows = [
        {"vec_id": n, "embedding": embedding} for n, embedding in enumerate(embeddings)
    ]
    df = create_small_df(session, rows, "vec_id long, embedding array<float>")
    assert list(map(tuple, quantize_embeddings(df).collect())) == [(0, [128, -1])]
