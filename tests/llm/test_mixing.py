"""Test data mixing against reference raking, and its targets against hand-computed cases."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, prose
from wickline.llm.mixing import MarginalTarget, mix_to_targets, split_words, word_count
from wickline.llm.topics import hashed_terms, learn_topics
from wickline.session import create_small_df

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def table(session, rows):
    columns = [field.split()[0] for field in SCHEMA.split(", ")]
    return create_small_df(session, [dict(zip(columns, row)) for row in rows], SCHEMA)


def reference_raking(tokens, shares, budget, n_iterations):
    weights = tokens * budget / tokens.sum()
    for _, axis in product(range(n_iterations), range(tokens.ndim)):
        other_axes = tuple(set(range(tokens.ndim)) - {axis})
        weights = weights * np.expand_dims(
            budget * shares[axis] / weights.sum(other_axes), other_axes
        )
    return (weights / tokens).ravel()


def test_probabilities_match_reference_raking_on_three_margins(session):
    tokens = np.random.default_rng(0).integers(50, 1000, (3, 2, 2))
    shares = [np.array([0.5, 0.3, 0.2]), np.array([0.4, 0.6]), np.array([0.7, 0.3])]
    rows = [
        (n, *map(str, cell), int(tokens[cell]))
        for n, cell in enumerate(np.ndindex(3, 2, 2))
    ]
    margins = [
        MarginalTarget(
            name, {str(level): share for level, share in enumerate(target_shares)}
        )
        for name, target_shares in zip(("source", "lang", "topic"), shares)
    ]
    mixed_df = mix_to_targets(
        table(session, rows), margins, 0.1, tolerance=1e-9
    ).orderBy("doc_id")
    expected = reference_raking(tokens, shares, 0.1 * tokens.sum(), 100)
    np.testing.assert_allclose(
        [row.probability for row in mixed_df.collect()], expected, rtol=1e-7
    )


def test_join_based_raking_for_many_cells_matches_reference(cramped):
    tokens = np.array([[100, 300], [200, 50]])
    rows = [
        (n, *map(str, cell), "t", int(tokens[cell]))
        for n, cell in enumerate(np.ndindex(2, 2))
    ]
    margins = [MarginalTarget("source", exponent=0), MarginalTarget("lang", exponent=0)]
    mixed_df = mix_to_targets(
        table(cramped, rows), margins, 0.1, most_sweeps=1
    ).orderBy("doc_id")
    expected = reference_raking(tokens, np.full((2, 2), 0.5), 65, 1)
    np.testing.assert_allclose(
        [row.probability for row in mixed_df.collect()], expected
    )


def test_scarce_level_is_fully_sampled_and_edge_case_rows_get_a_probability(session):
    rows = [(1, "big", 900)] * 2 + [
        (2, None, 1000),
        (3, "scarce", 200),
        (4, "unwanted", 1000),
    ]
    rows += [(None, "big", None), (5, "big", -7), (6, "empty", 0)]
    docs = table(
        session, [(n, source, None, None, tokens) for n, source, tokens in rows]
    )
    weights = dict.fromkeys(["big", "unknown", "scarce", "empty"], 1)
    mixed_rows = mix_to_targets(
        docs, [MarginalTarget("source", weights)], 0.25
    ).collect()
    assert len(mixed_rows) == len(rows)
    expected = {"big": 400 / 1800, None: 0.4, "scarce": 1, "unwanted": 0, "empty": 0}
    assert all(
        row.probability == pytest.approx(expected[row.source]) for row in mixed_rows
    )
    assert all(
        row.selected == row.probability
        for row in mixed_rows
        if row.probability in (0, 1)
    )
    assert len({row.selected for row in mixed_rows if row.doc_id == 1}) == 1


def test_sample_matches_target_shares_without_python_udfs(session, capsys):
    docs = session.range(30_000).selectExpr(
        "id as doc_id",
        "if(id % 10 < 8, 'hot', string(id % 2)) as source",
        "1 + id % 7 as n_tokens",
    )
    mixed_df = mix_to_targets(
        docs, [MarginalTarget("source", exponent=0)], token_share=0.15
    )
    mixed_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    sampled_totals = (
        mixed_df.where("selected").groupBy("source").sum("n_tokens").collect()
    )
    assert [tokens for _, tokens in sampled_totals] == pytest.approx(
        [6000] * 3, rel=0.08
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", " a\tb\r\nc ", "MIT License, a@b.c", "w " * 50_000]]
)
def test_counts_tokens_and_assigns_topics_with_conflicting_columns(session, texts):
    docs = documents(session, texts)
    terms = hashed_terms(split_words(col("text")), col("lang"))
    topic = learn_topics(docs.withColumn("terms", terms)).topic(terms)
    docs = docs.withColumns({"n_tokens": word_count(col("text")), "topic": topic})
    mixed_df = mix_to_targets(docs, [MarginalTarget("topic")], token_share=1)
    assert mixed_df.columns == docs.columns
    expected = [(n_tokens, "general") for n_tokens in (0, 0, 3, 3, 50_000)]
    actual = (
        mixed_df.where("selected")
        .orderBy("doc_id")
        .select("n_tokens", "topic")
        .collect()
    )
    assert list(map(tuple, actual)) == expected[: len(texts)]


def test_nested_margin_redistributes_shortfall_to_sibling_levels(session):
    cells = [("a", "x", 10), ("a", "y", 300), ("a", "z", 690), ("b", "x", 1000)]
    margins = [
        MarginalTarget("lang"),
        MarginalTarget("topic", exponent=0, within="lang"),
    ]
    mixed_df = mix_to_targets(
        table(session, [(n, "s", *cell) for n, cell in enumerate(cells)]), margins
    )
    expected = [1, 245 / 300, 245 / 690, 0.5]
    assert [
        row.probability for row in mixed_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)
