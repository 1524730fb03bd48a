"""Tests for executor-side numerical routines and validation of stored models."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.brute_force import ReferenceHmm
from wickline.models.linear import GramMatrix
from wickline.models.markov import GaussianHmm, backtrack
from wickline.models.regime_model import RegimeModel, load_regime_model
from wickline.models.shards import assign_shards
from wickline.sources.tables import read_table


def random_hmm(rng, k, d=2):
    factors = rng.normal(size=(k, d, d))
    start_probs, *transitions = rng.dirichlet(np.ones(k), k + 1)
    covariances = factors @ factors.mT + np.eye(d)
    return GaussianHmm(
        start_probs, np.array(transitions), rng.normal(size=(k, d)), covariances
    )


@settings(max_examples=40, deadline=None, database=None)
@given(seed=st.integers(0, 999), k=st.integers(2, 4), n=st.integers(1, 6))
def test_likelihood_and_viterbi_path_match_brute_force(seed, k, n):
    rng = np.random.default_rng(seed)
    hmm = random_hmm(rng, k)
    obs = rng.normal(size=(n, 2)) * rng.choice([1, 1e3], (n, 1))
    log_start, log_trans, log_emit = ReferenceHmm(
        RegimeModel(hmm, np.zeros(2), np.ones(2)).to_row("")
    ).logs(obs)
    paths = np.array(list(product(range(k), repeat=n)))
    scores = log_start[paths[:, 0]] + log_trans[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    scores += log_emit[np.arange(n), paths].sum(axis=1)

    assert (
        backtrack(hmm.best_choices(obs), k)[:-1].tolist()
        == paths[scores.argmax()].tolist()
    )
    assert hmm.expected_counts(obs)[0] == pytest.approx(
        np.logaddexp.reduce(scores), rel=1e-10
    )


@settings(max_examples=25, deadline=None, database=None)
@given(seed=st.integers(0, 999), split_points=st.sets(st.integers(1, 59), max_size=9))
def test_blockwise_expected_counts_sum_to_full_sequence_counts(seed, split_points):
    rng = np.random.default_rng(seed)
    hmm = random_hmm(rng, 3)
    obs = rng.standard_t(1, (60, 2))
    blocks = np.split(obs, sorted(split_points))
    boundaries, log_likelihood = hmm.link(
        np.array([hmm.transfer(block) for block in blocks])
    )
    expected = hmm.expected_counts(obs)
    np.testing.assert_allclose(
        sum(map(hmm.expected_counts, blocks, boundaries)), expected, 1e-9, 1e-9
    )
    assert log_likelihood == pytest.approx(expected[0], rel=1e-12)


@pytest.mark.parametrize("n_rows", [0, 1, 2, 7, 64, 101])
def test_composed_backpointers_match_sequential_backtracking(n_rows):
    backpointers = np.random.default_rng(n_rows).integers(0, 3, (n_rows, 4))
    expected = [np.arange(4)]
    for step_pointers in backpointers[::-1]:
        expected.insert(0, step_pointers[expected[0]])
    assert np.array_equal(backtrack(backpointers, np.arange(4)), expected)


def test_viterbi_breaks_ties_by_lowest_state():
    uniform_hmm = GaussianHmm(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.zeros((2, 1)), np.ones((2, 1, 1))
    )
    switching_hmm = replace(
        uniform_hmm, transitions=np.array([[0.25, 0.75], [0.75, 0.25]])
    )
    assert backtrack(uniform_hmm.best_choices(np.ones((4, 1))), 2)[:-1].tolist() == [
        0,
        0,
        0,
        0,
    ]
    assert backtrack(switching_hmm.best_choices(np.ones((4, 1))), 2)[:-1].tolist() == [
        1,
        0,
        1,
        0,
    ]


def test_least_squares_handles_collinear_and_all_zero_columns():
    x = np.arange(9.0)
    terms = np.column_stack([np.ones(9), x, 2 * x, np.zeros(9), 3 * x + 1])
    gram = GramMatrix(terms.T @ terms)
    assert gram.mean_squared_error(gram.best_model()) == pytest.approx(0, abs=1e-10)


def test_tree_aggregation_sums_many_shards(spark):
    def sum_by_parity(shard, rows):
        ids = np.array([row["id"] for row in rows])
        return {
            parity: np.array([ids[ids % 2 == parity].sum(), 1]) for parity in (0, 1)
        }

    totals = assign_shards(spark.range(3000), ["id"], 70).total(sum_by_parity)
    assert {key: list(sums) for key, sums in totals.items()} == {
        0: [sum(range(0, 3000, 2)), 70],
        1: [sum(range(1, 3000, 2)), 70],
    }


def test_load_regime_model_rejects_missing_or_invalid_models(spark, odd_dir):
    models_df = read_table(spark, odd_dir, "regime_models")
    error_cases = {
        "no regime model named": (models_df, "other", 3),
        "takes 3 inputs, not 2": (models_df, "two_state", 2),
        "needs 5 values in start_probs": (
            models_df.withColumn("n_states", lit(5)),
            "two_state",
            3,
        ),
    }
    for message, args in error_cases.items():
        with pytest.raises(ValueError, match=message):
            load_regime_model(*args)
