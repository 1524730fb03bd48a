"""Test that the Bloom filter has no false negatives, few false positives and no input shuffle."""

import pytest

from wickline.llm.sieve import apply_bloom_filter
from wickline.session import create_small_df


def bloom_filtered_ids(df, keys_df):
    return [row.id for row in apply_bloom_filter(df, keys_df, "id").collect()]


def test_no_false_negatives_and_few_false_positives(session):
    expected_ids = range(-10_000, 10_000, 5)
    actual_ids = set(
        bloom_filtered_ids(
            session.range(-10_000, 10_000), session.range(-10_000, 10_000, 5)
        )
    )
    assert (
        actual_ids.issuperset(expected_ids)
        and len(actual_ids) - len(expected_ids) < 0.02 * 16_000
    )


def test_undersized_filter_drops_no_rows(cramped):
    assert bloom_filtered_ids(cramped.range(2000), cramped.range(1000)) == list(
        range(2000)
    )


@pytest.mark.parametrize(
    ("wanted", "expected"), [([], []), ([None, 7, 7], [None, 7, 7])]
)
def test_nulls_duplicates_and_column_name_collisions(session, wanted, expected):
    df, keys_df = (
        create_small_df(
            session, [{"id": key} for key in keys], "id long, _word int, _bits string"
        )
        for keys in ([None, 7, 7, 8], wanted)
    )
    assert bloom_filtered_ids(df, keys_df) == expected
    assert apply_bloom_filter(df, keys_df, "id").columns == df.columns


def test_only_the_filter_is_shuffled(session, capsys):
    apply_bloom_filter(session.range(100), session.range(10), "id").explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if " Exchange" in line
    ]
    assert len(shuffles) == 1 and "(id#" not in shuffles[0]
