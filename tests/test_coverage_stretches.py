"""Test that coverage lookups use contiguous time ranges to avoid shuffling the flagged rows."""

from collections import Counter

import pytest

from tests.shuffles import get_shuffle_columns
from wickline.operators.asof import flag_coverage
from wickline.session import BROADCAST_ROWS_KEY

SCHEMA = "key string, start_time long"


def create_session(spark, broadcast_rows):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_KEY, str(broadcast_rows))
    return session


def test_many_regular_readings_do_not_shuffle_or_rescan_bars(spark):
    session = create_session(spark, 100)
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(
        [("k", time) for time in range(0, 30_000, 10)], 1
    )
    bars_df = session.createDataFrame(
        rdd.map(lambda row: rows_read.add(1) or row), SCHEMA
    )
    readings_df = session.range(0, 20_000, 10).selectExpr(
        "'k' as key", "id as start_time"
    )
    flagged_df = flag_coverage(bars_df, readings_df, ["key"], 10, "near")
    assert get_shuffle_columns(flagged_df) == []
    assert sum(row.near for row in flagged_df.collect()) == 2_001
    assert rows_read.value == 3_000


@pytest.mark.parametrize(
    ("tolerance", "broadcast_rows"), [(0, 1000), (1, 1000), (3, 1000), (2, 1)]
)
def test_gaps_boundaries_nulls_and_duplicates_match_brute_force(
    spark, tolerance, broadcast_rows
):
    session = create_session(spark, broadcast_rows)
    edge_case_rows = [(None, 3), ("k", None), (None, None), ("k", 3), ("k", 3)]
    left_rows = [("k", time) for time in range(-400, 800)] + [
        ("alone", 3),
        *edge_case_rows,
    ]
    widening_gap_times = [n * (n + 1) // 2 for n in range(40)]
    times = [
        *widening_gap_times,
        -385,
        -256,
        -129,
        -1,
        127,
        128,
        255,
        384,
        *range(500, 780, 2),
    ]
    right_rows = [("k", time) for time in times] + edge_case_rows

    def get_expected_flag(key, time):
        is_matchable = key == "k" and time is not None
        return int(
            is_matchable
            and any(abs(time - right_time) <= tolerance for right_time in times)
        )

    dfs = (
        session.createDataFrame(rows, SCHEMA).coalesce(2)
        for rows in (left_rows, right_rows)
    )
    actual = flag_coverage(*dfs, ["key"], tolerance, "near").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, get_expected_flag(*row)) for row in left_rows
    )


def test_no_rows_are_covered_without_readings(spark):
    bars_df = spark.createDataFrame([("k", 1)], SCHEMA)
    assert flag_coverage(bars_df, bars_df.limit(0), ["key"], 5, "near").collect() == [
        ("k", 1, 0)
    ]
