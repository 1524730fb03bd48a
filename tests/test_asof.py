"""Test as-of joins and coverage flags against pandas `merge_asof`, and argument validation."""

import numpy as np
import pandas as pd
import pytest
from wickline.operators.asof import asof_join, flag_coverage


def random_rows(seed, n, keys):
    rng = np.random.default_rng(seed)
    times = np.where(rng.random(n) < 0.4, 6, rng.integers(-300, 300, n) * 2)
    pdf = pd.DataFrame(
        {"key": rng.choice(keys, n), "start_time": times, "row_id": range(n)}
    )
    return pdf.assign(value=rng.random(n)).sort_values(["start_time", "row_id"])


LEFT = random_rows(1, 900, ["a", "a", "a", "b", "c"])
RIGHT = random_rows(2, 200, ["a", "a", "b"])


def source(spark, times, column="value"):
    rows = [("k", time, n, float(n)) for n, time in enumerate(times)]
    return spark.createDataFrame(
        rows, f"key string, start_time long, row_id long, {column} double"
    )


@pytest.mark.parametrize(
    ("direction", "tolerance"),
    [
        ("nearest", None),
        ("nearest", 4),
        ("backward", 10),
        ("forward", None),
        ("forward", 0),
    ],
)
def test_matches_pandas_with_ties_and_duplicates(cutting_spark, direction, tolerance):
    left_df, right_df = map(cutting_spark.createDataFrame, (LEFT, RIGHT))
    joined_df = asof_join(left_df, {"other": right_df}, ["key"], direction, tolerance)
    actual = joined_df.toPandas().sort_values(["start_time", "row_id"])
    options = {
        "on": "start_time",
        "by": "key",
        "direction": direction,
        "tolerance": tolerance,
    }
    expected = pd.merge_asof(LEFT, RIGHT, suffixes=("", "_other"), **options)
    for column in ("row_id", "value", "row_id_other", "value_other"):
        np.testing.assert_array_equal(actual[column], expected[column])


@pytest.mark.parametrize("tolerance", [0, 4, 7])
def test_coverage_matches_nearest_join_within_tolerance(spark, tolerance):
    left_df, right_df = map(spark.createDataFrame, (LEFT, RIGHT))
    actual = flag_coverage(left_df, right_df, ["key"], tolerance, "near").toPandas()
    options = {
        "on": "start_time",
        "by": "key",
        "direction": "nearest",
        "tolerance": tolerance,
    }
    expected = pd.merge_asof(LEFT, RIGHT, **options).value_y.notna()
    assert (
        actual.sort_values(["start_time", "row_id"]).near.tolist() == expected.tolist()
    )


def test_invalid_arguments_raise_descriptive_errors(spark):
    df = source(spark, [1])
    with pytest.raises(ValueError, match="Unknown direction"):
        asof_join(df, {"other": df}, ["key"], "sideways")
    with pytest.raises(ValueError, match="must not be negative"):
        asof_join(df, {"other": df}, ["key"], tolerance_ms=-1)
    with pytest.raises(ValueError, match="Table other lacks start_time"):
        asof_join(df, {"other": df.drop("start_time")}, ["key"])
