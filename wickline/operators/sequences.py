"""Forecasting samples, each made of a row and its lookback window of preceding rows."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)

from wickline.functions.values import quoted
from wickline.operators.frames import RollingStat, add_rolling_stats
from wickline.operators.running import running_sum, series_sum
from wickline.operators.scaling import has_inputs
from wickline.operators.timeline import Timeline

WINDOW_BARS = 24
TRAIN_FRACTION = Fraction(4, 5)

_CHUNK_ROWS = 128


def mark_windows(
    df: DataFrame, timeline: Timeline, inputs: Sequence[str], length: int = WINDOW_BARS
) -> DataFrame:
    """Add `has_window`: whether the `length` preceding rows exist and have all inputs."""

    def add_window_flag(padded_df: DataFrame, block_timeline: Timeline) -> DataFrame:
        n_complete = count("_complete").over(
            block_timeline.window.rowsBetween(-length, -1)
        )
        flagged = padded_df.withColumn(
            "_complete", when(has_inputs(padded_df, inputs), 1)
        )
        return flagged.withColumn("has_window", n_complete == length).drop("_complete")

    return timeline.rolling(df, add_window_flag, before=length)


def collect_windows(
    df: DataFrame, timeline: Timeline, inputs: Sequence[str], length: int = WINDOW_BARS
) -> DataFrame:
    """Return the rows with a complete window, adding its `inputs` (oldest first) and `window_start`.

    Windows multiply the data size by their length, so they are built after the shuffle.
    """

    def add_windows(padded_df: DataFrame, block_timeline: Timeline) -> DataFrame:
        padded_df = mark_windows(padded_df, block_timeline, inputs, length).withColumn(
            "inputs", array(*inputs)
        )
        window_columns = {
            "window_start": lag("start_time", length).over(block_timeline.window),
            "inputs": collect_list("inputs").over(
                block_timeline.window.rowsBetween(-length, -1)
            ),
        }
        return padded_df.withColumns(window_columns)

    return (
        timeline.rolling(df, add_windows, before=length)
        .where("has_window")
        .drop("has_window")
    )


def pack_windows(
    df: DataFrame,
    timeline: Timeline,
    inputs: Sequence[str],
    columns: Sequence[str],
    sample_condition: str,
    length: int = WINDOW_BARS,
) -> DataFrame:
    """Pack each series into one row per chunk (`strip`), for `unpack_windows` to expand.

    A chunk stores the inputs of its rows once, whereas windows would repeat them `length` times, so
    use this format to store, shuffle and cache. The samples are the rows that match the SQL
    `sample_condition`. Each must have a complete window, and retains its `columns`.
    """
    chunk_ids = f"sequence(_row div {_CHUNK_ROWS}, (_row + {length}) div {_CHUNK_ROWS})"
    is_chunk_sample = f"({sample_condition}) and strip = _row div {_CHUNK_ROWS}"
    row_offset = f"_row - greatest(strip * {_CHUNK_ROWS}, {length})"
    sample_columns = ", ".join(map(quoted, columns))
    sample_struct = (
        f"struct(int(1 + ({row_offset}) * {len(inputs)}) as _from, {sample_columns})"
    )
    row_struct = f"struct(_row, array({', '.join(map(quoted, inputs))}) as inputs)"
    return (
        timeline.numbered(df, "_row")
        .selectExpr("*", f"explode({chunk_ids}) as strip")
        .groupBy(*timeline.keys, "strip")
        .agg(
            expr(f"flatten(sort_array(collect_list({row_struct})).inputs) as _values"),
            expr(
                f"sort_array(collect_list(if({is_chunk_sample}, {sample_struct}, null))) as _samples"
            ),
            lit(length * len(inputs)).alias("_width"),
        )
        .where("size(_samples) > 0")
    )


def unpack_windows(chunks: DataFrame) -> DataFrame:
    """Expand `pack_windows` output into samples with flattened `inputs`, oldest row first."""
    samples = chunks.selectExpr("*", "inline(_samples)")
    windows = samples.withColumn("inputs", expr("slice(_values, _from, _width)"))
    return windows.drop("strip", "_samples", "_values", "_from", "_width")


def fit_window_scaler(
    df: DataFrame, timeline: Timeline, inputs: Sequence[str], length: int = WINDOW_BARS
) -> DataFrame:
    """Compute the mean and scale per series and `input_name` over all positions of all windows.

    A row counts once per window that contains it. The windows are never built: their pooled
    variance is the mean of their variances plus the variance of their means.
    """
    means = [RollingStat("mean", name, length) for name in inputs]
    sums_of_squares = [RollingStat("squares", name, length) for name in inputs]

    def add_window_moments(padded_df: DataFrame, block_timeline: Timeline) -> DataFrame:
        flagged = mark_windows(padded_df, block_timeline, inputs, length)
        lagged_stats = [
            f"lag({stat}) {block_timeline.over()} as {stat}"
            for stat in means + sums_of_squares
        ]
        with_stats = add_rolling_stats(flagged, block_timeline, means + sums_of_squares)
        return with_stats.selectExpr(*map(quoted, flagged.columns), *lagged_stats)

    def pool_moments(mean: RollingStat, sum_of_squares: RollingStat) -> Column:
        within_variance = f"avg({sum_of_squares}) / {length}"
        is_constant = f"{within_variance} = 0 and min({mean}) = max({mean})"
        return struct(
            lit(mean.column).alias("input_name"),
            expr(f"{length} * count(*) as n_values"),
            expr(f"avg({mean}) as mean"),
            expr(
                f"if({is_constant}, 1d, sqrt({within_variance} + var_pop({mean}))) as scale"
            ),
        )

    return (
        timeline.rolling(df, add_window_moments, before=length)
        .where("has_window")
        .groupBy(*timeline.keys)
        .agg(array(*map(pool_moments, means, sums_of_squares)).alias("_inputs"))
        .select(*timeline.keys, inline("_inputs"))
    )


def split_chronologically(
    df: DataFrame,
    timeline: Timeline,
    sample_condition: str = "true",
    train_fraction: Fraction = TRAIN_FRACTION,
    labels: tuple[str, str] = ("train", "validation"),
) -> DataFrame:
    """Add a zero-based `sample_no` and a `split` label.

    The earliest `train_fraction` of each series gets the first label, and the rest the second. Only
    rows that match the SQL `sample_condition` count; both columns are null for other rows.
    """
    samples = df.withColumn("_sample", expr(f"if({sample_condition}, 1, null)"))
    samples = timeline.running(
        samples, _seen=running_sum("_sample"), _n=series_sum("_sample")
    )
    is_train = expr(
        f"_seen - _sample < {train_fraction.numerator} * _n div {train_fraction.denominator}"
    )
    split = when(is_train, labels[0]).when(~is_train, labels[1])
    return samples.select(
        *df.columns, expr("_seen - _sample as sample_no"), split.alias("split")
    )
