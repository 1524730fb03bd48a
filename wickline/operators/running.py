"""Aggregates over all preceding or following rows of a series, for `Timeline.running`.

Each defines its computation within one block and the state to carry across blocks, so that a long
series never has to be processed by a single task.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnotnull,
    last,
    max_by,
    min_by,
    product,
    when,
)

from wickline.functions.values import quoted


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by four functions.

    within: computes the block-local value, given the window over the block.
    summary: computes the partial aggregate of a whole block, given a sort key for its rows.
    carried: computes the carry from other blocks, given the summary column and a window over it.
    merge: combines the carried value and the block-local value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Sum up to and including the current row."""
    return _make_running_aggregate(value, F.sum, operator.add)


def running_count(value: Column | str) -> RunningAggregate:
    """Number of non-null values up to and including the current row."""
    return running_sum(isnotnull(value).cast("long"))


def running_product(value: Column | str) -> RunningAggregate:
    """Product up to and including the current row. Supports zero and negative factors."""
    return _make_running_aggregate(value, product, operator.mul)


def running_max(value: Column | str) -> RunningAggregate:
    """Maximum up to and including the current row."""
    return _make_running_aggregate(value, F.max, greatest)


def series_sum(value: Column | str) -> RunningAggregate:
    """Sum over all rows of the series, both preceding and following."""

    def total(column: Column | str, window: WindowSpec) -> Column:
        return F.sum(column).over(_cumulative_window(window, Window.unboundedFollowing))

    return RunningAggregate(
        within=lambda window: total(value, window),
        summary=lambda sort_key: F.sum(value),
        carried=total,
        merge=coalesce,
    )


def previous_value(name: str) -> RunningAggregate:
    """Nearest non-null value before the current row, with unbounded lookback."""

    def lag_non_null(column: str, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(_cumulative_window(window, -1))

    return _nearest_non_null(name, lag_non_null, max_by)


def next_value(name: str) -> RunningAggregate:
    """Nearest non-null value after the current row, with unbounded lookahead."""

    def lead_non_null(column: str, window: WindowSpec) -> Column:
        # Runs in linear time, unlike a frame that ends at unboundedFollowing.
        return expr(f"lead({quoted(column)}) ignore nulls").over(window)

    return _nearest_non_null(name, lead_non_null, min_by)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _make_running_aggregate(
    value: Column | str, aggregate: Callable, combine: Callable
) -> RunningAggregate:
    return RunningAggregate(
        within=lambda window: aggregate(value).over(_cumulative_window(window, 0)),
        summary=lambda sort_key: aggregate(value),
        carried=lambda column, window: aggregate(column).over(
            _cumulative_window(window, -1)
        ),
        merge=lambda carried, local: coalesce(combine(carried, local), carried, local),
    )


def _nearest_non_null(
    name: str, window_fn: Callable, summary_fn: Callable
) -> RunningAggregate:
    return RunningAggregate(
        within=lambda window: window_fn(name, window),
        summary=lambda sort_key: summary_fn(name, when(isnotnull(name), sort_key)),
        carried=window_fn,
        merge=lambda carried, local: coalesce(local, carried),
    )
