"""As-of joins: match rows across tables by nearest timestamp.

The tables are unioned and sorted together, and each left row finds its matches among the preceding
and following rows. This takes one shuffle for any number of tables and never generates candidate
row pairs, however distant the match is.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    when,
)

from wickline.functions.times import TIME_ORDER
from wickline.functions.values import quoted
from wickline.operators.cleaning import require_columns
from wickline.operators.lookup import lookup_join
from wickline.operators.running import next_value, previous_value
from wickline.operators.timeline import Timeline, sketch_table

Direction = Literal["nearest", "backward", "forward"]

# Identifies the source table of each row in the union.
SIDE_COLUMN = "_side"

_SORT_COLUMNS = ("start_time", SIDE_COLUMN, "row_id")
# Limits how many time slots `flag_coverage` sorts together and how many intervals it tests per row.
_SLOTS_PER_PERIOD = 64


def asof_join(
    left: DataFrame,
    others: Mapping[str, DataFrame],
    by: Sequence[str],
    direction: Direction = "nearest",
    tolerance_ms: int | None = None,
    between: tuple[str, str] | None = None,
    skip_splitting: bool = False,
    sketch: DataFrame | None = None,
) -> DataFrame:
    """Join each left row to its closest row in each of the named tables in `others`.

    Rows match on the join keys `by` and are ordered by start_time, then row_id. 'backward' takes
    the last row at or before the left row, 'forward' the first at or after it, and 'nearest' the
    closer of the backward match and the first later row, preferring the earlier on ties. Matches
    can be restricted to within `tolerance_ms`, and to `between` two columns of the left row.
    Unmatched rows get nulls in the added columns. Conflicting column names are suffixed with the
    table name.

    Set `skip_splitting` if the rows of each key are known to fit in one task. Tables that are
    co-partitioned on `by` are then joined without a shuffle. Otherwise the tables are scanned once
    to count rows per key and again to split the large keys, unless `sketch` provides their
    `sketch_join_inputs` result.
    """
    if direction not in get_args(Direction):
        raise ValueError(
            f"Unknown direction {direction!r}; choose from {get_args(Direction)}"
        )
    if tolerance_ms is not None and tolerance_ms < 0:
        raise ValueError(f"The tolerance must not be negative, but is {tolerance_ms}")
    for name, table in {"left": left, **others}.items():
        require_columns(table, *by, *TIME_ORDER, what=f"Table {name}")

    left_id, *right_ids = assign_sides(len(others), direction)
    left_side = _JoinSide(left, by, left_id)
    right_sides = {
        name: _JoinSide(others[name], by, side_id)
        for name, side_id in zip(others, right_ids)
    }
    unioned = _union_by_name(side.rows() for side in (left_side, *right_sides.values()))

    candidates = {}
    for side in right_sides.values():
        if direction != "forward":
            candidates[f"_before{side.row}"] = previous_value(side.row)
        if direction != "backward":
            candidates[f"_after{side.row}"] = next_value(side.row)
    if skip_splitting:
        timeline = Timeline(tuple(by), _SORT_COLUMNS)
    elif sketch is None:
        timeline = Timeline.of(unioned, by, _SORT_COLUMNS)
    else:
        timeline = Timeline.of_outline(sketch, by, _SORT_COLUMNS)
    rows = timeline.running(unioned, **candidates).where(
        f"{SIDE_COLUMN} = {left_side.side}"
    )

    bounds = between and (left_side.field(between[0]), left_side.field(between[1]))
    in_bounds = [
        f"{_null_unless_in_bounds(col, tolerance_ms, bounds)} as {col}"
        for col in candidates
    ]
    matches = [
        f"{_build_match_sql(side.row, direction)} as {side.row}"
        for side in right_sides.values()
    ]
    left_cols = [*map(quoted, by), "start_time", left_side.row]
    matched = rows.selectExpr(*left_cols, *in_bounds).selectExpr(*left_cols, *matches)
    return matched.selectExpr(*_output_columns(left_side, right_sides))


def assign_sides(n_others: int, direction: Direction) -> list[int]:
    """Return the `SIDE_COLUMN` value of each `asof_join` input, starting with the left table."""
    return [0 if direction == "forward" else n_others + 1, *range(1, n_others + 1)]


def sketch_join_inputs(
    tables: Sequence[DataFrame],
    series_keys: Sequence[str],
    by: Sequence[str],
    direction: Direction,
) -> DataFrame:
    """Run `sketch_table` on the inputs of an `asof_join` (left table first), in one pass over each.

    The sketch is grouped by `SIDE_COLUMN`, and for the left table also by `series_keys`, which must
    include `by`.
    """
    time_dfs = (
        table.select(
            *(by if n else series_keys), *TIME_ORDER, lit(side_id).alias(SIDE_COLUMN)
        )
        for n, (table, side_id) in enumerate(
            zip(tables, assign_sides(len(tables) - 1, direction))
        )
    )
    return sketch_table(
        _union_by_name(time_dfs),
        by,
        _SORT_COLUMNS,
        [SIDE_COLUMN, *(key for key in series_keys if key not in by)],
    )


def flag_coverage(
    left: DataFrame, right: DataFrame, by: Sequence[str], tolerance_ms: int, name: str
) -> DataFrame:
    """Add column `name`: 1 if `right` has a row within `tolerance_ms` of the left row, else 0.

    The right rows are merged into the contiguous time intervals they cover, which are usually far
    fewer than the rows. Each left row looks up the intervals of its period with an equi-join.
    """
    slot_ms = max(2 * tolerance_ms, 1)
    to_period = partial(_floor_div, divisor=slot_ms * _SLOTS_PER_PERIOD)
    # The rows of a slot cover a contiguous interval, so aggregate them to one before the shuffle.
    slots = right.groupBy(*by, _floor_div("start_time", slot_ms).alias("_slot")).agg(
        (F.min("start_time") - tolerance_ms).alias("_from"),
        (F.max("start_time") + tolerance_ms).alias("_until"),
    )
    window = Window.partitionBy(*by, "_period").orderBy("_slot")
    overlaps = {
        "_from": F.col("_from") <= lag("_until").over(window),
        "_until": F.col("_until") >= lead("_from").over(window),
    }
    merged_bounds = {
        col: when(overlap, None).otherwise(F.col(col))
        for col, overlap in overlaps.items()
    }
    intervals = (
        slots.withColumn(
            "_period", explode(sequence(to_period("_from"), to_period("_until")))
        )
        .withColumns(merged_bounds)
        .groupBy(*by, "_period")
        .agg(*(sort_array(collect_list(col)).alias(col) for col in merged_bounds))
        .select(*by, "_period", arrays_zip(*merged_bounds).alias("_stretches"))
    )
    with_period = left.withColumn("_period", to_period("start_time"))
    joined = lookup_join(
        with_period, intervals, [*by, "_period"], "left", row_weight="size(_stretches)"
    )
    is_covered = "exists(_stretches, one -> one._from <= start_time and start_time <= one._until)"
    flag = expr(f"if({is_covered}, 1, 0)")
    return joined.select(*left.columns, flag.alias(name))


@dataclass(frozen=True)
class _JoinSide:
    """One input table of the join. For equal timestamps, rows with a lower `side` sort first.

    Each row is packed into a struct so that its values stay together. Its double columns are nested
    in a single array, which keeps the query plan and generated code small even for wide tables.
    """

    table: DataFrame
    by: Sequence[str]
    side: int

    @property
    def row(self) -> str:
        """Name of the struct column."""
        return f"_row_{self.side}"

    def rows(self) -> DataFrame:
        """Project the table to the schema used in the union."""
        other_cols = [
            name
            for name in self.table.columns
            if name not in (*self.by, *self._doubles)
        ]
        doubles = (
            f"cast(array({', '.join(map(quoted, self._doubles))}) as array<double>)"
        )
        row = f"struct({', '.join(map(quoted, other_cols))}, {doubles} as _doubles) as {self.row}"
        return self.table.selectExpr(
            *map(quoted, self.by), *TIME_ORDER, f"{self.side} _side", row
        )

    def field(self, column: str) -> str:
        """Return the SQL expression that reads one of the table's original columns."""
        if column in self.by:
            return quoted(column)
        if column in self._doubles:
            return f"{self.row}._doubles[{self._doubles.index(column)}]"
        return f"{self.row}.{quoted(column)}"

    @cached_property
    def _doubles(self) -> list[str]:
        return [name for name, dtype in self.table.dtypes if dtype == "double"]


def _floor_div(name: str, divisor: int) -> Column:
    return expr(f"({name} - pmod({name}, {divisor})) div {divisor}")


def _union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _null_unless_in_bounds(
    row_col: str, tolerance_ms: int | None, bounds: tuple[str, str] | None
) -> str:
    conditions = ["true"]
    if tolerance_ms is not None:
        conditions.append(f"abs({row_col}.start_time - start_time) <= {tolerance_ms}L")
    if bounds:
        conditions.append(
            f"{row_col}.start_time >= {bounds[0]} and {row_col}.start_time <= {bounds[1]}"
        )
    return f"if({' and '.join(conditions)}, {row_col}, null)"


def _build_match_sql(row_col: str, direction: Direction) -> str:
    before = f"_before{row_col}"
    after = f"_after{row_col}"
    if direction != "nearest":
        return before if direction == "backward" else after
    later_is_closer = (
        f"{after}.start_time - start_time < start_time - {before}.start_time"
    )
    return f"if({before} is null or {later_is_closer}, {after}, {before})"


def _output_columns(
    left_side: _JoinSide, right_sides: Mapping[str, _JoinSide]
) -> list[str]:
    columns = {column: left_side.field(column) for column in left_side.table.columns}
    for name, side in right_sides.items():
        for column in (
            column for column in side.table.columns if column not in side.by
        ):
            alias = column
            while alias in columns:
                alias = f"{alias}_{name}"
            columns[alias] = side.field(column)
    return [f"{sql} as {quoted(alias)}" for alias, sql in columns.items()]
