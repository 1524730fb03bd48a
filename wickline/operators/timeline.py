"""Ordered operations on many series, without requiring any series to fit in one task.

A plain window processes a whole series in one task. A `Timeline` splits long series into blocks and
provides the operations that cross block boundaries: padding with neighbouring rows (`rolling`),
carrying partial aggregates (`running`) and joining per-series values (`attach`).
When no series is split, each of these is an ordinary window or join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from wickline.functions.times import TIME_ORDER
from wickline.functions.values import quoted
from wickline.operators.cuts import (
    BLOCK,
    IS_CUT,
    MIN_BLOCKS,
    SplitPoints,
    SpanSplitPoints,
    is_split_candidate,
)
from wickline.operators.running import RunningAggregate, running_sum
from wickline.session import BLOCK_ROWS_KEY, materialize, get_setting

# Temporary column used by `rolling`: true for a block's own rows and false for its padding rows.
IS_OWN_ROW = "_own"

_MIN_TASK_ROWS = 4_096
_MAX_TASK_ROWS = 1 << 20


def sketch_table(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Summarize a table in one pass into the compact sketch that `Timeline.of_outline` needs.

    Candidate split points are kept, with their sort key as `_mark`. All other rows are aggregated
    by `keys` and `extra_keys`. `_rows` is the row count of each group, and `_ends` holds its first
    and last start_time.
    """
    block_rows = _target_block_rows(get_setting(df.sparkSession, BLOCK_ROWS_KEY))
    split_candidate = when(
        is_split_candidate(keys, order, block_rows), struct(*order)
    ).alias("_mark")
    time_range = array(F.min("start_time"), F.max("start_time")).alias("_ends")
    return materialize(
        df.groupBy(*keys, *extra_keys, split_candidate).agg(
            count("*").alias("_rows"), time_range
        )
    )


def _target_block_rows(limit: int) -> int:
    return max(limit // MIN_BLOCKS, 1)


@dataclass(frozen=True)
class Timeline:
    """The series keys and sort order of a table, and the split points of its long series.

    A timeline built for one table is also valid for any table derived from it by filtering rows or
    adding columns. Keys and order columns must not be null, and the order must be unique within a
    series.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = TIME_ORDER
    n_rows: int = 0
    cuts: SplitPoints | SpanSplitPoints | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = TIME_ORDER,
        row_weight: int = 1,
        sizes: DataFrame | None = None,
    ) -> Timeline:
        """Count rows per series, and choose split points if any exceeds `spark.wickline.blockRows`.

        `row_weight` divides that limit, for rows that are unusually wide or expensive. The limit
        applies regardless of table size. Precomputed row counts per series can be passed as
        `sizes`, in a `_rows` column.
        """
        keys, order = tuple(keys), tuple(order)
        if sizes is None:
            sizes = df.groupBy(*keys).agg(expr("count(*) as _rows"))
        n_rows, max_series_rows = sizes.selectExpr(
            "nvl(sum(_rows), 0)", "nvl(max(_rows), 0)"
        ).collect()[0]
        limit = get_setting(df.sparkSession, BLOCK_ROWS_KEY) // row_weight
        if max_series_rows <= limit:
            return cls(keys, order, n_rows)
        block_rows = _target_block_rows(limit)
        return cls(
            keys,
            order,
            n_rows,
            SplitPoints.choose(df, keys, order, block_rows, max_series_rows, n_rows),
        )

    @classmethod
    def of_outline(
        cls, sketch: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Build a timeline from the output of `sketch_table`, without rescanning the table."""
        sizes = sketch.groupBy(*keys).agg(F.sum("_rows").alias("_rows"))
        repeated_sort_keys = expr("inline(array_repeat(_mark, int(_rows)))")
        split_candidates = sketch.where("_mark is not null").select(
            *keys, repeated_sort_keys
        )
        return cls.of(split_candidates, keys, order, sizes=sizes)

    @property
    def block_keys(self) -> tuple[str, ...]:
        """The columns that identify a block in the output of `blocked`."""
        return (*self.keys, IS_CUT, BLOCK) if self.cuts else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def over(self) -> str:
        """Return `window` as a SQL OVER clause."""
        keys, order = (
            ", ".join(map(quoted, names)) for names in (self.block_keys, self.order)
        )
        return f"over (partition by {keys} order by {order})"

    def within(self, *keys: str) -> Timeline:
        """Return a timeline further partitioned by `keys`, with the same split points."""
        return replace(self, keys=(*self.keys, *keys))

    def blocked(self, df: DataFrame) -> DataFrame:
        """Add the block columns if any series is split.

        The other methods keep these columns only if their input has them. Adding them once before
        a chain of methods lets Spark reuse one shuffle.
        """
        return self.cuts.place(df) if self.cuts and BLOCK not in df.columns else df

    def unblocked(self, df: DataFrame, reference_df: DataFrame) -> DataFrame:
        """Drop the block columns unless `reference_df` has them."""
        return (
            df.drop(IS_CUT, BLOCK)
            if self.cuts and BLOCK not in reference_df.columns
            else df
        )

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Return only the rows of split series, with their block columns."""
        return self.blocked(df).where(self.cuts.condition if self.cuts else "false")

    def pinned(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input if any series is split, since it is then read repeatedly."""
        return materialize(df) if self.cuts else df

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by block for work that is compute-heavy relative to the data size."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            self.n_rows // _MIN_TASK_ROWS,
            max(3 * parallelism, self.n_rows // _MAX_TASK_ROWS),
        )
        return self.blocked(df).repartition(max(n_tasks, 1), *self.block_keys)

    def rolling(
        self,
        df: DataFrame,
        compute: Callable[[DataFrame, Timeline], DataFrame],
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply `compute`, which may read up to `before` preceding and `after` following rows.

        `compute` receives the DataFrame and timeline from `padded`, and must preserve its input
        columns. It may call other rolling operators with that timeline; they share the padding.
        """
        if IS_OWN_ROW in df.columns:
            return compute(df, self)
        return self.unblocked(
            compute(*self.padded(df, before, after)).where(IS_OWN_ROW).drop(IS_OWN_ROW),
            df,
        )

    def rolling_in_spans(
        self,
        df: DataFrame,
        compute: Callable[[DataFrame, Timeline], DataFrame],
        before: int,
        span_expr: str,
        n_tasks: int,
    ) -> DataFrame:
        """Run `rolling` in `n_tasks` tasks, range-partitioned by the SQL expression `span_expr`.

        This lets a time-partitioned result, however wide, be written without another shuffle.
        """
        span_timeline = replace(self, cuts=SpanSplitPoints(span_expr, self.cuts))

        def compute_in_ranges(
            padded_df: DataFrame, block_timeline: Timeline
        ) -> DataFrame:
            return compute(
                padded_df.repartitionByRange(n_tasks, BLOCK, *self.keys), block_timeline
            )

        return span_timeline.rolling(df, compute_in_ranges, before)

    def padded(
        self, df: DataFrame, before: int, after: int = 0
    ) -> tuple[DataFrame, Timeline]:
        """Pad each block with copies of its neighbouring rows, for which `IS_OWN_ROW` is false.

        Also returns an unsplit timeline that treats each padded block as a separate series.
        """
        blocked_df = self.blocked(df)
        padded = blocked_df.withColumn(IS_OWN_ROW, lit(True))
        for n_rows, forward in ((before, True), (after, False)):
            if self.cuts and n_rows:
                padding = self._lend(blocked_df, n_rows, forward)
                padded = padded.unionByName(padding.withColumn(IS_OWN_ROW, lit(False)))
        return padded, Timeline(self.block_keys, self.order, self.n_rows)

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add aggregates that depend on all preceding or all following rows of the series."""
        window = self.window
        local_columns = {
            name: aggregate.within(window) for name, aggregate in aggregates.items()
        }
        if not self.cuts:
            return df.withColumns(local_columns)
        blocked_df = self.blocked(df)
        carried = {
            f"_carried_{name}": aggregate for name, aggregate in aggregates.items()
        }
        sort_key = struct(*self.order)
        across_blocks = Window.partitionBy(*self.keys).orderBy(BLOCK)
        carry_df = (
            self.cut_rows(blocked_df)
            .groupBy(*self.block_keys)
            .agg(
                *(
                    aggregate.summary(sort_key).alias(name)
                    for name, aggregate in carried.items()
                )
            )
            .withColumns(
                {
                    name: aggregate.carried(name, across_blocks)
                    for name, aggregate in carried.items()
                }
            )
        )
        merged_columns = {
            name: aggregate.merge(col(f"_carried_{name}"), col(name))
            for name, aggregate in aggregates.items()
        }
        local_df = blocked_df.withColumns(local_columns)
        joined = local_df.join(materialize(carry_df), list(self.block_keys), "left")
        return self.unblocked(
            joined.withColumns(merged_columns).select(*local_df.columns), df
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a zero-based row number within each series."""
        counted = self.running(df, **{name: running_sum(lit(1))})
        return counted.withColumn(name, expr(f"{quoted(name)} - 1"))

    def per_block(self, per_series: DataFrame) -> DataFrame:
        """Expand a table with one row per series to one row per block."""
        return self.cuts.copy_to_blocks(per_series) if self.cuts else per_series

    def attach(
        self, df: DataFrame, per_series: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a table with one row per series. The block acts as a salt for long series."""
        joined = self.blocked(df).join(
            self.per_block(per_series), list(self.block_keys), how
        )
        added_columns = [name for name in per_series.columns if name not in self.keys]
        return joined.select(*df.columns, *added_columns)

    def _lend(self, df: DataFrame, n_rows: int, forward: bool) -> DataFrame:
        """Replicate each block's boundary rows to the blocks that need them as padding.

        Filters can leave a block with fewer than `n_rows` rows, so a row may pad several blocks.
        """
        row_order, block_order = (desc, asc) if forward else (asc, desc)
        boundary_window = Window.partitionBy(*self.block_keys).orderBy(
            *map(row_order, self.order)
        )
        ranked = self.cut_rows(df).withColumn(
            "_depth", row_number().over(boundary_window)
        )
        boundary_rows = materialize(ranked.where(f"_depth <= {n_rows}").drop("_depth"))

        series_window = Window.partitionBy(*self.keys)
        across_blocks = series_window.orderBy(block_order(BLOCK))
        padding_range = series_window.orderBy("_passed").rangeBetween(0, n_rows - 1)
        target_blocks = (
            boundary_rows.groupBy(*self.block_keys)
            .agg(expr("count(*) as _rows"))
            .withColumn("_next", lead(BLOCK).over(across_blocks))
            .withColumn("_passed", F.sum("_rows").over(across_blocks))
            .select(
                *self.block_keys,
                collect_list("_next").over(padding_range).alias("_borrowers"),
            )
        )
        with_targets = boundary_rows.join(target_blocks, list(self.block_keys))
        return materialize(
            with_targets.withColumn(BLOCK, explode("_borrowers")).drop("_borrowers")
        )
