"""Range-partition long series into blocks, and assign rows to those blocks.

Split points are quantiles of each series' sort order, so blocks are balanced regardless of gaps,
bursts or duplicate timestamps. They are sampled by hash, so they are deterministic for given data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from wickline.functions.values import quoted
from wickline.operators.lookup import lookup_join
from wickline.session import materialize

# Columns for whether a row's series is split, and its zero-based block index within the series.
IS_CUT, BLOCK = "_is_cut", "_block"

# Above this many blocks, split points are joined with a shuffle join instead of a broadcast.
MAX_BROADCAST_BLOCKS = 1 << 20
# A series is split only if it yields at least this many blocks.
MIN_BLOCKS = 4

_SPLIT_CANDIDATES_PER_BLOCK = 32
_MAX_NAMED_NODES = 1_000
_SEARCH_STEPS = (16, 8, 4, 2, 1)
_FAN_OUT = 1 + sum(_SEARCH_STEPS)


def is_split_candidate(
    keys: Sequence[str], order: Sequence[str], block_rows: int
) -> Column:
    """Return whether a row is in the hash sample of candidate split points for this block size."""
    return xxhash64(*keys, *order) % _candidate_spacing(block_rows) == 0


def _candidate_spacing(block_rows: int) -> int:
    return max(1, block_rows // _SPLIT_CANDIDATES_PER_BLOCK)


@dataclass(frozen=True)
class SplitPoints:
    """The split points of all long series, stored as a search tree with one row per node.

    A node holds fewer than `_FAN_OUT` split points, so assigning a row to a block takes a few
    comparisons per level, regardless of how many blocks its series has.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    nodes: DataFrame
    depth: int
    are_few: bool

    @classmethod
    def choose(
        cls,
        df: DataFrame,
        keys: tuple[str, ...],
        order: tuple[str, ...],
        block_rows: int,
        max_series_rows: int,
        n_rows: int,
    ) -> SplitPoints:
        """Choose a split point about every `block_rows` rows, sorting only a small sample.

        Series that span only a few blocks are not split, since linking blocks adds overhead.
        """
        candidates_per_block = block_rows // _candidate_spacing(block_rows)
        depth = math.ceil(math.log(1.25 * max_series_rows / block_rows + 2, _FAN_OUT))
        series_window = Window.partitionBy(*keys)
        split_points_df = (
            df.where(is_split_candidate(keys, order, block_rows))
            .select(*keys, struct(*order).alias("_place"))
            .withColumn("_mark", row_number().over(series_window.orderBy("_place")) - 1)
            .withColumn("_marks", count("*").over(series_window))
            .where(f"_marks > {(MIN_BLOCKS - 1) * candidates_per_block}")
            .where(f"_mark > 0 and _mark % {candidates_per_block} = 0")
            .withColumn("_cut", expr(f"_mark div {candidates_per_block}"))
            .where(f"_cut < {_FAN_OUT**depth}")
        )
        strides = lit([_FAN_OUT**level for level in range(depth)])
        node_index = expr(f"int(_cut div (_stride * {_FAN_OUT}))")
        in_node_sql = f"_cut % _stride = 0 and _cut % (_stride * {_FAN_OUT}) != 0"
        nodes_df = (
            split_points_df.withColumn("_stride", explode(strides))
            .groupBy(*keys, "_stride", node_index.alias(BLOCK))
            .agg(
                expr(
                    f"sort_array(collect_list(if({in_node_sql}, _place, null))) as _cuts"
                )
            )
        )
        can_broadcast = n_rows <= MAX_BROADCAST_BLOCKS * block_rows
        return cls(keys, order, materialize(nodes_df), depth, can_broadcast)

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Left-join a lookup table that holds at most about one value per split point."""
        if self.are_few:
            return df.join(broadcast(lookup_df), list(keys), "left")
        return lookup_join(
            df,
            lookup_df,
            keys,
            "left",
            spread_by or self.order,
            row_weight=str(_FAN_OUT),
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the `IS_CUT` and `BLOCK` columns, using a binary search in one node per level."""
        input_cols = list(map(quoted, df.columns))
        sort_key = f"struct({', '.join(map(quoted, self.order))})"
        result_df = df.selectExpr("*", f"0 as {BLOCK}")
        for level in reversed(range(self.depth)):
            nodes_df = self.nodes.where(f"_stride = {_FAN_OUT**level}").drop("_stride")
            result_df = self.join(result_df.drop(IS_CUT), nodes_df, [*self.keys, BLOCK])
            result_df = result_df.selectExpr(
                "*", f"{sort_key} as _place", "0 as _passed"
            )
            for step in _SEARCH_STEPS:
                offset_sql = f"_passed + if(get(_cuts, _passed + {step - 1}) <= _place, {step}, 0)"
                result_df = result_df.withColumn("_passed", expr(offset_sql))
            child_index_sql = f"{BLOCK} * {_FAN_OUT} + _passed as {BLOCK}"
            result_df = result_df.selectExpr(
                *input_cols, f"_cuts is not null as {IS_CUT}", child_index_sql
            )
        return result_df

    @cached_property
    def condition(self) -> Column:
        """Predicate for rows of split series, valid after `place`.

        With few split series, it also filters on their keys. Spark can push that filter through
        windows and into the file scan, so passes over the split series skip all others.
        """
        condition = col(IS_CUT)
        key_rows = self.nodes.select(*self.keys).limit(_MAX_NAMED_NODES + 1).collect()
        if len(key_rows) <= _MAX_NAMED_NODES:
            for key in self.keys:
                condition &= col(key).isin(sorted({row[key] for row in key_rows}))
        return condition

    def copy_to_blocks(self, series_df: DataFrame) -> DataFrame:
        """Replicate each row of a per-series table for every block of its series."""
        last_block_df = (
            self.nodes.where("_stride = 1")
            .groupBy(*self.keys)
            .agg(expr(f"max({BLOCK} * {_FAN_OUT} + size(_cuts)) as _last"))
        )
        return self.join(series_df, last_block_df, self.keys).selectExpr(
            *map(quoted, series_df.columns),
            f"_last is not null as {IS_CUT}",
            f"explode(sequence(0, nvl(_last, 0))) as {BLOCK}",
        )


@dataclass(frozen=True)
class SpanSplitPoints:
    """Split every series where the SQL expression `span` increases, and at any `further` splits.

    `span` must be non-decreasing within a series. Block IDs are sortable but are not sequential
    indexes, which is sufficient for padding blocks with rows from their neighbors.
    """

    span: str
    further: SplitPoints | None

    @property
    def condition(self) -> Column:
        """Predicate for rows of split series. Always true, since every series is split."""
        return lit(True)

    def place(self, df: DataFrame) -> DataFrame:
        """Add the `IS_CUT` and `BLOCK` columns. Blocks sort by their span first."""
        blocked_df, sub_block_sql = (
            (self.further.place(df), BLOCK) if self.further else (df, "0")
        )
        block_id = expr(f"struct({self.span} as span, {sub_block_sql} as block)")
        return blocked_df.withColumns({IS_CUT: lit(True), BLOCK: block_id})
