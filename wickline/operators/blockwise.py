"""Apply NumPy functions to timeline blocks, for recurrences that window functions cannot express.

Each function processes one block at a time, so memory use is bounded by the block size rather than
the series length. Additional inputs come from a context DataFrame with at most one row per block,
which is cogrouped with the data instead of being duplicated onto every row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.operators.cuts import BLOCK, IS_CUT
from wickline.operators.timeline import Timeline
from wickline.session import materialize


@dataclass(frozen=True)
class Block:
    """One block's rows in timeline order, and the non-null values of its context row."""

    rows: pa.Table
    context: Mapping[str, Any]

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    def matrix(self, *columns: str) -> np.ndarray:
        """Stack numeric or fixed-length array columns into a 2D array. Nulls become NaN."""
        arrays = []
        for name in columns:
            values = self.rows[name].combine_chunks()
            values = values.flatten() if hasattr(values, "offsets") else values
            arrays.append(
                values.to_numpy(zero_copy_only=False).reshape(self.rows.num_rows, -1)
            )
        return np.concatenate(arrays, axis=1, dtype=np.float64)


BlockFunction = Callable[[Block], Mapping[str, Sequence]]


class BlockExtension(NamedTuple):
    """The arguments of a deferred `extend_blocks` call."""

    function: BlockFunction
    schema: str
    context: DataFrame | None


def extend_blocks(
    df: DataFrame,
    timeline: Timeline,
    func: BlockFunction,
    schema: str,
    context: DataFrame | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each block. NaN becomes null."""
    blocked_df = timeline.blocked(df)
    result_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in blocked_df.columns if name not in (*drop, *result_schema.names)
    ]
    extended_df = _apply_to_blocks(
        blocked_df,
        timeline,
        func,
        result_schema,
        context,
        passthrough_cols,
        one_to_one=True,
    )
    return timeline.unblocked(extended_df, df)


def reduce_blocks(
    df: DataFrame,
    timeline: Timeline,
    func: BlockFunction,
    schema: str,
    context: DataFrame | None = None,
) -> DataFrame:
    """Apply `func` to each block and return its output rows (any number) with the block keys."""
    blocked_df = timeline.blocked(df)
    result_schema = StructType.fromDDL(schema)
    keys = list(timeline.block_keys)
    return _apply_to_blocks(
        blocked_df, timeline, func, result_schema, context, keys, one_to_one=False
    )


def prune_columns(df: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Select the block keys, sort columns and `columns`, since Spark cannot prune UDF inputs."""
    required_cols = dict.fromkeys([*timeline.block_keys, *timeline.order, *columns])
    return timeline.blocked(df).select(*required_cols)


def get_block_timeline(timeline: Timeline) -> Timeline:
    """Return the timeline for a table with one row per block, ordered by block in each series."""
    return Timeline(timeline.keys, (BLOCK,) if timeline.cuts else (), timeline.n_rows)


def carry_across_blocks(
    df: DataFrame,
    timeline: Timeline,
    state_col: str,
    summarize: Callable[[Block], np.ndarray | None],
    scan: Callable[[Block], np.ndarray],
    context: DataFrame | None = None,
) -> DataFrame | None:
    """Propagate state across the blocks of each split series and add it to `context`.

    `summarize` reduces a block to a short vector, or returns None to skip it. `scan` receives a
    series' summaries in `state_col`, one row per block, with the context of its first block. It
    returns one state vector per block, stored in the same column. Unsplit series get no state.
    """
    if not timeline.cuts:
        return context

    def summarize_block(block: Block) -> dict[str, list]:
        vector = summarize(block)
        return {
            state_col: [] if vector is None else [np.ravel(vector).astype(np.float64)]
        }

    def scan_summaries(summaries: Block) -> dict[str, list]:
        return {state_col: scan(summaries).astype(np.float64).tolist()}

    schema = f"{state_col} array<double>"
    block_context = None if context is None else context.where(IS_CUT)
    series_context = None if context is None else block_context.where(f"{BLOCK} = 0")
    summary_df = reduce_blocks(
        timeline.cut_rows(df), timeline, summarize_block, schema, block_context
    )
    state_df = extend_blocks(
        summary_df, get_block_timeline(timeline), scan_summaries, schema, series_context
    )
    if context is not None:
        state_df = context.join(state_df, list(timeline.block_keys), "full")
    return materialize(state_df)


def _apply_to_blocks(
    blocked_df: DataFrame,
    timeline: Timeline,
    func: BlockFunction,
    result_schema: StructType,
    context: DataFrame | None,
    passthrough_cols: list[str],
    one_to_one: bool,
) -> DataFrame:
    sort_keys = [(name, "ascending") for name in timeline.order]
    arrow_types = {field.name: field.type for field in to_arrow_schema(result_schema)}
    output_schema = StructType(
        [*(blocked_df.schema[name] for name in passthrough_cols), *result_schema]
    ).toNullable()

    def process_block(table: pa.Table, context_values: Mapping[str, Any]) -> pa.Table:
        table = table.sort_by(sort_keys) if sort_keys else table
        values = (
            func(Block(table, context_values))
            if table.num_rows
            else dict.fromkeys(arrow_types, ())
        )
        result_arrays = {
            name: pa.array(values[name], dtype, from_pandas=True)
            for name, dtype in arrow_types.items()
        }
        passthrough = table.select(passthrough_cols)
        if not one_to_one:
            passthrough = passthrough.take(
                np.zeros(len(next(iter(result_arrays.values()))), dtype=np.int32)
            )
        return pa.table(
            {name: passthrough[name] for name in passthrough_cols} | result_arrays
        )

    def process_cogroup(table, context_table):
        context_row = context_table.to_pylist()[0] if context_table.num_rows else {}
        return process_block(
            table,
            {name: value for name, value in context_row.items() if value is not None},
        )

    if context is None:
        return blocked_df.groupBy(*timeline.block_keys).applyInArrow(
            lambda t: process_block(t, {}), output_schema
        )
    # Re-alias with toDF to avoid ambiguous column references when one side derives from the other.
    grouped_data, grouped_context = (
        df.toDF(*df.columns).groupBy(*timeline.block_keys)
        for df in (blocked_df, context)
    )
    return grouped_data.cogroup(grouped_context).applyInArrow(
        process_cogroup, output_schema
    )
