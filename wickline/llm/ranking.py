"""Assign global row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from wickline.operators.lookup import lookup_join
from wickline.session import materialize, create_small_df

# monotonically_increasing_id stores the row index in this many low bits, and the partition id above.
_ROW_BITS = 33


def numbered(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`, the 1-based row number in `order_by` order. Ties get consecutive numbers.

    Rows are range-partitioned and sorted, and only the partition sizes are collected. Ties are
    broken by source partition id, so a heavily skewed sort key spreads over several partitions.
    `df` is scanned twice.
    """
    sorted_df = df.withColumn(output_col, spark_partition_id()).orderBy(
        *order_by, output_col
    )
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partitioned_df = indexed_df.withColumn("_range", shiftright(output_col, _ROW_BITS))
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    offsets = [
        {"_range": partition_id, "_shift": first_row - (partition_id << _ROW_BITS)}
        for partition_id, first_row in zip(
            partition_sizes, accumulate(partition_sizes.values(), initial=1)
        )
    ]
    offsets_df = broadcast(
        create_small_df(df.sparkSession, offsets, "_range long, _shift long")
    )
    numbered_df = partitioned_df.join(offsets_df, "_range").withColumn(
        output_col, col(output_col) + col("_shift")
    )
    return numbered_df.drop("_range", "_shift")


def add_row_number_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Like `numbered`, but restart at 1 for each value of `key`. Safe for skewed keys."""
    numbered_df = numbered(df, [key, *order_by], output_col)
    group_starts_df = numbered_df.groupBy(key).agg(F.min(output_col).alias("_first"))
    joined_df = lookup_join(
        numbered_df, group_starts_df, [key], "inner", spread_by=[output_col]
    )
    return joined_df.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first"
    )
