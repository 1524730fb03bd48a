"""Partition training data into a fixed number of shards for iterative model fitting.

Shard assignment and the order in which shard results are summed depend only on the data. Fits are
therefore deterministic on any cluster, even after executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)

# Maps a shard ID and its rows to the vectors to be summed, keyed by a small integer.
ShardFunction = Callable[[int, Iterator[dict[str, Any]]], Mapping[int, np.ndarray]]

_PARTIAL_SUM_SCHEMA = "key long, shard int, vector binary"
_FAN_IN, _MOST_COLLECTED = 64, 8
_SHARD_STEP = 8
_MAX_SHARDS = 1 << 16
# Packed rows are large, so a default-sized Arrow batch would hold much of a shard.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def choose_shard_count(n_rows: int, min_rows: int, target_rows: int) -> int:
    """Return a shard count for about `target_rows` per shard, rounded up to a multiple of 8.

    The count is capped so that shards average at least `min_rows`.
    """
    target_count = _SHARD_STEP * math.ceil(n_rows / target_rows / _SHARD_STEP)
    return max(1, min(target_count, n_rows // min_rows, _MAX_SHARDS))


@dataclass(frozen=True)
class Shards:
    """A DataFrame with `count` sorted partitions. Created by `assign_shards`."""

    rows: DataFrame
    count: int

    def where(self, condition: str) -> Shards:
        """Filter rows by a SQL condition, preserving the partitioning."""
        return Shards(self.rows.where(condition), self.count)

    def stretches(self, n_parts: int, weight_col: str) -> list[str]:
        """Return SQL predicates that split each sorted shard into `n_parts` evenly weighted ranges.

        `weight_col` must contain positive integers. Each row matches exactly one predicate.
        """
        if n_parts == 1:
            return ["true"]
        running_sum = f"sum({weight_col}) over (partition by shard order by draw)"
        part_sql = f"({running_sum} - 1) * {n_parts} div sum({weight_col}) over (partition by shard)"
        parts = self.rows.selectExpr(f"{part_sql} as part", "shard", "draw").groupBy(
            "part", "shard"
        )
        lows, highs = (
            np.full((n_parts, self.count), bound) for bound in (2**63 - 1, -(2**63))
        )
        for part, shard, low, high in parts.agg(F.min("draw"), F.max("draw")).collect():
            lows[part, shard], highs[part, shard] = low, high
        return list(map(_build_range_predicate, lows, highs))

    def with_column(self, name: str, values_df: DataFrame) -> Shards:
        """Join a small column from `values_df` on `shard` and `draw`, shuffling only the values."""
        by_draw = map_from_entries(collect_list(struct("draw", name))).alias(name)
        per_shard = (
            values_df.repartitionById(self.count, "shard").groupBy("shard").agg(by_draw)
        )
        joined = self.rows.join(per_shard.hint("shuffle_hash"), "shard", "left")
        rows = joined.withColumn(name, try_element_at(name, "draw"))
        return Shards(rows.sortWithinPartitions("shard", "draw"), self.count)

    def total(self, func: ShardFunction) -> dict[int, np.ndarray]:
        """Apply `func` to each shard and sum the resulting vectors by key with a tree reduction."""

        def compute_partials(batches):
            rows = (row for batch in batches for row in batch.to_pylist())
            for shard, shard_rows in groupby(rows, itemgetter("shard")):
                for key, vector in func(shard, shard_rows).items():
                    yield _build_partial_sum(key, shard, vector).to_batches()[0]

        partials = _limit_batch_bytes(self.rows).mapInArrow(
            compute_partials, _PARTIAL_SUM_SCHEMA
        )
        remaining = self.count
        while remaining > _MOST_COLLECTED:
            partials = _merge_partial_sums(partials, f"int(shard div {_FAN_IN})")
            remaining = math.ceil(remaining / _FAN_IN)
        by_key: dict[int, list[Row]] = {}
        for row in partials.collect():
            by_key.setdefault(row["key"], []).append(row)
        return {key: _sum_in_order(rows) for key, rows in sorted(by_key.items())}


def sum_over_partitions(df: DataFrame, func: ShardFunction) -> DataFrame:
    """Single-pass variant of `Shards.total` that treats the existing partitions as shards.

    The sums stay on the executors, as one row per `key` with its serialized `vector`.
    """

    def compute_partials(batches):
        shard = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, vector in func(shard, rows).items():
            yield _build_partial_sum(key, shard, vector).to_batches()[0]

    partials = _limit_batch_bytes(df).mapInArrow(compute_partials, _PARTIAL_SUM_SCHEMA)
    partials = _merge_partial_sums(partials, f"int(shard div {_FAN_IN**2 // 4})")
    return _merge_partial_sums(partials, "0").select("key", "vector")


def _build_range_predicate(lows: np.ndarray, highs: np.ndarray) -> str:
    """Build a SQL predicate with one `draw` range per shard.

    The additional overall min/max range lets Spark prune cached batches.
    """
    low, high = (", ".join(f"{bound}L" for bound in bounds) for bounds in (lows, highs))
    overall_range = f"draw between {lows.min()}L and {highs.max()}L"
    return (
        f"{overall_range} and draw between array({low})[shard] and array({high})[shard]"
    )


def _limit_batch_bytes(df: DataFrame) -> DataFrame:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if df.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(_BATCH_LIMIT, str(_BATCH_BYTES))
    return df


def _merge_partial_sums(partials: DataFrame, group_sql: str) -> DataFrame:
    """Sum the vectors by key within each group of shards. Group IDs become the new shard IDs."""

    def sum_group(table):
        rows = table.to_pylist()
        return _build_partial_sum(rows[0]["key"], rows[0]["group"], _sum_in_order(rows))

    grouped = partials.withColumn("group", expr(group_sql)).groupBy("key", "group")
    return grouped.applyInArrow(sum_group, _PARTIAL_SUM_SCHEMA)


def assign_shards(
    df: DataFrame, keys: Sequence[str], n_shards: int, index_col: str | None = None
) -> Shards:
    """Partition rows into `n_shards` shards, each sorted by a pseudo-random `draw` column.

    A row is identified by `keys` and the optional `index_col`. The hash of the keys selects a
    shard, and indexed rows are assigned round-robin starting from that shard.
    """
    id_cols, offset = ([*keys, index_col], col(index_col)) if index_col else (keys, 0)
    shard = pmod(F.hash(*keys).cast("long") + offset, lit(n_shards)).cast("int")
    rows = df.withColumns({"draw": xxhash64(*id_cols), "shard": shard})
    partitioned = rows.repartitionById(n_shards, "shard")
    return Shards(partitioned.sortWithinPartitions("draw", *id_cols), n_shards)


@contextmanager
def cached(shards: Shards) -> Iterator[Shards]:
    """Persist the shards for the duration of a fit. Lost partitions are recomputed from lineage."""
    shards.rows.persist()
    try:
        yield shards
    finally:
        shards.rows.unpersist()


def _build_partial_sum(key: int, shard: int, vector: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "key": pa.array([key], pa.int64()),
            "shard": pa.array([shard], pa.int32()),
            "vector": [np.asarray(vector, dtype=np.float64).tobytes()],
        }
    )


def _sum_in_order(partials: Iterable[Mapping]) -> np.ndarray:
    sorted_partials = sorted(partials, key=lambda row: row["shard"])
    return sum(np.frombuffer(row["vector"]) for row in sorted_partials)
