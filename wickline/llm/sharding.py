"""Assign documents to shards of near-equal byte size using Karmarkar-Karp differencing.

Differencing is sequential, so it is applied hierarchically. Tasks partition chunks of document
groups into bundles, which become the indivisible items of the next level. The last level has few
items and produces the shards. Each level reduces the item count by a factor of about 100.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from wickline.llm.rows import unwrap_row, wrap_row
from wickline.llm.tasks import Rows, map_groups, text_bytes
from wickline.operators.lookup import lookup_join
from wickline.session import BLOCK_ROWS_KEY, materialize, get_setting
from wickline.sources.files import HadoopDirectory
from wickline.sources.scratch import ScratchDirectory

RECORD_OVERHEAD = 16
_MIN_SALTS = 64


def largest_differencing(sizes: Sequence[int], n_parts: int) -> list[list[int]]:
    """Partition the indices of `sizes` into at most `n_parts` subsets with near-equal sums.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between their largest and smallest subset sums are merged, pairing the largest subset of one
    with the smallest of the other and so on, until a single partition remains. Subsets are sorted
    by descending sum, and empty ones are not stored.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        n_paired = max(0, len(left) + len(right) - n_parts)
        left_split = len(left) - n_paired
        right_split = len(right) - n_paired
        paired = map(_merge_subsets, left[left_split:], reversed(right[right_split:]))
        subsets = [*left[:left_split], *right[:right_split], *paired]
        subsets.sort(key=itemgetter(0), reverse=True)
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == n_parts else 0)
        heapq.heappush(heap, (-spread, tiebreaker, subsets))
    return [members for _, members in heap[0][2]] if heap else []


def _merge_subsets(
    one: tuple[int, list[int]], other: tuple[int, list[int]]
) -> tuple[int, list[int]]:
    smaller, larger = sorted((one[1], other[1]), key=len)
    larger.extend(smaller)
    return one[0] + other[0], larger


def assign_shards(
    docs: DataFrame, n_shards: int, group: Column | None = None, chunk_items: int = 4096
) -> DataFrame:
    """Add `size`, `shard` (zero-based) and `slot`, the row's contiguous index within its shard.

    A document's size is the UTF-8 byte length of its `text` plus 16. Documents with the same
    `group` value (by default, the same text) share a shard and get consecutive slots, ordered by a
    hash of their id and text. A group or text larger than the average shard therefore gets its own
    shard, and the rest is balanced across the others. `chunk_items` controls the work per task.

    A null text or group is treated as an empty string. Duplicate rows and rows with a null id each
    get their own slot. With fewer groups than shards, the trailing shards are empty, and empty
    input gives empty output. Ties in group size are broken by hash, so the result is deterministic.
    Existing `size`, `shard` and `slot` columns are overwritten, and all others pass through.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    group_key = text_bytes() if group is None else nvl(group.cast("string"), lit(""))
    rows_per_subgroup = 10 * get_setting(docs.sparkSession, BLOCK_ROWS_KEY)
    n_salts = _MIN_SALTS + docs.count() // rows_per_subgroup
    rows = wrap_row(
        docs,
        unhex(sha2(group_key, 256)).alias("item"),
        xxhash64("doc_id", text_bytes()).alias("order"),
        (length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
    ).withColumn("salt", pmod("order", lit(n_salts)))
    with ScratchDirectory(docs.sparkSession, "shards") as scratch:
        subgroups = scratch.keep(_pieces(rows))
        if not subgroups.where(col("n_rows") > 2 * rows_per_subgroup).isEmpty():
            rows = _salt_duplicates(rows, rows_per_subgroup, n_salts)
            subgroups = scratch.keep(_pieces(rows))
        groups = scratch.keep(_aggregate_items(subgroups, "item"))
        assignments = _assign_items_to_shards(
            groups, n_shards, max(chunk_items, 8 * n_shards), scratch
        )
        offset = F.sum("n_rows").over(Window.partitionBy("item").orderBy("salt")) - col(
            "n_rows"
        )
        first_slot = (col("first_slot") + offset).alias("first_slot")
        assigned_subgroups = subgroups.join(assignments, "item")
        first_slots = materialize(
            assigned_subgroups.select("item", "salt", "shard", first_slot)
        )

    rank = row_number().over(Window.partitionBy("item", "salt").orderBy("order"))
    with_slots = rows.join(first_slots, ["item", "salt"]).withColumn(
        "slot", col("first_slot") + rank - 1
    )
    return unwrap_row(
        with_slots, size=col("size"), shard=col("shard"), slot=col("slot")
    )


def write_shards(
    assigned_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write assigned documents to the new directory `path` as Parquet, under `shard=N/part=M`.

    Part M holds the slots starting at M * `rows_per_file`, in order, so multiple tasks can write
    one shard. An existing `part` column is preserved, and the directories are then named `part_=M`.
    Output is staged and renamed on completion, so an interrupted write is safe to retry.
    """
    if HadoopDirectory(assigned_docs.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists already")
    part_col = "part"
    existing_cols = {name.lower() for name in assigned_docs.columns}
    while part_col in existing_cols:
        part_col += "_"
    with_part = assigned_docs.withColumn(
        part_col, expr(f"slot div {int(rows_per_file)}")
    )
    ordered = with_part.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    staging_path = f"{path.rstrip('/')}-draft-{uuid.uuid4().hex[:8]}"
    ordered.write.partitionBy("shard", part_col).parquet(staging_path)
    HadoopDirectory(assigned_docs.sparkSession, staging_path).publish_as(path)


def _pieces(rows: DataFrame) -> DataFrame:
    """Return the size and row count of each salted subgroup, whose rows one task will number."""
    aggregations = F.sum("size").alias("size"), count("*").alias("n_rows")
    return rows.groupBy("item", "salt").agg(*aggregations)


def _aggregate_items(df: DataFrame, group_col: str) -> DataFrame:
    """Sum `size` and `n_rows` by `group_col`, which becomes the `item` column."""
    aggregations = (F.sum(name).alias(name) for name in ("size", "n_rows"))
    return df.groupBy(col(group_col).alias("item")).agg(*aggregations)


def _salt_duplicates(
    rows: DataFrame, rows_per_subgroup: int, n_salts: int
) -> DataFrame:
    """Assign salts round-robin to rows whose id and text occur more than `rows_per_subgroup` times.

    Hashing cannot separate these rows. They are materialized because a retried task might read
    them in a different order.
    """
    hot_keys = rows.groupBy("order").count().where(col("count") > rows_per_subgroup)
    with_counts = lookup_join(rows, hot_keys, ["order"], "left")
    round_robin_salt = monotonically_increasing_id() % n_salts
    resalted = materialize(
        with_counts.where("count is not null").withColumn("salt", round_robin_salt)
    )
    return with_counts.where("count is null").union(resalted).drop("count")


def _assign_items_to_shards(
    items: DataFrame, n_shards: int, chunk_items: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the `shard` and `first_slot` of each `item`, given its `size` and `n_rows`.

    Items in the first chunk pass to the next level unbundled, because bundles are all similar in
    size and differencing needs small items to balance them.
    """
    n_chunks = max(1, items.count() // chunk_items)
    chunk_id = pmod(xxhash64(lit(n_chunks), "item"), n_chunks)

    def bundle_chunk(key: tuple, rows: Rows) -> Iterator[tuple]:
        rows = sorted(rows)
        if n_chunks > 1 and key == (0,):
            subsets = [[member] for member in range(len(rows))]
        else:
            subsets = largest_differencing([size for _, size, _ in rows], n_shards)
        for subset_id, members in enumerate(subsets):
            offset = 0
            for item, size, n_rows in (rows[member] for member in sorted(members)):
                yield item, size, n_rows, rows[min(members)][0], subset_id, offset
                offset += n_rows

    schema = (
        "item binary, size long, n_rows long, bundle binary, shard int, first_slot long"
    )
    bundled = scratch.keep(
        map_groups(items.withColumn("chunk", chunk_id), ["chunk"], bundle_chunk, schema)
    )
    if n_chunks == 1:
        return bundled.select("item", "shard", "first_slot")
    bundle_shards = _assign_items_to_shards(
        scratch.keep(_aggregate_items(bundled, "bundle")),
        n_shards,
        chunk_items,
        scratch,
    )
    return (
        bundled.select("item", "bundle", col("first_slot").alias("offset"))
        .join(bundle_shards.withColumnRenamed("item", "bundle"), "bundle")
        .selectExpr("item", "shard", "first_slot + offset as first_slot")
    )
