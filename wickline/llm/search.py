"""Exact top-k search by inner product, with one KD-tree per shard of the vectors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    floor,
    forall,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from wickline.llm.kd_tree import NO_SCORE, KDTree
from wickline.llm.tasks import Rows, map_rows
from wickline.session import materialize
from wickline.sources.scratch import ScratchDirectory

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_TREE_MARKER = -1
_MIN_SHARD_ROWS = 4096


def quantize_embeddings(
    embeddings: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and `vector`, with each component x quantized to floor(`scale` * x).

    Vectors that are null or contain a null, NaN or infinity are dropped.
    """
    values = col(column).cast("array<double>")
    is_finite = forall(values, lambda x: nvl(F.abs(x) < math.inf, lit(False)))
    vector = transform(values, lambda x: floor(x * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    max_shard_values: int = 2**22,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return up to `k` best matches per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer array `vector`. A query never matches its own id, and
    ties are broken by ascending `vec_id`. Vectors are hash-partitioned into shards of up to
    `max_shard_values` components, and each shard's tree is built and stored once. Queries are sent
    to the shards in blocks. Each block searches one shard first, then uses its k-th best scores as
    lower bounds to prune bounding boxes in all other shards. The search takes two passes
    regardless of input size.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores saturate at 64 bits. Duplicate candidate rows each get their own rank; duplicate query
    ids are deduplicated, keeping the greatest vector. Other columns are ignored, and the result is
    empty if either input is.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    with ScratchDirectory(vectors.sparkSession, "search") as scratch:
        vectors = scratch.keep(_limit_duplicates(_complete(vectors), k))
        n_rows, width = vectors.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        min_shards = min(parallelism, n_rows // _MIN_SHARD_ROWS)
        n_shards = max(1, min_shards, math.ceil(n_rows * width / max_shard_values))
        trees_df = scratch.keep(
            _trees(vectors.withColumn("shard", _hash_partition_id(n_shards)), width)
        )

        distinct_df = (
            _complete(queries).groupBy("vec_id").agg(F.max("vector").alias("vector"))
        )
        queries_df = scratch.keep(distinct_df)
        n_blocks = max(1, math.ceil(queries_df.count() / queries_per_block))
        queries_df = queries_df.withColumn("block", _hash_partition_id(n_blocks))

        initial_shard = col("block") % n_shards
        n_initial_shards = min(n_blocks, n_shards)
        blocks_df = _build_query_blocks(
            queries_df.withColumn("floor", lit(NO_SCORE)), width
        )
        initial_trees_df = trees_df.where(col("shard") < n_initial_shards)
        matches_df = scratch.keep(
            _search_shards(
                initial_trees_df,
                blocks_df.withColumn("shard", initial_shard),
                k,
                n_initial_shards,
            )
        )
        if n_shards > 1:
            blocks_df = _build_query_blocks(
                _with_score_thresholds(queries_df, matches_df, k), width
            )
            replicated_df = blocks_df.withColumn(
                "shard", explode(sequence(lit(0), lit(n_shards - 1)))
            )
            remaining_df = replicated_df.where(col("shard") != initial_shard)
            matches_df = matches_df.union(
                _search_shards(trees_df, remaining_df, k, n_shards)
            )
        rank_expr = "row_number() over (partition by query_id order by score desc, vec_id) as rank"
        ranked_df = matches_df.selectExpr("query_id", rank_expr, "vec_id", "score")
        return materialize(ranked_df.where(col("rank") <= k))


def _with_score_thresholds(
    queries_df: DataFrame, matches_df: DataFrame, k: int
) -> DataFrame:
    """Add `floor`: the query's k-th best score so far, or `NO_SCORE` with fewer than `k` matches."""
    thresholds_df = matches_df.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    joined_df = queries_df.join(thresholds_df, "vec_id", "left")
    return joined_df.withColumn("floor", nvl("floor", lit(NO_SCORE)))


def _complete(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) as vec_id", "cast(vector as array<long>) as vector"
    )
    return typed_df.where("vec_id is not null and forall(vector, x -> x is not null)")


def _limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each row, since further copies cannot rank in the top `k`."""
    counts_df = vectors.groupBy("vec_id", "vector").count()
    copies = array_repeat("vector", least("count", lit(k)).cast("int"))
    return counts_df.select("vec_id", explode(copies).alias("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), n_partitions).cast("int")


def _trees(vectors: DataFrame, width: int) -> DataFrame:
    """Return one row per `shard`, with its pickled KD-tree in `content`."""

    def build_tree(key: tuple, shard: pa.Table) -> pa.Table:
        tree = KDTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))
        return pa.table({"shard": pa.array(key), "content": [cloudpickle.dumps(tree)]})

    return vectors.groupBy("shard").applyInArrow(
        build_tree, "shard int, content binary"
    )


def _build_query_blocks(queries_df: DataFrame, width: int) -> DataFrame:
    """Return one row per `block`, with its pickled ids, vectors and score thresholds in `content`."""

    def serialize_block(key: tuple, block: pa.Table) -> pa.Table:
        ids = block["vec_id"].to_numpy()
        thresholds = block["floor"].to_numpy()
        payload = ids, _to_matrix(block["vector"], width), thresholds
        return pa.table({"block": pa.array(key), "content": [pickle.dumps(payload)]})

    return queries_df.groupBy("block").applyInArrow(
        serialize_block, "block int, content binary"
    )


def _search_shards(
    trees_df: DataFrame, blocks_df: DataFrame, k: int, n_shards: int
) -> DataFrame:
    """Deserialize each shard's tree once, then search it with each query block routed to it."""

    def search_partition(rows: Rows) -> Iterator[tuple]:
        loaded_shard, tree = None, None
        for shard, block, content in rows:
            if block == _TREE_MARKER:
                loaded_shard, tree = shard, pickle.loads(content)
            elif shard == loaded_shard:
                query_ids, queries, thresholds = pickle.loads(content)
                ids, scores = tree.search(query_ids, queries, thresholds, k)
                is_match = scores > NO_SCORE
                columns = (
                    query_ids.repeat(is_match.sum(axis=1)),
                    ids[is_match],
                    scores[is_match],
                )
                yield from zip(*(column.tolist() for column in columns))

    combined_df = trees_df.select(
        "shard", lit(_TREE_MARKER).alias("block"), "content"
    ).unionByName(blocks_df)
    sorted_df = combined_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "block"
    )
    return map_rows(sorted_df, search_partition, _MATCHES_SCHEMA)


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors, truncated or zero-padded to `width`, in the smallest dtype that fits."""
    lists = pc.list_slice(lists, 0, width)
    values = pc.list_flatten(lists).to_numpy()
    sizes = pc.list_value_length(lists).to_numpy()
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix
