"""Cluster near-duplicate documents using LSH, exact Jaccard verification and connected components.

No step enumerates all pairs in an LSH bucket:

1. Documents with identical words are deduplicated to one representative.
2. The document with the smallest id in a band's bucket is its pivot. All buckets with the same
   pivot form a neighbourhood, so every candidate pair falls within some neighbourhood. A Bloom
   filter on the member ids keeps nearly all other texts out of the shuffle.
3. A task compares the exact shingle sets in a neighbourhood and returns a spanning forest of its
   similarity graph. A large neighbourhood is split into blocks, each with a copy of the pivot.
4. This usually connects a large neighbourhood. If not, an upper bound on overlap prunes most
   members outside the largest component, and the rest are compared with the whole neighbourhood,
   block by block.

Neighbourhoods and blocks identify a document by `version`, the hash of its text, so they stay small
regardless of how many rows share an id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    min_by,
    monotonically_increasing_id,
    nvl,
    xxhash64,
)

from wickline.llm.components import connected_components
from wickline.llm.rows import unwrap_row, wrap_row
from wickline.llm.sieve import apply_bloom_filter
from wickline.llm.sketching import LshBanding
from wickline.llm.tasks import Rows, map_groups, make_row_udf, text_bytes
from wickline.llm.words import hash_shingles, shingles, split_on_whitespace
from wickline.operators.lookup import lookup_join
from wickline.session import materialize
from wickline.sources.scratch import ScratchDirectory

# Fixed overhead added to each document's shingle count, to bound the documents per block.
_DOCUMENT_WEIGHT = 512
_MAX_MATRIX_CELLS = 2**22
_DOCUMENT_KEYS = ["doc_id", "version"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sizing parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent` percent. `miss_rate` is the LSH false negative rate for a pair
    exactly at the threshold; more similar pairs are missed far less often. `block_shingles` limits
    memory per task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")


def near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component of near duplicates, and
    the document with that id is kept. Text is split on ASCII whitespace, with A to Z lowercased. A
    text shorter than the shingle size yields one shingle; a null or blank text yields none and
    forms its own component. Long texts are not truncated, other columns are ignored, and empty
    input yields empty output.

    Duplicate rows get the same result, and an id with several texts merges their components. A row
    with a null id creates no edges: it takes the component of a document with identical words, or
    is otherwise kept with a null component.
    """
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        texts = texts.withColumn("version", xxhash64("text"))
        sketches = scratch.keep(_compute_sketches(texts, config))
        representatives = scratch.keep(_select_representatives(sketches))
        search = _ComponentSearch(config, scratch)
        duplicate_ids = _find_duplicate_ids(sketches)
        if duplicate_ids.isEmpty():
            roots = search.components(representatives, texts)
        else:
            roots = search.components(
                representatives, texts.dropDuplicates(_DOCUMENT_KEYS)
            )
            edges = _link_exact_duplicates(
                _skew_safe_join(sketches, duplicate_ids, "doc_id", "semi"),
                representatives,
            )
            roots = connected_components(roots.union(edges), scratch)
        clustered = _with_roots(representatives, roots).where(
            "n_copies > 1 or root != doc_id"
        )
        return materialize(
            _skew_safe_join(
                sketches, clustered.select("digest", "root"), "digest", "left"
            )
            .selectExpr("doc_id", "n_shingles", "nvl(root, doc_id) as component_id")
            .withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate component, with all columns.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id are
    kept. If ids are unique and the dropped ids are few enough to broadcast, the final anti join
    needs no shuffle.
    """
    components = near_duplicate_components(docs, config)
    wrapped = wrap_row(docs, "doc_id")
    if not _find_duplicate_ids(components).isEmpty():
        # Rank before joining, so that Spark shuffles only the first row per id from each task.
        row_number = expr("row_number() over (partition by doc_id order by row.text)")
        deduplicated = (
            wrapped.where("doc_id is not null")
            .withColumn("copy", row_number)
            .where("copy = 1")
        )
        wrapped = deduplicated.drop("copy").union(wrapped.where("doc_id is null"))
    dropped_ids = components.where("not kept").select("doc_id").distinct()
    return unwrap_row(
        lookup_join(wrapped, dropped_ids, ["doc_id"], "anti", spread_by=())
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = LshBanding.for_recall(config.percent / 100, config.miss_rate)

    def compute_sketch(text: bytes) -> tuple:
        words = split_on_whitespace(text)
        shingle_hashes = hash_shingles(words, config.shingle_words)
        return (
            hashlib.sha256(b" ".join(words)).digest(),
            len(shingle_hashes),
            banding.keys(shingle_hashes),
        )

    sketch_udf = make_row_udf(
        lambda: compute_sketch, "digest binary, n_shingles long, bands array<long>"
    )
    # Once materialized, this row id lets a salted join distribute even identical rows.
    row_id = monotonically_increasing_id().alias("number")
    sketches = texts.select(*_DOCUMENT_KEYS, sketch_udf("text").alias("sketch"))
    return sketches.select(*_DOCUMENT_KEYS, row_id, "sketch.*")


def _select_representatives(sketches: DataFrame) -> DataFrame:
    sketch_aggs = (first(name).alias(name) for name in ("n_shingles", "bands"))
    key_aggs = F.min("doc_id").alias("doc_id"), min_by("version", "doc_id").alias(
        "version"
    )
    return (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(*key_aggs, count("*").alias("n_copies"), *sketch_aggs)
        .where("doc_id is not null")
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    counts = df.where("doc_id is not null").groupBy("doc_id").count()
    return counts.where("count > 1").select("doc_id")


def _link_exact_duplicates(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return an edge from each row to its digest's representative, if that has a smaller id."""
    digest_roots = representatives.where("n_copies > 1").selectExpr(
        "digest", "doc_id as root"
    )
    duplicates = _skew_safe_join(sketches, digest_roots, "digest").where(
        "root < doc_id"
    )
    return duplicates.selectExpr("doc_id as node", "root")


def _skew_safe_join(
    docs: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join documents to a lookup table on a key that may be arbitrarily skewed."""
    return lookup_join(
        docs, lookup_df, [key], how, spread_by=[*_DOCUMENT_KEYS, "number"]
    )


def _with_roots(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = _skew_safe_join(
        docs, roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("root", nvl("root", "doc_id"))


@dataclass(frozen=True)
class _ComponentSearch:
    """Computes connected components from the sketches of distinct documents."""

    similarity: SimilarityConfig
    scratch: ScratchDirectory

    def components(self, representatives: DataFrame, texts: DataFrame) -> DataFrame:
        neighbours = self.scratch.keep(_build_neighbourhoods(representatives))
        members = self._in_blocks(neighbours)
        blocks_expr = "if(version = pivot, sequence(0, n_blocks - 1), array(block))"
        # Members grow with the corpus, so never broadcast them. A shuffle hash join avoids a sort.
        assignments = members.selectExpr("*", f"explode({blocks_expr}) as tile").hint(
            "shuffle_hash"
        )
        tiles = self.scratch.keep(
            assignments.join(
                apply_bloom_filter(texts, neighbours, "doc_id"), _DOCUMENT_KEYS
            )
        )
        roots = connected_components(self._links(tiles), self.scratch)

        multi_block = tiles.where("n_blocks > 1 and tile = block")
        if (
            multi_block.isEmpty()
            or (
                unresolved := self.scratch.keep(
                    _unresolved_neighbourhoods(multi_block, roots)
                )
            ).isEmpty()
        ):
            return roots
        edges = self.scratch.keep(
            self._links(self._outsider_tiles(self._viable(unresolved)))
        )
        return (
            roots
            if edges.isEmpty()
            else connected_components(roots.union(edges), self.scratch)
        )

    def _n_blocks(self, condition: str = "true") -> Column:
        total_weight = f"sum(if({condition}, n_shingles + {_DOCUMENT_WEIGHT}, 0))"
        n_blocks = f"ceil({total_weight} / {self.similarity.block_shingles})"
        return expr(f"least({n_blocks}, count_if({condition}))")

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        block_counts = members.groupBy("pivot").agg(self._n_blocks().alias("n_blocks"))
        block = expr("pmod(version, n_blocks)")
        return _skew_safe_join(members, block_counts, "pivot").withColumn(
            "block", block
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        config = self.similarity
        return map_groups(
            tiles.select("pivot", "tile", "doc_id", "text"),
            ["pivot", "tile"],
            lambda _, documents: spanning_links(documents, config),
            "node long, root long",
        )

    def _viable(self, members: DataFrame) -> DataFrame:
        """Keep the members that share enough shingles with their neighbourhood to have a match.

        At Jaccard threshold t, a match requires an overlap of t / (1 + t) times the sum of both set
        sizes, and shingles unique to one member cannot contribute to it. This gives `reach`, an
        upper bound on the shingle count of a matching document.
        """
        shingle_words = self.similarity.shingle_words
        percent = self.similarity.percent
        hash_shingles_udf = make_row_udf(
            lambda: lambda text: hash_shingles(
                split_on_whitespace(text), shingle_words
            ).view(np.int64),
            "array<long>",
        )
        unique_shingle_counts = (
            members.select(
                "pivot", "version", explode(hash_shingles_udf("text")).alias("shingle")
            )
            .groupBy("pivot", "shingle")
            .agg(
                F.min("version").alias("version"), F.max("version").alias("last_holder")
            )
            .where("version = last_holder")
            .groupBy("pivot", "version")
            .agg(count("*").alias("n_private"))
        )
        max_match_size = f"(n_shingles - nvl(n_private, 0)) * {100 + percent} div {percent} - n_shingles"
        candidates = self.scratch.keep(
            members.join(unique_shingle_counts, ["pivot", "version"], "left")
            .withColumn("reach", expr(max_match_size))
            .where(f"100 * reach >= {percent} * n_shingles")
        )
        size_bounds = candidates.groupBy("pivot").agg(
            expr("struct(min(n_shingles) as size, max(reach) as reach) as anyone"),
            expr(
                "struct(min(n_shingles) filter (where outside) as size,"
                " max(reach) filter (where outside) as reach) as outsider"
            ),
        )
        return self.scratch.keep(
            _skew_safe_join(candidates, size_bounds, "pivot")
            .withColumn("best", expr("if(outside, anyone, outsider)"))
            .where("reach >= best.size and best.reach >= n_shingles")
            .select(*members.columns)
        )

    def _outsider_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each `outside` member with every other member of its neighbourhood.

        `outside` members fill the first blocks. Tile (i, j) contains blocks i <= j, where block i
        holds `outside` members.
        """
        block_counts = members.groupBy("pivot").agg(
            self._n_blocks("outside").alias("n_outer"),
            self._n_blocks("not outside").alias("n_inner"),
        )
        block_expr = (
            "if(outside, 0, n_outer) + pmod(version, if(outside, n_outer, n_inner))"
        )
        paired_blocks_expr = "sequence(0, n_outer + if(outside, n_inner, 0) - 1)"
        tile_expr = "least(block, other) * (n_outer + n_inner) + greatest(block, other)"
        return (
            _skew_safe_join(members, block_counts.where("n_outer > 0"), "pivot")
            .selectExpr(
                "*", f"{block_expr} as block", f"explode({paired_blocks_expr}) as other"
            )
            .where("block != other or n_outer + n_inner = 1")
            .selectExpr("pivot", "doc_id", "text", f"{tile_expr} as tile")
        )


def _build_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Return one row per (pivot, document) pair sharing an LSH bucket, including the pivot itself."""
    bucket_entries = representatives.selectExpr(
        *_DOCUMENT_KEYS, "n_shingles", "explode(bands) as band"
    )
    pivots = (
        bucket_entries.groupBy("band")
        .agg(min_by("version", "doc_id").alias("pivot"), count("*").alias("n_members"))
        .where("n_members > 1")
    )
    return (
        _skew_safe_join(bucket_entries, pivots, "band")
        .select("pivot", *_DOCUMENT_KEYS, "n_shingles")
        .distinct()
    )


def _unresolved_neighbourhoods(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-component neighbourhoods, flagging those `outside` the largest."""
    members_with_roots = _with_roots(members, roots)
    largest_components = (
        members_with_roots.groupBy("pivot", "root")
        .agg(count("*").alias("n"))
        .groupBy("pivot")
        .agg(
            expr("max(struct(n, root)).root as largest"),
            count("*").alias("n_components"),
        )
        .where("n_components > 1")
    )
    return _skew_safe_join(members_with_roots, largest_components, "pivot").selectExpr(
        "pivot", *_DOCUMENT_KEYS, "n_shingles", "text", "root != largest as outside"
    )


def spanning_links(
    documents: Rows, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each (id, text) row to the smallest id in its component, if different."""
    ids, texts = zip(*set(documents))
    intersections = _intersection_sizes(texts, config.shingle_words)
    sizes = intersections.diagonal()
    adjacency = 100 * intersections >= config.percent * (
        sizes[:, None] + sizes - intersections
    )
    unvisited = sizes > 0
    for root in np.argsort(ids):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            yield from (
                (ids[node], ids[root]) for node in frontier if ids[node] != ids[root]
            )


def _intersection_sizes(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Return the exact pairwise intersection sizes of the texts' unhashed shingle sets."""
    shingle_to_id: dict[bytes, int] = {}
    id_sets = [
        np.array(
            [
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in doc_shingles
            ],
            np.int64,
        )
        for doc_shingles in (
            shingles(split_on_whitespace(text), shingle_words) for text in texts
        )
    ]
    sizes = [len(id_set) for id_set in id_sets]
    shingle_ids = np.concatenate(id_sets)
    is_shared = np.bincount(shingle_ids) > 1
    rows = np.repeat(np.arange(len(id_sets)), sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersections = np.zeros((len(id_sets), len(id_sets)), np.int64)
    n_columns = is_shared.sum()
    chunk_width = _MAX_MATRIX_CELLS // len(id_sets)
    for start in range(0, n_columns, chunk_width):
        matrix = np.zeros(
            (len(id_sets), min(chunk_width, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
