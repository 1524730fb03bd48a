"""Connected components using alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wickline.operators.lookup import lookup_join
from wickline.sources.scratch import ScratchDirectory


def connected_components(edges: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    `edges` has columns `node` and `root`, with root < node. The smallest node of a component gets
    no output row. Each iteration aggregates minimums and joins them back, so pre-aggregation and
    salting handle nodes of any degree. The number of iterations is roughly logarithmic in the
    length of the longest path.
    """
    edges = scratch.keep(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_merge_roots(_shortcut_paths(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (id, is_node)")
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("n")
    )
    return degrees.where("is_node = 1 and n > 1").count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _shortcut_paths(edges: DataFrame) -> DataFrame:
    parents = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, parents, ["root"], "left", spread_by=["node"])
    return joined.selectExpr("node", "nvl(least, root) as root")


def _merge_roots(edges: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, _min_root_per_node(edges), ["node"], "inner", spread_by=["root"]
    )
    return joined.selectExpr("if(root = least, node, root) as node", "least as root")
