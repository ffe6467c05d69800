"""Graph walks over edge tables, as iterated joins.

A walk keeps a frontier of the rows it reached last. Each round joins the frontier to the edges,
drops what was reached before (a left anti join) and continues with the rest, so cycles end the walk
instead of looping and every node keeps its least depth. Only the new frontier is written each
round, to the cluster's checkpoint folder, which keeps the plan small and lets a lost
executor recompute one round instead of the whole walk.

Every join here shuffles both sides. Nodes are often long names, which the planner takes for short
ones: left to choose, it would broadcast tables that grow with the graph through Spark's driver.

The number of rounds is the longest shortest path (plus one), not the graph
size; the work per round is a shuffle join of the frontier with the edges.

* :func:`reachable`      what every seed reaches: one row per (seed, node).
* :func:`nearest_depth`  how far every node is from the nearest of many starts: one row per node.
* :func:`base_ancestors` the source nodes that every node derives from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.workspace import shared_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialise and cut the lineage with a reliable checkpoint."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is never broadcast."""
    return df.hint("merge")


def _walk(edges: DataFrame, starts: DataFrame, keys: list[str], rounds: int | None = None) -> DataFrame:
    """All rows that ``starts`` (keys, depth) and steps along ``_src -> _dst`` lead to, each with its least depth.

    The last of ``keys`` is the node; the others travel with it. ``rounds`` limits the number of steps.
    """
    *carried, node = keys
    visited = frontier = _cut(starts)
    while rounds != 0 and not frontier.isEmpty():
        rounds = None if rounds is None else rounds - 1
        step = frontier.join(_shuffled(edges), F.col(node) == F.col("_src")).select(
            *carried, F.col("_dst").alias(node), (F.col("depth") + 1).alias("depth")
        )
        frontier = _cut(step.distinct().join(_shuffled(visited), keys, "left_anti"))
        visited = visited.unionByName(frontier)
    return visited


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).distinct()


def reachable(
    edges: DataFrame,
    seeds: DataFrame,
    max_depth: int | None = None,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Every node reachable from each seed along ``src -> dst`` edges, with the least depth.

    ``seeds`` has one column ``seed``. Returns (seed, reached, depth), depth
    >= 1; a seed is listed as reached only when a cycle leads back to it.
    """
    e = _edges(edges, src, dst)
    first = seeds.select("seed").distinct().join(_shuffled(e), F.col("seed") == F.col("_src"))
    first = first.select("seed", F.col("_dst").alias("reached"), F.lit(1).alias("depth")).distinct()
    return _walk(e, first, ["seed", "reached"], None if max_depth is None else max(0, max_depth - 1))


def nearest_depth(edges: DataFrame, starts: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, depth) for every start and every node that they reach: the fewest edges from the nearest start.

    ``starts`` has one column ``node``. All starts walk together, so the work does not grow with their number.
    """
    return _walk(_edges(edges, src, dst), starts.select("node").distinct().withColumn("depth", F.lit(0)), ["node"])


def base_ancestors(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """For every node with an incoming edge, the source nodes (no incoming edge) it derives from.

    Returns (node, base). The source nodes hand themselves down layer by layer, so only pairs with a source node
    are ever kept. A node that only cycles lead to has none.
    """
    e = _edges(edges, src, dst)
    sources = e.select("_src").join(_shuffled(e.select(F.col("_dst").alias("_src"))), "_src", "left_anti")
    walk = reachable(e, sources.select(F.col("_src").alias("seed")), src="_src", dst="_dst")
    return walk.select(F.col("reached").alias("node"), F.col("seed").alias("base"))
