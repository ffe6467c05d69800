"""Connected components of a link table, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch


def _ranked(node: str, order: int) -> Column:
    return F.struct(F.xxhash64(F.lit(order), F.col(node)).alias("rank"), F.col(node).alias("to"))


def connected_components(links: DataFrame, order: int = 0) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes share a root exactly if links join them.

    Each round points every node at the neighbour, or itself, that comes first
    in a random order, and moves the links to those neighbours. That shrinks each
    component by a constant factor on average, chains too, until no link is
    left. Links and moves stay distributed and are written to the shared
    folder each round. Nodes are whole numbers. ``order`` picks the first order:
    links that lead to the node with the lowest xxhash64(order, node) settle in
    two or three rounds.
    """
    scratch = Scratch(links.sparkSession, "components")
    edges = scratch.save(links.where("a <> b").select("a", "b").distinct())
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        first = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(_ranked("b", order)).alias("best"))
        nearest = F.least("best", _ranked("a", order))["to"]
        order += 1
        moved = scratch.save(first.select(F.col("a").alias("from"), nearest.alias("to")))
        rounds.append(moved)
        for end in ("a", "b"):
            edges = edges.join(moved, F.col(end) == F.col("from")).withColumn(end, F.col("to")).select("a", "b")
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        edges = scratch.save(edges.distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds[0].withColumnsRenamed({"from": "node", "to": "root"})
    for moved in rounds[1:]:
        roots = roots.join(moved, F.col("root") == F.col("from"), "left")
        roots = roots.select("node", F.coalesce("to", "root").alias("root"))
    return scratch.save(roots)
