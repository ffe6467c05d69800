"""A Merkle manifest of a dataset: prove that single rows belong to it, unchanged.

Every row is a leaf: a digest of its values. The leaves of a group form a tree in
the order of their ids, and the groups' top digests form one more tree, whose top is the
dataset's root. Nodes are joined two by two; a last one without a partner is hashed alone.

The trees are built bottom-up, twelve levels at a time, from runs of 4,096 neighbours.
What is kept of them are link rows: each leads from a node to its ancestor up to twelve levels
above and holds the siblings on that way. A recursive query climbs these links from every
leaf, collects the siblings (the leaf's proof) and folds the presented digest with them. The
result equals the root only if the presented row is the one that the manifest was built from.

All leaves of a tree pass its top node. Links are therefore stored once for every
4,096 leaves below them, and a climbing leaf joins the copy of its own share.

Digests are SHA-256. They are stored as 32 bytes and hashed as lower-case hex text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.numbering import number_rows
from tidemark.llm.scratch import Scratch
from tidemark.sources.tables import read_table

LEVELS = 12
SHARE_BITS = 12
GROUP_TREES, TOP_TREE, ROOT = 0, 1000, 2000

DIGEST = "unhex(sha2(lower(hex(concat({}))), 256))"
NODE_ABOVE = DIGEST.format("d[2 * i], coalesce(get(d, 2 * i + 1), X'')")
FOLD = f"aggregate(siblings, digest, (d, s) -> {DIGEST.format('s.left, d, s.right')})"
COLLECT = "aggregate(siblings, proof, (p, s) -> concat(p, s.left, s.right))"

CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
    SELECT id, leaf, share, above_level AS level, above AS node, tops,
           {COLLECT.replace("proof,", "X'',")} AS proof, {FOLD} AS digest
    FROM {{starts}}
    UNION ALL
    SELECT id, leaf, share, above_level, above, concat(tops, passed), {COLLECT}, {FOLD}
    FROM climb JOIN {{links}} USING (level, node, share)
)
SELECT id, leaf, tops, proof, digest FROM climb WHERE level = {ROOT}
"""


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values in hex: a null counts as ``-``, any other value as its UTF-8 length, ``:`` and itself."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def build_trees(
    nodes: DataFrame, level: int, top_level: int, scratch: Scratch, carried: tuple[str, ...] = ()
) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees of ``nodes`` (tree, slot, size, digest, first, last), all at once.

    ``slot`` is a node's place among the ``size`` nodes of its tree, ``first`` and ``last``
    the places of the leaves below it. Returns the links of each level, from ``level`` up, and one row per
    tree with the digest of its top, which the last links reach as a node of ``top_level``. The
    columns ``carried`` of the nodes are kept in the first table of links.
    """
    links, tops = [], []
    while not nodes.isEmpty():
        runs = nodes.groupBy("tree", F.shiftright("slot", LEVELS).alias("slot")).agg(
            F.array_sort(F.collect_list(F.struct("slot", "digest", "first", "last", *carried))).alias("members"),
            F.min("size").alias("size"), F.min("first").alias("above"), F.max("last").alias("above_last"),
        )
        runs = runs.withColumn("steps", F.expr(f"filter(sequence(0, {LEVELS - 1}), j -> shiftleft(1L, j) < size)"))
        next_row = f"transform(sequence(0, (size(d) - 1) div 2), i -> {NODE_ABOVE})"
        runs = runs.withColumn("built", F.expr(
            "aggregate(steps, array(members.digest), (rows, j) ->"
            f" concat(rows, transform(slice(rows, -1, 1), d -> {next_row})))"
        ))
        runs = runs.withColumn("top", F.expr("element_at(built, -1)[0]")).withColumn("done", F.expr(f"size <= {1 << LEVELS}"))
        runs = scratch.save(runs)
        siblings = (
            "transform(steps, j -> if(shiftright(i, j) % 2 = 1,"
            " struct(built[j][shiftright(i, j) - 1] AS left, X'' AS right),"
            " struct(X'' AS left, coalesce(get(built[j], shiftright(i, j) + 1), X'') AS right)))"
        )
        kept = "".join(f"m.{column} AS {column}, " for column in ("digest", *carried))
        links.append(runs.select(
            F.lit(level).alias("level"), F.expr(f"if(done, {top_level}, {level + 1})").alias("above_level"), "above",
            F.expr("if(done, array(top), array())").alias("passed"),
            F.inline(F.expr(f"transform(members, (m, i) -> struct({kept}m.first AS node, m.last AS last, {siblings} AS siblings))")),
        ))
        above = runs.select(
            "tree", "slot", F.expr(f"ceil(size / {1 << LEVELS})").alias("size"), F.col("top").alias("digest"),
            F.col("above").alias("first"), F.col("above_last").alias("last"), "done",
        )
        tops.append(above.where("done").drop("done"))
        nodes, level, carried = above.where("NOT done").drop("done"), level + 1, ()
    return links, _union(tops)


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check a presented digest of each against it.

    ``rows`` has ``id``, ``tree`` (the group), ``leaf`` (hex digest of the row as it was) and ``presented``
    (hex digest of the row to be checked). Returns per row: id, leaf, subroot, root, proof_sha256 (digest of
    the siblings from the leaf to the root), folded_root and verified.

    Trees are ordered by name, a null name first; leaves by id, a null id first. Rows that repeat an id
    are leaves of their own, ordered by their digests. An empty table gives an empty result. Other columns are left out.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "merkle_manifest")
    leaves = scratch.save(rows.select("id", "tree", F.unhex("leaf").alias("leaf"), F.unhex("presented").alias("presented")))
    if leaves.isEmpty():
        text = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        return spark.createDataFrame([], f"id {rows.schema['id'].dataType.simpleString()}, {text}")
    leaves = scratch.save(number_rows(leaves, [F.asc("tree"), F.asc("id"), F.asc("leaf")], scratch))
    sizes = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size"), F.min("place").alias("start"))
    by_tree = leaves.alias("l").join(sizes.alias("s"), F.expr("l.tree <=> s.tree")).select(
        "l.id", "l.presented", "l.tree", (F.col("place") - F.col("start")).alias("slot"), "size", F.col("leaf").alias("digest"),
        F.col("place").alias("first"), F.col("place").alias("last"),
    )
    (first, *links), groups = build_trees(by_tree, GROUP_TREES, TOP_TREE, scratch, ("id", "presented"))
    groups = number_rows(scratch.save(groups.drop("slot", "size")), [F.asc("tree")], scratch)
    top = groups.select(
        F.lit(None).cast("string").alias("tree"), F.col("place").alias("slot"), F.lit(groups.count()).alias("size"),
        "digest", "first", "last",
    )
    top_links, _ = build_trees(top, TOP_TREE, ROOT, scratch)

    shares = F.explode(F.expr(f"sequence(shiftright(node, {SHARE_BITS}), shiftright(last, {SHARE_BITS}))"))
    upper = scratch.save(_union([*links, *top_links]).withColumn("share", shares).drop("last", "digest"))
    starts = first.select(
        "id", F.col("digest").alias("leaf"), F.shiftright("node", SHARE_BITS).alias("share"), F.col("passed").alias("tops"),
        F.col("presented").alias("digest"), "siblings", "above_level", "above",
    )
    climbed = _climb(starts, upper, scratch)
    text = {name: F.lower(F.hex(value)) for name, value in {
        "leaf": F.col("leaf"), "subroot": F.col("tops")[0], "root": F.col("tops")[1], "folded_root": F.col("digest")}.items()}
    return climbed.select(
        "id", text["leaf"].alias("leaf"), text["subroot"].alias("subroot"), text["root"].alias("root"),
        F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), text["folded_root"].alias("folded_root"),
        (F.col("digest") == F.col("tops")[1]).alias("verified"),
    )


def _climb(starts: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Run the recursive query to its end. Spark stops such queries at a million rows unless told otherwise."""
    limit = "spark.sql.cteRecursionRowLimit"
    spark = starts.sparkSession
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return scratch.save(spark.sql(CLIMB_SQL, starts=starts, links=links))
    finally:
        spark.conf.set(limit, before)


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """Prove every document against the manifest of all; for a seventh of them, a changed length is presented."""
    docs = read_table(spark, base, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    length = F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("tree"),
        row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        row_digest("doc_id", "source", "lang", length, "text").alias("presented"),
    )
    return prove_rows(leaves).withColumnRenamed("id", "doc_id")
