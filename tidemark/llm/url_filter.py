"""Judge URLs by host rules, and hosts without a rule by their place in the link graph.

A rule names a host and a path prefix and covers the host's subdomains; the
longest rule that fits wins. Trust spreads by personalised PageRank along links
from hosts that rules allow: what trusted hosts link to is likely sound. Distrust
spreads against the links from blocked hosts: who links to them is likely not.
Besides links, a host and the hosts directly below or beside it under one name
are neighbours, as one owner runs them. A host with more distrust than trust is
blocked; hosts that neither reaches are allowed. Hosts that are only linked to
count as well, since blocked ones are seldom crawled.

Null and malformed URLs have an empty host and path and fit no rule. Every host
that a rule fits weighs the same, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.text import lower_ascii
from tidemark.sources.tables import read_table

# (verdict, host, path prefix)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.85
TOLERANCE = 0.01
LINK = r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as (verdict, rule), or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + prefix).alias("rule"))).otherwise(found)
    return found


def page_links(pages: DataFrame, rules=RULES) -> DataFrame:
    """Distinct (source, target, verdict): linked hosts, and the verdict of the rule that fits the link, if any."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
    url = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))
    verdict = match_rule(url_host(url), url_path(url), rules)["verdict"]
    return links.select(F.col("host").alias("source"), url_host(url).alias("target"), verdict.alias("verdict")).distinct()


def host_edges(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (source, target) between linked hosts, and between a host and the name above it, both ways."""
    hosts = pages.select("host").union(links.select("target")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    family = hosts.select(F.col("host").alias("source"), above.alias("target")).where("target <> ''")
    both = family.union(family.select("target", "source"))
    edges = links.select("source", "target").union(both)
    return edges.where("source <> target AND source <> '' AND target <> ''").distinct()


def spread_scores(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank for several graphs at once: (graph, host, score).

    ``edges`` has graph, source and target, ``seeds`` the distinct graph and host
    that scores start from; a graph's seeds share a weight of 1. A round passes on
    what hosts received in the one before, and a score is the sum over all rounds.
    They end once less than ``tolerance`` of any graph's weight is still to come.

    Each round is one join and one grouped sum, written to the shared folder. A
    host's contributions are summed before the shuffle, so hosts that very many
    others link to are no bottleneck.
    """
    scratch = Scratch(edges.sparkSession, "host_scores")
    total = seeds.groupBy("graph").agg(F.count("*").alias("hosts"))
    out = edges.groupBy("graph", "source").agg(F.count("*").alias("links"))
    shares = edges.join(out, ["graph", "source"]).select(
        "graph", F.col("source").alias("host"), "target", (damping / F.col("links")).alias("share")
    )
    shares = scratch.save(shares)
    moving = scratch.save(seeds.join(total, "graph").select("graph", "host", ((1 - damping) / F.col("hosts")).alias("score")))
    scores = moving
    while (moving.groupBy("graph").agg(F.sum("score").alias("left")).agg(F.max("left")).first()[0] or 0) > tolerance * (1 - damping):
        passed = moving.join(shares, ["graph", "host"]).groupBy("graph", F.col("target").alias("host"))
        moving = scratch.save(passed.agg(F.sum(F.col("score") * F.col("share")).alias("score")))
        scores = scores.union(moving)
    return scores.groupBy("graph", "host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to each row of ``pages`` (url, html).

    Columns with these names are replaced.
    """
    pages = pages.drop("trust", "distrust").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    pages = pages.withColumn("matched", match_rule(F.col("host"), F.col("path"), rules))
    scratch = Scratch(pages.sparkSession, "url_filter")
    links = scratch.save(page_links(pages, rules))
    edges = scratch.save(host_edges(pages, links))
    # Trust follows the links, distrust goes against them.
    graphs = edges.select(F.lit("allow").alias("graph"), "source", "target").union(
        edges.select(F.lit("block"), "target", "source")
    )
    ruled = pages.select("matched.verdict", "host").union(links.select("verdict", "target"))
    seeds = scratch.save(ruled.where("verdict IS NOT NULL").distinct().toDF("graph", "host"))

    def score(graph: str) -> Column:
        return F.sum(F.when(F.col("graph") == graph, F.col("score")))

    scores = spread_scores(graphs, seeds).groupBy("host").agg(score("allow").alias("trust"), score("block").alias("distrust"))
    judged = pages.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_graph = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.withColumns(
        {"rule": F.col("matched.rule"), "verdict": F.coalesce("matched.verdict", by_graph)}
    ).drop("matched")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, rule and verdict of every page, with the host's scores."""
    judged = judge_urls(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
