"""Keep or reject texts with a decision list learned from labelled rows.

Sequential covering: a rule grows one threshold at a time, each time by the
condition that separates the remaining bad rows best, is cut back to the prefix
that holds up on rows it was not grown on, and then the rows it covers are set
aside for the next rule. Each step is one grouped count over the sample, and
only those counts reach the driver. The finished list is an ordered Spark
conditional expression, so applying it is one projection over all texts.

Two fixed base rules come first: fewer than 50 words, or more than half of the
words in three-word sequences that the text repeats.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labels import labelled_sample
from tidemark.llm.text import SPACED_WORD, chars_outside, let, match_all
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import shared_root

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("word_length", "symbol_share", "dup_line_share", "repeat_share", "capital_share", "mark_share", "digit_share")
CUTS = 24


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word sequences that occur more than once in the array."""

    def covered(at: Column) -> Column:
        # Each repeated sequence adds the words up to the next one, three at most.
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["key"] == F.get(ordered, j)["key"], F.lit(False))

        repeated = F.filter(ordered, lambda _, i: same(i, i + 1) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))))
        return F.array_sort(F.transform(repeated, lambda r: r["at"]))

    def count(keys: Column) -> Column:
        ordered = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), let(let(ordered, places), covered)).otherwise(0)

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) > 3, let(keys, count)).otherwise(0)


def measure(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``, a struct of ``COUNTS`` and ``RATIOS``, to each row. A null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(SPACED_WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            chars_outside(body, r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            chars_outside(body, r"[^\p{Lu}]+").alias("capitals"),
            chars_outside(body, r"[^!?|]+").alias("marks"),
            chars_outside(body, r"[^0-9]+").alias("digits"),
            F.size(F.split(body, "\n", -1)).alias("lines"),
        )

    def ratios(c: Column) -> Column:
        words, chars = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["word_chars"], F.lit(1))
        return F.struct(
            *[c[name].alias(name) for name in COUNTS],
            (c["word_chars"] / words).alias("word_length"),
            (c["n_symbols"] / words).alias("symbol_share"),
            (c["n_dup_lines"] / c["lines"]).alias("dup_line_share"),
            (c["n_repeat_words"] / words).alias("repeat_share"),
            (c["capitals"] / chars).alias("capital_share"),
            (c["marks"] / words).alias("mark_share"),
            (c["digits"] / chars).alias("digit_share"),
        )

    return texts.withColumn("measures", let(let(match_all(body, SPACED_WORD), counts), ratios))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, measures: Column) -> Column:
        value = measures[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def rule_column(rule: Sequence[Condition], measures: Column) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & condition.column(measures)
    return met


def first_rule(rules: Sequence[Rule], measures: Column) -> Column:
    """The number of the first rule that a row meets, from 1; null if it meets none."""
    found = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        found = F.when(rule_column(rules[i - 1], measures), F.lit(i)).otherwise(found)
    return found


def base_failed(measures: Column) -> Column:
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """How much a condition purifies the covered rows, weighted by the bad rows it still covers."""
    if not bad:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest gain, from one count of the rows by feature and interval."""

    def interval(name: str, at: list[float]) -> Column:
        """How many cut points lie below the row's value."""
        value = F.col("measures")[name]
        below = F.size(F.filter(F.array(*map(F.lit, at)), lambda cut: cut < value))
        return F.struct(F.lit(name).alias("feature"), below.alias("interval"))

    intervals = F.array(*[interval(name, at) for name, at in cuts.items()])
    counted = rows.where("grown").select("bad", F.explode(intervals).alias("x")).groupBy("x.feature", "x.interval")
    table: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in cuts}
    for r in counted.agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect():
        table[r["feature"]][r["interval"]] = (r["bad"], r["n"] - r["bad"])
    best, found = 1e-9, None
    for name, at in cuts.items():
        all_bad, all_good = (sum(v[k] for v in table[name].values()) for k in (0, 1))
        if not all_bad or not all_good:
            return None
        bad = good = 0
        for i, threshold in enumerate(at):  # interval i holds the values up to cut i
            step = table[name].get(i, (0, 0))
            bad, good = bad + step[0], good + step[1]
            for above, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                if (gain := _gain(b, g, all_bad, all_good)) > best:
                    best, found = gain, Condition(name, above, threshold)
    return found


def _between(values: list[float]) -> list[float]:
    """Thresholds half-way between neighbouring values, so that a rule keeps its distance from both sides."""
    return [(a + b) / 2 for a, b in zip(values, values[1:])] or values


def learn_rules(
    sample: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.95, min_rows: int = 5
) -> list[Rule]:
    """An ordered list of rules that describe bad rows.

    ``sample`` holds ``measures`` and ``bad`` (0 or 1) and must be small: it is
    kept in the shared checkpoint folder. Two thirds of it grow the rules, one
    third prunes them. A rule is kept if at least ``min_rows`` pruning rows meet
    it and ``min_precision`` of them are bad. Without bad rows there are no rules.
    """
    shared_root(sample.sparkSession)
    grown = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(3)) > 0
    rows = sample.select("measures", F.col("bad").cast("int").alias("bad"), grown.alias("grown")).checkpoint().coalesce(2)
    m = F.col("measures")
    quantiles = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    # Cut points come from bad and good rows alike, so that rare bad values are told apart too.
    by_label = rows.groupBy("bad").agg(*[F.percentile_approx(m[n].cast("double"), quantiles).alias(n) for n in RATIOS])
    per_label = by_label.collect()
    cuts = {n: _between(sorted({x for r in per_label for x in r[n] or ()})) for n in RATIOS}
    rules: list[Rule] = []
    left = rows
    while len(rules) < max_rules and all(cuts.values()):
        rule: Rule = ()
        while len(rule) < max_conditions and (more := _best_condition(left.where(rule_column(rule, m)), cuts)):
            rule += (more,)
        if not rule:
            break
        prefixes = [rule[: i + 1] for i in range(len(rule))]
        held = left.where(~F.col("grown")).agg(
            *[
                F.struct(
                    F.coalesce(F.sum(F.when(rule_column(p, m), F.col("bad"))), F.lit(0)).alias("bad"),
                    F.count(F.when(rule_column(p, m), 1)).alias("n"),
                ).alias(str(i))
                for i, p in enumerate(prefixes)
            ]
        ).first()
        best = max(range(len(prefixes)), key=lambda i: (2 * held[i]["bad"] - held[i]["n"]) / (held[i]["n"] + 1))
        if held[best]["n"] < min_rows or held[best]["bad"] < min_precision * held[best]["n"]:
            break
        rules.append(prefixes[best])
        left = left.where(~rule_column(prefixes[best], m))
    return rules


def fit_quality(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from the labelled documents, where quality 0 is bad; rows that fail the base rules teach nothing new."""
    shared_root(docs.sparkSession)
    # The checkpoint keeps the measures of the sample from being computed for all documents before the join.
    sample = measure(labelled_sample(docs, labels, "quality").checkpoint())
    return learn_rules(sample.where(~base_failed(F.col("measures"))).withColumn("bad", 1 - F.col("label")))


def judge(texts: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """Add ``measures``, ``base_failed``, ``rule`` (the first rule met, or null) and ``kept`` to each row."""
    m = F.col("measures")
    judged = measure(texts, text).withColumns({"base_failed": base_failed(m), "rule": first_rule(rules, m)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    judged = judge(docs, fit_quality(docs, read_table(spark, base, "labels")))
    return judged.select("doc_id", *[F.col("measures")[n].alias(n) for n in COUNTS], "base_failed", "kept")
