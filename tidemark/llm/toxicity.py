"""Score texts for toxicity with calibrated boosted trees over dense features.

The features are densities: words of a lexicon, lexicon words close to a second
person, capitals, exclamation marks, and lexicon words spelled with digits or
symbols. The lexicon is learned from the labelled training rows: words that
toxic texts hold much more often than other texts. Only the text is an input of
the score. Scoring is one projection over all rows without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosting import BoostedTrees, fit_boosted_trees
from tidemark.llm.labels import MAX_TRAINING_ROWS, labelled_sample
from tidemark.llm.text import chars_outside, let, match_all
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import shared_root

WORD = r"[\p{L}\p{N}]+"
SECOND_PERSON = "you|your|yours|du|dich|dir|dein|deine|tu|te|toi|ton|vous|votre|usted|ti|tus"
# How letters are commonly disguised, and the letters they stand for.
DISGUISED, PLAIN = "013457@$!*", "oieastasix"
MAX_LEXICON = 200
FEATURES = ("hits", "hit_share", "distinct_hits", "near_person", "disguised", "capitals", "marks")


def learn_lexicon(sample: DataFrame, min_ratio: float = 6.0, min_texts: int = 4) -> list[str]:
    """The words that mark toxic texts best: at most ``MAX_LEXICON``, ranked by texts that hold them.

    A word must be in ``min_texts`` toxic texts and, as a share of texts,
    ``min_ratio`` times as frequent there as elsewhere, even if two standard
    deviations of its count are chance. Copies of a text count once.
    """
    sample = sample.dropDuplicates(["text"])
    words = sample.select("label", F.explode(F.array_distinct(match_all(F.lower("text"), WORD))).alias("word"))
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return []
    counts = words.where(F.length("word") > 2).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")
    )
    ratio = ((F.col("toxic") - 2 * F.sqrt("toxic")) / toxic) / ((F.col("other") + 1) / other)
    least = max(min_texts, toxic // 100)
    found = counts.where((F.col("toxic") >= least) & (ratio >= min_ratio))
    return [r["word"] for r in found.orderBy(F.desc("toxic"), "word").limit(MAX_LEXICON).collect()]


def toxicity_features(text: Column, lexicon: Sequence[str]) -> Column:
    """A struct of ``FEATURES``. Null and empty texts have 0 in all of them."""
    terms = "|".join(map(re.escape, lexicon)) or "(?!)"
    term = rf"(?<![\p{{L}}\p{{N}}])(?:{terms})(?![\p{{L}}\p{{N}}])"
    near = rf"(?:(?<!\p{{L}})(?:{SECOND_PERSON})\P{{L}}+(?:\p{{L}}+\P{{L}}+){{0,4}}{term})|(?:{term}\P{{L}}+(?:\p{{L}}+\P{{L}}+){{0,4}}(?:{SECOND_PERSON})(?!\p{{L}}))"
    disguised = rf"(?=\p{{L}}*+[0-9@$!*])[\p{{L}}0-9@$!*]{{3,40}}"

    def features(t: Column) -> Column:
        hits = match_all(t["lower"], term)
        plain = F.transform(match_all(t["lower"], disguised), lambda w: F.translate(w, DISGUISED, PLAIN))
        length = F.greatest(F.length(t["text"]), F.lit(1))
        return let(
            hits,
            lambda h: F.struct(
                F.size(h).cast("double").alias("hits"),
                (F.size(h) * 1000.0 / length).alias("hit_share"),
                F.size(F.array_distinct(h)).cast("double").alias("distinct_hits"),
                F.when(F.size(h) > 0, F.size(match_all(t["lower"], near)) * 1000.0 / length)
                .otherwise(F.lit(0.0))
                .alias("near_person"),
                F.size(F.filter(plain, lambda w: w.rlike(term))).cast("double").alias("disguised"),
                (chars_outside(t["text"], "[^A-Z]+") / length).alias("capitals"),
                (chars_outside(t["text"], "[^!?]+") / length).alias("marks"),
            ),
        )

    body = F.coalesce(text, F.lit(""))
    return let(F.struct(body.alias("text"), F.lower(body).alias("lower")), features)


def fit_toxicity(sample: DataFrame) -> tuple[list[str], BoostedTrees | None]:
    """Lexicon and model from labelled rows (doc_id, text, label)."""
    shared_root(sample.sparkSession)
    kept = sample.checkpoint()
    lexicon = learn_lexicon(kept)
    rows = kept.select("label", toxicity_features(F.col("text"), lexicon).alias("f")).select("label", "f.*")
    return lexicon, fit_boosted_trees(rows, FEATURES, "label", rounds=15, depth=4)


def score_toxicity(
    texts: DataFrame, lexicon: Sequence[str], model: BoostedTrees | None, text: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to each row. Without a model (no labels to learn from) it is 0."""
    if model is None:
        return texts.withColumn("toxicity", F.lit(0.0))
    # A column of its own keeps the features from being computed again in every tree.
    measured = texts.withColumn("_features", toxicity_features(F.col(text), lexicon))
    score = let(F.col("_features"), lambda f: model.probability([f[name] for name in FEATURES]))
    return measured.withColumn("toxicity", score).drop("_features")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by checksum, is never learned from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = labelled_sample(docs, read_table(spark, base, "labels"), "toxic", MAX_TRAINING_ROWS, ~held_out)
    return score_toxicity(docs, *fit_toxicity(sample)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
