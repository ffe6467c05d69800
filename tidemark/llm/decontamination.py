"""Find benchmark passages in training texts with a positional inverted index.

The index holds postings (term, document, position) of the training texts for
the terms that lookups start from. Each window of a benchmark item starts from
its two rarest terms in the corpus. Postings are shifted by the term's place in
the item, so both lists agree on a document and an offset exactly where the two
terms stand as far apart as in the item. Only those alignments are compared word
by word: runs of at least 13 equal words are exact phrases, and the share of
equal words tells how close the rest of the passage is.

Everything is built-in DataFrame functions. Null texts and texts without words
match nothing; an item shorter than a window is one window of all its words;
items without an id are left out; repeated rows get repeated results.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import lower_ascii, match_all, match_spans
from tidemark.operators.joins import broadcast_if_small
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import shared_root

WINDOW = 13
# Letters, digits and everything beyond ASCII. Single characters are looked up in a table, ranges compared one by one.
WORD = f"[{string.digits}{string.ascii_letters}\\x80-\\x{{10FFFF}}]+"
# Hashes of a row's id and text, which also tell apart rows without an id or with the same one.
TEXT_KEY = ["id_key", "text_key"]


def keyed(texts: DataFrame) -> DataFrame:
    """Add the two key columns to rows with doc_id and text."""
    return texts.withColumns({"id_key": F.xxhash64("doc_id"), "text_key": F.xxhash64("text")})


def read_items(items: DataFrame) -> DataFrame:
    """(item, item_id, item_words) of every different item with words."""
    words = items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), match_all(lower_ascii(F.col("text")), WORD).alias("item_words")
    )
    return words.where(F.size("item_words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "item_words"))


def positional_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, id_key, text_key, at) of the given terms in the texts; terms are in lower case."""
    postings = texts.select(*TEXT_KEY, F.posexplode(match_all(F.lower("text"), WORD)).alias("at", "term"))
    return postings.join(broadcast_if_small(terms.select("term").distinct()), "term")


def window_anchors(items: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(term, item, anchors, place): for each window the places of its two rarest terms.

    Windows with a term that the corpus lacks cannot occur and have no anchors.
    """
    places = items.select("item", F.posexplode("item_words").alias("place", "word")).withColumn("term", F.lower("word"))
    counted = places.join(frequencies, "term", "left").groupBy("item")
    terms = counted.agg(F.array_sort(F.collect_list(F.struct("place", "term", "count"))).alias("terms"))

    def rarest(start: Column) -> Column:
        window = F.slice("terms", start + 1, F.lit(WINDOW))
        ranked = F.array_sort(F.transform(window, lambda t: F.struct(t["count"], t["place"])))
        chosen = F.transform(F.slice(ranked, 1, 2), lambda t: t["place"])
        return F.when(~F.exists(window, lambda t: t["count"].isNull()), F.array_sort(chosen))

    starts = F.sequence(F.lit(0), F.greatest(F.size("terms") - WINDOW, F.lit(0)))
    anchors = terms.select("item", "terms", F.explode(F.array_distinct(F.transform(starts, rarest))).alias("anchors"))
    placed = anchors.where("anchors IS NOT NULL").select("item", "terms", "anchors", F.explode("anchors").alias("place"))
    return placed.select(F.get("terms", F.col("place"))["term"].alias("term"), "item", "anchors", "place")


def find_passages(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Places where benchmark passages stand in the texts.

    ``texts`` has id_key, text_key and text (see ``keyed``). Returns one row for
    each alignment of an item with a text: id_key, text_key, item_id,
    equal_share (of the item's words, at this place) and runs, the word ranges
    (start, end) of the text that exact windows cover. Alignments without an
    exact window have no runs and show only how close the passage is.
    """
    shared_root(texts.sparkSession)
    items = read_items(items).checkpoint()
    terms = items.select(F.explode("item_words").alias("term")).select(F.lower("term").alias("term"))
    words = texts.select(F.explode(match_all(F.lower("text"), WORD)).alias("term"))
    frequencies = words.join(broadcast_if_small(terms.distinct()), "term").groupBy("term").count()
    anchors = window_anchors(items, frequencies).checkpoint()

    aligned = (
        positional_index(texts, anchors)
        .join(broadcast_if_small(anchors), "term")
        .groupBy(*TEXT_KEY, "item", "anchors", (F.col("at") - F.col("place")).alias("offset"))
        .agg(F.count_distinct("place").alias("met"))
        .where(F.col("met") == F.size("anchors"))
        .select(*TEXT_KEY, "item", "offset")
        .distinct()
        .checkpoint()
    )
    holders = aligned.select(*TEXT_KEY).distinct()
    held = texts.join(broadcast_if_small(holders), TEXT_KEY, "left_semi").dropDuplicates(TEXT_KEY)
    held = held.select(*TEXT_KEY, match_all(lower_ascii(F.col("text")), WORD).alias("words"))
    compared = aligned.join(held, TEXT_KEY).join(broadcast_if_small(items), "item")
    same = F.transform(
        "item_words",
        lambda word, i: F.when(F.get("words", F.col("offset") + i) == word, F.lit("1")).otherwise(F.lit("0")),
    )
    marked = compared.select(*TEXT_KEY, "item_id", "offset", F.array_join(same, "").alias("same"))
    size = F.length("same")
    whole = F.array(F.struct(F.lit(0).alias("start"), size.alias("end"), F.col("same").alias("found")))
    runs = F.when(size >= WINDOW, match_spans(F.col("same"), f"1{{{WINDOW},}}")).when(~F.contains("same", F.lit("0")), whole)
    return marked.select(
        *TEXT_KEY,
        "item_id",
        (F.length(F.replace("same", F.lit("0"), F.lit(""))) / size).alias("equal_share"),
        F.transform(
            F.coalesce(runs, match_spans(F.lit(None).cast("string"), "1")),
            lambda r: F.struct((F.col("offset") + r["start"]).alias("start"), (F.col("offset") + r["end"]).alias("end")),
        ).alias("runs"),
    )


def measure_contamination(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Add n_words, n_hit (words inside exact windows), item_ids and contaminated to each row.

    A text is contaminated when windows cover at least a twentieth of its words.
    ``texts`` needs doc_id and text; further columns are kept, and columns with
    the names of the results are replaced.
    """
    texts = keyed(texts)
    found = find_passages(texts.select(*TEXT_KEY, "text"), items).where(F.size("runs") > 0)
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    hits = (
        found.select(*TEXT_KEY, "item_id", F.explode("runs").alias("run"))
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set("run").alias("spans"), F.array_sort(F.collect_set("item_id")).alias("found_items"))
        .select(
            *TEXT_KEY,
            F.size(F.array_distinct(covered)).cast("long").alias("found_words"),
            "found_items",
        )
    )
    joined = texts.join(broadcast_if_small(hits), TEXT_KEY, "left")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    measured = joined.withColumns(
        {
            "n_words": n_words,
            "n_hit": F.coalesce("found_words", F.lit(0)).cast("long"),
            "item_ids": F.coalesce("found_items", F.array().cast("array<string>")),
        }
    )
    contaminated = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return measured.withColumn("contaminated", contaminated).drop(*TEXT_KEY, "found_words", "found_items")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return measure_contamination(docs, read_table(spark, base, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
