"""Clean a corpus for training: five stages, each written before the next one reads it.

Every stage takes (spark, docs, base), where ``docs`` has the columns of the
``documents`` table and ``base`` is the folder with the labels and benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, piece_encoding, quality_rules, secret_scan, shingle_join
from tidemark.llm.scratch import Scratch
from tidemark.llm.token_counts import PIECE_MODEL
from tidemark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the base rules or the learned rules reject."""
    rules = quality_rules.fit_quality(docs, read_table(spark, base, "labels"))
    return quality_rules.judge(docs, rules).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, once."""
    keys = decontamination.TEXT_KEY
    # Rows without an id are kept; rows that repeat both id and text are reduced to one.
    rows = shingle_join.similar_rows(docs).where("doc_id IS NOT NULL")
    row = F.struct("doc_id", *keys)
    first = rows.where("root IS NOT NULL").groupBy("root").agg(F.min(row).alias("first"))
    copies = rows.join(first, "root").where(row != F.col("first")).select(*keys).distinct()
    kept = decontamination.keyed(docs).join(copies, keys, "left_anti")
    repeated = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    once = kept.join(repeated, keys, "left_semi").dropDuplicates(keys)
    return kept.join(repeated, keys, "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    measured = decontamination.measure_contamination(docs, read_table(spark, base, "benchmark"))
    return measured.where(~F.col("contaminated")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace secrets by masks and bring the character count up to date."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Encode every remaining document into piece ids."""
    return piece_encoding.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``; the last stage's rows."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, base))
    return docs
