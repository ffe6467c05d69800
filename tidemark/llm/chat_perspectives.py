"""Render a dialogue once from the view of each participant.

In each rendering one speaker is the assistant, whose words are to be learned;
the others are users under their own names, whose words are masked. System
messages stay as they are and have no view of their own. A long dialogue is
rendered in parts of a fixed range of turns, so no dialogue, however long, ends
up in one task. Exactly repeated messages count once; messages without a role
belong to the speaker ``unknown``; null texts are empty messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

TURNS_PER_PART = 64
OPEN, CLOSE = "<|", "|>\n"


def rotate_perspectives(messages: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row for each dialogue, participant and part.

    ``messages`` has conv_id, turn, role and text. Returns conv_id, speaker,
    part, n_turns, text (the rendering) and learned, the ranges (start, end) of
    the rendering that the loss covers, in characters.
    """
    said = messages.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("body"),
    ).distinct()
    speakers = said.where("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    views = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    own = F.col("role") == F.col("speaker")
    name = F.when(own, F.lit("assistant")).when(F.col("role") == "system", "system").otherwise(F.concat(F.lit("user:"), "role"))
    message = F.struct(
        "turn",
        "role",
        F.concat(F.lit(OPEN), name, F.lit(CLOSE)).alias("head"),
        F.concat("body", F.lit("\n")).alias("body"),
        own.alias("learned"),
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    grouped = views.groupBy("conv_id", "speaker", part).agg(F.array_sort(F.collect_list(message)).alias("messages"))

    def add_range(state, m):
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return grouped.select(
        "conv_id",
        "speaker",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("messages", zero, add_range, lambda s: s["spans"]).alias("learned"),
    )


def conversation_perspectives(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotate_perspectives(read_table(spark, base, "conversations"))
