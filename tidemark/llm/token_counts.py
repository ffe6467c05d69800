"""Count a tokenizer's tokens in texts of any length.

Short texts are encoded whole. A huge text is encoded in overlapping chunks, and
neighbouring chunks are spliced where both agree: at a word start (a space after
another character) on which both encodings begin a token. No piece of the
vocabulary crosses such a place, which is checked when the tokenizer is loaded,
so what stands on either side cannot change the other side's tokens. Where an
overlap holds no such place it is doubled, up to the whole rest of the text.

A null or empty text has no tokens. Rows are independent; there is no shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

CHUNK = 32_768
OVERLAP = 256
PIECE_MODEL = "piece_bpe_32k.model"


def load_pieces(path: str):
    """The tokenizer of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    crossing = [p for p in map(model.id_to_piece, range(model.vocab_size())) if re.search("[^▁]▁", p)]
    if crossing:
        raise ValueError(f"pieces cross word starts, so chunks cannot be spliced: {crossing[:3]}")
    return model


def token_starts(model, text: str, begin: int, end: int) -> list[int]:
    """Where the tokens of ``text[begin:end]`` begin, as positions in the text."""
    return [begin + start for start, _ in model.encode(text[begin:end], return_type="offset_mapping")["offsets"]]


def last_shared_start(text: str, ours: list[int], theirs: list[int]) -> int | None:
    """The last word start on which two encodings of overlapping chunks both begin a token."""
    for p in sorted(set(ours) & set(theirs[1:]), reverse=True):
        if p > theirs[0] and text[p] == " " and text[p - 1] != " ":
            return p
    return None


def count_long(model, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoded in overlapping chunks that are spliced at shared word starts."""
    total = cut = begin = 0
    end, width = chunk, overlap
    ours = token_starts(model, text, begin, end)
    while end < len(text):
        if 2 * width > end - begin:  # no word start in half a chunk: take a longer one
            end, width = 2 * end - begin, overlap
            ours = token_starts(model, text, begin, end)
            continue
        at = end - width
        theirs = token_starts(model, text, at, at + max(chunk, end - begin))
        splice = last_shared_start(text, ours, theirs)
        if splice is None or splice <= cut:
            width *= 2
            continue
        total += sum(cut <= p < splice for p in ours)
        cut, begin, end, width, ours = splice, at, at + max(chunk, end - begin), overlap, theirs
    return total + sum(p >= cut for p in ours)


def count_tokens(texts: DataFrame, model_path: str, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Add ``n_tokens`` to each row: what the tokenizer gives for the whole text, without added tokens.

    ``model_path`` must be readable on every executor. A column named
    ``n_tokens`` is replaced.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_pieces(model_path)
        for batch in batches:
            bodies = batch.fillna("")
            yield bodies.map(lambda t: len(model.encode(t)) if len(t) <= chunk else count_long(model, t, chunk))

    return texts.withColumn("n_tokens", tokens(F.col(text)))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 4096).alias("over_limit"),
    )
