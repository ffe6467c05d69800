"""Encode texts into SentencePiece ids and decode them back, exactly as the model's library does.

Words are encoded as a relation: the substrings of each distinct frequent word,
no longer than the longest piece, are joined to the piece table, the matches are
grouped by word into a lattice, and a fold over the lattice merges neighbouring
parts, best piece first, until no piece joins two parts. That is the rule of a
byte-pair model, whose encoding is not the path with the best total score.

No piece spans two words, so a text's ids are those of its words in order. The
frequent words' pieces go to every task; their number is bounded, because each
makes up at least a millionth of the corpus. A rare word is encoded where it
stands: joining rare words back would shuffle every one of their occurrences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch
from tidemark.llm.text import let, match_all
from tidemark.llm.token_counts import PIECE_MODEL, load_pieces
from tidemark.sources.tables import read_table

SPACE = "▁"
# A word with the spaces before it; line feeds stand alone, as no piece holds one.
WORD = r"\n|▁*[^▁\n]+|▁+"
MIN_SHARE = 1e-6
MAX_WORD = 48
RARE_WORDS = 50_000
PART_ROWS = 250


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """(piece, score) of the model's ordinary pieces."""
    model = load_pieces(model_path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    rows = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size()) if not any(f(i) for f in special)]
    return spark.createDataFrame(rows, "piece string, score double")


def split_words(texts: Column) -> Column:
    """The words of a text as the model sees it: spaces as marks, one of them put before the text."""
    return F.when(F.length(texts) > 0, match_all(F.concat(F.lit(SPACE), F.replace(texts, F.lit(" "), F.lit(SPACE))), WORD))


def merge_parts(size: Column, edges: Column) -> Column:
    """Where the parts of a word end up being cut. ``edges`` (rank, start, end) come best first."""

    def step(cuts: Column, _: Column) -> Column:
        def joins_two(edge: Column) -> Column:
            within = F.filter(cuts, lambda c: (c >= edge["start"]) & (c <= edge["end"]))
            return (F.size(within) == 3) & (F.get(within, F.lit(0)) == edge["start"]) & (F.get(within, F.lit(2)) == edge["end"])

        def merged(edge: Column) -> Column:
            joined = F.filter(cuts, lambda c: (c <= edge["start"]) | (c >= edge["end"]))
            return F.when(edge.isNull(), cuts).otherwise(joined)

        return let(F.get(F.filter(edges, joins_two), F.lit(0)), merged)

    return F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(0), size), step)


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """(word, parts) for each distinct ``word``: the strings that it is cut into."""
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start")))
    spans = starts.select("word", "start", F.explode(lengths).alias("length"))
    spans = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("length")))
    found = spans.where("length > 1").join(F.broadcast(pieces), "piece")  # the vocabulary is the bound
    edge = F.struct((-F.col("score")).alias("rank"), "start", (F.col("start") + F.col("length")).alias("end"))
    lattice = words.join(found.groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges")), "word", "left")
    edges = F.coalesce("edges", F.array().cast("array<struct<rank:double,start:int,end:int>>"))
    cuts = lattice.select("word", merge_parts(F.length("word"), edges).alias("cuts"))
    parts = F.transform(
        F.slice("cuts", 1, F.size("cuts") - 1),
        lambda at, i: F.substring("word", at + 1, F.get("cuts", i + 1) - at),
    )
    return cuts.select("word", parts.alias("parts"))


def frequent_words(texts: DataFrame, text: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """Distinct words that each make up at least ``min_share`` of all words: 1 / min_share of them at most."""
    counted = texts.select(F.explode(split_words(F.col(text))).alias("word")).groupBy("word").count()
    total = texts.agg(F.sum(F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\n]+")), F.lit(0)))).first()[0] or 0
    return counted.where((F.col("count") >= max(2, total * min_share)) & (F.length("word") <= MAX_WORD)).select("word")


def in_parts(batches: Iterator[pa.Array], rows: int = PART_ROWS) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that only a few results are in memory at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


class WordIds(dict):
    """The ids of words as 32-bit numbers: the frequent words', and a bounded number of rare ones from the library."""

    def __init__(self, model, frequent: dict[str, bytes]) -> None:
        super().__init__(frequent)
        self.model, self.frequent = model, frequent

    def learn(self, words: set[str]) -> None:
        """Encode the unknown ones of ``words`` in one call, which takes the library less time than one by one."""
        if len(self) + len(words - self.keys()) > len(self.frequent) + RARE_WORDS:
            self.clear()
            self.update(self.frequent)
        new = list(words - self.keys())[:RARE_WORDS]
        # The library puts a mark before a text; a line feed in front keeps it away from the word.
        for word, ids in zip(new, self.model.encode(["\n" + word for word in new], num_threads=1)):
            self[word] = np.array(ids[2:], "i4").tobytes()

    def __missing__(self, word: str) -> bytes:
        return np.array(self.model.encode("\n" + word)[2:], "i4").tobytes()


def encode_pieces(texts: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``pieces``, the ids of the whole text without added tokens, to each row.

    A null or empty text has none. ``model_path`` must be readable on every
    executor. A column named ``pieces`` is replaced.
    """
    spark = texts.sparkSession
    model = load_pieces(model_path)
    frequent = {}
    for word, parts in encode_words(frequent_words(texts, text), piece_table(spark, model_path)).toLocalIterator():
        ids = [model.piece_to_id(part) for part in parts]
        if model.unk_id() not in ids:  # else it has characters that are spelled in bytes
            frequent[word] = np.array(ids, "i4").tobytes()
    known = spark.sparkContext.broadcast(frequent)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, words = WordIds(load_pieces(model_path), known.value), re.compile(WORD)

        def words_of(body: str | None) -> list[str]:
            return words.findall(SPACE + body.replace(" ", SPACE)) if body else []

        for part in in_parts(batches):
            found = [words_of(body.as_py()) for body in part]
            ids.learn(set().union(*found))
            encoded = [b"".join(map(ids.__getitem__, text)) for text in found]
            ends = np.cumsum([0, *map(len, encoded)], dtype="i4") // 4
            yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(encoded), "i4"))

    return texts.withColumn("pieces", encode(F.col(text)))


def decode_pieces(encoded: DataFrame, model_path: str, pieces: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, to each row. No ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_pieces(model_path)
        spelled = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).encode()
            for i in range(model.vocab_size())
        ]

        def text_of(ids: pa.ListScalar) -> str:
            joined = b"".join([spelled[i] for i in ids.values.to_numpy().tolist()]) if ids.is_valid else b""
            return joined.decode("utf-8", "replace").replace(SPACE, " ")[1:]

        for part in in_parts(batches):
            yield pa.array([text_of(ids) for ids in part], "string")

    return encoded.withColumn("decoded", decode(F.col(pieces)))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_pieces, pieces, restored): ids of every text, and whether they decode to the same text.

    The ids are written before they are decoded, so that a task runs one Python worker at a time. They take about as
    much room as the texts, which zstd cuts by a sixth.
    """
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit(SPACE), F.lit(" "))
    encoded = encode_pieces(docs.select("doc_id", "text"), model_path)
    encoded = encoded.select("doc_id", "pieces", F.sha2(plain, 256).alias("digest"))
    saved = Scratch(docs.sparkSession, "piece_encoding").save(encoded, compression="zstd")
    return decode_pieces(saved, model_path).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
        (F.sha2("decoded", 256) == F.col("digest")).alias("restored"),
    )


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_documents(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
