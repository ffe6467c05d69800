"""Pack tokenised documents into training sequences of a fixed length, wasting as little room as possible.

Documents longer than a sequence are cut into pieces of its length. How the pieces are combined depends only on
how many there are of each length, a table as small as a sequence is long. The driver plans with it:

1. Large pieces are sorted and dealt into groups of equal size. Each group counts as if all its pieces had
   its largest length (linear grouping), so that only a few lengths and few ways to combine them are
   left. A linear program finds how often to use each combination.
2. The actual pieces take the places of those lengths. Being shorter, they leave some more room.
3. All other pieces go, largest first, where they leave the least room; new sequences open when none has room.

What counts as large, and how many groups are best, depends on the lengths: the driver plans with several
choices and keeps the plan with the fewest sequences. A plan speaks of ranges of pieces and of sequences, never of single
ones, and takes about a second. Tasks look up their pieces in it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import combinations_with_replacement
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.numbering import number_rows
from tidemark.llm.piece_encoding import in_parts
from tidemark.llm.scratch import Scratch
from tidemark.sources.tables import read_table

WORD_MODEL = "word_bpe_49k.json"
ROOM = 4096
# Pieces of over 1/n of a sequence are large, and dealt into so many groups.
GROUPINGS = ((2, 1), (3, 128), (4, 40), (5, 16))
CACHED_RUNS, CACHED_LENGTH = 200_000, 32
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-zªµºÀ-ÖØ-öø-\u024f"
SIGNS = "!-&(-@\\[-`{-~¡-©«-±´¶-¸»¿×÷\u2010-\u2027€"
# Letters or signs; from an apostrophe (it may begin a token like 's) or any other character on, the rest of the word.
RUNS = re.compile(f"(?:[{LATIN}]+|[{SIGNS}]+)(?:[^{SPACE}{LATIN}{SIGNS}][^{SPACE}]*)?|[^{SPACE}{LATIN}{SIGNS}][^{SPACE}]*")
WORD = re.compile(f"[{LATIN}]+")
# Byte-level vocabularies write bytes without a printable Latin-1 character as characters from 256 on.
UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(UNPRINTABLE)}
TOKEN_ID = attrgetter("id")


class RunIds(dict):
    """Token ids of texts, for a tokenizer that drops white space; frequent parts are encoded once.

    No token crosses a white space, nor a change between Latin letters and digits or signs. So texts are
    cut there, and the ids of the parts joined. Ids are little-endian 32-bit numbers.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.special = [token.content for token in self.model.get_added_tokens_decoder().values()]
        if self.encode(" ab  cd,1.\n") != b"".join(map(self.encode, ["ab", "cd", ",1."])):
            raise ValueError("the tokenizer keeps white space, so texts cannot be encoded in parts")
        self.merges = self.model.model
        self.plain_words = all(self.encode(word) == self.encode_word(word.lower()) for word in ("Straße", "ÑANDÚ", "a"))

    def encode(self, text: str) -> bytes:
        return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """The ids of a lower-case word of Latin letters, straight from the tokenizer's merges."""
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        tokens = self.merges.tokenize(symbols)
        return struct.pack(f"<{len(tokens)}I", *map(TOKEN_ID, tokens))

    def __missing__(self, run: str) -> bytes:
        lower = run.lower()
        if self.plain_words and (lower.isascii() and lower.isalpha() or WORD.fullmatch(lower)):
            ids = self.get(lower) or self.encode_word(lower)
        else:
            ids = self.encode(run)
        if len(run) <= CACHED_LENGTH:
            if len(self) >= CACHED_RUNS:
                self.clear()
            self[run] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.encode(text)
        return b"".join(map(self.__getitem__, RUNS.findall(text)))


def cut_texts(batches: Iterator[pa.Array], runs: RunIds, room: int, end_id: int) -> Iterator[pa.Array]:
    """The ids of each text in pieces of ``room``, a few texts at a time, so that a worker never holds a whole batch's ids."""
    end = np.array([end_id], "<u4").tobytes()
    for part in in_parts(batches):
        ids = (runs.text_ids(text.as_py() or "") + end for text in part)
        yield pa.array([[i[at : at + 4 * room] for at in range(0, len(i), 4 * room)] for i in ids], pa.list_(pa.binary()))


def token_pieces(docs: DataFrame, tokenizer: str, room: int = ROOM, end_id: int = 1, text: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut it into pieces of ``room`` tokens.

    Returns one row per piece with all columns of ``docs`` but the text, and: piece (from 0), start (the text's tokens
    before it), length and ids (little-endian 32-bit numbers). Columns with these names are replaced. A null text
    counts as an empty one and gives one piece with the end only. ``tokenizer`` is a file that
    every executor can read, of a tokenizer that drops white space.
    """

    @F.arrow_udf("array<binary>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return cut_texts(batches, RunIds(tokenizer), room, end_id)

    others = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    cut = docs.select(*others, F.posexplode(pieces(F.col(text))).alias("piece", "ids"))
    return cut.withColumn("start", F.col("piece").cast("long") * room).withColumn(
        "length", (F.octet_length("ids") / 4).cast("long")
    )


def _combinations(sizes: np.ndarray, room: int) -> np.ndarray:
    """Every way to fill a sequence with pieces of ``sizes``, as one row of counts each."""
    found = []
    for pieces in range(1, room // int(sizes.min()) + 1):
        for chosen in combinations_with_replacement(range(len(sizes)), pieces):
            if sizes[list(chosen)].sum() <= room:
                found.append(np.bincount(chosen, minlength=len(sizes)))
    return np.array(found)


def best_combinations(sizes: np.ndarray, counts: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Combinations and how often to use each, for the fewest sequences; what rounding down leaves out is not placed.

    The simplex method over all combinations. It starts with sequences of equal pieces.
    """
    ways = _combinations(sizes, room)
    basis = np.diag(room // sizes).astype(float)
    uses = np.linalg.solve(basis, counts)
    for _ in range(50 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        best = ways[np.argmax(ways @ worth)]
        if best @ worth <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, best)
        steps = np.where(change > 1e-12, uses / np.where(change > 1e-12, change, 1), np.inf)
        leaving = int(np.argmin(steps))
        uses = np.maximum(uses - steps[leaving] * change, 0)
        basis[:, leaving], uses[leaving] = best, steps[leaving]
    return [(basis[:, i].astype(int), int(uses[i] + 1e-6)) for i in range(len(sizes)) if uses[i] + 1e-6 >= 1]


class Plan:
    """Where ranges of pieces go. Pieces are numbered from the longest to the shortest.

    A row (place, per_sequence, sequence, offset, length) says: the pieces from ``place`` on go to the sequences from ``sequence`` on,
    ``per_sequence`` of them to each, from ``offset`` on. Each length visits a range of equally filled sequences at most once,
    so the number of rows depends on ``room``, not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], room: int = ROOM, share: int = 5, groups: int = 16) -> None:
        self.room, self.rows, self.sequences = room, [], 0
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]
        self.lengths = np.array(sorted(counts, reverse=True), dtype=np.int64)
        self.ends = np.cumsum([counts[int(n)] for n in self.lengths])
        large = int(self.ends[self.lengths * share > room].max(initial=0))
        rest = self._combine_large(large, groups) if large else []
        for place, count in [*rest, (large, int(self.ends[-1]) - large if len(self.ends) else 0)]:
            for length, first, n in self._equal_lengths(place, count):
                self._fit(length, first, n)

    def _length_at(self, place: int) -> int:
        return int(self.lengths[np.searchsorted(self.ends, place, "right")])

    def _equal_lengths(self, place: int, count: int) -> Iterator[tuple[int, int, int]]:
        end = place + count
        while place < end:
            at = np.searchsorted(self.ends, place, "right")
            stop = min(end, int(self.ends[at]))
            yield int(self.lengths[at]), place, stop - place
            place = stop

    def _combine_large(self, large: int, groups: int) -> list[tuple[int, int]]:
        """Place the pieces before ``large`` in combinations; the ranges of those that are left over."""
        bounds = np.unique(np.linspace(0, large, groups + 1).astype(np.int64))
        next_place, ends = bounds[:-1].copy(), bounds[1:]
        sizes = np.array([self._length_at(p) for p in next_place])
        for combination, uses in best_combinations(sizes, np.diff(bounds), self.room):
            slots = np.repeat(np.arange(len(sizes)), combination)
            starts = []
            for group in slots:
                starts.append(int(next_place[group]))
                next_place[group] += uses
            if (next_place > ends).any():
                raise AssertionError("a combination took more pieces than its group has")
            self._substitute(starts, uses)
        return [(int(p), int(e - p)) for p, e in zip(next_place, ends) if p < e]

    def _substitute(self, starts: list[int], uses: int) -> None:
        """Fill ``uses`` new sequences with one piece from each range that begins at ``starts``."""
        cuts = {0, uses}
        for start in starts:
            inside = self.ends[(self.ends > start) & (self.ends < start + uses)]
            cuts.update(int(end) - start for end in inside)
        cuts = sorted(cuts)
        for at, stop in zip(cuts, cuts[1:]):
            offset = 0
            for start in starts:
                length = self._length_at(start + at)
                self.rows.append((start + at, 1, self.sequences + at, offset, length))
                offset += length
            self.free[self.room - offset].append((self.sequences + at, stop - at))
        self.sequences += uses

    def _fit(self, length: int, place: int, count: int) -> None:
        """Put ``count`` pieces of one length where they leave the least room."""
        for left in range(length, self.room + 1):
            while count and self.free[left]:
                place, count = self._fill(left, *self.free[left].pop(), length, place, count)
        while count:
            new = -(-count // (self.room // length))
            self.sequences += new
            place, count = self._fill(self.room, self.sequences - new, new, length, place, count)

    def _fill(self, left: int, first: int, sequences: int, length: int, place: int, count: int) -> tuple[int, int]:
        each = left // length
        full = min(sequences, count // each)
        if full:
            self.rows.append((place, each, first, self.room - left, length))
            self.free[left - each * length].append((first, full))
            first, sequences, place, count = first + full, sequences - full, place + full * each, count - full * each
        if sequences and count:
            self.rows.append((place, count, first, self.room - left, length))
            self.free[left - count * length].append((first, 1))
            first, sequences, place, count = first + 1, sequences - 1, place + count, 0
        if sequences:
            self.free[left].append((first, sequences))
        return place, count

    def table(self) -> np.ndarray:
        """The rows as columns, by place."""
        return np.array(sorted(self.rows), dtype=np.int64).reshape(-1, 5).T


def pack_pieces(pieces: DataFrame, order: list[str], room: int = ROOM) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (without gaps from 0) to pieces with a ``length`` from 1 to ``room``.

    Every row is placed, repeated rows too. ``order`` names the columns that decide between pieces of one length.
    An empty table stays empty. Columns named sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    scratch = Scratch(spark, "sequence_packing")
    saved = scratch.save(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["count"] for r in saved.groupBy("length").count().collect()}
    if any(not 1 <= n <= room for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {room}")
    plans = (Plan(counts, room, share, groups) for share, groups in GROUPINGS)
    plan = spark.sparkContext.broadcast(min(plans, key=lambda p: p.sequences).table())

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(place: pd.Series) -> pd.DataFrame:
        first, each, sequence, offset, length = plan.value
        at = np.searchsorted(first, place, "right") - 1
        nth = place - first[at]
        return pd.DataFrame({
            "sequence_id": sequence[at] + nth // each[at], "offset": offset[at] + nth % each[at] * length[at],
        })

    numbered = number_rows(saved, [F.desc("length"), *map(F.asc, order)], scratch)
    return numbered.withColumn("_spot", look_up("place")).select(*saved.columns, "_spot.*")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and the ids of its pieces in order, as little-endian 32-bit numbers."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 4,096 tokens."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_MODEL))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, ["doc_id", "piece"])
