"""Join texts whose sets of word shingles are alike, and group them.

Two texts link when the Jaccard similarity of their five-word shingles is at
least 0.8. Comparing all pairs is out of reach, so candidates come from a
pigeonhole over the universe of shingle hashes:

* Sets of similar size share a band. If two sets of a band link, they differ in
  at most ``H`` shingles, a number that follows from the band's sizes.
* The hash range is cut into segments. ``H`` differences touch at most ``H``
  segments, so with ``H + 1 + spare`` segments at least ``spare + 1`` are equal.
  One key for each segment's content finds every linked pair.
* Small sets have too few shingles for that many segments. They use half as many
  and also index each segment with one shingle deleted, which tolerates two
  differences a segment. Whichever way costs less is used in a band.
* The spare segments pay for leaving out each set's costliest keys: empty
  segments, and those that many other sets hold too (boilerplate). All sets rank
  their keys in the same order, so a linked pair always keeps a common key.

Sets that share a key are compared exactly, unless short sketches of the two
already show too many differences. Equal sets are one class from the
start and near copies join a group through one of its members, so a large group
never costs all its pairs; what is still apart afterwards is compared in full.

No link leaves its group, so the links are counted group by group. A large group
is cut into chunks, and each pair of chunks is one matrix product that yields the
common shingles of all its pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.decontamination import TEXT_KEY, keyed
from tidemark.llm.scratch import Scratch
from tidemark.operators.joins import broadcast_if_small
from tidemark.sources.tables import read_table

SHINGLE = 5
# A chance partner is compared in full, which costs about as much as indexing this many keys.
PARTNER_COST = 48
# 64-bit words of a sketch. Each bit says whether an odd number of shingles falls on it, so two sets differ in
# at least as many shingles as their sketches do in bits.
SKETCH_WORDS = 16
SKETCH = "struct<size:long," + ",".join(f"w{i}:long" for i in range(SKETCH_WORDS)) + ">"
# Groups are joined through hubs until a round links less than one class in so many.
SETTLED = 50
# A group is cut into chunks of about so many classes and so many shingles at most when links are counted.
CHUNK_CLASSES, CHUNK_SHINGLES = 256, 1 << 17
_M1, _M2, _M3 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a well-known hash function)."""
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


class Shingler:
    """Shingle sets of many texts at once, straight from their UTF-8 bytes.

    A word's hash is a polynomial of its bytes, read off running sums over the
    whole block of texts.
    """

    def __init__(self) -> None:
        self.bytes = mix(np.arange(1, 257, dtype=np.uint64) * _M3)
        self.bytes[65:91] = self.bytes[97:123]  # A-Z count as a-z
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        self.places = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
        self._grow(1 << 20)

    def _grow(self, size: int) -> None:
        factor = 0x9E3779B97F4A7C1B
        self.powers, self.inverses = (
            np.multiply.accumulate(np.full(size, x, np.uint64)) for x in (factor, pow(factor, -1, 1 << 64))
        )

    def sets(self, texts: pa.Array, block: int = 256) -> Iterator[np.ndarray]:
        """For each text the sorted hashes of its distinct shingles.

        Words stand between ASCII white space. A text with fewer words than a
        shingle has one shingle of them all; a null text or one without words
        has none.
        """
        for at in range(0, len(texts), block):
            yield from self._block(pc.fill_null(texts.slice(at, block), "").cast(pa.large_string()))

    def _block(self, texts: pa.Array) -> Iterator[np.ndarray]:
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        if len(data) > len(self.powers):
            self._grow(2 * len(data))
        letter = ~self.space[data]
        begins, stops = letter.copy(), letter.copy()
        begins[1:] &= ~letter[:-1]
        stops[:-1] &= ~letter[1:]
        filled = ends[1:] > ends[:-1]
        begins[ends[:-1][filled]] = letter[ends[:-1][filled]]  # texts stand next to each other in the block
        stops[ends[1:][filled] - 1] = letter[ends[1:][filled] - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[data] * self.powers[: len(data)], dtype=np.uint64)])
        words = mix((sums[stops] - sums[starts]) * self.inverses[starts])
        shingles = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
        for i in range(SHINGLE):
            shingles += words[i : len(shingles) + i] * self.places[i]
        shingles = mix(shingles)
        first = np.searchsorted(starts, ends)
        for low, high in zip(first[:-1], first[1:]):
            if high - low >= SHINGLE:
                yield np.unique(shingles[low : high - SHINGLE + 1])
            else:
                some = words[low:high] * self.places[: high - low]
                yield mix(np.sum(some, dtype=np.uint64, keepdims=True) + np.uint64(high - low))[: high - low]


class Bands:
    """For each band of set sizes: how many segments, which deletions, and how many keys may be left out."""

    def __init__(self) -> None:
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * 5 // 4))
        self.plans = [self._plan(band) for band in range(len(self.starts) - 1)]

    def _plan(self, band: int) -> tuple[int, bool, int, int]:
        """(segments, with deletions, empty keys to leave out, common keys to leave out)"""
        size = self.starts[band + 1] - 1  # of the smaller set; the other has up to a quarter more
        needed = (size + size * 5 // 4) // 9 + 1
        halves = (needed + 1) // 2
        empty, common = 1 + needed // 16, min(1 + needed // 5, 127)
        full = needed + empty + common

        def partners(segments: int) -> float:
            return segments * PARTNER_COST * math.exp(-size / segments)

        if halves + size + partners(halves) < full + partners(full):
            return halves, True, 0, 0
        return full, False, empty, common

    def of(self, size: int) -> list[int]:
        """The band of a set, and the one below if a set of that band can still link with it."""
        band = int(np.searchsorted(self.starts, size, "right")) - 1
        return [band, band - 1] if band and size <= (self.starts[band] - 1) * 5 // 4 else [band]

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """The set's index keys. The lowest bits hold the band's parity and how many common keys may go."""
        found = []
        weights = mix(shingles + _M3)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights, dtype=np.uint64)])
        for band in self.of(len(shingles)):
            segments, deletions, empty, common = self.plans[band]
            segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            ends = np.searchsorted(segment, np.arange(segments + 1, dtype=np.uint64))
            content = sums[ends[1:]] - sums[ends[:-1]]
            place = np.arange(segments, dtype=np.uint64) + np.uint64(band << 40)
            if deletions:
                at = segment.astype(np.int64)
                content = np.concatenate([content, content[at] - weights])
                place = np.concatenate([place, place[at]])
            else:
                hollow = np.flatnonzero(ends[1:] == ends[:-1])[:empty]
                content, place = np.delete(content, hollow), np.delete(place, hollow)
            low = np.uint64(common << 1 | band & 1)
            found.append(mix(mix(place) + content) & ~np.uint64(255) | low)
        return np.unique(np.concatenate(found))


def set_class(shingles: np.ndarray) -> int:
    """One number for the whole set; equal sets, and practically only those, share it."""
    return int(mix(np.sum(mix(shingles ^ _M2), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        found = [(len(s), set_class(s) if len(s) else None) for s in shingler.sets(batch["text"])]
        sizes, classes = (pa.array(x, pa.int64()) for x in zip(*found)) if found else (pa.array([], pa.int64()),) * 2
        kept = ["doc_id", *TEXT_KEY]
        yield pa.record_batch([*(batch[c] for c in kept), sizes, classes], [*kept, "n_shingles", "class"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index keys of each class, once a task however many copies the task reads."""
    shingler, bands, seen = Shingler(), Bands(), set()
    for batch in batches:
        keys, classes = [], []
        for shingles in shingler.sets(batch["text"]):
            if len(shingles) and (name := set_class(shingles)) not in seen:
                seen.add(name)
                keys.append(bands.keys(shingles))
                classes.append(np.full(len(keys[-1]), name, np.int64))
        if keys:
            columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(classes))]
            yield pa.record_batch(columns, ["key", "class"])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The set's size and the words of its sketch."""
    odd = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.concatenate([[len(shingles)], np.packbits(odd.astype(np.uint8)).view(np.int64)])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    names = ["size", *(f"w{i}" for i in range(SKETCH_WORDS))]
    for batch in batches:
        sets = list(shingler.sets(batch["text"]))
        words = np.array([sketch(s) for s in sets], np.int64).reshape(-1, len(names))
        sketches = pa.StructArray.from_arrays([pa.array(column) for column in words.T], names)
        shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        yield pa.record_batch([batch["class"], sketches, shingles], ["class", "sketch", "shingles"])


def differences(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ."""
    return sum((F.bit_count(a[f"w{i}"].bitwiseXOR(b[f"w{i}"])) for i in range(SKETCH_WORDS)), F.lit(0))


def may_link(a: Column, b: Column) -> Column:
    """False only if the sketches rule a link out: linked sets differ in at most a ninth of both sizes together."""
    return 9 * differences(a, b) <= a["size"] + b["size"]


def nearest_hubs(near: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): for each class of ``near`` (class, hub) the hub most like it, if the sketches let any of them link."""
    a, b = (sets.select(F.col("class").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in ("class", "hub"))
    sketches = F.col("sketch_class"), F.col("sketch_hub")
    alike = near.join(a, "class").join(b, "hub").where(may_link(*sketches))
    best = alike.groupBy("class").agg(F.min(F.struct(differences(*sketches).alias("apart"), "hub")).alias("best"))
    return best.select(F.col("class").alias("a"), F.col("best.hub").alias("b"))


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets link: 100 * intersection >= 80 * union."""
    a, b = (sets.select(F.col("class").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.select("a", "b").join(a, "a").join(b, "b")
    return both.where(180 * common >= 80 * (F.size("set_a") + F.size("set_b"))).select("a", "b")


def link_classes(keyed: DataFrame, sets: DataFrame) -> DataFrame:
    """(class, root) for the classes that share keys (key, class); classes that links join have one root.

    Each round draws a random order. A key's first class is its hub, and each
    class is compared with one hub outside its group, the one whose sketch is
    most like its own. Rounds repeat, with new hubs, while they join a fair part of
    the classes. Then all classes that share a key but not a group are
    compared, so no link is missed.
    """
    scratch = Scratch(keyed.sparkSession, "shingle_links")
    few = sets.count() // SETTLED
    grouped = keyed.withColumn("root", F.col("class"))
    final, order = False, 0
    while True:
        order += 1
        drawn = F.struct(F.xxhash64(F.lit(order), F.col("class")).alias("drawn"), "class", "root")
        spread = grouped.groupBy("key").agg(F.min(drawn).alias("hub"), F.min("root"), F.max("root"))
        spread = spread.where("`min(root)` <> `max(root)`").select("key", "hub")
        apart = grouped.join(spread, "key")
        if final:
            known = scratch.save(apart.drop("hub").join(sets.select("class", "sketch"), "class"))
            a, b = (known.select("key", *(F.col(c).alias(f"{c}_{x}") for c in ("class", "root", "sketch"))) for x in "ab")
            both = a.join(b, "key").where("class_a < class_b AND root_a <> root_b")
            both = both.where(may_link(F.col("sketch_a"), F.col("sketch_b")))
            pairs = both.select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
        else:
            near = apart.where("root <> hub.root").select("class", F.col("hub.class").alias("hub")).distinct()
            pairs = nearest_hubs(near, sets)
        pairs = scratch.save(pairs.distinct())
        links = scratch.save(verify(pairs, sets))
        roots = connected_components(_between_groups(links, grouped), order)
        moved = roots.select(F.col("node").alias("root"), F.col("root").alias("joined"))
        grouped = grouped.join(moved, "root", "left").select("key", "class", F.coalesce("joined", "root").alias("root"))
        if final:
            return scratch.save(grouped.select("class", "root").distinct())
        grouped = scratch.save(grouped)
        final = links.count() <= few


def _between_groups(links: DataFrame, grouped: DataFrame) -> DataFrame:
    """Links between classes as links between the roots of their groups."""
    roots = grouped.select("class", "root").distinct()
    for end in ("a", "b"):
        links = links.join(roots, F.col(end) == F.col("class")).withColumn(end, F.col("root")).select("a", "b")
    return links


def common_shingles(a: list[np.ndarray], b: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each set of ``b``."""
    ends = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (a, b)]
    shared = np.intersect1d(ends[0][0], ends[1][0])
    common = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, len(shared), width):
        part, held = shared[at : at + width], []
        for (shingles, rows), sets in zip(ends, (a, b)):
            place = np.minimum(np.searchsorted(part, shingles), len(part) - 1)
            found = part[place] == shingles
            held.append(np.zeros((len(sets), len(part)), np.float32))
            held[-1][rows[found], place[found]] = 1
        common += held[0] @ held[1].T
    return common


def _members(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(cell, chunk, class, copies, shingles) of each row."""
    sets, columns = batch["shingles"], [batch[c].to_pylist() for c in ("root", "low", "high", "chunk", "class", "copies")]
    ends = sets.offsets.to_numpy() - sets.offsets[0].as_py()
    shingles = sets.flatten().to_numpy()
    for i, (root, low, high, chunk, name, copies) in enumerate(zip(*columns)):
        yield (root, low, high), chunk, name, copies, shingles[ends[i] : ends[i + 1]]


def _linked_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class the documents of the classes it links with, in the cells of this task; rows come sorted by cell."""
    linked: Counter[int] = Counter()
    rows = (row for batch in batches if batch.num_rows for row in _members(batch))
    for (_, low, high), cell in groupby(rows, key=lambda row: row[0]):
        chunks: dict[int, list[tuple]] = {low: [], high: []}
        for _, chunk, *member in cell:
            chunks[chunk].append(member)
        if not (chunks[low] and chunks[high]):
            continue
        (names_a, copies_a, a), (names_b, copies_b, b) = (list(zip(*chunks[c])) for c in (low, high))
        sizes = np.add.outer([len(s) for s in a], [len(s) for s in b])
        links = 180 * common_shingles(a, b).astype(np.int64) >= 80 * sizes
        if low == high:
            np.fill_diagonal(links, False)
        else:
            linked.update(dict(zip(names_b, (np.array(copies_a) @ links).tolist())))
        linked.update(dict(zip(names_a, (links @ np.array(copies_b)).tolist())))
    yield pa.record_batch([pa.array(x, pa.int64()) for x in (list(linked), list(linked.values()))], ["class", "linked"])


def count_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(class, linked): how many documents hold another set that links with the class.

    ``groups`` has (class, root, copies). All pairs of a group are compared, in
    cells of two chunks each, so that a large group is spread over many tasks.
    """
    sized = groups.join(sets.select("class", F.col("sketch.size").alias("size")), "class")
    chunks = F.greatest(F.ceil(F.count("*") / CHUNK_CLASSES), F.ceil(F.sum("size") / CHUNK_SHINGLES))
    cut = sized.groupBy("root").agg(F.count("*").alias("n"), chunks.alias("chunks")).where("n > 1").drop("n")
    dealt = groups.join(cut, "root").withColumn("chunk", F.pmod(F.xxhash64("class"), "chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("other")
    cells = dealt.select("root", "class", "copies", "chunk", other).select(
        "root", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "class", "copies"
    )
    cell = ["root", "low", "high"]
    members = cells.join(sets.select("class", "shingles"), "class").repartition(*cell).sortWithinPartitions(*cell)
    found = members.mapInArrow(_linked_copies, "class long, linked long")
    return found.groupBy("class").agg(F.sum("linked").alias("linked"))


def similar_rows(texts: DataFrame, links: bool = False) -> DataFrame:
    """(doc_id, id_key, text_key, n_shingles, root) for every row of ``texts`` (doc_id, text).

    Rows that links join have one ``root``; it is null for texts without words.
    The two keys tell rows apart that have the same id or none. With ``links``,
    ``n_links`` says how many other rows the row itself links with.
    """
    scratch = Scratch(texts.sparkSession, "shingle_join")
    texts = keyed(texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    columns = "doc_id long, id_key long, text_key long, n_shingles long, class long"
    classes = scratch.save(texts.mapInArrow(_classes, columns))

    # One shuffle by key; the count and the rows of shared keys both read it.
    by_key = texts.select("text").mapInArrow(_keys, "key long, class long").repartition("key")
    shared = by_key.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
    shared = shared.where("low <> high").select("key", "n")
    members = scratch.save(by_key.join(shared.hint("shuffle_hash"), "key").distinct())
    costliest = Window.partitionBy("class", F.col("key").bitwiseAND(1)).orderBy(F.desc("n"), "key")
    ranked = members.withColumn("rank", F.row_number().over(costliest))
    spare = F.shiftright(F.col("key").bitwiseAND(255), 1)
    indexed = scratch.save(ranked.where(F.col("rank") > spare).select("key", "class"))

    wanted = indexed.select("class").distinct()
    samples = classes.join(wanted, "class").groupBy("class").agg(F.min(F.struct(*TEXT_KEY)).alias("sample"))
    samples = samples.select("class", "sample.*")
    chosen = texts.join(broadcast_if_small(samples), TEXT_KEY).select("class", "text")
    sets = chosen.mapInArrow(_sets, f"class long, sketch {SKETCH}, shingles array<long>").dropDuplicates(["class"])
    sets = scratch.save(sets)
    roots = link_classes(indexed, sets)

    if links:
        copies = classes.where("class IS NOT NULL").groupBy("class").agg(F.count("*").alias("copies"))
        linked = count_links(roots.join(copies, "class"), sets)
        counts = copies.join(linked, "class", "left").join(roots, "class", "left")
        n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
        roots = counts.select("class", "root", n_links.alias("n_links"))
    grouped = classes.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    return grouped.drop("class")


def group_similar(texts: DataFrame, links: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``texts`` (doc_id, text).

    ``component_id`` is the smallest id that links reach, the row's own
    included. Texts without words have no shingles and only their own id.
    Repeated rows and copies are one class; each row is returned. With ``links``,
    ``n_links`` says how many other rows the row itself links with.
    """
    grouped = similar_rows(texts, links)
    lowest = grouped.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    columns = ["doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")]
    if links:
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return grouped.join(lowest, "root", "left").select(*columns)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Shingle count, near-duplicate group and number of links of every document."""
    return group_similar(read_table(spark, base, "documents"), links=True)
