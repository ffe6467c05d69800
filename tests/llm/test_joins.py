"""Similar texts and benchmark passages against brute force, on texts made up for the tests."""

import random
import re
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import components, decontamination, shingle_join
from tidemark.llm.text import match_all


def groups_by_brute_force(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_similar_texts_are_grouped(spark):
    random.seed(5)
    rows = []
    for size in [*range(1, 40), 80, 120, 300, 900]:
        words = [random.choice("abcdefghij") + str(random.randrange(400)) for _ in range(size)]
        for _ in range(5):
            copy = list(words)
            for _ in range(random.randrange(size // 30 + 2)):
                copy[random.randrange(size)] = f"z{random.randrange(99)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", " \n", rows[50][1].upper()])]
    found = shingle_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows)


def test_every_link_within_a_group_is_counted(spark, monkeypatch):
    random.seed(6)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):
        copy = list(words)
        for _ in range(i % 5):
            copy[random.randrange(150)] = f"z{i}"
        rows.append((i, " ".join(copy)))
    rows += [(60, "one of its own"), (61, None), (62, "two alike"), (63, "Two  alike")]
    shingles = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    expected = {
        i: sum(i != j and bool(a) and 100 * len(a & b) >= 80 * len(a | b) for j, b in shingles.items()) for i, a in shingles.items()
    }
    for chunk in (256, 7):
        monkeypatch.setattr(shingle_join, "CHUNK_CLASSES", chunk)
        found = shingle_join.group_similar(spark.createDataFrame(rows, "doc_id long, text string"), links=True).collect()
        assert {r.doc_id: r.n_links for r in found} == expected


def test_different_texts_with_one_id_stay_apart(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, b), (1, b), (2, a + " end"), (3, c), (3, b + " end"), (None, c), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (1, b), (3, c), (None, c), (4, None), (4, "")])


def test_no_texts(spark):
    assert shingle_join.group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(20)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    by_root = defaultdict(set)
    for r in found:
        by_root[r.root].add(r.node)
    assert sorted(map(len, by_root.values())) == [20, 41]


def test_benchmark_passages(spark):
    letters = "a b c d e f g h i j k l m n o p"
    items = [(1, letters), (2, "Kurz é"), (3, None), (4, ""), (5, "the " * 14), (2, "other one"), (6, letters[:-1] + "q")]
    docs = [
        (1, f"x {letters.upper()} y " * 3), (2, "kurz É kurz é"), (None, "other one"), (2, None), (3, "the " * 500),
        (4, letters[:29]), (4, letters[:29]), (5, "!!"), (6, letters.replace("g", "X") + " other ones"),
    ]  # a null id, repeated rows and ids, and texts without words
    windows = defaultdict(set)

    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(str(i))
    expected = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected.append((i or -1, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    measured = decontamination.measure_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).select(F.coalesce("doc_id", F.lit(-1)), "n_words", "n_hit", "item_ids", "contaminated")
    assert sorted(map(tuple, measured.collect())) == sorted(expected)


def test_words_are_found_quickly(spark):
    """The same words as with the ranges that stand between them, which take several times as long to compare."""
    ranges = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    every = "".join(f"{chr(c)}a " for c in [*range(1, 0x3000), 0xFFFD, 0x10000, 0x10FFFF])
    texts = spark.createDataFrame([(every,)], "text string").select(F.repeat("text", 100).alias("text")).cache()
    texts.count()

    def find(pattern):
        begin = time.perf_counter()
        found = texts.select(F.sha2(F.array_join(match_all(F.col("text"), pattern), " "), 256)).first()[0]
        return found, time.perf_counter() - begin

    (words, quick), (expected, slow) = (min((find(p) for _ in range(3)), key=lambda f: f[1]) for p in (decontamination.WORD, ranges))
    assert words == expected and quick < slow
