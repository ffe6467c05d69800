"""The dataset manifest, whitened embeddings and packed sequences, against plain loops on rows made up here."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle_manifest, sequence_packing, whitening


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def fold(levels: list[list[str]], place: int, own: str, proof: str) -> tuple[str, str]:
    for nodes in levels[:-1]:
        other = place ^ 1
        if other < len(nodes):
            own, proof = digest(*(own, nodes[other]) if other > place else (nodes[other], own)), proof + nodes[other]
        else:
            own = digest(own)
        place //= 2
    return own, proof


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    groups = {None: 1, "": 2, "b": 37, "é": 5}
    leaves = [(i, g, digest(repr(g), str(i))) for g, n in groups.items() for i in range(n)]
    leaves.append((0, "b", digest("a second row with the same id")))
    rows = [(i, g, leaf, digest("changed") if i == 3 else leaf, "more") for i, g, leaf in leaves]
    table = spark.createDataFrame(rows, "id int, tree string, leaf string, presented string, root string")
    found = {r.leaf: r for r in merkle_manifest.prove_rows(table).collect()}

    low = {g: tree_levels([leaf for _, _, leaf in sorted(x for x in leaves if x[1] == g)]) for g in groups}
    top = tree_levels([low[g][-1][0] for g in groups])
    assert len(found) == len(leaves)
    for _, group, leaf, presented, _ in rows:
        own, proof = fold(low[group], low[group][0].index(leaf), presented, "")
        own, proof = fold(top, list(groups).index(group), own, proof)
        row = found[leaf]
        assert (row.subroot, row.root) == (low[group][-1][0], top[-1][0])
        assert (row.folded_root, row.proof_sha256) == (own, digest(proof))
        assert row.verified == (presented == leaf)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, tree string, leaf string, presented string")
    assert merkle_manifest.prove_rows(none).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "id long, x array<long>")).count() == 0
    assert sequence_packing.pack_pieces(spark.createDataFrame([], "doc_id long, length long"), ["doc_id"]).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("é", None), ("-", ""), ("", "-"), (None, None)], "a string, b string")
    got = [r[0] for r in rows.select(merkle_manifest.row_digest("a", "b")).collect()]
    assert got == [digest("2:é-"), digest("1:-0:"), digest("0:1:-"), digest("--")]


def test_whitening_equals_numpy(spark):
    random = np.random.default_rng(5)
    x = np.round(random.normal(size=(60, 5)) @ random.normal(size=(5, 5)) * 40).astype(int) + 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100 + i, x[0].tolist()) for i in range(40)]
    rows += [(7, None), (8, [1, 2]), (3, x[3].tolist())]
    got = whitening.whiten(spark.createDataFrame(rows, "id long, x array<long>"), 3).collect()
    assert len(got) == 3 * 101
    centred = x - x.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 60)
    for row in got:
        own = centred[row.id if row.id < 100 else 0]
        expected = own @ directions[:, -row.component] / np.sqrt(variances[-row.component])
        assert abs(abs(row.whitened) - abs(expected)) < 1e-9
        assert row.n == 60 and int(row.deviation) == round(3600 * float(own @ own))
        assert abs(row.explained - variances[-row.component] / variances.sum()) < 1e-12
        assert row.identity_error < 1e-9


def test_vectors_without_variance_and_broken_entries(spark):
    same = spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], "id long, x array<long>")
    assert whitening.whiten(same).count() == 0
    odd = [([1.0],), ([float("nan")],), ([float("inf")],), ([None],), (None,)]
    kept = spark.createDataFrame(odd, "v array<float>").where(whitening.usable(F.col("v"))).collect()
    assert [r.v for r in kept] == [[1.0]]


@pytest.mark.parametrize("grouping", sequence_packing.GROUPINGS)
@pytest.mark.parametrize("seed", range(4))
def test_plans_place_every_piece_once(grouping, seed):
    room = 60
    random = np.random.default_rng(seed)
    lengths = random.integers(1, room + 1, 3000) if seed else np.full(3000, 7)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True))))
    plan = sequence_packing.Plan(counts, room, *grouping)
    used: dict[int, list[tuple[int, int]]] = {}
    place = 0
    for first, each, sequence, offset, length in sorted(plan.rows):
        end = next((r[0] for r in sorted(plan.rows) if r[0] > first), len(lengths))
        assert first == place
        for nth in range(end - first):
            used.setdefault(sequence + nth // each, []).append((offset + nth % each * length, length))
        place = end
    assert place == len(lengths) and len(used) == plan.sequences
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= room
    assert plan.sequences <= 1.25 * lengths.sum() / room + 1


# Texts made up for this test: apostrophes, marks, other scripts, control characters and special tokens.
ODD_TEXTS = [
    None, "", "It's DON'T ''s.", "éa İx ½3² a_b", "ΑΣ. 漢字かな", "a\x1cb\x85c　d", "x<|endoftext|>y z", "word " * 300, "ñandú-Straße" * 40,
]


def test_ids_are_handed_on_a_few_texts_at_a_time():
    class Letters:
        @staticmethod
        def text_ids(text):
            return np.array([ord(c) for c in text], "<u4").tobytes()

    batch = pa.array(["abcde", None] * 500)
    parts = list(sequence_packing.cut_texts(iter([batch]), Letters, room=4, end_id=1))
    assert max(map(len, parts)) <= 250 and sum(map(len, parts)) == 1000
    assert [np.frombuffer(ids, "<u4").tolist() for ids in parts[0][0].as_py()] == [[97, 98, 99, 100], [101, 1]]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in parts[-1][-1].as_py()] == [[1]]


def test_words_in_capitals_take_the_ids_of_the_same_word_in_small_letters(monkeypatch):
    runs = sequence_packing.RunIds(os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.WORD_MODEL))
    encoded, encode_word = [], runs.encode_word
    monkeypatch.setattr(runs, "encode_word", lambda word: encoded.append(word) or encode_word(word))
    text = "straße river River RIVER STRAßE Ñandú"
    assert runs.text_ids(text) == runs.encode(text)
    assert encoded == ["straße", "river", "ñandú"]


def test_packed_texts_come_back(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.WORD_MODEL)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("length", F.lit("old"))
    packed = sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, path, room=64), ["doc_id"], room=64).cache()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequence_packing.join_sequences(packed).collect()}
    texts: dict[int, list[int]] = {}
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(texts.setdefault(row.doc_id, []))
        texts[row.doc_id] += sequences[row.sequence_id][row.offset : row.offset + row.length].tolist()
    model = Tokenizer.from_file(path)
    assert texts == {i: model.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(ODD_TEXTS)}
    assert all(len(ids) <= 64 for ids in sequences.values())
