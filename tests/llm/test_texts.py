"""Tokens, pieces, quality measures, toxicity, chat views and URL verdicts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat_perspectives, piece_encoding, quality_rules, token_counts, toxicity, url_filter
from tidemark.llm.labels import labelled_sample
from tidemark.sources.tables import read_table

ODD_TEXTS = ["a  b\n c\n\n  ﬁ Ⅷ\tz ", "", None, " lead", "x" * 3000, "🎉é\n", "one two three " * 40]


def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECE_MODEL)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")


@pytest.mark.parametrize("chunk, overlap", [(60, 8), (300, 16)])
def test_spliced_chunks_count_like_the_whole(model_path, chunk, overlap):
    model = token_counts.load_pieces(model_path)
    for text in [*filter(None, ODD_TEXTS), "a" * 4000, "  " * 2000, "ab  é漢🎉\n" * 500, " x" * 2000]:
        assert token_counts.count_long(model, text, chunk, overlap) == len(model.encode(text))


def test_pieces_equal_the_library_and_decode_back(model_path, odd):
    model = token_counts.load_pieces(model_path)
    for row in piece_encoding.encode_documents(odd, model_path).collect():
        assert list(row.pieces) == model.encode(ODD_TEXTS[row.doc_id] or "")
        assert row.restored


def test_ids_are_saved_compactly_before_they_are_decoded(model_path, odd):
    files = piece_encoding.encode_documents(odd, model_path).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_more_rare_words_than_are_kept_equal_the_library(model_path, monkeypatch):
    monkeypatch.setattr(piece_encoding, "RARE_WORDS", 2)
    model = token_counts.load_pieces(model_path)
    ids = piece_encoding.WordIds(model, {})
    for words in (["▁one", "▁two", "▁three"], ["▁two", "▁four"], ["▁five"]):
        ids.learn(set(words))
        assert len(ids) <= 2
        assert np.frombuffer(b"".join(map(ids.__getitem__, words)), "i4").tolist() == model.encode("".join(words).replace("▁", " ")[1:])


def test_lattice_words_equal_the_library(spark, model_path):
    model = token_counts.load_pieces(model_path)
    words = spark.createDataFrame([("▁international",), ("▁▁x",), ("tokenization",), ("▁",), ("a",)], "word string")
    for row in piece_encoding.encode_words(words, piece_encoding.piece_table(spark, model_path)).collect():
        assert row.parts == model.encode("\n" + row.word, out_type=str)[2:]


def test_quality_measures(odd):
    for row in quality_rules.measure(odd).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in range(3)}
        assert (row.measures.n_words, row.measures.n_repeat_words) == (len(words), len(repeated))


def test_learned_rules_separate_the_labels(spark):
    docs, labels = (read_table(spark, data_dir(), t) for t in ("documents", "labels"))
    judged = quality_rules.judge(labelled_sample(docs, labels, "quality"), quality_rules.fit_quality(docs, labels))
    good = judged.where("label = 1 AND NOT base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = judged.where("label = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good > 0.98 and bad < 0.05


def test_toxicity_on_held_out_rows(spark):
    scored = toxicity.document_toxicity(spark, data_dir()).join(read_table(spark, data_dir(), "labels"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.9


def test_no_labels_give_no_toxicity(spark, odd):
    none = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert {r.toxicity for r in toxicity.score_toxicity(odd, *none).collect()} == {0.0}


def test_each_speaker_gets_a_view(spark):
    # A dialogue made up for this test, with a repeated message and a missing text.
    said = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello"), (1, 2, "bob", "hello"), (1, 3, "ann", None)]
    rows = chat_perspectives.rotate_perspectives(spark.createDataFrame(said, "conv_id int, turn int, role string, text string"))
    views = {r.speaker: r for r in rows.collect()}
    assert set(views) == {"ann", "bob"} and views["bob"].n_turns == 4
    assert views["bob"].text.startswith("<|system|>\nbe kind\n<|user:ann|>\nhi\n<|assistant|>\nhello\n")
    assert [views["ann"].text[s.start : s.end] for s in views["ann"].learned] == ["hi\n", "\n"]


def test_url_rules_and_link_graph(spark):
    link = '<a href="http://{}/">'
    pages = [
        ("http://A.example.net/en/1?x", ""), ("http://a.example.net/de/", ""), ("https://x.example.com/de/2#t", ""),
        ("http://good.fr/", link.format("b.net")), ("http://w.org/fr/", link.format("liked.info")), ("http://liked.info/", None),
        ("no url", None), (None, None),
    ]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "url string, html string")).collect()
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert found["http://A.example.net/en/1?x"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found["http://a.example.net/de/"] == ("a.example.net", "/de/", "net/", "block")
    assert found["https://x.example.com/de/2#t"][2:] == ("example.com/de/", "block")
    assert found["http://liked.info/"][2:] == (None, "allow")
    assert found[None][:3] == found["no url"][:3] == ("", "", None)


def test_distrust_reaches_those_who_link_to_blocked_hosts(spark):
    # Hosts made up for this test: h0 links to a blocked host that was not crawled, each other one to the one before.
    pages = [("http://h0.info/", '<a href="//spam.net/x">')]
    pages += [(f"http://h{i}.info/", f'<a href="http://h{i - 1}.info/">') for i in range(1, 12)]
    pages += [("http://apart.info/", '<a href="/local">')]
    judged = url_filter.judge_urls(spark.createDataFrame(pages * 2, "url string, html string")).collect()
    assert len(judged) == 2 * len(pages)
    assert {r.verdict for r in judged if r.host != "apart.info"} == {"block"}
    assert {r.verdict for r in judged if r.host == "apart.info"} == {"allow"}


def test_scores_equal_the_solved_equations(spark):
    draw = random.Random(3)
    links = sorted({(draw.randrange(20), draw.randrange(20)) for _ in range(60)})
    edges = spark.createDataFrame([("g", str(a), str(b)) for a, b in links], "graph string, source string, target string")
    seeds = spark.createDataFrame([("g", "0"), ("g", "7")], "graph string, host string")
    passing, start = np.zeros((20, 20)), np.zeros(20)
    for a, b in links:
        passing[b, a] = 0.85 / sum(source == a for source, _ in links)
    start[[0, 7]] = 0.15 / 2
    expected = np.linalg.solve(np.eye(20) - passing, start)
    found = np.zeros(20)
    for row in url_filter.spread_scores(edges, seeds).collect():
        found[int(row.host)] = row.score
    assert 0 <= (expected - found).sum() < url_filter.TOLERANCE and (found <= expected + 1e-12).all()
