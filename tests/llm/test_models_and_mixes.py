"""Classifiers, mixing, packing, URL rules and vector search on small tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import jobs
from tablewright.llm.graph_search import Graph, nearest_neighbours
from tablewright.llm.language_profiles import identify_languages, learn_languages
from tablewright.llm.mixing import _nearest, flight, mix_sources, mixed_documents
from tablewright.llm.packing import WordEncoder, pack_documents, pack_pieces
from tablewright.llm.quality_model import fit_quality, score_quality
from tablewright.llm.url_rules import judge_urls
from tablewright.llm.vector_dedup import fit_codes, table_plan, vector_components

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(1, None, None, None), (2, "", "en", "b"), (2, "", "en", "b"), (None, "one two three", "en", "a"),
            (3, "1234 !!", "de", "a"), (4, "word " * 30_000, "en", "b"), (5, "le chat est là", "fr", None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_quality_on_held_out_labels(spark, data_root):
    got = jobs.document_quality(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = got.filter("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    assert {r["quality"]: r["right"] > 0.88 for r in right} == {0: True, 1: True}


def test_languages_on_held_out_documents(spark, data_root):
    got = jobs.document_languages(spark, f"{data_root}/sf0.01")
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    right = got.filter("held_out").join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_models_on_odd_rows(spark, odd_documents):
    judged = identify_languages(odd_documents, learn_languages(odd_documents)).collect()
    assert len(judged) == 7 and all(0 <= r["score"] <= 1 for r in judged)
    assert {r["doc_id"] for r in judged if r["lang_pred"] == "und"} == {1, 2, 3}
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(odd_documents, fit_quality(odd_documents, none, "quality")).collect()} == {0.5}
    assert {r["lang_pred"] for r in identify_languages(odd_documents, {}).collect()} == {"und"}


def test_flight_keeps_totals():
    r = np.random.RandomState(2)
    chance, totals = r.random_sample(300), np.column_stack((r.randint(1, 900, 300), np.ones(300)))
    moved = flight(chance, totals)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert np.allclose(totals.T @ moved, totals.T @ chance)


def test_mix_meets_its_targets(spark, odd_documents):
    r = random.Random(4)
    rows = [(i, "w " * r.randint(0, 200), "en", r.choice("aaaaaabc")) for i in range(900)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    got = mix_sources(table, [1, 2, 3]).groupBy("source", "target", "source_size").agg(
        F.sum(F.col("size") * F.col("times")).alias("taken"), F.max("times").alias("most")).collect()
    total = sum(r["source_size"] for r in got)
    assert sum(r["target"] for r in got) == pytest.approx(total)
    assert all(abs(r["taken"] - r["target"]) <= 0.02 * r["target"] and r["most"] <= 3 for r in got)
    odd = mix_sources(odd_documents, [1, 2, 3]).collect()
    assert len(odd) == 7
    assert mixed_documents(odd_documents, [1, 2, 3]).columns == odd_documents.columns
    assert mix_sources(odd_documents.limit(0), [1, 2]).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_small_sources_come_near_their_targets(spark, data_root, scale):
    got = jobs.source_mix(spark, f"{data_root}/{scale}").collect()
    taken, target = {}, {}
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)


def test_landing_takes_the_nearest_total():
    r = np.random.RandomState(3)
    for _ in range(200):
        n = r.randint(1, 5)
        sizes, least, goal = r.randint(0, 30, n), -r.randint(0, 2, n), r.randint(0, 90)
        most = least + r.randint(1, 4, n)
        found = _nearest(sizes, least, most, float(goal))
        every = [sizes @ np.array(t) for t in itertools.product(*[range(a, b + 1) for a, b in zip(least, most)])]
        assert ((least <= found) & (found <= most)).all() and abs(sizes @ found - goal) == min(abs(t - goal) for t in every)


def test_packing_is_an_exact_round_trip(spark, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = WordEncoder(path)
    rows = pack_documents(odd_documents, path).collect()
    want = sorted(encode(r["text"] or "") + bytes(4) for r in odd_documents.collect())
    found, windows = {}, {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        found.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], bytes(r["ids"])))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["window"]))
    # Alike rows (one doc_id and length) have one entry with several starts at 0.
    assert sorted(b"".join(p for _, p in sorted(parts)) for parts in found.values()) == sorted(set(want) - {bytes(4)} | {bytes(4), bytes(8)})
    for pieces in windows.values():
        at = 0
        for offset, length, window in sorted(pieces):
            assert offset == at
            at += length
        assert at <= window <= 1024


def test_a_text_is_merged_whole_however_it_is_spaced():
    """Made-up texts of new words, runs of white space and great length: same ids as the tokenizer, a few calls each."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, calls = WordEncoder(path), []
    merge = encode.merge
    encode.merge = lambda text: calls.append(text) or merge(text)
    new = " ".join(f"w{i}rd" for i in range(300))
    for text in ("", " ", "a   b\n\n", f"{new}\n\n   {new}  \n", "\u3000\xa0 x\t\t y ", "漢字" * 50, f"{new} " * 40):
        calls.clear()
        assert encode(text) == np.array(encode.tokenizer.encode(text).ids, dtype="<u4").tobytes()
        assert "".join(calls) == text and len(calls) <= 1 + len(text) // 15_000


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, plain, r = WordEncoder(path), Tokenizer.from_file(path), random.Random(5)
    bits = ["a", "B", "é", "1", "'s", "  ", " ", "\n", "\t", "\u00a0", "\x1c", "!", "<|endoftext|>", "漢", " x", "don't"]
    for _ in range(3000):
        text = "".join(r.choice(bits) for _ in range(r.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoder_remembers_a_bounded_number_of_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, plain = WordEncoder(path), Tokenizer.from_file(path)
    for start in range(0, 300_000, 1000):
        encode(" ".join(f"w{i}" for i in range(start, start + 1000)))
    assert sum(len(v) for v in vars(encode).values() if isinstance(v, dict)) < 210_000
    for text in ("w5 w150000 w299999", "w299999 new w5"):  # forgotten, older and recent words
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_pieces_fill_windows():
    r = random.Random(6)
    for _ in range(100):
        lengths = [r.choice([1, 130, 1024, 1025, r.randint(1, 3000)]) for _ in range(r.randint(1, 80))]
        left = [np.zeros(n, int) for n in lengths]
        packed = pack_pieces(lengths)
        for _, pieces in packed:
            for piece, start, length in pieces:
                left[piece][start : start + length] += 1
        assert all((x == 1).all() for x in left)
        assert sum(sum(p[2] for p in pieces) < window for window, pieces in packed) <= 4


def test_url_rules_equal_a_plain_reading(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/e", "block"), ("org", "/fr/", "allow")]
    urls = ["http://X.Example.NET/en/1?q#f", "https://a.example.net/en/", "http://example.net", "net/", "http://notexample.net/en/",
            "ftp://x.org/fr/a://b.net/", "://net/", "http://netx/", "", None, None, "http://a.org?/fr/", "HTTP://é.net/"]
    want = []
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fit = [(len(h), len(p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        want.append((i, host, path, *(max(fit)[2:] if fit else (None, "allow"))))
    pages = spark.createDataFrame([(i, u, "block") for i, u in enumerate(urls)], "page_id long, url string, key string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    assert sorted(map(tuple, judge_urls(pages, listed).collect())) == want


@pytest.fixture(scope="module")
def vectors():
    r = np.random.RandomState(7)
    points = r.standard_normal((600, 16))
    points[300:360] = points[0] + 0.05 * r.standard_normal((60, 16))
    return points


def test_vector_links_and_odd_vectors(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0]), (None, [2.0] * 3)]
    got = {r["vec_id"]: r for r in vector_components(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(600)])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert got[330]["component_id"] == 0 and not got[330]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 904, None))


def test_links_of_many_equal_vectors(spark, vectors):
    """A third of the rows equal, some rows repeated whole, a column that clashes with a name used inside."""
    points = np.concatenate((vectors, np.repeat(vectors[[0]], 290, axis=0), vectors[590:]))
    ids = [*range(890), *range(590, 600)]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in zip(ids, points)] + [(None, vectors[0].tolist(), "x")],
                                  "vec_id long, embedding array<double>, row string")
    got = sorted(vector_components(table).collect(), key=lambda r: (r["vec_id"] is None, r["vec_id"]))
    assert len(got) == 901 and all(r["component_id"] == 0 for r in got if r["vec_id"] is None or r["vec_id"] >= 600)
    assert not got[-1]["kept"] and sum(r["kept"] for r in got) == len({r["component_id"] for r in got}) + 10
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    most = {i: n + (unit[0] @ u >= 0.95) for i, n, u in zip(ids, links.tolist(), unit)}
    assert all(r["n_links"] <= most[r["vec_id"]] for r in got[:-1])
    assert sum(r["n_links"] for r in got[:-1]) >= 0.98 * sum(most[i] for i in ids)
    assert vector_components(table.limit(0)).isEmpty()


def test_neighbours_recall_and_small_tables(spark, vectors):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.filter("vec_id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 600, 20):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(m[2] == pytest.approx(far[m[1]], rel=1e-12) for m in mine)
        hits += len({m[1] for m in mine} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 300
    few = table.filter("vec_id < 4")
    assert nearest_neighbours(few, few).count() == 12
    assert nearest_neighbours(few.limit(0), few.limit(0)).isEmpty()


def test_neighbours_among_many_equal_vectors(spark):
    r = np.random.RandomState(5)
    vectors = r.standard_normal((1500, 16))
    vectors[r.permutation(1500)[:500]] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got: dict = {}
    for row in nearest_neighbours(table, table.filter("vec_id % 10 = 0")).collect():
        got.setdefault(row["query_id"], set()).add(row["vec_id"])
    far = {q: np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1)) for q in range(0, 1500, 10)}
    want = {q: set([i for i in np.lexsort((np.arange(1500), d)).tolist() if i != q][:10]) for q, d in far.items()}
    assert sum(len(want[q] & got[q]) for q in want) >= 0.97 * 10 * len(want)


def test_graph_measures_new_vectors_together(monkeypatch):
    """Near copies keep their neighbours, and a vector is not measured anew at every step of its walk."""
    r = np.random.RandomState(7)
    vectors = np.repeat(r.standard_normal((50, 16)), 12, axis=0) * (1 + 1e-6 * r.standard_normal((600, 16)))
    vectors = vectors[r.permutation(600)]
    calls, far = [], Graph._far
    monkeypatch.setattr(Graph, "_far", lambda self, query, at: calls.append(len(at)) or far(self, query, at))
    graph = Graph.build(vectors)
    assert len(calls) < 20 * 600
    for i in range(0, 600, 10):
        apart = ((vectors - vectors[i]) ** 2).sum(axis=1)
        assert graph.search(vectors[i], 10) == np.argsort(apart)[:10].tolist()


def test_neighbours_of_odd_rows(spark):
    """Null ids and vectors, zero vectors, rows that come twice, an id with two vectors, vectors of two lengths."""
    r = np.random.RandomState(8)
    sound = [(i, r.standard_normal(8 if i % 3 else 5).tolist()) for i in range(90)] + [(7, r.standard_normal(8).tolist())]
    odd = [(None, sound[1][1]), (200, None), (201, [0.0] * 8), (202, [1.0, None] * 4), (203, [float("nan")] * 8), (204, [])]
    table = spark.createDataFrame(sound + sound[:20] + odd, "vec_id long, embedding array<double>")
    got: dict = {}
    for row in nearest_neighbours(table, table.filter("vec_id % 10 = 0 or vec_id is null or vec_id > 200")).collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert sorted(got) == list(range(0, 90, 10))
    for query, found in got.items():
        own = np.array(sound[query][1])
        want = sorted((np.sqrt(((own - v) ** 2).sum()), i) for i, v in sound if i != query and len(v) == len(own))[:10]
        assert [f[:2] for f in sorted(found)] == [(n, i) for n, (_, i) in enumerate(want, 1)]
        assert [f[2] for f in sorted(found)] == pytest.approx([d for d, _ in want])


@pytest.mark.parametrize("common", [0.0, 0.8, 0.97])
def test_tables_bring_pairs_together_whatever_vectors_share(common):
    r = np.random.RandomState(6)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    rest = unit(r.standard_normal((6000, 64)) * (np.arange(64) > 0)) * np.sqrt(1 - common**2)
    one = rest + common * (np.arange(64) == 0)
    aside = r.standard_normal(one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    other = 0.952 * one + np.sqrt(1 - 0.952**2) * aside
    chunk, tables, centre = table_plan(10_000_000, 0.95, one)
    matrix = fit_codes(one - centre, chunk * tables, rounds=5)
    same = ((one - centre) @ matrix >= 0) == ((other - centre) @ matrix >= 0)
    assert same.reshape(len(one), tables, chunk).all(axis=2).any(axis=1).mean() >= 0.99
