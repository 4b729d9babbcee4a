"""Resampling towards a target, licence scans and source divergence, against brute force."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import license_scan, source_divergence, target_resampling
from tablewright.llm.license_rules import phrase_rules
from tablewright.llm.license_scan import scan_licenses
from tablewright.llm.target_resampling import draw_ranks, resampled_documents, weigh_documents

SCHEMA = "doc_id long, text string, lang string, source string, rank string, _long int, label string"
WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts, some odd: null, empty, very long, repeated, with letters beyond ASCII."""
    r = random.Random(5)
    known = ["the", "Cat", "été", "ÜBER", "x2", "Ångström", "KK", "z" * 70, *["w%d" % i for i in range(60)]]
    texts = [r.choice([" ", ", ", "\n"]).join(r.choices(known, k=r.randint(0, 70))) for _ in range(90)]
    out = [(i, t, r.choice(["en", "de", None]), r.choice(["a", "a", "b", "ü", None, "c"])) for i, t in enumerate(texts)]
    out += [(100, None, "en", "a"), (101, "", "fr", "b"), (102, " 1 2 3 --", "fr", None), (103, "MiT w1 " * 9000, "en", "b")]
    return [*out, out[3], (None, texts[0], "de", "b")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)


def features(text: str | None) -> list[str]:
    words = re.findall(WORD, lowered(text))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % 10_000


@pytest.mark.parametrize("piece", [1 << 20, 300, 40])  # 40 characters: nearly all texts are cut
def test_features_of_cut_texts(rows, monkeypatch, piece):
    monkeypatch.setattr(target_resampling, "PIECE", piece)
    want = collections.Counter((i, zlib.crc32(f.encode())) for i, r in enumerate(rows) for f in features(r[1]))
    got, words = collections.Counter(), np.zeros(len(rows), dtype=int)
    for word_owner, owner, codes in target_resampling.features([r[1] for r in rows]):
        got.update(zip(owner.tolist(), codes.tolist()))
        words += np.bincount(word_owner, minlength=len(rows))
    assert got == want and words.tolist() == [len(re.findall(WORD, lowered(r[1]))) for r in rows]


def test_resampling_equals_brute_force(spark, rows, documents):
    goal = ["the cat w1 w2", "w3 w3 été", None]
    s, t = (collections.Counter(bucket(f) for x in texts for f in features(x)) for texts in ([r[1] for r in rows], goal))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    want = []
    for doc_id, text, *_ in rows:
        found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((doc_id, len(re.findall(WORD, lowered(text))), len(found), weight, weight + noise))
    target = spark.createDataFrame([(x,) for x in goal], "text string")
    weighed = weigh_documents(documents, target, with_text=False)
    got = draw_ranks(weighed).collect()
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_features"], r["weight"], r["score"]) for r in got) == collections.Counter(want)
    long = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], w[0] is not None, w[0]))
    drawn = sorted((r["rank"], r["doc_id"]) for r in got if r["rank"])
    assert drawn == [(i + 1, w[0]) for i, w in enumerate(long[: len(long) // 4])]
    kept = resampled_documents(documents, target)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {doc_id for _, doc_id in drawn}


def test_license_phrases_equal_brute_force(spark, rows, documents, monkeypatch):
    phrases = {"w1 w2": "one", "Été": "two", "mit w1 MIT": "three"}
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, lowered(text))
        places = []
        for phrase, label in phrases.items():
            parts = lowered(phrase).split()
            # An upper-case É is no A-Z, so this phrase never matches the lower-case word.
            places += [(i, -len(parts), label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
        want.append((doc_id, len(words), tuple((label, i) for i, _, label in sorted(places))))
    got = [(r["doc_id"], r["n_words"], tuple((d["label"], d["first_word"]) for d in r["detections"]))
           for r in scan_licenses(documents, phrases).collect()]
    assert collections.Counter(got) == collections.Counter(want)
    monkeypatch.setattr(license_scan, "PIECE", 500)  # cuts the long texts
    rules = phrase_rules(phrases)
    for (_, text, *_), (_, n_words, places) in zip(rows, want):
        found = license_scan.find_statements(text, rules, frozenset().union(*[r.keywords for r in rules]))
        assert found[0] == n_words and tuple((rules[r].label, first) for first, _, r, _ in found[1]) == places


def test_overlapping_license_rules(spark):
    # Invented statements, each with the detections that stay.
    cases = [
        ("Released under the MIT License.", ["grant mit", "phrase mit"]),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", ["tag lgpl-2.1"]),
        ("This is licensed under the terms of the\nGNU Lesser General Public License, v3.0; see the BSD licence",
         ["grant lgpl-3", "mention bsd"]),
        ("(c) Creative Commons Attribution-ShareAlike 4.0", ["mention cc-by-sa"]),
        ("ich komme mit, apache helicopters, common sense and a driving license", []),
    ]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "n int, text string")
    found = {r["n"]: [f"{d['kind']} {d['label']}" for d in r["detections"]]
             for r in scan_licenses(table, {"under the mit license": "mit"}).collect()}
    assert found == {i: want for i, (_, want) in enumerate(cases)}


@pytest.mark.parametrize("least,blocks", [(3, 400_000), (3, 20), (1000, 400_000)])
def test_divergence_equals_brute_force(rows, documents, monkeypatch, least, blocks):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", blocks)
    term = "[^\x00-\x40\x5b-\x60\x7b-\x7f]+"
    counts, spread = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source in rows:
        found = [lowered(x) for x in re.findall(term, text or "")]
        counts[lang or "", source or ""].update(found)
        spread[lang or ""].update(set(found))
    want = set()
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= least]
        places = {s: {t: c[t] for t in kept} for (l, s), c in counts.items() if l == lang}
        whole = {t: sum(c[t] for c in places.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept} for s, c in [*places.items(), (None, whole)]}
        for s in places:
            pairs = [(sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in places if o != s]
            terms = [(share[s][t] - share[None][t], t) for t in kept if places[s][t] and share[s][t] > share[None][t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, 50)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:most]
                want |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    got = source_divergence.source_divergence(documents, least).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_terms_are_passed_on_before_a_task_holds_many(rows, monkeypatch):
    table = pa.table({c: [r[i] or "" for r in rows] for i, c in ((1, "text"), (2, "lang"), (3, "source"))})
    once = pa.Table.from_batches(source_divergence._count_terms(iter(table.to_batches())))
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 100)
    often = pa.Table.from_batches(source_divergence._count_terms(iter(table.to_batches())))
    sums = often.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("documents", "sum")])
    assert often.num_rows > once.num_rows
    assert sorted(map(tuple, map(dict.values, sums.to_pylist()))) == sorted(map(tuple, map(dict.values, once.to_pylist())))


def test_pair_sums_over_large_sparse_matrices():
    r = np.random.default_rng(4)
    counted = r.random((70, 900)) < np.repeat([0.0, 0.3, 0.001], 300)
    counted[33:65, :] = False
    empty = r.integers(1, 50, 70)
    shares = np.where(counted, r.integers(50, 90, counted.shape), empty[:, None])
    sums = source_divergence._pair_sums(shares, empty, counted)
    for a, b in [(0, 1), (0, 69), (40, 50), (5, 64), (66, 68)]:
        assert sums[a, b] == np.abs(shares[a] - shares[b]).sum()


def test_empty_tables(spark, documents):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampled_documents(empty, empty).isEmpty()
    assert not draw_ranks(weigh_documents(documents, empty, with_text=False)).isEmpty()
    assert scan_licenses(empty).isEmpty()
    assert source_divergence.source_divergence(empty).isEmpty()
