"""Copies and repeats, against brute force on small tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import random
import time

import numpy as np
import pytest

from tablewright.llm import shared_stretches
from tablewright.llm.document_dedup import document_components, without_copies
from tablewright.llm.repeated_paragraphs import repeated_paragraphs, without_repeats
from tablewright.llm.repeated_substrings import without_repeated_substrings
from tablewright.llm.suffix_arrays import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, bucket int, file string"  # the last two clash with names used inside


def words(seed: int, n: int) -> list[str]:
    """Invented words; no real text."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n)]


def edited(text: list[str], every: int, shift: int) -> list[str]:
    return [w + "x" if i % every == shift else w for i, w in enumerate(text)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    base = words(1, 200)
    near = [edited(base, 60 + 7 * k, k) for k in range(12)]
    texts = [" ".join(t) for t in [base, base, *near, words(2, 90), words(3, 3), words(4, 1), words(5, 4000)]]
    rows: list = list(enumerate(texts, 10))
    return [*rows, rows[0], (None, texts[0]), (1, None), (2, ""), (3, " \n\t "), (4, texts[-1].upper())]


def shingles(text: str | None, n: int) -> set:
    w = (text or "").lower().split()
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def test_components_equal_brute_force(spark, corpus):
    sets = [shingles(t, 4) for _, t in corpus]
    group = list(range(len(corpus)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first: dict = {}
    for (doc_id, _), g in zip(corpus, group):
        if doc_id is not None:
            first[g] = min(first.get(g, doc_id), doc_id)
    want = [(i, len(s), first.get(g), i == first.get(g)) for (i, _), s, g in zip(corpus, sets, group)]
    got = document_components(spark.createDataFrame([(*r, 1, "f") for r in corpus], SCHEMA), words=4).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_one_copy_stays_with_all_columns(spark, corpus):
    table = spark.createDataFrame([(*r, 1, "f") for r in corpus], SCHEMA)
    kept = without_copies(table)
    assert kept.columns == table.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 2, 3, 4, 24} <= set(ids) and 27 not in ids


def test_repeated_paragraphs_leave_all_but_the_first(spark):
    passage, other = " ".join(words(7, 60)), " ".join(words(8, 60))
    rows = [(5, f"short line\n{passage}\nend"), (3, f"{passage}\n{other}"), (9, f"{passage} more\nshort line"),
            (7, other.replace(" ", "  ") + "\nshort line"), (1, None), (2, ""), (8, "short line\nshort line")]
    table = spark.createDataFrame([(*r, 1, "f") for r in rows], SCHEMA)
    got = {(r["doc_id"], r["position"]): r["kept"] for r in repeated_paragraphs(table).collect()}
    assert got == {(3, 0): True, (3, 1): True, (5, 1): False, (9, 0): False, (7, 0): False}
    left = {r["doc_id"]: r["text"] for r in without_repeats(table).collect()}
    assert left == dict(rows) | {5: "short line\nend", 9: "short line", 7: "short line"}


def test_repeated_passages_inside_and_across_lines(spark):
    passage, lead = words(7, 60), " ".join(words(8, 70))
    whole, wrapped = " ".join(passage), "\n".join(" ".join(passage[i : i + 12]) for i in range(0, 60, 12))
    rows = [(1, f"{lead} {whole} {' '.join(words(10, 70))}"), (2, f"short line\nsome é {wrapped} more\nend"),
            (3, f"x\n{' '.join(words(11, 90))} {whole}\nend"), (4, " ".join(passage[:49])), (5, "again " * 60), (6, None)]
    table = spark.createDataFrame([(*r, 1, "f") for r in rows], SCHEMA)
    want = {(1, 0, 1, 0, True, 70, 130), (2, 1, 1, 0, False, 4, 64), (3, 1, 1, 0, False, 91, 151)}
    assert set(map(tuple, repeated_paragraphs(table).collect())) == want
    left = {r["doc_id"]: r["text"] for r in without_repeats(table).collect()}
    assert left == dict(rows) | {2: "short line\nsome é\nmore\nend", 3: f"x\n{' '.join(words(11, 90))}\nend"}


def test_common_passages_equal_brute_force(spark, monkeypatch):
    base = words(12, 300)
    texts = [" ".join(words(20 + k, k) + edited(base, 90 + k, k)[3 * k : 200 + 5 * k]) for k in range(14)] + ["a b c " * 50]
    rows = [(i, t) for i, t in enumerate(texts)]
    windows = [(tuple(t.split()[j : j + 50]), i, j) for i, t in rows for j in range(len(t.split()) - 49)]
    first: dict = {}
    for window, i, j in windows:
        first.setdefault(window, (i, j))
    want = {(i, j) for w, i, j in windows if first[w][0] != i or j - first[w][1] >= 50}
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "xxhash64(text) text_sum", "text")
    for most in (1000, 2):  # the second deals common windows one by one
        monkeypatch.setattr(shared_stretches, "MOST_RUNS", most)
        found = shared_stretches.shared_stretches(table, 50).collect()
        later = [r for r in found if (r["doc_id"], r["at"]) != (r["first_doc_id"], r["first_at"])]
        assert {(r["doc_id"], j) for r in later for j in range(r["at"], r["end"] - 49)} == want
        for r in later:
            here, there = texts[r["doc_id"]].split(), texts[r["first_doc_id"]].split()
            assert here[r["at"] : r["end"]] == there[r["first_at"] : r["first_at"] + r["end"] - r["at"]]


def test_substrings_equal_brute_force(spark):
    passage = "".join(words(9, 60))
    rows = [(1, "a" * 700), (2, f"x{passage}é"), (3, passage[:200] + "é"), (4, passage[:199]), (5, None), (6, ""),
            (7, "ab" * 99 + "c" * 199), (8, "new " + passage[40:290] + " text"), (8, "new " + passage[40:290] + " text")]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(t[i : i + 200] for _, t in data for i in range(len(t) - 199))
    want = []
    for doc_id, text in data:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int)) == -1).sum())
        want.append((doc_id, len(text), len(text) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
    got = without_repeated_substrings(spark.createDataFrame([(*r, 1, "f") for r in rows], SCHEMA)).collect()
    assert sorted(tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in got) == sorted(want)


def test_suffix_arrays_equal_sorting():
    r = np.random.default_rng(3)
    for _ in range(400):
        text = r.integers(0, r.integers(1, 5), r.integers(0, 50))
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order, dtype=int), 7) if len(text) else []
        for a, b in zip(order, order[1:]):
            n = next((k for k in range(7) if max(a, b) + k >= len(text) or text[a + k] != text[b + k]), 7)
            assert shared[b] == n


def test_comparing_long_repeats_takes_less_time_than_sorting_them():
    r = np.random.default_rng(5)
    passages = r.integers(97, 123, (400, 300))
    text = np.concatenate([np.append(passages[i], r.integers(97, 123, 9)) for i in r.permutation(np.repeat(np.arange(400), 3))])

    def least_time(work) -> float:
        times = []
        for _ in range(3):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    order = suffix_array(text)
    assert least_time(lambda: common_prefixes(text, order, 200)) < least_time(lambda: suffix_array(text))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert document_components(empty).isEmpty()
    assert without_repeats(empty).isEmpty()
    assert without_repeated_substrings(empty).isEmpty()
