"""Finds licence statements in texts with ordered signature rules.

A text is cut into lower-cased words. Rules without a keyword among them are
skipped; the others are regular expressions over the words joined by blanks.
Where detections overlap, one that lies within the words of another of an
earlier or the same tier is dropped: a grant overrules the licence name inside
it, and a versioned name the plain one. Fixed phrases have the first tier and
always stay.

Each text is scanned by itself, so nothing is shuffled. A very long text is
scanned in pieces that overlap by more words than any statement has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablewright.llm.license_rules import Rule, license_rules, phrase_rules

PIECE = 1 << 21  # bytes cut into words at once
OVERLAP = 64  # words, more than any rule can span

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                    for b in range(0x80)) + bytes(range(0x80, 0x100))

DETECTIONS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("label", T.StringType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())]))


def _word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The text's lower-cased words, about ``PIECE`` bytes at a time."""
    data = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES)
    done = 0
    while len(data) - done > PIECE:
        end = data.find(b" ", done + PIECE)
        end = len(data) if end < 0 else end
        yield data[done:end].split()
        done = end
    yield data[done:].split()


def _without_contained(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Detections (first word, last word, rule, tier) that lie in no other of
    their tier or an earlier one; of equal ones the earliest rule's stays, and
    so do all of the first tier."""
    reach = [-1] * (1 + max((f[3] for f in found), default=0))
    kept = []
    for first, last, rule, tier in sorted(set(found), key=lambda f: (f[0], -f[1], f[3], f[2])):
        if tier == 0 or last > max(reach[: tier + 1]):
            kept.append((first, last, rule, tier))
        reach[tier] = max(reach[tier], last)
    return kept


def find_statements(text: str | None, rules: list[Rule], keywords: frozenset[bytes]) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of words, and the detections left after overlaps are settled."""
    total, tail, found = 0, [], []
    for words in _word_lists(text):
        begin, words = total - len(tail), tail + words
        present = keywords.intersection(words)
        if present:
            joined = b" %b " % b" ".join(words)
            starts = np.cumsum([0, *[len(w) + 1 for w in words]])
            for number, rule in enumerate(rules):
                if present.isdisjoint(rule.keywords):
                    continue
                for match in rule.pattern.finditer(joined):
                    first, last = np.searchsorted(starts, [match.start(1) - 1, match.end(1)]).tolist()
                    if last > len(tail):  # else the piece before had it
                        found.append((begin + first, begin + last - 1, number, rule.tier))
        total, tail = begin + len(words), words[-OVERLAP:]
    return total, _without_contained(found)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, with_text: bool = True) -> DataFrame:
    """``documents``, with or without their ``text``, with ``n_words`` and
    ``detections``: kind (phrase, grant, tag or mention), label, first and last
    word (from 0), by place. Columns of these names are replaced.

    ``phrases`` maps fixed phrases to labels; each place of one is a detection.
    Null and empty texts have no words and an empty list. Repeated rows are
    each scanned.
    """
    rules = [*phrase_rules(phrases or {}), *license_rules()]
    keywords = frozenset().union(*[r.keywords for r in rules])
    others = [c for c in documents.columns if c not in ("n_words", "detections") and (with_text or c != "text")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
        for batch in batches:
            found = [find_statements(text.as_py(), rules, keywords) for text in batch.column("text")]
            rows = [[{"kind": rules[r].kind, "label": rules[r].label, "first_word": a, "last_word": b} for a, b, r, _ in f] for _, f in found]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array([n for n, _ in found], pa.int64()), pa.array(rows, kind)],
                names=[*others, "n_words", "detections"])

    schema = T.StructType([*[documents.schema[c] for c in others], T.StructField("n_words", T.LongType()),
                           T.StructField("detections", DETECTIONS)])
    return documents.select(*dict.fromkeys([*others, "text"])).mapInArrow(scan, schema)
