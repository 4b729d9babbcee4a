"""Language identification with high-dimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are
bound into one vector: the first letter's vector shifted by two places, times
the second's shifted by one, times the third's. The sum of these vectors is a
text's profile, and the sum over the texts of a language is that language's
prototype. A text gets the language whose prototype has the largest cosine.

Words are padded with a blank on each side, so beginnings and endings count.
Prototypes are fitted on at most about ``most_rows`` texts of each language;
every text to be judged is read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIZE = 512  # dimensions of a vector
SLOTS = 4096  # letter vectors; code points beyond share them
PIECE = 1 << 19  # characters profiled at once
UNKNOWN = "und"


def _letters(cache: dict = {}) -> tuple[np.ndarray, list[np.ndarray]]:
    """Letter number by code point (0: no letter), and the vectors by place."""
    if not cache:
        is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
        code = np.where(is_letter, np.arange(0x110000) % (SLOTS - 1) + 1, 0).astype(np.int64)
        base = np.random.RandomState(8).randint(0, 2, (SLOTS, SIZE)).astype(np.int8) * 2 - 1
        cache["tables"] = code, [np.roll(base, shift, axis=1) for shift in (2, 1, 0)]
    return cache["tables"]


def _grams(text: str) -> np.ndarray:
    """All letter triples of a piece of text as numbers, words padded with blanks."""
    code = _letters()[0][np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    code = np.concatenate(([0], code, [0]))
    code = code[(code > 0) | np.concatenate(([True], code[:-1] > 0))]  # one blank between words
    triple = (code[:-2] * SLOTS + code[1:-1]) * SLOTS + code[2:]
    return triple[code[1:-1] > 0]


def text_profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text; all zero where there is no letter."""
    out = np.zeros((len(texts), SIZE), dtype=np.float32)
    first, second, third = _letters()[1]

    def add(rows: list[int], grams: list[np.ndarray]) -> None:
        joined = np.concatenate(grams)
        if not len(joined):
            return
        known, place = np.unique(joined, return_inverse=True)
        owner = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
        counts = np.bincount(owner * len(known) + place, minlength=len(rows) * len(known)).reshape(len(rows), -1)
        # A few thousand triples at a time: their vectors are made when needed.
        for i in range(0, len(known), 8192):
            g = known[i : i + 8192]
            bound = first[g // SLOTS**2] * second[g // SLOTS % SLOTS] * third[g % SLOTS]
            out[rows] += counts[:, i : i + 8192].astype(np.float32) @ bound.astype(np.float32)

    rows, grams, held = [], [], 0
    for i, text in enumerate(texts):
        done = 0
        while text and done < len(text):  # a very long text goes in pieces cut between words
            end = min(done + PIECE, len(text))
            while end < len(text) and text[end].isalpha():
                end += 1
            if held + end - done > PIECE and rows or rows and rows[-1] == i or len(rows) == 256:
                add(rows, grams)
                rows, grams, held = [], [], 0
            rows.append(i)
            grams.append(_grams(text[done:end]))
            held, done = held + end - done, end
    if rows:
        add(rows, grams)
    return out


def learn_languages(documents: DataFrame, most_rows: int = 2_000) -> dict[str, np.ndarray]:
    """Prototype of every non-null ``lang`` of ``documents`` (unit length).

    Languages with more than ``most_rows`` documents are fitted on about that
    many, chosen by a hash of doc_id. Only one vector per language is returned
    to the caller. Texts without letters teach nothing.
    """
    sizes = documents.filter("lang is not null").groupBy("lang").count()
    # One row per language, like the prototypes, so the texts stay where they are.
    share = sizes.select("lang", F.least(F.lit(1.0), F.lit(float(most_rows)) / F.col("count")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    sample = documents.select("doc_id", "lang", "text").join(F.broadcast(share), "lang").filter(place < F.col("share")).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            profiles = text_profiles(batch.column("text").to_pylist())
            profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + profiles[langs == lang].sum(axis=0, dtype=np.float64)
        rows = [(lang, i, round(v, 3)) for lang, total in sums.items() for i, v in enumerate(total.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32()),
             pa.array([r[2] for r in rows], pa.float64())], names=["lang", "i", "v"])

    parts = sample.mapInArrow(bundle, "lang string, i int, v double").groupBy("lang", "i").agg(F.sum("v").alias("v"))
    found: dict[str, np.ndarray] = {}
    for row in parts.collect():
        found.setdefault(row["lang"], np.zeros(SIZE))[row["i"]] = row["v"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if np.linalg.norm(v) > 0}


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], with_text: bool = True) -> DataFrame:
    """``documents``, with or without their ``text``, with ``lang_pred`` and ``score`` (the cosine, 0 to 1; columns
    of these names are replaced). Texts that are null or without letters, and
    all texts when no language is known, get ``und`` and 0. Ties go to the
    first language by name."""
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), SIZE).T
    others = [c for c in documents.columns if c not in ("lang_pred", "score") and (with_text or c != "text")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = text_profiles(batch.column("text").to_pylist())
            length = np.linalg.norm(profiles, axis=1)
            known = (length > 0) & bool(names)
            cosine = profiles @ matrix / np.maximum(length, 1e-9)[:, None] if names else np.zeros((len(profiles), 1))
            best = cosine.argmax(axis=1) if len(profiles) else np.zeros(0, int)
            score = np.where(known, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0.0)
            langs = [names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(langs, pa.string()), pa.array(score.astype(np.float64))],
                names=[*others, "lang_pred", "score"])

    schema = T.StructType([documents.schema[c] for c in others]
                          + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.select(*dict.fromkeys([*others, "text"])).mapInArrow(judge, schema)
