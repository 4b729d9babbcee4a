"""Draws documents that resemble a target corpus (importance resampling).

Every run of one or two words is a feature, and features fall into a fixed
number of buckets by their CRC-32. A bucket that is commoner in the target
than in the documents has a positive gain, and a document's weight is the mean
gain of its features. Adding Gumbel noise to the weights and taking the
largest sums draws without replacement, in proportion to the exponent of the
weights. The noise comes from a hash of doc_id, so a rerun draws the same.

Features are counted for about a megabyte of texts at once. The texts are
joined with a separator byte that no text holds, one regular expression finds
all words and separators, and the separators' places tell which text a word
belongs to, so that pairs across two texts are left out before the buckets
are counted.

Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.indexing import dense_positions
from tablewright.sources.scratch import materialize

BUCKETS = 10_000
PIECE = 1 << 20  # characters whose words are found at once
SEPARATOR = b"\xff"  # a byte that UTF-8 never uses

_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_WORD_END = re.compile("[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
_WEIGHTS = {"n_words": T.LongType(), "n_features": T.LongType(), "weight": T.LongType()}


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, list[str], bool]]:
    """First row, texts and whether the first one goes on, for consecutive texts
    of about ``PIECE`` characters together. A longer text is cut between words."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > PIECE:
            yield first, held, False
            first, held, size = i, [], 0
        done = 0
        while len(text) - done > PIECE:
            cut = _WORD_END.search(text, done + PIECE)
            end = cut.start() if cut else len(text)
            yield i, [text[done:end]], done > 0
            done = end
        if done:
            yield i, [text[done:]], True
            first = i + 1
        else:
            held.append(text)
            size += len(text)
    if held:
        yield first, held, False


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (text number of each word, text number of each feature, CRC-32 of
    each feature) for all features of the texts, piece by piece."""
    before = None  # CRC-32 of the last word of a text that goes on
    for first, held, goes_on in _pieces(texts):
        found = _WORDS.findall(SEPARATOR.join(t.encode("utf-8", "replace") for t in held).lower())
        single = np.fromiter(map(crc32, found), dtype=np.uint32, count=len(found))
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        # CRC-32 tells all strings of one byte apart.
        is_word = (size > 1) | (single != crc32(SEPARATOR))
        owner = np.searchsorted(np.flatnonzero(~is_word), np.arange(len(found))) + first
        spaced = map(crc32, repeat(b" "), single.tolist())
        pair = np.fromiter(map(crc32, found[1:], spaced), dtype=np.uint32, count=max(len(found) - 1, 0))
        together = is_word[1:] & is_word[:-1]
        words, owners, codes = owner[is_word], [owner[is_word], owner[1:][together]], [single[is_word], pair[together]]
        if goes_on and before is not None and found:
            owners.append(owner[:1])
            codes.append(np.array([crc32(found[0], crc32(b" ", before))], dtype=np.uint32))
        if found:
            before = int(single[-1]) if is_word[-1] else None
        elif not goes_on:
            before = None
        yield words, np.concatenate(owners), np.concatenate(codes)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows' ``text`` fall into each bucket. Only
    these ``buckets`` numbers come back to the caller."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, codes in features(batch.column("text").to_pylist()):
                total += np.bincount(codes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[parts["bucket"].to_numpy(dtype=np.int64)] = parts["n"].to_numpy(dtype=np.int64)
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    s, t, size = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + size) / ((a + 1.0) * (t + size))))
                     for a, b in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = 7,
                    with_text: bool = True) -> DataFrame:
    """``documents``, with or without their ``text``, with ``n_words``,
    ``n_features``, ``weight`` (mean gain, rounded down) and ``score`` (weight
    plus noise). Columns of these names are replaced.

    Null and empty texts have no features and weight 0. A null doc_id draws its
    noise as an empty one. An empty ``target`` makes rare words weigh more.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    others = [c for c in documents.columns if c not in (*_WEIGHTS, "score") and (with_text or c != "text")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes, totals = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            for word_owner, owner, codes in features(batch.column("text").to_pylist()):
                words += np.bincount(word_owner, minlength=len(batch))
                sizes += np.bincount(owner, minlength=len(batch))
                totals += np.bincount(owner, weights=gains[codes % buckets], minlength=len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], *map(pa.array, (words, sizes, totals // np.maximum(sizes, 1)))],
                names=[*others, *_WEIGHTS])

    schema = T.StructType([*[documents.schema[c] for c in others], *[T.StructField(n, t) for n, t in _WEIGHTS.items()]])
    weighed = documents.select(*dict.fromkeys([*others, "text"])).mapInArrow(weigh, schema)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))).cast("long"))


def draw_ranks(weighed: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """``weighed`` documents with ``rank`` (1, 2, 3 ... by falling score, ties to
    the smaller doc_id) for the drawn ones, null for the others.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down. Rows are sorted by range, so hand over
    narrow ones.
    """
    # Sorting reads its input twice, so the weights are stored first.
    stored = materialize(weighed.drop("rank").withColumn("_long", F.col("n_words") >= least_words), "weights")
    placed = dense_positions(stored, [F.col("score").desc(), "doc_id"], group=["_long"], position="_place", few_groups=True)
    drawn = stored.filter("_long").count() * percent // 100
    rank = F.when(F.col("_long") & (F.col("_place") < drawn), F.col("_place") + 1)
    return placed.withColumn("rank", rank).drop("_long", "_place")


def resampled_documents(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
                        seed: int = 7) -> DataFrame:
    """The drawn documents with all their columns, unordered.

    Texts are never sorted or shuffled: the last drawn row's score and doc_id
    decide for every document. Rows that repeat that doc_id all stay.
    """
    ranks = draw_ranks(weigh_documents(documents.select("doc_id", "text"), target, seed=seed, with_text=False), percent, least_words)
    last = ranks.orderBy(F.col("rank").desc_nulls_last()).first()
    if last is None or last["rank"] is None:
        return documents.limit(0)
    names = {c: f"column_{i}" for i, c in enumerate(documents.columns) if c not in ("doc_id", "text")}
    weighed = weigh_documents(documents.withColumnsRenamed(names), target, seed=seed)
    smallest = F.lit(-1 << 63).cast("long")  # null comes first
    not_after = F.coalesce("doc_id", smallest) <= F.coalesce(F.lit(last["doc_id"]), smallest)
    kept = weighed.filter((F.col("n_words") >= least_words)
                          & ((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & not_after)))
    return kept.select(*[F.col(names.get(c, c)).alias(c) for c in documents.columns])
