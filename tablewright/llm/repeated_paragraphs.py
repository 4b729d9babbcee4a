"""Repeated passages: text of many words that occurs in more than one place.

A paragraph is a line of a document. Paragraphs of ``least_words`` words or
more get MinHash bands; colliding ones are compared by the exact Jaccard
similarity of their five-word shingles and grouped by connected components.
The first occurrence of each group (smallest doc_id, then position) stays and
the others are removed from their documents.

16 bands of 4 slots make a pair at similarity 0.8 a candidate with probability
0.9998. Besides alike paragraphs, every stretch of ``least_words`` equal words
or more counts, also when it begins or ends inside a line or runs over several
lines (``shared_stretches``). Shorter repeats (headings, set phrases) are never
touched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.columns import numbered_names
from tablewright.llm.near_copies import near_copy_groups
from tablewright.llm.shared_stretches import shared_stretches
from tablewright.llm.word_hashes import word_places
from tablewright.sources.scratch import materialize

LEAST_WORDS = 50


def repeated_paragraphs(documents: DataFrame, least_words: int = LEAST_WORDS, percent: int = 80) -> DataFrame:
    """One row per passage that has a like elsewhere (in another document or
    in its own): doc_id, ``position`` (0-based line it begins in),
    ``first_doc_id`` and ``first_position`` (the occurrence that stays),
    ``kept``, ``first_word`` and ``end_word`` (the part of the document's words
    that repeats; null where it is the whole line).

    Null and empty texts have no passages. Rows that repeat a doc_id count
    as one place for equal positions, so a repeated row's passages share
    their fate. An empty table gives an empty table.
    """
    return _repeats(documents, least_words, percent).drop("text_sum").distinct()


def _repeats(documents: DataFrame, least_words: int, percent: int) -> DataFrame:
    """``repeated_paragraphs`` with ``text_sum``, which tells texts of one doc_id apart."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_sum"), "text")
    # A paragraph of n words has at least 2 n - 1 bytes: shorter lines never qualify.
    lines = texts.select("doc_id", "text_sum", F.posexplode(F.split("text", "\n")).alias("position", "text")).filter(
        F.length("text") >= 2 * least_words - 1)
    groups = near_copy_groups(lines, ["doc_id", "text_sum", "position"], words=5, percent=percent,
                              least_words=least_words, bands=16, rows=4)
    groups = materialize(groups.filter("group is not null").select("doc_id", "text_sum", "position", "group"), "paragraph-groups")
    place = F.struct("doc_id", "position")
    first = groups.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    first = materialize(first, "first-lines")  # stored, so that the join may split a large group
    whole = materialize(groups.join(first.select("group", "first"), "group")
                        .select("doc_id", "text_sum", "position", F.col("first.doc_id").alias("first_doc_id"),
                                F.col("first.position").alias("first_position"), (place == F.col("first")).alias("kept")), "whole-lines")
    here = F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("at") == F.col("first_at"))
    parts = shared_stretches(texts, least_words).withColumn("kept", here)
    # A stretch within a line that is listed as a whole, with the same fate or worse, adds nothing.
    listed = ((F.col("p.text_sum") == F.col("w.text_sum")) & F.col("p.doc_id").eqNullSafe(F.col("w.doc_id"))
              & (F.col("p.position") == F.col("w.position")) & (F.col("p.last_position") == F.col("w.position"))
              & (~F.col("w.kept") | F.col("p.kept")))
    parts = parts.alias("p").join(whole.alias("w"), listed, "left_anti")
    none = F.lit(None).cast("long")
    return whole.withColumns({"first_word": none, "end_word": none}).unionByName(
        parts.select("doc_id", "text_sum", "position", "first_doc_id", "first_position", "kept",
                     F.col("at").alias("first_word"), F.col("end").alias("end_word")))


def _without(text: str, lines: list[int], parts: list[dict]) -> str:
    """A text without some lines and parts (word numbers); lines that lose all words go too."""
    data = text.encode()
    gone = np.zeros(len(data) + 1, dtype=np.int64)
    if len(parts):
        starts, ends = word_places(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))
        np.add.at(gone, starts[[p["first_word"] for p in parts]], 1)
        np.add.at(gone, ends[[p["end_word"] - 1 for p in parts]], -1)
    gone = np.cumsum(gone) > 0
    drop, out, at = set(lines), [], 0
    for i, line in enumerate(data.split(b"\n")):
        cut = gone[at : at + len(line)]
        at += len(line) + 1
        if i in drop:
            continue
        if cut.any():
            edges = [0, *(np.flatnonzero(cut[1:] != cut[:-1]) + 1).tolist(), len(line)]
            left = [line[a:b].strip() for a, b in zip(edges, edges[1:]) if not cut[a]]
            line = b" ".join(piece for piece in left if piece)
            if not line:
                continue
        out.append(line)
    return b"\n".join(out).decode()


def without_repeats(documents: DataFrame, least_words: int = LEAST_WORDS, percent: int = 80) -> DataFrame:
    """The documents without the later occurrences of repeated passages.

    Columns stay as they are, whatever their names, except ``text`` and, where
    the table has it, ``n_chars``, which follows the text. Documents that lose
    nothing are unchanged; one that loses every line keeps an empty text.
    """

    @F.pandas_udf("string")
    def without(texts: pd.Series, lines: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t, n, p) for t, n, p in zip(texts, lines, parts)], dtype=object)

    part = F.when(F.col("first_word").isNotNull(), F.struct("first_word", "end_word"))
    drops = (_repeats(documents, least_words, percent).filter("not kept")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_sum").alias("_sum"))
             .agg(F.collect_set(F.when(F.col("first_word").isNull(), F.col("position"))).alias("_lines"), F.collect_set(part).alias("_parts")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_sum"))
    names = numbered_names(documents, "doc_id", "text", "n_chars")
    out = documents.toDF(*names).join(drops, same, "left")
    # Only texts that lose something are handed over.
    cut = without(F.when(F.col("_sum").isNotNull(), F.col("text")), "_lines", "_parts")
    out = out.withColumn("text", F.when(F.col("_sum").isNull(), F.col("text")).otherwise(cut))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_sum").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return out.select(*names).toDF(*documents.columns)
