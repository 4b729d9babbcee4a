"""Stretches of words that stand in more than one place, wherever they begin.

1. Every window of ``length`` words is filed under the smallest hash of the
   short word sequences inside it. Equal windows have equal files wherever
   they stand, and neighbouring windows mostly share one, so a text yields one
   row per run of windows. Line breaks and spacing play no part.
2. Files used once hold no repeat. A filter of bounded size tells the second
   reading of the texts which files are used again, so texts are never moved.
3. The runs of a file meet in one task, where equal windows get their first
   place. Files with very many runs are dealt on by window instead, so no task
   depends on how common a passage is.
4. Windows that follow each other, here and at their first place, are joined
   to the longest stretch that both places share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.repeated_substrings import _slide
from tablewright.llm.word_hashes import sequence_hashes, text_slices, word_places, word_slices
from tablewright.sources.scratch import materialize

SEED = 8  # words of the short sequences that windows are filed under
MOST_RUNS = 20_000  # runs of one file that are compared in one task, in about 100 MB
MOST_FILTER_WORDS = 1 << 20

_PLACE = "doc_id long, text_sum long, at long, n long, position int, last_position int"
_FOUND = f"{_PLACE}, first_doc_id long, first_at long, first_position int"


def _window_runs(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one file: file, text number, first window and number of windows."""
    if len(words) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    seed = min(SEED, length)
    files = _slide(sequence_hashes(words, seed), length - seed + 1, np.minimum).view(np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[: len(files)] == owner[length - 1 :]  # windows within one text
    new = np.ones(len(files), dtype=bool)
    new[1:] = (files[1:] != files[:-1]) | (owner[1 : len(files)] != owner[: len(files) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(files)))
    first, count = first[whole[first]], count[whole[first]]
    return files[first], owner[first], first, count


def _file_filter(files: DataFrame, tested: int) -> np.ndarray:
    """Bits set for the given files, 16 for each of the ``tested`` ones, so that
    few others pass. Past its largest size it only lets more through."""
    blocks = min(max(tested // 4, 1), MOST_FILTER_WORDS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright("file", 24).bitwiseAND(F.lit(63)).cast("int"))
    found = files.groupBy(F.pmod("file", F.lit(blocks)).alias("block")).agg(F.bit_or(bit).alias("word")).toPandas()
    words = np.zeros(blocks, dtype=np.int64)
    words[found["block"].to_numpy(dtype=np.int64)] = found["word"].to_numpy(dtype=np.int64)
    return words


def _passes(words: np.ndarray, files: np.ndarray) -> np.ndarray:
    return (words[files % len(words)] >> ((files >> 24) & 63)) & 1 == 1


def shared_stretches(documents: DataFrame, length: int) -> DataFrame:
    """One row per stretch of ``length`` words or more that also stands elsewhere.

    ``documents`` has doc_id, text and ``text_sum`` (tells texts of one doc_id
    apart). Returns doc_id, text_sum, ``at`` and ``end`` (the stretch as word
    numbers of the text), ``position`` and ``last_position`` (the lines it
    begins and ends in), ``first_doc_id``, ``first_at`` and ``first_position``
    (where the same words stand first, by doc_id and place). The first place
    has a row of its own. An occurrence that overlaps the first is none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, bounds in word_slices(batch.column("text")):
                files, _, _, n = _window_runs(words, bounds, length)
                # Only a run longer than a window can hold the same window twice without overlap.
                yield pa.RecordBatch.from_arrays([pa.array(files), pa.array(1 + (n > length).astype(np.int64))], names=["file", "n"])

    used = documents.select("text").mapInArrow(count, "file long, n long").groupBy("file").agg(F.sum("n").alias("n"))
    used = materialize(used.filter("n > 1"), "shared-files")
    n_used = used.count()
    shared, crowded = _file_filter(used, n_used), _file_filter(used.filter(F.col("n") > MOST_RUNS), n_used)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for (at, words, bounds), (_, data, edges) in zip(word_slices(texts), text_slices(texts)):
                files, owner, first, n = _window_runs(words, bounds, length)
                keep = _passes(shared, files)
                if not keep.any():
                    continue
                files, owner, first, n = files[keep], owner[keep], first[keep], n[keep]
                breaks = np.flatnonzero(data == 10)
                lines = np.searchsorted(breaks, word_places(data, edges)[0])
                lines = (lines - np.repeat(np.searchsorted(breaks, edges[:-1]), np.diff(bounds))).astype(np.int32)
                hashes = sequence_hashes(words, length)
                rows, spans = pa.array(owner + at), list(zip(first.tolist(), (first + n).tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(files), pa.array(_passes(crowded, files)), batch.column("doc_id").take(rows), batch.column("text_sum").take(rows),
                     pa.array(first - bounds[owner]), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([lines[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([lines[a + length - 1 : b + length - 1].tobytes() for a, b in spans], pa.binary())],
                    names=["file", "crowded", "doc_id", "text_sum", "at", "windows", "lines", "last_lines"])

    runs = materialize(documents.select("doc_id", "text_sum", "text").mapInArrow(
        cut, "file long, crowded boolean, doc_id long, text_sum long, at long, windows binary, lines binary, last_lines binary"), "word-runs")
    found = _compared(runs.filter("not crowded"), length).unionByName(_compared_apart(runs.filter("crowded"), length))
    # Neighbouring pieces with the same way to their first place are one stretch.
    way = Window.partitionBy("doc_id", "text_sum", "first_doc_id", F.col("first_at") - F.col("at")).orderBy("at")
    found = found.distinct().withColumn("new", (F.coalesce(F.lag(F.col("at") + F.col("n")).over(way), F.lit(-1)) < F.col("at")).cast("int"))
    return (found.withColumn("part", F.sum("new").over(way))
            .groupBy("doc_id", "text_sum", "first_doc_id", (F.col("first_at") - F.col("at")).alias("way"), "part")
            .agg(F.min("at").alias("at"), F.max(F.col("at") + F.col("n") + length - 1).alias("end"), F.min("position").alias("position"),
                 F.max("last_position").alias("last_position"), F.min("first_at").alias("first_at"), F.min("first_position").alias("first_position"))
            .drop("way", "part"))


def _compared(runs: DataFrame, length: int) -> DataFrame:
    """Repeated windows of each file, as pieces of runs with their first places."""

    def pieces(table: pa.Table) -> pa.RecordBatch:
        window, line, last_line = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in (
            ("windows", np.uint64), ("lines", np.int32), ("last_lines", np.int32)))
        ids, sums = table.column("doc_id").combine_chunks(), table.column("text_sum").combine_chunks()
        count = np.array([len(w) // 8 for w in table.column("windows").to_pylist()])
        run = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(run)) + np.repeat(table.column("at").to_numpy() - np.cumsum(count) + count, count)
        doc = ids.fill_null(np.iinfo(np.int64).min).to_numpy()[run]  # null comes first, as in Spark
        order = np.lexsort((at, doc, window))
        new = np.ones(len(order), dtype=bool)
        new[1:] = window[order[1:]] != window[order[:-1]]
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(order)))
        first, last = np.empty_like(order), np.empty_like(order)
        first[order], last[order] = np.repeat(order[begin], size), np.repeat(order[begin + size - 1], size)
        apart = lambda a, b: (doc[a] != doc[b]) | (at[a] - at[b] >= length)
        here = np.arange(len(order))
        hit = apart(last, first) & (apart(here, first) | ((doc == doc[first]) & (at == at[first])))
        go_on = np.zeros(len(order), dtype=bool)
        go_on[1:] = (hit[1:] & hit[:-1] & (run[1:] == run[:-1]) & (doc[first[1:]] == doc[first[:-1]])
                     & (at[first[1:]] == at[first[:-1]] + 1))
        start = np.flatnonzero(hit & ~go_on)
        end = np.flatnonzero(hit & ~np.append(go_on[1:], False))
        source = first[start]
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(run[start])), sums.take(pa.array(run[start])), pa.array(at[start]), pa.array(end - start + 1),
             pa.array(line[start]), pa.array(last_line[end]), ids.take(pa.array(run[source])), pa.array(at[source]), pa.array(line[source])],
            names=[c.split()[0] for c in _FOUND.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            files = held.column("file").to_numpy()
            whole = int(np.searchsorted(files, files[-1])) if len(files) else 0  # a file's runs stay together
            if whole:
                yield pieces(held.slice(0, whole))
                held = held.slice(whole)
        if held:
            yield pieces(held)

    return runs.drop("crowded").repartition("file").sortWithinPartitions("file").mapInArrow(compare, _FOUND)


def _compared_apart(runs: DataFrame, length: int) -> DataFrame:
    """``_compared`` for files with very many runs: each window is a row, dealt by its own words."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = np.array([len(w) // 8 for w in batch.column("windows").to_pylist()], dtype=np.int64)
            run = pa.array(np.repeat(np.arange(len(count)), count))
            at = np.arange(count.sum()) + np.repeat(batch.column("at").to_numpy() - np.cumsum(count) + count, count)
            packed = [np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=t) for c, t in (
                ("windows", np.int64), ("lines", np.int32), ("last_lines", np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed[0]), batch.column("doc_id").take(run), batch.column("text_sum").take(run), pa.array(at),
                 pa.array(np.ones(len(at), dtype=np.int64)), pa.array(packed[1]), pa.array(packed[2])],
                names=["window", *[c.split()[0] for c in _PLACE.split(", ")]])

    windows = materialize(runs.mapInArrow(single, f"window long, {_PLACE}"), "crowded-windows")
    place = F.struct("doc_id", "at", "position")
    apart = lambda a, b: ~a["doc_id"].eqNullSafe(b["doc_id"]) | (a["at"] - b["at"] >= length)
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(apart(F.col("last"), F.col("first")))
    first = materialize(first, "first-windows")  # stored, so that the join may split the rows of a very common window
    return (windows.join(first, "window").filter(apart(place, F.col("first")) | (place == F.col("first")))
            .select(*[c.split()[0] for c in _PLACE.split(", ")], F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.at").alias("first_at"), F.col("first.position").alias("first_position")))
