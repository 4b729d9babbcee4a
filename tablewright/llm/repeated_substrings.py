"""Exact repeated substrings, found with sharded suffix arrays.

A byte is removed when it lies in a string of ``length`` bytes that also
starts somewhere else, in the same document or another.

1. Every window of ``length`` bytes is filed under the smallest hash of the
   short strings inside it. Equal windows have equal files, and neighbouring
   windows mostly share one, so a document yields one row per run of windows.
2. Files used once hold no repeat and are dropped. Runs with equal text are
   represented by one of them; a run that occurs twice is a repeat as a whole.
3. The runs left are dealt to shards by file. Each shard sorts their suffixes
   (``suffix_arrays``); a window is a repeat if it shares its whole length with
   a neighbour in that order. Files with very many different runs are dealt on
   by the text of their windows, so no shard depends on how common a text is.
4. The repeated stretches go back to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.suffix_arrays import common_prefixes, suffix_array
from tablewright.llm.word_hashes import SLICE_BYTES, mix, text_slices
from tablewright.sources.scratch import materialize

SEED = 40  # bytes of the short strings that windows are filed under
SHARD_BYTES = 1 << 21
MOST_RUNS = 5_000  # different runs of one file that are sorted together

_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(7))
_NO_FILE = np.iinfo(np.uint64).max


def _tables(n: int, cache: dict = {}) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of the two bases and of their inverses, at least ``n`` each."""
    if len(cache.get("tables", [[[]]])[0][0]) < n:
        def powers(base: int) -> np.ndarray:
            out = np.full(n, base, dtype=np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        cache["tables"] = [(powers(b), powers(pow(b, -1, 1 << 64))) for b in _BASES]
    return cache["tables"]


def _sums(data: np.ndarray, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any substring follows."""
    up, down = _tables(max(len(data), SLICE_BYTES) + 1)[which]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return total, down


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one file, for concatenated texts: file, hash of the
    run's text, text number, first and last window start within the text, and
    whether the run may hold the same window twice."""
    none = tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64, bool))
    if len(data) < length:
        return none
    total, down = _sums(data, 0)
    starts = len(data) - SEED + 1
    seeds = mix((total[SEED:] - total[:-SEED]) * down[:starts])
    width = length - SEED + 1
    files = _slide(seeds, width, np.minimum)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[: len(files)] == owner[length - 1 :]  # windows within one text
    # Seeds that are the smallest of some window, and those that are so twice in a text.
    padded = np.concatenate((np.zeros(width - 1, np.uint64), np.where(whole, files, 0), np.zeros(width - 1, np.uint64)))
    chosen = np.flatnonzero(_slide(padded, width, np.maximum)[:starts] == seeds)
    mark = np.sort(mix(seeds[chosen] ^ mix(owner[chosen].astype(np.uint64))))
    twice = np.unique(mark[1:][mark[1:] == mark[:-1]])
    new = np.ones(len(files), dtype=bool)
    new[1:] = (files[1:] != files[:-1]) | (owner[1 : len(files)] != owner[: len(files) - 1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(files)) - 1
    first, last = first[whole[first]], last[whole[first]]
    if not len(first):
        return none
    total, down = _sums(data, 1)
    text = mix((total[last + length] - total[first]) * down[first] + (last - first).astype(np.uint64))
    again = np.isin(mix(files[first] ^ mix(owner[first].astype(np.uint64))), twice)
    at = bounds[owner[first]]
    return files[first].view(np.int64), text.view(np.int64), owner[first], first - at, last - at, again


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sums = batch.column("doc_id"), batch.column("text_sum")
            for at, data, bounds in text_slices(batch.column("text")):
                # One long text goes in pieces that overlap by a window less one byte.
                cuts = range(0, max(len(data), 1), SLICE_BYTES) if len(bounds) == 2 else [0]
                for cut in cuts:
                    piece = data[cut : cut + SLICE_BYTES + length - 1] if len(bounds) == 2 else data
                    edges = np.array([0, len(piece)]) if len(bounds) == 2 else bounds
                    file, text, owner, first, last, again = window_runs(piece, edges, length)
                    rows = pa.array(owner + at)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(rows), sums.take(rows), pa.array(file), pa.array(text), pa.array(first + cut),
                         pa.array(last + cut), pa.array(again)],
                        names=["doc_id", "text_sum", "file", "run", "first", "last", "again"])

    return documents.mapInArrow(
        find, "doc_id long, text_sum long, file long, run long, first long, last long, again boolean")


def _cut_out(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The text of the wanted runs: file, run, ``times``, ``bytes``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text, runs = text.as_py().encode(), runs.as_py()
                for i in range(0, len(runs), 1000):
                    part = runs[i : i + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r["file"] for r in part], pa.int64()), pa.array([r["run"] for r in part], pa.int64()),
                         pa.array([r["times"] for r in part], pa.int64()),
                         pa.array([text[r["first"] : r["last"] + length] for r in part], pa.binary())],
                        names=["file", "run", "times", "bytes"])

    lists = wanted.groupBy("doc_id", "text_sum").agg(
        F.collect_list(F.struct("file", "run", "times", "first", "last")).alias("runs"))
    texts = documents.dropna(subset=["text"]).alias("d").join(
        lists.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_sum") == F.col("w.text_sum")))
    return texts.select("text", "runs").mapInArrow(cut, "file long, run long, times long, bytes binary")


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows also start elsewhere in the texts."""
    sizes = np.array([len(t) + 1 for t in texts])
    joined = np.zeros(int(sizes.sum()), dtype=np.int64)
    ends = np.cumsum(sizes)
    inside = np.ones(len(joined), dtype=bool)
    inside[ends - 1] = False
    joined[inside] = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.int64) + 1
    order = suffix_array(joined)
    shared = common_prefixes(joined, order, length)[order]
    hit = shared >= length
    hit[:-1] |= hit[1:]
    found = np.zeros(len(joined), dtype=bool)
    found[order] = hit
    return [found[end - size : end - length] for end, size in zip(ends.tolist(), sizes.tolist())]


def _stretches(windows: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Runs of set windows as byte stretches (start, end)."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], windows.view(np.int8), [0]))))
    return [(s, e + length - 1) for s, e in zip(edge[::2].tolist(), edge[1::2].tolist())]


def _sorted_out(runs: DataFrame, length: int) -> DataFrame:
    """Per file and run with repeats: ``parts``, the repeated byte stretches within the run."""

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, file = 0, None

        def close() -> pa.RecordBatch:
            found = repeated_windows([r[2] for r in held], length)
            rows = [(r[0], r[1], p) for r, w in zip(held, found) if (p := _stretches(w, length))]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([[{"start": s, "end": e} for s, e in r[2]] for r in rows],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["file", "run", "parts"])

        for batch in batches:
            for f, r, b in zip(*(batch.column(c).to_pylist() for c in ("file", "run", "bytes"))):
                if f != file and size >= SHARD_BYTES:  # a file's runs stay together
                    yield close()
                    held, size = [], 0
                held.append((f, r, b))
                size, file = size + len(b), f
        if held:
            yield close()

    return (runs.select("file", "run", "bytes").repartition("file").sortWithinPartitions("file")
            .mapInArrow(shard, "file long, run long, parts array<struct<start: long, end: long>>"))


def _split_up(runs: DataFrame, length: int) -> DataFrame:
    """``_sorted_out`` for files with very many runs: their windows are dealt on
    by their own text and counted, which no common text can crowd."""
    at = F.explode(F.sequence(F.lit(1), F.length("bytes") - length + 1)).alias("at")
    windows = runs.select("file", "run", "bytes", at).select("file", "run", "at", F.expr(f"md5(substring(bytes, at, {length}))").alias("window"))
    twice = materialize(windows.groupBy("window").count().filter("count > 1").select("window"), "repeated-windows")
    part = F.struct((F.col("at") - 1).cast("long").alias("start"), (F.col("at") - 1 + length).cast("long").alias("end"))
    return windows.join(twice, "window").groupBy("file", "run").agg(F.collect_list(part).alias("parts"))


def without_repeated_substrings(documents: DataFrame, length: int = 200) -> DataFrame:
    """Each document's text without the bytes that repeated strings cover.

    Returns one row per row of ``documents`` (doc_id, text; other columns are
    ignored): doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (the remaining bytes) and ``kept_sha256``. A null or empty
    text has no bytes. Repeated rows count as documents of their own, so they
    are repeats of each other. An empty table gives an empty table.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_sum"))
    runs = materialize(_runs(texts, length), "window-runs")
    files = runs.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"), F.min("run").alias("low"), F.max("run").alias("high"),
        F.max("again").alias("again")).filter("n > 1 or again")
    whole = (F.col("n") > 1) & (F.col("low") == F.col("high"))
    shared = materialize(runs.drop("again").join(files.select("file", whole.alias("whole")), "file"), "shared-runs")
    different = shared.filter("not whole").groupBy("file", "run").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "text_sum", "first", "last")).alias("one"))
    different = materialize(different.select("file", "run", "times", "one.*"), "different-runs")
    crowded = different.groupBy("file").count().filter(F.col("count") > MOST_RUNS).select("file", F.lit(True).alias("crowded"))
    cut = materialize(_cut_out(texts, different, length).join(crowded, "file", "left"), "run-texts")
    found = _sorted_out(cut.filter("crowded is null"), length).unionByName(_split_up(cut.filter("crowded"), length))
    found = materialize(found, "repeated-parts")
    # A run that occurs twice is a repeat from end to end.
    entire = F.array(F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end")))
    twice = different.filter("times > 1").select("file", "run", F.lit(True).alias("twice"))
    rest = shared.filter("not whole").join(twice, ["file", "run"], "left").join(found, ["file", "run"], "left")
    moved = F.transform("parts", lambda p: F.struct((p["start"] + F.col("first")).alias("start"), (p["end"] + F.col("first")).alias("end")))
    spans = (shared.filter("whole").select("doc_id", "text_sum", entire.alias("parts"))
             .unionByName(rest.select("doc_id", "text_sum", F.when(F.col("twice"), entire).otherwise(moved).alias("parts")))
             .filter("parts is not null").groupBy("doc_id", "text_sum")
             .agg(F.flatten(F.collect_set("parts")).alias("parts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column("text"), batch.column("parts")):
                data = (text.as_py() or "").encode()
                if not parts.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                gone = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(gone, parts.values.field("start").to_numpy(), 1)
                np.add.at(gone, parts.values.field("end").to_numpy(), -1)
                keep = np.cumsum(gone[:-1]) == 0
                spans_n = int(np.count_nonzero(np.diff(np.concatenate(([1], keep.view(np.int8)))) == -1))
                rows.append((len(data), int(len(data) - keep.sum()), spans_n, np.frombuffer(data, np.uint8)[keep].tobytes()))
            n, removed, runs_n, kept = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs_n, pa.int64()),
                 pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (texts.alias("d").join(
        spans.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_sum") == F.col("s.text_sum")), "left")
        .select("d.doc_id", "d.text", "s.parts")
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
