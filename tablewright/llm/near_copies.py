"""Near-duplicate texts by SuperMinHash signatures, banding and exact checks.

1. Each text becomes the set of its distinct word shingles. Texts with equal
   sets form one class, so copies are never compared with each other.
2. A SuperMinHash signature is computed per class. Each shingle deals its ranks
   to the signature's slots in the order of its own random permutation; the
   ranks rise from step to step, so the steps end as soon as no slot can fall.
3. Classes that agree on a whole band of the signature are candidates. In each
   bucket every class is compared with its pivot, the one that meets the most
   others. Classes that are not linked with their pivot that way are then
   compared with all others that share the pivot, block by block, and only new
   links leave a task. So no candidate link between components is lost, and a
   large group of copies never becomes a table of pairs.
4. A candidate pair is a link only if the exact Jaccard similarity of the full
   sets reaches the threshold. Linked classes are grouped by connected
   components.

With the default 25 bands of 5 slots, a pair at similarity 0.8 becomes a
candidate with probability 0.99995, and more similar pairs more surely.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.word_hashes import mix, shingle_sets, word_slices
from tablewright.operators.clustering import connected_components
from tablewright.sources.scratch import materialize

_GOLDEN = 0x9E3779B97F4A7C15
_STEP = np.uint64(_GOLDEN)
_RANK_BITS = 56
BLOCK = 500  # classes compared with each other in one group of rows
KEYS_PER_WORD = 6
MOST_FILTER_WORDS = 1 << 20  # 64-bit words of the filter: at most 16 MB with their numbers


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures (one row per set) of non-empty shingle sets."""
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    signature = np.full((len(sets), slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = signature.reshape(-1)
    dealt = None  # what is left of each item's permutation, once it is needed
    for step in range(slots):
        draw = mix(items + np.uint64((step + 1) * _GOLDEN % 2**64))
        pick = step + ((draw >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(items))
        slot = pick if dealt is None else dealt[row, pick].astype(np.int64)
        rank = (np.uint64(step) << np.uint64(_RANK_BITS)) | (mix(draw) >> np.uint64(64 - _RANK_BITS))
        np.minimum.at(flat, owner * slots + slot, rank)
        open_sets = signature.max(axis=1) >= np.uint64(step + 1) << np.uint64(_RANK_BITS)
        if step + 1 == slots or not open_sets.any():
            break
        still = open_sets[owner]
        items, owner, pick = items[still], owner[still], pick[still]
        if dealt is None:
            dealt = np.tile(np.arange(slots, dtype=np.uint16), (len(items), 1))
        else:
            dealt = dealt[still]
        row = np.arange(len(items))
        dealt[row, pick] = dealt[row, step]
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; keys of different bands do not meet."""
    parts = signature.reshape(len(signature), bands, -1)
    key = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(parts.shape[2]):
        key = mix(key * _STEP + parts[:, :, i])
    return key.view(np.int64)


def set_key(items: np.ndarray) -> bytes:
    """A 128-bit key of a shingle set, whatever the order of its items."""
    low, high = mix(items).sum(dtype=np.uint64), mix(items ^ _STEP).sum(dtype=np.uint64)
    return np.array([low, high + np.uint64(len(items))]).tobytes()


def _signed(units: DataFrame, ids: Sequence[str], words: int, least_words: int, bands: int, rows: int) -> DataFrame:
    """Per text: ids, ``n_shingles``, ``set_key`` (null for an empty set or too few words), ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, hashes, bounds in word_slices(batch.column("text")):
                sets = shingle_sets(hashes, bounds, words)
                counts = np.diff(bounds)
                full = [i for i, s in enumerate(sets) if len(s) and counts[i] >= least_words]
                keys, marks = [None] * len(sets), [None] * len(sets)
                if full:
                    found = band_keys(super_minhash([sets[i] for i in full], bands * rows), bands)
                    for i, mark in zip(full, found):
                        keys[i], marks[i] = set_key(sets[i]), mark
                part = batch.slice(at, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in ids], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.binary()), pa.array(marks, pa.list_(pa.int64()))],
                    names=[*ids, "n_shingles", "set_key", "bands"])

    schema = T.StructType([units.schema[c] for c in ids] + [
        T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])
    return units.select(*ids, "text").mapInArrow(sign, schema)


def _sets(units: DataFrame, words: int) -> DataFrame:
    """Per text: ``set_key`` and its whole sorted set as packed 64-bit values."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, bounds in word_slices(batch.column("text")):
                sets = [s for s in shingle_sets(hashes, bounds, words) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_key(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_key", "items"])

    return units.select("text").mapInArrow(read, "set_key binary, items binary")


def _possibly_listed(units: DataFrame, listed: DataFrame, ids: Sequence[str], count: int) -> DataFrame:
    """The rows of ``units`` whose ids may be among the ``count`` rows of ``listed``.

    A blocked Bloom filter with one 64-bit word per block. Its size is bounded;
    past the bound it only passes more rows, never fewer.
    """
    blocks = min(max(count // KEYS_PER_WORD, 1), MOST_FILTER_WORDS)
    block = F.pmod(F.xxhash64(*ids), F.lit(blocks))
    bits = F.lit(0).cast("long")
    for i in range(4):
        place = F.pmod(F.shiftright(F.xxhash64(F.lit(1), *ids), 6 * i), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    words = listed.groupBy(block.alias("_block")).agg(F.bit_or(bits).alias("_word"))
    return (units.withColumn("_block", block).join(F.broadcast(words), "_block")
            .filter(F.col("_word").bitwiseAND(bits) == bits).select(*units.columns))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose sets reach ``percent`` Jaccard similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_items"), batch.column("b_items")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("set_key").alias("src"), F.col("items").alias("a_items"))
    b = sets.select(F.col("set_key").alias("dst"), F.col("items").alias("b_items"))
    return pairs.join(b, "dst").join(a, "src").select("src", "dst", "a_items", "b_items").mapInArrow(
        compare, "src binary, dst binary")


def _linked_apart(sharing: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between components, among the classes that share a pivot.

    ``sharing`` has set_key and its pivots. The classes outside their pivot's
    component are dealt to blocks, and so are all classes that share the pivot;
    each pair of blocks is one group of rows, whatever the size of the whole.
    """
    placed = sharing.select("pivot", "set_key").distinct().join(groups, "set_key")
    own = groups.select(F.col("set_key").alias("pivot"), F.col("group").alias("pivot_group"))
    placed = materialize(placed.join(own, "pivot").withColumn("apart", F.col("group") != F.col("pivot_group")), "placed")
    sizes = placed.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.count_if("apart").alias("n_apart"))
    # With one class beside the pivot there is no pair left to compare.
    sizes = sizes.filter("n > 2 and n_apart > 0").select(
        "pivot", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("n_apart") / BLOCK).alias("blocks_apart"))
    placed = placed.filter("set_key != pivot").join(sizes, "pivot").withColumn("hash", F.xxhash64("set_key"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks_apart") - 1)).alias("x")
    every_apart = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("y")
    rows = placed.select("pivot", "set_key", "group", F.lit(False).alias("apart"), every, F.pmod("hash", "blocks").alias("y")).union(
        placed.filter("apart").select("pivot", "set_key", "group", F.lit(True), F.pmod("hash", "blocks_apart"), every_apart))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        apart, rest = block[block["apart"]], block[~block["apart"]]
        found = []
        if len(apart) and len(rest):
            items = [np.frombuffer(x, dtype=np.uint64) for x in apart["items"]]
            counts = np.array([len(x) for x in items])
            joined, owner = np.concatenate(items), np.repeat(np.arange(len(items)), counts)
            order = np.argsort(joined, kind="stable")
            joined, owner = joined[order], owner[order]
            keys, homes, seen = apart["set_key"].tolist(), apart["group"].tolist(), set()
            for key, home, packed in zip(rest["set_key"], rest["group"], rest["items"]):
                own_items = np.frombuffer(packed, dtype=np.uint64)
                low, high = np.searchsorted(joined, own_items, "left"), np.searchsorted(joined, own_items, "right")
                width = high - low
                at = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
                both = np.bincount(owner[at], minlength=len(keys))
                for i in np.flatnonzero(100 * both >= percent * (counts + len(own_items) - both)).tolist():
                    if homes[i] != home and (home, i) not in seen:
                        seen.add((home, i))
                        found.append((key, keys[i]))
        return pd.DataFrame(found, columns=["src", "dst"])

    return rows.join(sets, "set_key").groupBy("pivot", "x", "y").applyInPandas(compare, "src binary, dst binary").distinct()


def near_copy_groups(units: DataFrame, ids: Sequence[str], words: int = 5, percent: int = 80,
                     least_words: int = 1, bands: int = 25, rows: int = 5) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles are alike.

    ``units`` has the columns ``ids`` and ``text``; other columns are ignored.
    Returns one row per input row: ids, ``n_shingles`` (size of the set) and
    ``group``, a binary key shared by all texts that links connect. ``group``
    is null for texts without words (null, empty, blank) or with fewer than
    ``least_words``; those are linked with nothing. Repeated rows and null ids
    are kept. An empty table gives an empty table.
    """
    signed = materialize(_signed(units, ids, words, least_words, bands, rows), "signatures")
    classes = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(*ids)).alias("first"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    members = classes.select(F.explode("bands").alias("bucket"), "set_key", "n", "first")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = materialize(members.join(shared, "bucket"), "buckets")
    # The text that copies were made from meets the most others, so it is the best to compare with.
    met = materialize(members.groupBy("set_key").agg(F.sum("size").alias("met")), "met")
    pivots = members.select("bucket", "set_key").join(met, "set_key").groupBy("bucket").agg(
        F.max(F.struct("met", "set_key"))["set_key"].alias("pivot"))
    pivots = materialize(pivots, "pivots")
    # A pair can only reach the threshold if the smaller set has that share of the larger.
    near_size = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    sizes = members.select(F.col("set_key").alias("pivot"), F.col("n").alias("m")).distinct()
    pairs = (members.select("bucket", "set_key", "n").join(pivots, "bucket").filter("set_key != pivot")
             .select("pivot", "set_key", "n").distinct().join(sizes, "pivot").filter(near_size)
             .select(F.col("pivot").alias("src"), F.col("set_key").alias("dst")))
    # Most texts share no bucket: the filter drops them before the join shuffles texts.
    # A semi join would be moved below the filter, and shuffle them all.
    listed = members.select("first.*").distinct()
    possible = _possibly_listed(units.select(*ids, "text"), listed, ids, met.count())
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ids]
    texts = listed.select(*[F.col(c).alias(f"_{c}") for c in ids])
    sets = materialize(_sets(possible.join(texts, same), words)
                       .dropDuplicates(["set_key"]), "shingle-sets")
    links = materialize(_linked(pairs, sets, percent), "links")
    groups = materialize(_components(members, links), "groups")
    more = materialize(_linked_apart(members.select("bucket", "set_key").join(pivots, "bucket"), groups, sets, percent), "links")
    if not more.isEmpty():
        # Only the components that the new links join are labelled anew.
        ends = groups.withColumnRenamed("set_key", "src").join(more, "src").select(F.col("group").alias("low"), "dst").join(
            groups.withColumnRenamed("set_key", "dst"), "dst").select(F.col("low").alias("src"), F.col("group").alias("dst"))
        joined = connected_components(ends).select(F.col("node").alias("group"), "component")
        groups = groups.join(joined, "group", "left").select("set_key", F.coalesce("component", "group").alias("group"))
    return (signed.drop("bands").join(groups, "set_key", "left")
            .select(*ids, "n_shingles", F.coalesce("group", "set_key").alias("group")))


def _components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``set_key`` and ``group`` (smallest key reachable) of every class that shares a bucket."""
    own = members.select("set_key").distinct()
    found = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("group"))
    return own.join(found, "set_key", "left").select("set_key", F.coalesce("group", "set_key").alias("group"))
