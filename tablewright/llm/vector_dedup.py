"""Near-duplicate vectors by iterative quantisation and multi-index tables.

Vectors are turned into binary codes: projected on their principal axes and
rotated so that the signs lose as little as possible (the rotation and the
codes are improved in turn). The codes are cut into chunks, one table per
chunk, with as many tables as the wanted recall needs at the threshold; further
rotations supply more bits. Vectors that share a chunk are compared by their
original values. A pair counts in the first table that both share, so nothing
is counted twice, and only counts and the links that hold a group together
leave a task.

Equal vectors are compared once, as one vector with a number of copies: the
copies of a common vector never meet each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.clustering import connected_components
from tablewright.sources.scratch import materialize

SAMPLE = 10_000  # vectors that the rotation is fitted on
BLOCK = 1_000  # vectors compared with each other in one group of rows
MISSED = 0.002  # share of pairs at the threshold that no table may bring together
MOST_TABLES = 8  # times as many tables as vectors around the origin need


def usable_vector(vector: Column | str) -> Column:
    """Not null, not all zero, and without null, infinite or NaN components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def packed_vector(vector: Column | str) -> Column:
    return F.transform(vector, lambda x: x.cast("double"))


def fit_codes(centred: np.ndarray, bits: int, seed: int = 0, rounds: int = 30) -> np.ndarray:
    """A matrix that maps vectors like the given ones to ``bits`` sign bits."""
    rng = np.random.RandomState(seed)
    size = centred.shape[1]
    # Principal axes from the small square matrix, whatever the size of the sample.
    axes = np.linalg.eigh(centred.T @ centred)[1]
    seen, out = centred @ axes, []
    while sum(m.shape[1] for m in out) < bits:
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(seen @ turn >= 0, 1.0, -1.0).T @ seen)
            turn = (left @ right).T
        out.append(axes @ turn)
    return np.hstack(out)[:, :bits]


def table_plan(count: int, cosine: float, sample: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Bits of a chunk, number of tables, and the centre to subtract, for
    ``count`` vectors like the unit vectors of ``sample``.

    Seen from the centre, a pair is at a wider angle the nearer it lies, so
    vectors with much in common need more tables. Where that takes more than
    ``MOST_TABLES`` times as many, the angle from the origin is used.
    """
    chunk = int(min(max(round(math.log2(max(count, 1) / 64)), 4), 24))
    agree = (1 - math.acos(cosine) / math.pi) ** chunk
    plain = math.ceil(math.log(MISSED) / math.log(1 - agree))
    centre = sample.mean(axis=0)
    square = np.maximum(((sample - centre) ** 2).sum(axis=1), 1e-12)
    agree = (1 - np.arccos(np.clip(1 - (1 - cosine) / square, -1, 1)) / math.pi) ** chunk
    for tables in range(plain, MOST_TABLES * plain + 1):
        if ((1 - agree) ** tables).mean() <= MISSED:
            return chunk, tables, centre
    return chunk, plain, np.zeros_like(centre)


def _groups(linked: np.ndarray) -> Iterator[np.ndarray]:
    """Connected sets of two or more of a symmetric boolean matrix."""
    left = linked.any(axis=1)
    while left.any():
        inside = np.zeros(len(left), dtype=bool)
        edge = inside.copy()
        edge[left.argmax()] = True
        while edge.any():
            inside |= edge
            edge = linked[edge].any(axis=0) & ~inside
        left &= ~inside
        yield np.flatnonzero(inside)


def vector_components(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per vector of ``embeddings`` (vec_id, embedding; other columns
    are ignored): vec_id, ``n_links`` (other vectors at ``cosine`` or more),
    ``component_id`` (smallest vec_id that links reach, its own included) and
    ``kept`` (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components link with
    nothing. Vectors of different length never link. Repeated rows are vectors
    of their own. A null vec_id never names a component that holds another id,
    and is not kept there. An empty table gives an empty table.
    """
    vector = F.when(usable_vector("embedding"), packed_vector("embedding"))
    rows = materialize(embeddings.select(F.monotonically_increasing_id().alias("row"), "vec_id", vector.alias("vector"))
                       .withColumns({"sum1": F.xxhash64("vector"), "sum2": F.xxhash64(F.lit(1), "vector")}), "vectors")
    # Two checksums, 128 bits together, stand for a vector wherever its copies are counted or found again.
    sums = ["sum1", "sum2"]
    distinct = materialize(rows.filter("vector is not null").groupBy(*sums).agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"), F.first("vector").alias("vector")), "distinct-vectors")
    none = F.lit(0).cast("long")
    alone = rows.filter("vector is null").select("vec_id", none.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = None
    for size, count in distinct.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect():
        found = _compared(distinct.filter(F.size("vector") == size), count, cosine)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return alone
    counts = links.groupBy("row").agg(F.sum("n").alias("n"))
    pairs = links.filter("root != row").select(F.col("row").alias("src"), F.col("root").alias("dst"))
    groups = connected_components(pairs).withColumnRenamed("node", "row")
    placed = materialize(
        distinct.drop("vector").join(counts, "row", "left").join(groups, "row", "left")
        .select(*sums, "least_id", F.coalesce("component", "row").alias("component"),
                (F.col("copies") - 1 + F.coalesce("n", none)).alias("n_links")), "vector-groups")
    first = materialize(placed.groupBy("component").agg(F.min("least_id").alias("component_id")), "vector-groups")
    placed = materialize(placed.join(first, "component").select(*sums, "n_links", "component_id"), "vector-groups")
    own = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())
    return (rows.filter("vector is not null").select("vec_id", *sums).join(placed, sums)
            .select("vec_id", "n_links", "component_id", own.alias("kept")).unionByName(alone))


def _compared(vectors: DataFrame, count: int, cosine: float) -> DataFrame:
    """``row``, ``n`` (copies of other vectors linked in one place) and ``root`` (a linked vector of its group there)."""
    sample = vectors.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = np.stack(sample.to_list())
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    chunk, tables, centre = table_plan(count, cosine, sample)
    matrix = fit_codes(sample - centre, chunk * tables)
    weights = 1 << np.arange(chunk)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            bits = ((unit - centre) @ matrix >= 0).reshape(len(unit), tables, chunk)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("copies"), pa.array([u.tobytes() for u in unit], pa.binary()), pa.array(list((bits @ weights).astype(np.int32)), pa.list_(pa.int32()))],
                names=["row", "copies", "unit", "keys"])

    coded = materialize(vectors.select("row", "copies", "vector").mapInArrow(encode, "row long, copies long, unit binary, keys array<int>"), "vector-codes")
    placed = coded.select("row", F.posexplode("keys").alias("table", "key"))
    buckets = placed.groupBy("table", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Each block of a bucket meets each other one, and itself, in a group of its own.
    mine = F.pmod(F.xxhash64("row"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = (coded.select("row", "copies", "unit", "keys", F.posexplode("keys").alias("table", "key")).join(buckets, ["table", "key"])
             .select("row", "copies", "unit", "keys", "table", "key", mine.alias("mine"), other)
             .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        unit = np.frombuffer(b"".join(group["unit"]), dtype=np.float64).reshape(len(group), -1)
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        side = group["mine"].to_numpy()
        if group["low"].iloc[0] != group["high"].iloc[0]:
            linked &= side[:, None] != side[None, :]
        if not linked.any():
            return pd.DataFrame({"row": [], "n": [], "root": []})
        row = group["row"].to_numpy()
        root = np.full(len(row), -1)
        for inside in _groups(linked):
            root[inside] = row[inside].min()
        keys = np.stack(group["keys"].to_list())
        for earlier in range(int(group["table"].iloc[0])):  # counted there already
            linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
        out = pd.DataFrame({"row": row, "n": (linked.astype(float) @ group["copies"].to_numpy(float)).astype(np.int64), "root": root})
        return out[out["root"] >= 0]

    return materialize(dealt.groupBy("table", "key", "low", "high").applyInPandas(compare, "row long, n long, root long"), "vector-links")
