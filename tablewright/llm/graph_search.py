"""Nearest neighbours with a navigable small-world graph per shard.

Distinct vectors are dealt to shards of bounded size; equal ones would link
with each other only and cut off the rest. Each shard gets a hierarchical
graph: every vector is linked with near ones in different directions, a few
vectors also on sparser levels above. A search walks down from the top level
and keeps the best ``BEAM`` vectors met on the lowest. A graph is stored as
flat arrays of neighbours in one row, so searching needs no rebuilding. Every
block of queries visits every shard, the shards' results are merged, and the
vectors found get their ids back.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.vector_dedup import packed_vector, usable_vector
from tablewright.sources.scratch import materialize

SHARD = 4_000  # vectors of a graph
LINKS = 12  # neighbours of a vector; twice as many on the lowest level
BUILD_BEAM = 48
BLOCK = 32  # vectors measured together while a graph is built
BEAM = 160
QUERIES = 2_000  # queries of a block
PARTS = 256  # parts that the copies of a vector are thinned in


class Graph:
    """``links[level]`` has one row of neighbours per vector, filled up with -1."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray], top: int):
        self.vectors, self.links, self.top = vectors, links, top
        self.squares = np.einsum("ij,ij->i", vectors, vectors)

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        n = len(vectors)
        levels = np.minimum(-np.log(1 - np.random.RandomState(n).random_sample(n)) / np.log(LINKS), 8).astype(int)
        graph = cls(vectors, [np.full((n, 2 * LINKS if i == 0 else LINKS), -1, dtype=np.int32) for i in range(levels.max() + 1)], 0)
        height = levels[0]
        for i in range(1, n):
            if i % BLOCK == 1:  # a shard is small, so one product costs less than many small steps for each vector
                new, met = slice(i, i + BLOCK), slice(i + BLOCK)
                block = graph.squares[new, None] + graph.squares[met] - 2 * vectors[new] @ vectors[met].T
            apart = block[(i - 1) % BLOCK].tolist()
            at = [graph.top]
            for level in range(height, -1, -1):
                found = graph._walk(lambda at: [apart[v] for v in at], at, level, BUILD_BEAM if level <= levels[i] else 1)
                at = [v for _, v in found]
                if level <= levels[i]:
                    # The product blurs distances between near copies, so those found are measured again.
                    chosen = graph._spread(sorted(zip(graph._far(vectors[i], at), at)), LINKS)
                    graph.links[level][i, : len(chosen)] = chosen
                    for other in chosen:
                        graph._link(other, i, level)
            if levels[i] > height:
                height, graph.top = levels[i], i
        return graph

    def _far(self, query: np.ndarray, at: list[int]) -> list[float]:
        apart = self.vectors.take(at, axis=0) - query
        return np.einsum("ij,ij->i", apart, apart).tolist()

    def _walk(self, far: Callable[[list[int]], list[float]], start: list[int], level: int, beam: int) -> list[tuple[float, int]]:
        """The ``beam`` nearest vectors met on a level, nearest first; ``far`` measures vectors."""
        links = self.links[level]
        seen = {-1, *start}
        queue = list(zip(far(start), start))
        heapq.heapify(queue)
        best = [(-d, v) for d, v in queue]
        heapq.heapify(best)
        while queue:
            distance, at = heapq.heappop(queue)
            if len(best) >= beam and distance > -best[0][0]:
                break
            fresh = [v for v in links[at].tolist() if v not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for d, v in zip(far(fresh), fresh):
                if len(best) < beam:
                    heapq.heappush(best, (-d, v))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, v))
                else:
                    continue
                heapq.heappush(queue, (d, v))
        return sorted((-d, v) for d, v in best)[:beam]

    def _spread(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Near vectors in different directions first, then the nearest others."""
        if len(found) <= most:
            return [v for _, v in found]
        at = [v for _, v in found]
        near, square = self.vectors.take(at, axis=0), self.squares.take(at)
        between = square[:, None] + square[None, :] - 2 * near @ near.T
        blocks = between < np.array([d for d, _ in found])
        blocked = np.zeros(len(at), dtype=bool)
        chosen = []
        for i in range(len(at)):
            if not blocked[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                blocked |= blocks[i]
        rest = sorted(set(range(len(at))).difference(chosen))
        return [at[i] for i in (chosen + rest)[:most]]

    def _link(self, at: int, new: int, level: int) -> None:
        row = self.links[level][at]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        others = [*row.tolist(), new]
        found = sorted(zip(self._far(self.vectors[at], others), others))
        row[:] = self._spread(found, len(row))

    def search(self, query: np.ndarray, count: int, beam: int = BEAM) -> list[int]:
        far = partial(self._far, query)
        at = [self.top]
        for level in range(len(self.links) - 1, 0, -1):
            at = [v for _, v in self._walk(far, at, level, 1)]
        return [v for _, v in self._walk(far, at, 0, max(beam, count))][:count]


def _smallest_ids(rows: DataFrame, most: int) -> DataFrame:
    """``vector`` and ``ids``, the ``most`` smallest vec_id of each distinct vector.

    Copies are thinned in parts first, so no task gets all copies of a common vector.
    """
    ids = F.slice(F.sort_array(F.collect_set("vec_id")), 1, most)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(PARTS))
    thinned = rows.groupBy("vector", part.alias("part")).agg(ids.alias("ids")).select("vector", F.explode("ids").alias("vec_id"))
    return thinned.groupBy("vector").agg(ids.alias("ids"))


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` vectors nearest to each query that the graphs find.

    Both tables have vec_id and embedding; other columns are ignored. A query
    never finds a row with its own vec_id. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score`` (Euclidean distance of the original vectors),
    ties to the smaller vec_id. Vectors that are null, zero or hold null or
    non-finite components take no part, and neither do null ids. Vectors of
    different length never meet. Repeated rows are found, and ask, once.
    """
    own = ["vec_id", packed_vector("embedding").alias("vector")]
    usable = usable_vector("embedding") & F.col("vec_id").isNotNull()
    rows = embeddings.filter(usable).select(*own)
    # A query excludes one id at most and ties go to the smaller one, so ``count + 1`` ids of a vector are enough.
    vectors = materialize(_smallest_ids(rows, count + 1).withColumn("size", F.size("vector")), "vectors")
    sizes = vectors.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("shards"))
    dealt = vectors.join(sizes, "size").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards"))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("first", kind="stable")
        shard = shard.iloc[np.random.RandomState(1).permutation(len(shard))]
        ids, values = shard["ids"].to_list(), np.stack(shard["vector"].to_list())
        graph = Graph.build(values)
        return pd.DataFrame({"size": [shard["size"].iloc[0]], "shard": [shard["shard"].iloc[0]], "ids": [ids],
                             "values": [values.tobytes()], "links": [[level.tobytes() for level in graph.links]], "top": [graph.top]})

    # One row per length of vector; a graph is much work for few bytes, so graphs are spread on purpose.
    graphs = sum(row["shards"] for row in sizes.collect())
    spread = dealt.select("size", "shard", F.col("ids")[0].alias("first"), "ids", "vector").repartition(min(max(2 * graphs, 1), 10_000), "size", "shard")
    index = materialize(spread.groupBy("size", "shard").applyInPandas(
        build, "size int, shard long, ids array<array<long>>, values binary, links array<binary>, top long"), "graphs")
    asked = queries.filter(usable).select(*own).distinct().withColumn("size", F.size("vector"))
    amount = asked.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / QUERIES).alias("blocks"))
    blocks = (asked.join(amount, "size").groupBy("size", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"))
              .agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("queries")))
    visits = (blocks.join(sizes, "size")
              .select("size", "query_ids", "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
              .join(index, ["size", "shard"]))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                copies = np.array([len(x) for x in row.ids])
                ids, begin = np.concatenate(list(row.ids)), np.cumsum(copies) - copies
                values = np.frombuffer(row.values, dtype=np.float64).reshape(len(copies), -1)
                links = [np.frombuffer(level, dtype=np.int32).reshape(len(copies), -1) for level in row.links]
                graph, out = Graph(values, links, row.top), []
                for query_id, query in zip(row.query_ids, row.queries):
                    # All that the beam holds, as rows of the query's own id don't count.
                    at = np.array(graph.search(query, max(BEAM, count + 1)), dtype=int)
                    far = np.repeat(np.sqrt(((values[at] - query) ** 2).sum(axis=1)), copies[at])
                    found = np.concatenate([ids[begin[i] : begin[i] + copies[i]] for i in at])
                    far, found = far[found != query_id], found[found != query_id]
                    best = np.lexsort((found, far))[:count]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": found[best], "score": far[best]}))
                if out:
                    yield pd.concat(out)

    found = visits.repartition("shard", F.xxhash64("query_ids")).select("ids", "values", "links", "top", "query_ids", "queries").mapInPandas(
        visit, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
