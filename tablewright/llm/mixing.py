"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of tokens. A document is taken as many whole
times as its source's ratio of target to size says; the fraction left is its
inclusion probability. The cube method turns these probabilities into choices:
it moves them along directions that change neither the expected tokens nor the
expected number of documents of their source, until one of the documents in
hand is surely in or out, and goes on with the next. Only two or three
documents of a block stay open; the open ones of many blocks form new blocks,
and the few that are left at the end land, with some short ones, on the choice
whose words come nearest to the target.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.columns import numbered_names
from tablewright.sources.scratch import materialize

BLOCK = 4_000  # documents balanced together
MOST_TIMES = 3  # no source is repeated more often
LANDING = 64  # documents that may be settled anew at the end
CLOSE = 0.002  # distance from a total that is near enough
REACH = 1 << 20
_NEAR = 1e-9


def token_count(text: Column | str) -> Column:
    """Number of words of a text: runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def flight(chance: np.ndarray, balance: np.ndarray, seed: int = 0) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 while ``balance.T @ chance`` stays.

    ``balance`` has one row per document and one column per total. At most as
    many entries as there are columns stay strictly between 0 and 1.
    """
    chance = chance.astype(float).copy()
    open_ = [i for i in np.flatnonzero((chance > _NEAR) & (chance < 1 - _NEAR)).tolist()]
    width = balance.shape[1] + 1
    hand, rest = open_[:width], open_[width:][::-1]
    draws = iter(np.random.RandomState(seed).random_sample(len(open_) + 1).tolist())
    while len(hand) == width:
        p = chance[hand]
        move = np.cross(*balance[hand].T) if width == 3 else np.zeros(width)
        if not np.abs(move).max() > 0:  # more totals, or documents of one size
            move = np.linalg.svd(balance[hand].T)[2][-1]
        move = move / np.abs(move).max()
        move[np.abs(move) < 1e-12] = 0
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(move > 0, (1 - p) / move, np.where(move < 0, -p / move, np.inf)).min()
            down = np.where(move > 0, p / move, np.where(move < 0, (p - 1) / move, np.inf)).min()
        # The shorter way is the likelier one, so every probability is met on average.
        p = p + up * move if next(draws) * (up + down) < down else p - down * move
        p[p < _NEAR] = 0
        p[p > 1 - _NEAR] = 1
        chance[hand] = p
        hand = [i for i, v in zip(hand, p.tolist()) if 0 < v < 1]
        while rest and len(hand) < width:
            hand.append(rest.pop())
    return chance


def _nearest(sizes: np.ndarray, least: np.ndarray, most: np.ndarray, goal: float) -> np.ndarray:
    """How often to take each document, between ``least`` and ``most`` times, so
    that the words come nearest to ``goal``.

    The totals within reach are the bits of one long number. Where that would
    have millions of bits, words are counted in larger units.
    """
    want = goal - float(sizes @ least)
    if want <= 0:
        return least.copy()
    unit = max(1.0, want / REACH)
    steps, copies, want = np.rint(sizes / unit).astype(int).tolist(), (most - least).tolist(), int(round(want / unit))
    bits = (1 << (2 * want + 2)) - 1
    reach = [1]
    for step, n in zip(steps, copies):
        totals = reach[-1]
        for _ in range(n if step <= 2 * want + 1 else 0):
            totals |= totals << step & bits
        reach.append(totals)
    below = (reach[-1] & (1 << want + 1) - 1).bit_length() - 1
    above = reach[-1] >> want + 1
    above = want + (above & -above).bit_length() if above else 2 * want + 2
    total, times = below if want - below <= above - want else above, least.copy()
    for i in reversed(range(len(steps))):
        extra = next(t for t in range(copies[i] + 1) if t * steps[i] <= total and reach[i] >> total - t * steps[i] & 1)
        times[i] += extra
        total -= extra * steps[i]
    return times


def landing(chance: np.ndarray, sizes: np.ndarray, goal: float, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Settle the few open documents so that the words taken come near ``goal``.

    Where the open ones alone cannot, the shortest others (the last rows) are
    settled anew with them, first in or out, then from ``least`` to ``most``
    times. The choice nearest to the goal wins; of equal ones the first.
    """
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    order = np.concatenate((open_, np.setdiff1d(np.arange(len(chance)), open_)[::-1]))
    start = np.rint(chance).astype(int)
    best, off = start, np.inf
    for n, repeat in ((len(open_), False), (LANDING // 4, False), (LANDING, False), (LANDING, True)):
        hand, times = order[:n], start.copy()
        times[hand] = 0
        low, high = (least[hand], most[hand]) if repeat else (np.zeros(len(hand), int), np.ones(len(hand), int))
        times[hand] = _nearest(sizes[hand], low, high, goal - float(sizes @ times))
        now = abs(float(sizes @ times) - goal)
        if now < off:
            best, off = times, now
        if off <= CLOSE * goal:
            break
    return best


def source_targets(sizes: DataFrame, weights: list[int], most_times: int = MOST_TIMES) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, documents, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size by weight, but none gets more than ``most_times`` its size;
    the excess is shared again by weight. The table has one row per source, and
    only such rows are brought together.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of limit to weight. Up to some place
    # all get their limit, and from there on the rest is shared by weight.
    limit = F.col("source_size") * F.lit(float(most_times))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(0, Window.unboundedFollowing)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    levels = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit).withColumn("level", level)
    free = F.col("level") * F.col("weight") <= F.col("limit")
    first_free = F.min(F.struct(F.when(free, 0).otherwise(1), F.col("limit") / F.col("weight"), "level")).over(whole)["level"]
    return levels.select("source", "documents", "source_size",
                         F.least(F.col("limit"), first_free * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, weights: list[int], most_times: int = MOST_TIMES) -> DataFrame:
    """How often the mix takes each document: doc_id, source, ``size`` (words),
    ``source_size``, ``target`` (of its source, in words), ``times``.

    ``documents`` has doc_id, text and source; other columns are ignored. A
    null text has size 0 and a null source is a source of its own. Repeated
    rows are sampled one by one and alike rows are interchangeable. The choice
    depends on the rows alone, so reruns agree. An empty table gives an empty
    table.
    """
    sized = documents.select("doc_id", "source", token_count("text").alias("size"))
    # Alike rows become one unit with a count: no doc_id, however common, fills a block.
    units = materialize(sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum("rows").alias("documents"), F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = source_targets(sizes, weights, most_times)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = F.round(ratio * F.col("rows"), 9)
    targets = targets.withColumnRenamed("source", "_source")
    placed = units.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "rows", "documents", "source_size", "target",
        F.floor(wanted).alias("sure"), (wanted - F.floor(wanted)).alias("chance"))
    placed = materialize(placed, "mix-chances")
    # A unit is taken ``sure`` times plus what is settled, which may go below 0.
    room = [(-F.least("sure", F.lit(most_times))).cast("long").alias("least"),
            F.least(F.lit(most_times), F.lit(most_times) * F.col("rows") - F.col("sure")).cast("long").alias("most")]
    settled = _settle(placed.select("doc_id", "source", "size", "chance", *room))
    taken = placed.join(
        settled.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "taken"),
        F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
    total = F.col("sure") + F.coalesce("taken", F.lit(0))
    # One row per row again; the times are spread evenly over alike rows. Two
    # steps, so that no single row is blown up into a huge array.
    chunk = 10_000
    rows = taken.select("doc_id", "source", "size", "source_size", "target", "rows", total.alias("total"),
                        F.explode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(chunk))).alias("low")).select(
        "*", F.explode(F.sequence("low", F.least(F.col("low") + chunk, "rows") - 1)).alias("i"))
    times = F.floor(F.col("total") / F.col("rows")) + (F.col("i") < F.col("total") % F.col("rows")).cast("long")
    return rows.select("doc_id", "source", "size", "source_size", "target", times.alias("times"))


def mixed_documents(documents: DataFrame, weights: list[int], most_times: int = MOST_TIMES) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, with
    all its columns. Where several rows share doc_id, source and size, their
    joint number is dealt to them at random."""
    alike = mix_sources(documents, weights, most_times).groupBy(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size")).agg(F.avg("times").alias("_times"))
    names = numbered_names(documents, "doc_id", "text", "source")
    sized = documents.toDF(*names).withColumn("_words", token_count("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size"))
    extra = F.rand(7) < F.col("_times") - F.floor("_times")
    times = (F.floor("_times") + extra.cast("long")).cast("int")
    return (sized.join(alike.filter("_times > 0"), same)
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), times))).select(*names).toDF(*documents.columns))


def _balancer(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The flight over one block, and the landing where no more blocks follow."""

    def balance(block: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: those still open at the end are then short.
        block = block.sort_values(["size", "mark", "doc_id"], ascending=[False, True, True], kind="stable", ignore_index=True)
        totals = np.column_stack((block["size"].to_numpy(float), np.ones(len(block))))
        chance = flight(block["chance"].to_numpy(), totals, int(block["mark"][0]) % 2**32)
        if last:
            sizes = block["size"].to_numpy()
            chance = landing(chance, sizes, float(sizes @ block["chance"].to_numpy()), block["least"].to_numpy(), block["most"].to_numpy())
        block["chance"] = chance.astype(float)
        return block[["doc_id", "source", "size", "chance", "least", "most"]]

    return balance


def _settle(chances: DataFrame) -> DataFrame:
    """``taken`` of each unit with a chance strictly between 0 and 1: 0 or 1,
    at the landing also another number from ``least`` to ``most``."""
    keys = ["doc_id", "source", "size"]
    left, done, level = chances.filter("chance > 0 and chance < 1"), [], 0
    while True:
        groups = left.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        last = groups.filter(F.col("n") > BLOCK).isEmpty()

        blocks = left.join(groups.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        mark = F.xxhash64("doc_id", "size", F.lit(level))
        blocks = blocks.select(*keys, "chance", "least", "most", mark.alias("mark"), F.pmod(mark, F.ceil(F.col("n") / F.lit(BLOCK))).alias("block"))
        out = materialize(blocks.groupBy("source", "block").applyInPandas(
            _balancer(last), "doc_id long, source string, size long, chance double, least long, most long"), "mix-flight")
        done.append(out.filter(F.lit(last) | (F.col("chance") == 0) | (F.col("chance") == 1)).select(*keys, F.col("chance").cast("long").alias("taken")))
        if last:
            break
        left, level = out.filter("chance > 0 and chance < 1"), level + 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole
