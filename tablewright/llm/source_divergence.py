"""Compares how sources word their texts: which are alike, and which terms set one apart.

Per language, a term's smoothed share of a source's words is compared with its
share in every other source and in the whole language. The distance of two
sources is the sum of these differences over all terms in use.

1. Terms are counted per language and source inside the tasks that read the
   texts, so only counts are shuffled. Terms of few documents are left out.
2. The counts of a language form a matrix of sources by terms, cut into blocks
   of terms that one task can hold. Each block becomes a quadtree: a square
   without any count is a leaf, other squares are cut in ``SPLIT`` times
   ``SPLIT`` parts, down to small leaves.
3. The tree is walked for pairs of squares that cover the same terms. Where
   both are empty, every term has the same difference, so one multiplication
   prices the whole square; only leaves with counts are compared term by term.

Shares are whole parts of ``PARTS``, and every sum is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.scratch import materialize

PARTS = 1_000_000_000
SMOOTHING = 5
SPLIT = 4
LEAF = 32  # sources and terms of the smallest squares
STRIP = LEAF * SPLIT**2  # sources and terms of the largest squares
HELD_TERMS = 500_000  # counts kept in a task before they are passed on
BLOCK_COUNTS = 400_000  # counts of a language in one block, about

_TERM_BYTES = bytes(b if chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(0x80)) + bytes(range(0x80, 0x100))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source."""
    places: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(*place, term, n, in_documents[term]) for place, (total, in_documents) in places.items() for term, n in total.items()]
        lang, source, term, n, documents = zip(*rows) if rows else ([], [], [], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(documents, pa.int64())], names=["lang", "source", "term", "n", "documents"])

    held = 0
    for batch in batches:
        for lang, source, text in zip(*[batch.column(c).to_pylist() for c in ("lang", "source", "text")]):
            terms = text.encode("utf-8", "replace").translate(_TERM_BYTES).split()
            total, in_documents = places.setdefault((lang, source), (Counter(), Counter()))
            held -= len(total)
            # A source without terms must be known too.
            total.update(terms or [b""])
            in_documents.update(set(terms))
            held += len(total)
            if held > HELD_TERMS:
                yield counted()
                places.clear()
                held = 0
    yield counted()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (count + 5) / (total + 5 * terms)), in decimals that hold every product."""
    whole = (F.lit(PARTS).cast("decimal(10, 0)") * (count + SMOOTHING).cast("decimal(20, 0)"))
    return F.call_function("div", whole, (total + SMOOTHING * terms).cast("decimal(20, 0)")) + 1


def _pair_sums(shares: np.ndarray, empty: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Sum of absolute differences for each two rows of ``shares`` (sources by
    terms). ``counted`` marks the counts that are not 0; elsewhere a row has
    its share in ``empty``. Only pairs of a row with a later one are filled."""
    rows, terms = shares.shape
    filled = {LEAF: np.logical_or.reduceat(np.logical_or.reduceat(counted, np.arange(0, rows, LEAF)), np.arange(0, terms, LEAF), axis=1)}
    size = LEAF
    while size < STRIP:
        part, size = filled[size], size * SPLIT
        filled[size] = np.logical_or.reduceat(np.logical_or.reduceat(part, np.arange(0, part.shape[0], SPLIT)), np.arange(0, part.shape[1], SPLIT), axis=1)
    sums = np.zeros((rows, rows), dtype=np.int64)
    squares = [(i, j, k, STRIP) for i in range(0, rows, STRIP) for j in range(i, rows, STRIP) for k in range(0, terms, STRIP)]
    while squares:
        i, j, k, size = squares.pop()
        first, second = slice(i, min(i + size, rows)), slice(j, min(j + size, rows))
        width = min(k + size, terms) - k
        if not filled[size][i // size, k // size] and not filled[size][j // size, k // size]:
            sums[first, second] += width * np.abs(empty[first, None] - empty[None, second])
        elif size == LEAF:
            sums[first, second] += np.abs(shares[first, None, k : k + width] - shares[None, second, k : k + width]).sum(axis=2)
        else:
            step = size // SPLIT
            squares += [(a, b, c, step) for a in range(i, first.stop, step) for b in range(j, second.stop, step) if b >= a
                        for c in range(k, k + width, step)]
    return sums


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    """Sums over one block's terms for each two sources of a language."""
    base = block[block["term"].isna()].sort_values("source")
    cells = block[block["term"].notna()]
    sources, empty = base["source"].to_numpy(), base["share"].to_numpy(dtype=np.int64)
    row = np.searchsorted(sources, cells["source"].to_numpy()) if len(cells) else np.zeros(0, dtype=np.int64)
    column, names = pd.factorize(cells["term"])
    share = cells["share"].to_numpy(dtype=np.int64)
    # Terms that the same sources use lie side by side, so that the rest are large empty squares.
    least = np.full(len(names), len(sources))
    np.minimum.at(least, column, row)
    place = np.empty(len(names), dtype=np.int64)
    place[np.lexsort((least, np.bincount(column, minlength=len(names))))] = np.arange(len(names))
    order = np.argsort(place[column], kind="stable")
    row, column, share = row[order], place[column][order], share[order]
    sums = np.zeros((len(sources), len(sources)), dtype=np.int64)
    for start in range(0, len(names), STRIP):
        width = min(STRIP, len(names) - start)
        a, b = np.searchsorted(column, [start, start + width])
        counted = np.zeros((len(sources), width), dtype=bool)
        counted[row[a:b], column[a:b] - start] = True
        shares = np.repeat(empty[:, None], width, axis=1)
        shares[row[a:b], column[a:b] - start] = share[a:b]
        sums += _pair_sums(shares, empty, counted)
    first, second = np.triu_indices(len(sources), 1)
    return pd.DataFrame({"lang": block["lang"].iloc[0] if len(block) else None, "source": sources[first], "item": sources[second],
                         "value": sums[first, second]})


def source_divergence(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank (from 1, by falling value, then item).

    Part ``pair`` has a row per other source of the language with the summed
    difference. Part ``term`` has the ``top_terms`` terms that the source uses
    most beyond the language's share. Terms in fewer than ``least_documents``
    documents of a language are left out.

    Null text, lang and source count as empty. Sources without terms take
    part, with equal shares for all terms. Repeated rows count as often as they
    stand; other columns are not read.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = materialize(counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    used = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    used = used.filter(F.col("documents") >= least_documents).drop("documents")
    kept = materialize(counts.filter("term != ''").drop("documents").join(used, ["lang", "term"]), "kept-terms")

    # One row per source and language: few, as the result holds a row for each two of them.
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    widths = used.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = counts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(widths, "lang", "left").na.fill(0)
    blocks = F.ceil(F.sum("cells").over(Window.partitionBy("lang")) / BLOCK_COUNTS)
    groups = materialize(groups.withColumn("blocks", F.greatest(F.lit(1).cast("long"), blocks)), "source-sizes")

    cells = kept.join(groups.drop("cells"), ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    # A language without terms in use has shares of nothing; its sources do not differ.
    without = F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(0)
    empty = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"), without.alias("share"))
    pairs = (cells.select("lang", block.alias("block"), "source", "term", "share").unionByName(empty)
             .groupBy("lang", "block").applyInPandas(_compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.array(F.struct(F.col("source"), F.col("item")), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", "value", F.explode(both).alias("way")).select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    more = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).filter("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rank = F.row_number().over(by_value).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).filter(F.col("rank") <= top_terms))
