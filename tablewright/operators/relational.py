"""Row filters, column drops, key reductions and null-safe equi-joins.

Reductions use aggregates with partial (map-side) aggregation, so a hot key
is combined inside each task before the shuffle and never gathers its rows
in one place. ``join_null_safe`` joins on keys the way grouping treats them,
null equal to null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` is not null and differs from ``value``.

    The comparison is exact (case and white space count). A null value is
    dropped too, as in SQL three-valued logic. Pushed down to Parquet scans.
    """
    c = F.col(column)
    return df.filter(c.isNotNull() & (c != F.lit(value)))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; a name that is absent is ignored."""
    return df.drop(*list(names))


def latest_per_key(df: DataFrame, key: str | list[str], order: str | list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value(s).

    One shuffle on the key with partial (map-side) aggregation, instead of a
    window that would sort every row of a key together. Each column is its own
    ``max_by``, so columns that later steps do not use are pruned from the
    aggregate and never read; rows that tie on the key and the order columns
    must therefore be identical (or interchangeable), as repeated deliveries
    of one revision are.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    ordering: Column = F.struct(*[F.col(c) for c in orders]) if len(orders) > 1 else F.col(orders[0])
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(*[F.max_by(F.col(f"`{c}`"), ordering).alias(c) for c in rest])
    return picked.select(*[F.col(f"`{c}`") for c in df.columns])


def count_copies(df: DataFrame, columns: list[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal nulls) with its number of copies.

    Grouping compares nulls as equal, so this is a multiset view of the table.
    A value repeated a third of the table long is combined map-side.
    """
    cols = columns or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def repeated_rows(df: DataFrame, report: list[str], name: str = "copies") -> DataFrame:
    """Rows that occur at least twice (all columns equal, nulls equal), with
    their count; only the ``report`` columns are returned."""
    counted = count_copies(df, df.columns, name)
    return counted.filter(F.col(name) > 1).select(*report, name)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, as grouping treats them.

    Spark plans ``<=>`` conditions as ordinary equi-join keys, so this joins
    exactly like ``left.join(right, keys)`` except that null keys match. The
    result keeps ``left``'s key columns and ``right``'s other columns.
    """
    renamed = {k: f"_tw_right_{k}" for k in keys}
    r = right.select(*[F.col(f"`{k}`").alias(renamed[k]) for k in keys],
                     *[F.col(f"`{c}`") for c in right.columns if c not in keys])
    cond = [left[f"`{k}`"].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())
