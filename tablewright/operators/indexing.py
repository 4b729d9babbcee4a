"""Dense row positions in a total order, without one-partition windows.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each row gets its
partition id and its place inside the partition, the sorted rows are written
once (so the sampled range bounds cannot change between the two uses), and a
table of per-partition counts -- one row per partition and group -- gives each
partition its starting offset.

The sort ends with a row id taken before the sort. Range partitioning sends
equal sort keys to one partition, so without it a value held by a third of
the rows would be sorted and written by one task; with it the range bounds can
fall inside a run of equal keys. Rows that tie on every order key are
interchangeable, so this only decides which of them comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import join_null_safe
from tablewright.sources.scratch import materialize

_PID = "_tw_pid"
_MID = "_tw_mid"
_SEQ = "_tw_seq"


def _sort_keys(order: list[str | Column]) -> list[Column]:
    keys = []
    for o in order:
        c = F.col(o) if isinstance(o, str) else o
        keys.append(c.asc_nulls_first() if isinstance(o, str) else c)
    return keys


def dense_positions(
    df: DataFrame,
    order: list[str | Column],
    group: list[str] | None = None,
    position: str = "index",
    few_groups: bool = False,
) -> DataFrame:
    """Add ``position``: the 0-based place of each row in ``order``, counted
    separately per ``group`` when given. Positions run 0..n-1 without gaps.

    String columns in ``order`` sort ascending with nulls first, by code point.
    Rows that tie on every order key take consecutive positions in an
    unspecified order, so include enough columns to make the order total when
    the positions must be reproducible.

    The offsets table has one row per sorted partition (and group). Without
    groups, or with ``few_groups`` (the caller knows there are few), its size
    is bounded by the partition count and it is broadcast.
    """
    group = group or []
    keys = _sort_keys([*group, *order])
    staged = (
        df.withColumn(_SEQ, F.monotonically_increasing_id())
        .orderBy(*keys, F.col(_SEQ))
        .drop(_SEQ)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    staged = materialize(staged, "positions")
    sizes = staged.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first")
    )
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    if not group or few_groups:
        offsets = F.broadcast(offsets)
    joined = join_null_safe(staged, offsets, [_PID, *group])
    pos = (F.col("_offset") + F.col(_MID) - F.col("_first")).alias(position)
    return joined.select(pos, *df.columns)


def paired_positions(left: DataFrame, right: DataFrame, order: list[str],
                     position: str = "index", unique_keys: bool = False) -> tuple[DataFrame, DataFrame]:
    """Dense positions of two tables in the same ``order``, numbered separately.

    With ``unique_keys`` the caller guarantees that the ``order`` columns
    identify a row on each side: only those keys are sorted, numbered and
    stored, and each side's rows take their numbers by a join on the keys, so
    wide rows never go through the range sort. Otherwise, when both tables
    have the same columns and types they are numbered in one range sort
    grouped by side (one shuffle and one stored table instead of two), and
    else each side is numbered on its own.
    """
    side = "_tw_side"
    if unique_keys:
        keys = left.select(*order).withColumn(side, F.lit(0)).unionByName(
            right.select(*order).withColumn(side, F.lit(1))
        )
        numbered = dense_positions(keys, order, group=[side], position=position, few_groups=True)
        lp = join_null_safe(left, numbered.filter(F.col(side) == 0).drop(side), list(order))
        rp = join_null_safe(right, numbered.filter(F.col(side) == 1).drop(side), list(order))
        return lp.select(position, *left.columns), rp.select(position, *right.columns)
    if [(f.name, f.dataType) for f in left.schema.fields] != [(f.name, f.dataType) for f in right.schema.fields]:
        return (dense_positions(left, order, position=position),
                dense_positions(right, order, position=position))
    both = left.withColumn(side, F.lit(0)).unionByName(right.withColumn(side, F.lit(1)))
    numbered = dense_positions(both, order, group=[side], position=position, few_groups=True)
    return (numbered.filter(F.col(side) == 0).drop(side),
            numbered.filter(F.col(side) == 1).drop(side))


def align_by_position(left: DataFrame, right: DataFrame, order: list[str],
                      left_prefix: str = "new_", right_prefix: str = "stored_",
                      position: str = "index") -> DataFrame:
    """Number both sides densely in ``order`` and pair rows with equal numbers.

    A full outer join keeps rows without a partner; their other side is null.
    """
    lp, rp = paired_positions(left, right, order, position)
    lp = lp.select(position, *[F.col(c).alias(left_prefix + c) for c in left.columns])
    rp = rp.select(position, *[F.col(c).alias(right_prefix + c) for c in right.columns])
    return lp.join(rp, on=position, how="full_outer")


def pair_with_previous(df: DataFrame, group: list[str], order: list[str], prefix: str = "previous_") -> DataFrame:
    """Each row with the row just before it in ``order`` within its ``group``.

    Rows are numbered per group with ``dense_positions`` and row p is joined to
    row p - 1 of the same group. Unlike ``lag`` over a window partitioned by
    the group, no group is ever sorted in one task, and every join key
    (group, position) is unique, so a group holding a third of the rows is
    spread like any other. The first row of each group has no row before it
    and is left out. Returns the row's columns plus every non-group column of
    the previous row, prefixed.
    """
    pos = "_tw_pos"
    numbered = dense_positions(df, order, group=group, position=pos)
    rest = [c for c in df.columns if c not in group]
    before = numbered.select(
        *group, (F.col(pos) + 1).alias(pos), *[F.col(f"`{c}`").alias(prefix + c) for c in rest]
    )
    return numbered.join(before, on=[*group, pos], how="inner").drop(pos)
