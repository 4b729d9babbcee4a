"""Grouped statistics: summaries, exact and approximate quantiles, outliers,
and stratified samples.

Exact quantiles never gather a group's values in one task: the values are
range-partitioned and sorted by (group, value), each gets its dense position
in its group (see ``dense_positions``), and only the rows sitting at the wanted
positions are kept. A group holding a third of all rows is spread over many
range partitions like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.indexing import dense_positions
from tablewright.operators.relational import join_null_safe
from tablewright.sources.scratch import materialize


def summary_by(df: DataFrame, group: str, value: str, count_name: str = "rows") -> DataFrame:
    """Per group: the row count (``count_name``), then ``with_<value>`` (rows
    with a value) and the mean, least and greatest value (``mean_<value>``,
    ``min_<value>``, ``max_<value>``; null when the group has no value)."""
    v = F.col(value)
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count(v).alias(f"with_{value}"),
        F.avg(v).alias(f"mean_{value}"),
        F.min(v).alias(f"min_{value}"),
        F.max(v).alias(f"max_{value}"),
    )


def _groups(group: str | Sequence[str]) -> list[str]:
    return [group] if isinstance(group, str) else list(group)


def rank_values(df: DataFrame, group: str | Sequence[str], value: str, position: str = "_pos",
                few_groups: bool = False) -> DataFrame:
    """The rows with a non-null ``value``, each with its dense 0-based
    ``position`` among its group's values in ascending order. All columns are
    kept, and the ranked rows are stored once, so later uses read them back
    instead of recomputing the input. A null group value is a group."""
    return dense_positions(df.filter(F.col(value).isNotNull()), [value], group=_groups(group), position=position,
                           few_groups=few_groups)


def quantiles_of_ranked(ranked: DataFrame, group: str | Sequence[str], value: str, probabilities: Sequence[float],
                        names: Sequence[str], position: str = "_pos", few_groups: bool = False) -> DataFrame:
    """Per group of ``rank_values`` output: n and the quantiles of ``value``
    with linear interpolation (position p(n-1) from 0, interpolated between
    neighbours). Only the rows at the wanted positions are picked; a group's
    values are never gathered. ``few_groups`` says the number of groups is
    known to be small, so the table of wanted positions is broadcast."""
    groups = _groups(group)
    sizes = ranked.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    wanted = []
    for p in probabilities:
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted += [F.floor(h), F.ceil(h)]
    needed = sizes.select(*groups, "_n", F.explode(F.array_distinct(F.array(*wanted))).alias(position))
    if few_groups:
        needed = F.broadcast(needed)
    picked = join_null_safe(ranked.select(*groups, position, value), needed, [*groups, position])
    at = picked.groupBy(*groups, "_n").agg(
        F.map_from_entries(F.collect_list(F.struct(position, value))).alias("_v")
    )
    outs = []
    for p, name in zip(probabilities, names):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        vlo, vhi = F.col("_v")[lo], F.col("_v")[hi]
        outs.append((vlo + (h - lo) * (vhi - vlo)).alias(name))
    return at.select(*groups, F.col("_n").alias("n"), *outs)


def exact_quantiles(df: DataFrame, group: str | Sequence[str], value: str, probabilities: Sequence[float],
                    names: Sequence[str], few_groups: bool = False) -> DataFrame:
    """Per group, the quantiles of ``value`` with linear interpolation: sort
    the n values, take position p(n-1) from 0, interpolate between neighbours.

    Null values are ignored; groups without values have no row.
    """
    ranked = rank_values(df.select(*_groups(group), value), group, value, few_groups=few_groups)
    return quantiles_of_ranked(ranked, group, value, probabilities, names, few_groups=few_groups)


def cumulative_counts(counts: DataFrame, group: str | Sequence[str], value: str, n: str = "n") -> DataFrame:
    """A table with one row per group and distinct non-null ``value`` and its
    count ``n``, with ``up_to`` (how many values of the group are at or below it)
    and ``total`` (how many there are).

    The distinct values are sorted by range and counted up within each range; a
    table with one row per range and group gives every range its start. So a
    group with very many values is spread over many tasks, and repeats of a
    value cost nothing. Null values are left out; a null group is a group.
    """
    groups, part = _groups(group), "_tw_part"
    keys = [F.col(g).asc_nulls_first() for g in groups]
    known = counts.filter(F.col(value).isNotNull()).select(*groups, value, n)
    # Stored once, so that the sampled ranges stay the same for both uses.
    sorted_counts = materialize(known.orderBy(*keys, value).withColumn(part, F.spark_partition_id()), "value-counts")
    whole = Window.partitionBy(*groups)
    before = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sorted_counts.groupBy(part, *groups).agg(F.sum(n).alias("_size")).select(
        part, *groups, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"), F.sum("_size").over(whole).alias("total"))
    in_range = F.sum(n).over(Window.partitionBy(part, *groups).orderBy(value))
    placed = join_null_safe(sorted_counts.withColumn("_in_range", in_range), starts, [part, *groups])
    return placed.select(*groups, value, n, (F.col("_start") + F.col("_in_range")).alias("up_to"), "total")


def medians_of_counts(counts: DataFrame, group: str | Sequence[str], value: str, n: str = "n",
                      median: str = "median") -> DataFrame:
    """Per group: ``n`` (how many values there are) and their exact ``median``,
    from a table with one row per group and distinct ``value`` and its count ``n``.

    The median is the middle value, or the mean of the two middle ones. No
    group's values are gathered (see ``cumulative_counts``). Null values are left
    out; a null group is a group.
    """
    groups = _groups(group)
    placed = cumulative_counts(counts, groups, value, n)
    # The two middle places, counted from 1, are one place when the total is odd.
    middle = [F.floor((F.col("total") + k) / 2) for k in (1, 2)]
    last = F.col("up_to")
    hits = sum((F.when((place > last - F.col(n)) & (place <= last), 1).otherwise(0) for place in middle), F.lit(0))
    picked = placed.withColumn("_hits", hits).filter("_hits > 0")
    return picked.groupBy(*groups).agg(F.max("total").alias(n), (F.sum(F.col(value) * F.col("_hits")) / 2).alias(median))


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` that are values of the
    group, within a rank error of n / ``accuracy``; mergeable sketches with
    partial aggregation, so a hot group costs no more than any other."""
    v = F.col(value)
    q = F.percentile_approx(v, list(probabilities), accuracy)
    return (
        df.filter(v.isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def iqr_outliers(df: DataFrame, group: str, value: str, k: float = 1.5,
                 groups: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``value`` lies below q1 - k(q3 - q1) or above q3 + k(q3 - q1)
    of their group, with q1 and q3 attached.

    The rows are ranked and stored once; the bounds are computed from the
    stored ranking and joined back to it. ``groups``, when given, is the full
    set of values the group column can take (for example the labels of a rule
    list): the bounds table then has at most that many rows and is broadcast,
    so a group holding a third of all rows is never shuffled into one task.
    Without it the join is left to adaptive execution.
    """
    few = groups is not None
    ranked = rank_values(df, group, value, few_groups=few)
    bounds = quantiles_of_ranked(ranked, group, value, [0.25, 0.75], ["q1", "q3"], few_groups=few)
    bounds = bounds.select(*_groups(group), "q1", "q3")
    if few:
        bounds = F.broadcast(bounds)
    iqr = F.col("q3") - F.col("q1")
    v = F.col(value)
    return (
        join_null_safe(ranked.drop("_pos"), bounds, _groups(group))
        .filter((v < F.col("q1") - k * iqr) | (v > F.col("q3") + k * iqr))
    )


def hash_sample(df: DataFrame, key: Column | str, fraction: float, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    seeded 64-bit hash of its key, so the same seed gives the same sample on
    every run and under any partitioning. Applied per stratum this is a
    stratified sample with the same rate in every stratum."""
    k = F.col(key) if isinstance(key, str) else key
    unit = F.pmod(F.xxhash64(k, F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(unit < F.lit(float(fraction)))
