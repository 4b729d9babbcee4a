"""How far the values of a table's groups are distributed from a stored table's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.stats import cumulative_counts
from tablewright.sources.scratch import materialize


def _value_counts(df: DataFrame, keep: list[str], numbers: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Rows per ``keep``, column and value; numbers and labels share one value type."""
    none = F.lit(None)
    cells = [(c, F.col(c), none) for c in numbers] + [(c, none, F.col(c)) for c in labels]
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), number.cast("double").alias("number"), label.cast("string").alias("label"))
                      for c, number, label in cells])
    counts = df.select(*keep, F.inline(named)).groupBy(*keep, "column_name", "number", "label").agg(F.count(F.lit(1)).alias("n"))
    value = F.when(F.col("number").isNotNull() | F.col("label").isNotNull(), F.struct("number", "label"))
    return counts.select(*keep, "column_name", value.alias("value"), "n")


def distribution_drift(df: DataFrame, stored: DataFrame, group: str, numbers: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Per ``group`` of ``df`` and column: ``rows``, ``null_share``, the stored
    table's ``stored_null_share`` and the ``distance`` between the non-null values
    of both, from 0 (alike) to 1 (nothing in common).

    For ``numbers`` it is the greatest difference between the shares of values
    at or below any number (Kolmogorov-Smirnov), for ``labels`` half the summed
    differences of the labels' shares (total variation). It is null when either
    side has no value; ``stored_null_share`` is null when nothing is stored.

    Both sides are reduced to value counts. A group's own values are enough to
    find its distance: between two of them its share stands still, so the
    difference is greatest at or just below one. Stored values are therefore
    never repeated for each group.
    """
    ours = materialize(_value_counts(df, [group], numbers, labels), "group-values")
    theirs = materialize(_value_counts(stored, [], numbers, labels), "stored-values")
    null_share = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)) / F.sum("n")
    sizes = ours.groupBy(group, "column_name").agg(F.sum("n").alias("rows"), null_share.alias("null_share"))
    stored_sizes = theirs.groupBy("column_name").agg(null_share.alias("stored_null_share"))

    known = theirs.unionByName(ours.select("column_name", "value", F.lit(0).cast("bigint").alias("n")))
    known = known.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    reference = cumulative_counts(known, "column_name", "value").select(
        "column_name", "value", F.try_divide("n", "total").alias("q"), F.try_divide("up_to", "total").alias("q_up_to"),
        F.try_divide(F.col("up_to") - F.col("n"), F.col("total")).alias("q_below"))
    shares = cumulative_counts(ours, [group, "column_name"], "value").join(reference, ["column_name", "value"])
    p, p_up_to, p_below = F.col("n") / F.col("total"), F.col("up_to") / F.col("total"), (F.col("up_to") - F.col("n")) / F.col("total")
    step = F.greatest(F.abs(p_up_to - F.col("q_up_to")), F.abs(p_below - F.col("q_below")))
    # Labels that the group lacks add the stored share that its own labels leave.
    variation = (F.sum(F.abs(p - F.col("q"))) + F.greatest(1 - F.sum("q"), F.lit(0.0))) / 2
    distances = shares.groupBy(group, "column_name").agg(F.max(step).alias("_step"), variation.alias("_variation"))
    distance = F.when(F.col("column_name").isin(*numbers), F.col("_step")).otherwise(
        F.when(F.col("_step").isNotNull(), F.col("_variation")))
    return sizes.join(stored_sizes, "column_name", "left").join(distances, [group, "column_name"], "left").select(
        group, "column_name", "rows", "null_share", "stored_null_share", distance.alias("distance"))
