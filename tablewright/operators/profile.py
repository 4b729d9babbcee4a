"""Column profiles: nulls, empty strings, distinct values and text lengths.

The exact profile counts distinct values per column with one grouped shuffle
of (column, value) pairs, with map-side combining, instead of one
``COUNT(DISTINCT)`` per column (which Spark plans as an Expand that copies
every row once per column). The cheap profile estimates distinct counts with
a mergeable Theta sketch per column: exact while a column has fewer distinct
values than the sketch's nominal size, and about 1.6% relative standard error
beyond it (``lg_nominal=12``), in one pass with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.diff import comparable


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def _value_text(c, dt: T.DataType):
    """A value as text that is equal exactly when the values are equal; maps
    at any depth are written as their sorted entries."""
    if _is_text(dt):
        return c
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):  # plain text would not tell ["a, b"] from ["a", "b"]
        return F.when(c.isNotNull(), F.to_json(F.struct(comparable(c, dt).alias("v")), {"ignoreNullFields": "false"}))
    return comparable(c, dt).cast("string")


def _basic_counts(df: DataFrame) -> DataFrame:
    """rows, nulls, empties, min_length and max_length per column, one pass."""
    items = []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if _is_text(f.dataType):
            aggs += [
                F.count_if(c == "").alias(f"e{i}"),
                F.min(F.length(c)).alias(f"lo{i}"),
                F.max(F.length(c)).alias(f"hi{i}"),
            ]
        items.append(
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                (F.col(f"e{i}") if _is_text(f.dataType) else F.lit(0).cast("bigint")).alias("empties"),
                (F.col(f"lo{i}") if _is_text(f.dataType) else F.lit(None).cast("int")).alias("min_length"),
                (F.col(f"hi{i}") if _is_text(f.dataType) else F.lit(None).cast("int")).alias("max_length"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def _as_pairs(df: DataFrame) -> DataFrame:
    """(column_name, value as text) for every non-null cell."""
    cells = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), _value_text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
            for f in df.schema.fields
        ]
    )
    return df.select(F.inline(cells)).filter(F.col("value").isNotNull())


def column_profile(df: DataFrame) -> DataFrame:
    """Exact profile: column_name, rows, nulls, empties, distinct_values,
    min_length, max_length; one row per column in table order."""
    basic = _basic_counts(df)
    distinct = (
        _as_pairs(df)
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    # One row per column on each side, a size fixed by the schema.
    return (
        basic.join(F.broadcast(distinct), on="column_name", how="left")
        .select(
            "_pos", "column_name", "rows", "nulls", "empties",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
            "min_length", "max_length",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def _sketch_input(c, dt: T.DataType):
    """The value as text for a Theta sketch. Sketches skip empty strings, so
    every value gets the same one-character prefix: distinct values stay
    distinct and the empty string is counted like any other value."""
    text = _value_text(c, dt)
    return F.concat(F.lit("v"), text)


def approx_column_profile(df: DataFrame, lg_nominal: int = 12) -> DataFrame:
    """Cheap profile: column_name, rows, nulls (exact) and approx_distinct
    (Theta sketch estimate; exact below 2**lg_nominal distinct values)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    items = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.theta_sketch_agg(_sketch_input(c, f.dataType), lg_nominal).alias(f"s{i}"))
        items.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.theta_sketch_estimate(F.col(f"s{i}")).cast("bigint").alias("approx_distinct"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*items)))


def approx_distinct(c, lg_nominal: int = 14):
    """A distinct-count estimate of a column's non-null values (Theta sketch;
    exact while small). The empty string counts as a value."""
    text = F.concat(F.lit("v"), c.cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(text, lg_nominal)).cast("bigint")
