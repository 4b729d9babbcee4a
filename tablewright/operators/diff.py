"""Compare a table with a stored copy: schemas, rows and cells.

Every comparison is one join plus one aggregate, whatever the number of
columns: per-column mismatch counters are computed side by side instead of
one filtered count (one job) per column.

Cells compare exactly and null-safely: null equals null, null differs from any
value, NaN equals NaN, and text compares with case and white space. Maps,
which Spark cannot compare, are compared as their sorted entry lists.

Keyed comparisons require the key to identify one row on each side (reduce a
table first, for example to its newest revision per key); rows that share a
key would each be paired with every partner. An empty key is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.indexing import paired_positions
from tablewright.sources.snapshots import SnapshotNotFound, read_snapshot, write_snapshot

_NEW = "_tw_new"
_OLD = "_tw_old"


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def _types(df: DataFrame) -> dict[str, str]:
    return {f.name: type_name(f.dataType) for f in df.schema.fields}


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def comparable(c: Column, dt: T.DataType) -> Column:
    """An orderable, comparable form of a value of type ``dt``: every map,
    at any depth, becomes its entries sorted by key and value."""
    if not _has_map(dt):
        return c
    if isinstance(dt, T.MapType):
        entries = F.transform(
            F.map_entries(c),
            lambda e: F.struct(
                comparable(e["key"], dt.keyType).alias("key"), comparable(e["value"], dt.valueType).alias("value")
            ),
        )
        return F.array_sort(entries)
    if isinstance(dt, T.ArrayType):
        return F.transform(c, lambda x: comparable(x, dt.elementType))
    fields = [comparable(c[f.name], f.dataType).alias(f.name) for f in dt.fields]
    return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def differs(a: Column, b: Column, dt: T.DataType) -> Column:
    """True when two cells differ null-safely."""
    return ~comparable(a, dt).eqNullSafe(comparable(b, dt))


def as_text(c: Column) -> Column:
    """Cell value as text for reports; null stays null. Timestamps print as
    ``YYYY-MM-DD HH:MM:SS`` with a fraction only when it is not zero."""
    return c.cast("string")


def schema_compare(new: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per column name on either side: column_name, new_type,
    stored_type, status (``same``, ``type_changed``, ``added``, ``removed``).
    Names compare exactly; order and nullability are ignored. Built from the
    two schemas only -- no data is read."""
    nt, st = _types(new), _types(stored)
    rows = []
    for name in sorted(set(nt) | set(st)):
        a, b = nt.get(name), st.get(name)
        if a is None:
            status = "removed"
        elif b is None:
            status = "added"
        elif a == b:
            status = "same"
        else:
            status = "type_changed"
        rows.append((name, a, b, status))
    schema = "column_name string, new_type string, stored_type string, status string"
    return new.sparkSession.createDataFrame(rows, schema)


def common_columns(new: DataFrame, stored: DataFrame, exclude: list[str] = ()) -> list[str]:
    """Columns present on both sides with the same type, in the stored order."""
    nt = _types(new)
    return [
        f.name for f in stored.schema.fields
        if f.name in nt and nt[f.name] == type_name(f.dataType) and f.name not in exclude
    ]


def _require_columns(names: list[str], what: str) -> None:
    if not names:
        raise ValueError(f"{what} is empty; rows can only be aligned on at least one column")


def join_on_key(new: DataFrame, stored: DataFrame, key: list[str], how: str,
                columns: list[str] | None = None) -> DataFrame:
    """Join two tables on ``key``; each side's ``columns`` (all by default) are
    kept as one struct (``_tw_new`` / ``_tw_old``) so their names never
    collide. The struct is never null for a row that exists, so a null struct
    marks a key missing on that side. Carrying only the compared columns keeps
    other (possibly long) columns out of the shuffle."""
    _require_columns(list(key), "the key")
    ncols = new.columns if columns is None else columns
    scols = stored.columns if columns is None else columns
    n = new.select(*key, F.struct(*[F.col(f"`{c}`") for c in ncols]).alias(_NEW))
    s = stored.select(*key, F.struct(*[F.col(f"`{c}`") for c in scols]).alias(_OLD))
    return n.join(s, on=key, how=how)


def _cell_diffs(stored: DataFrame, columns: list[str]) -> list[tuple[str, Column, T.DataType]]:
    types = {f.name: f.dataType for f in stored.schema.fields}
    return [
        (c, differs(F.col(_NEW)[c], F.col(_OLD)[c], types[c]), types[c]) for c in columns
    ]


def diff_cells(new: DataFrame, stored: DataFrame, key: list[str],
               columns: list[str] | None = None) -> DataFrame:
    """Every differing cell of rows present on both sides, aligned by ``key``:
    key columns, column_name, new_value, stored_value (values as text)."""
    cols = columns or common_columns(new, stored, exclude=key)
    joined = join_on_key(new, stored, key, "inner", cols)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                as_text(F.col(_NEW)[c]).alias("new_value"),
                as_text(F.col(_OLD)[c]).alias("stored_value"),
                d.alias("_differs"),
            )
            for c, d, _ in _cell_diffs(stored, cols)
        ]
    )
    changed = F.filter(cells, lambda x: x["_differs"])
    return (
        joined.select(*key, F.inline(changed))
        .drop("_differs")
    )


def diff_counts(new: DataFrame, stored: DataFrame, key: list[str],
                columns: list[str] | None = None) -> DataFrame:
    """Per compared column, the number of keys on both sides whose values
    differ; zero counts included. One join and one aggregate."""
    cols = columns or common_columns(new, stored, exclude=key)
    joined = join_on_key(new, stored, key, "inner", cols)
    counts = joined.agg(
        *[F.count_if(d).alias(f"d{i}") for i, (_, d, _) in enumerate(_cell_diffs(stored, cols))]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("changed"))
          for i, c in enumerate(cols)]
    )
    return counts.select(F.inline(pairs))


def diff_by_key(new: DataFrame, stored: DataFrame, key: list[str],
                columns: list[str] | None = None) -> DataFrame:
    """One row per key that differs: change (``added``, ``removed``,
    ``changed``) and the differing column names (stored order) for a change."""
    cols = columns or common_columns(new, stored, exclude=key)
    joined = join_on_key(new, stored, key, "full_outer", cols)
    flags = F.array(*[F.when(d, F.lit(c)) for c, d, _ in _cell_diffs(stored, cols)])
    changed_cols = F.filter(flags, lambda x: x.isNotNull())
    change = (
        F.when(F.col(_OLD).isNull(), F.lit("added"))
        .when(F.col(_NEW).isNull(), F.lit("removed"))
        .when(F.size(changed_cols) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return (
        joined.select(
            *key,
            change.alias("change"),
            F.when(change == "changed", changed_cols).otherwise(empty).alias("columns"),
        )
        .filter(F.col("change").isNotNull())
    )


def key_change_counts(new: DataFrame, stored: DataFrame, key: list[str],
                      columns: list[str] | None = None) -> DataFrame:
    """Counts of a keyed diff: one row per item -- ``removed``, ``added`` and
    each compared column with its number of differing keys."""
    cols = columns or common_columns(new, stored, exclude=key)
    joined = join_on_key(new, stored, key, "full_outer", cols)
    both = F.col(_NEW).isNotNull() & F.col(_OLD).isNotNull()
    counts = joined.agg(
        F.count_if(F.col(_NEW).isNull()).alias("removed"),
        F.count_if(F.col(_OLD).isNull()).alias("added"),
        *[F.count_if(both & d).alias(f"d{i}") for i, (_, d, _) in enumerate(_cell_diffs(stored, cols))],
    )
    items = [F.struct(F.lit("removed").alias("item"), F.col("removed").alias("count")),
             F.struct(F.lit("added").alias("item"), F.col("added").alias("count"))]
    items += [F.struct(F.lit(c).alias("item"), F.col(f"d{i}").alias("count")) for i, c in enumerate(cols)]
    return counts.select(F.inline(F.array(*items)))


def _text_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _same_schema(new: DataFrame, stored: DataFrame) -> bool:
    return _types(new) == _types(stored)


def compare_by_key(new: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """One summary row: status, rows_new, rows_stored, rows_added,
    rows_removed, cells_changed. Names and types are compared first (order
    ignored); values are then compared over the common non-key columns."""
    same = _same_schema(new, stored)
    cols = common_columns(new, stored, exclude=key)
    joined = join_on_key(new, stored, key, "full_outer", cols)
    both = F.col(_NEW).isNotNull() & F.col(_OLD).isNotNull()
    changed = [F.when(both & d, 1).otherwise(0) for _, d, _ in _cell_diffs(stored, cols)]
    cell_sum = sum(changed[1:], changed[0]) if changed else F.lit(0)
    totals = joined.agg(
        F.count_if(F.col(_NEW).isNotNull()).alias("rows_new"),
        F.count_if(F.col(_OLD).isNotNull()).alias("rows_stored"),
        F.count_if(F.col(_OLD).isNull()).alias("rows_added"),
        F.count_if(F.col(_NEW).isNull()).alias("rows_removed"),
        F.coalesce(F.sum(cell_sum), F.lit(0)).cast("bigint").alias("cells_changed"),
    )
    matched = (
        F.lit(same)
        & (F.col("rows_added") == 0)
        & (F.col("rows_removed") == 0)
        & (F.col("cells_changed") == 0)
    )
    return totals.select(
        F.when(matched, F.lit("matched")).otherwise(F.lit("different")).alias("status"),
        "rows_new", "rows_stored", "rows_added", "rows_removed", "cells_changed",
    )


def snapshot_check(new: DataFrame, location: str, key: list[str]) -> DataFrame:
    """Record ``new`` as the snapshot at ``location`` when none is stored
    (status ``created``); otherwise compare it with the stored snapshot by key
    (``matched`` or ``different``). Read and write errors other than a missing
    snapshot propagate. A key is required before anything is read or written."""
    _require_columns(list(key), "the key")
    spark = new.sparkSession
    try:
        stored = read_snapshot(spark, location)
    except SnapshotNotFound:
        written = write_snapshot(new, location)
        return written.agg(
            F.lit("created").alias("status"),
            F.count(F.lit(1)).alias("rows_new"),
            F.lit(0).cast("bigint").alias("rows_stored"),
            F.lit(0).cast("bigint").alias("rows_added"),
            F.lit(0).cast("bigint").alias("rows_removed"),
            F.lit(0).cast("bigint").alias("cells_changed"),
        )
    return compare_by_key(new, stored, key)


def positional_diff(new: DataFrame, stored: DataFrame, order: list[str], unique_keys: bool = False) -> DataFrame:
    """Compare two tables row by row in sorted order.

    Both sides are numbered densely in ``order`` and paired by number
    (``unique_keys``: the order columns identify a row on each side, so only
    the keys are sorted; see ``paired_positions``). One row:
    rows_new, rows_stored, unpaired, columns_missing and columns_added (names,
    sorted; a changed type counts as both), cells_changed over paired rows and
    the columns common to both (same name and type), and status.
    """
    _require_columns(list(order), "the sort order")
    nt, st = _types(new), _types(stored)
    missing = sorted(c for c in st if nt.get(c) != st[c])
    added = sorted(c for c in nt if st.get(c) != nt[c])
    cols = [c for c in stored.columns if c in nt and nt[c] == st[c]]
    # Only the order columns and the compared columns travel through the sort.
    carried = list(dict.fromkeys([*[o for o in order if isinstance(o, str)], *cols]))
    n, s = paired_positions(new.select(*carried), stored.select(*carried), order, position="_tw_pos",
                            unique_keys=unique_keys)
    joined = join_on_key(n, s, ["_tw_pos"], "full_outer", cols)
    both = F.col(_NEW).isNotNull() & F.col(_OLD).isNotNull()
    changed = [F.when(both & d, 1).otherwise(0) for _, d, _ in _cell_diffs(stored, cols)]
    cell_sum = sum(changed[1:], changed[0]) if changed else F.lit(0)
    totals = joined.agg(
        F.count_if(F.col(_NEW).isNotNull()).alias("rows_new"),
        F.count_if(F.col(_OLD).isNotNull()).alias("rows_stored"),
        F.count_if(~both).alias("unpaired"),
        F.coalesce(F.sum(cell_sum), F.lit(0)).cast("bigint").alias("cells_changed"),
    )
    status_ok = (F.col("unpaired") == 0) & (F.col("cells_changed") == 0) & F.lit(not missing and not added)
    return totals.select(
        "rows_new", "rows_stored", "unpaired",
        _text_array(missing).alias("columns_missing"),
        _text_array(added).alias("columns_added"),
        "cells_changed",
        F.when(status_ok, F.lit("matched")).otherwise(F.lit("different")).alias("status"),
    )
