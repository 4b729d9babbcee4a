"""Snapshots and table comparison on small hand-made tables."""

from __future__ import annotations

import datetime

import pytest

from tablewright.operators.diff import (
    compare_by_key,
    diff_by_key,
    diff_cells,
    diff_counts,
    positional_diff,
    schema_compare,
    snapshot_check,
)
from tablewright.sources.snapshots import (
    SnapshotLocationInUse,
    SnapshotNotFound,
    read_snapshot,
    write_snapshot,
)

SCHEMA = "id long, name string, score double, at timestamp_ntz"
ROWS = [
    (1, "a", 1.0, datetime.datetime(2024, 1, 1, 12, 0, 0)),
    (2, "b", None, datetime.datetime(2024, 1, 2, 0, 0, 0, 500000)),
    (3, None, float("nan"), None),
    (4, "d ", 4.0, datetime.datetime(2024, 1, 4)),
]


def table(spark, rows=ROWS, schema=SCHEMA, parts=1):
    return spark.createDataFrame(rows, schema).repartition(parts)


def status(df):
    return df.collect()[0]["status"]


def test_missing_snapshot_is_created_then_matched(spark, workdir):
    loc = f"{workdir}/snap"
    with pytest.raises(SnapshotNotFound):
        read_snapshot(spark, loc)
    first = snapshot_check(table(spark), loc, ["id"]).collect()[0]
    assert (first["status"], first["rows_new"], first["rows_stored"]) == ("created", 4, 0)
    assert status(snapshot_check(table(spark, parts=3), loc, ["id"])) == "matched"


def test_write_replaces_previous_snapshot(spark, workdir):
    loc = f"{workdir}/snap"
    write_snapshot(table(spark), loc)
    again = write_snapshot(table(spark, ROWS[:1]), loc)
    assert again.count() == 1
    assert read_snapshot(spark, loc).count() == 1


def test_write_refuses_data_it_did_not_write(spark, workdir):
    loc = f"{workdir}/plain"
    table(spark).write.parquet(loc)
    with pytest.raises(SnapshotLocationInUse):
        write_snapshot(table(spark, ROWS[:1]), loc)
    assert read_snapshot(spark, loc).count() == 4


def test_changes_are_found(spark):
    old = table(spark)
    changed = [(1, "a", 2.0, ROWS[0][3]), (2, "b", 0.0, ROWS[1][3]), ROWS[2], (4, "d", 4.0, ROWS[3][3])]
    new = table(spark, changed)
    counts = {r["column_name"]: r["changed"] for r in diff_counts(new, old, ["id"]).collect()}
    assert counts == {"name": 1, "score": 2, "at": 0}
    cells = sorted((r["id"], r["column_name"], r["new_value"], r["stored_value"])
                   for r in diff_cells(new, old, ["id"]).collect())
    assert cells == [(1, "score", "2.0", "1.0"), (2, "score", "0.0", None), (4, "name", "d", "d ")]
    assert status(compare_by_key(new, old, ["id"])) == "different"


def test_null_change_is_a_difference(spark):
    new = table(spark, [(1, None, 1.0, ROWS[0][3])] + ROWS[1:])
    summary = compare_by_key(new, table(spark), ["id"]).collect()[0]
    assert (summary["status"], summary["cells_changed"]) == ("different", 1)


def test_added_removed_and_empty_tables(spark):
    new = table(spark, ROWS[1:] + [(9, "z", 9.0, None)])
    by_key = sorted((r["id"], r["change"], list(r["columns"])) for r in diff_by_key(new, table(spark), ["id"]).collect())
    assert by_key == [(1, "removed", []), (9, "added", [])]
    empty = table(spark, [])
    assert status(compare_by_key(empty, table(spark), ["id"])) == "different"


def test_removed_and_added_columns(spark):
    old = table(spark)
    assert status(compare_by_key(old.drop("name"), old, ["id"])) == "different"
    assert status(compare_by_key(old.withColumn("extra", old.id), old, ["id"])) == "different"
    rows = {r["column_name"]: r["status"] for r in schema_compare(old.drop("name").withColumn("x", old.id), old).collect()}
    assert rows == {"id": "same", "name": "removed", "score": "same", "at": "same", "x": "added"}


def test_positional_diff_pairs_sorted_rows(spark):
    old = table(spark)
    same = positional_diff(table(spark, list(reversed(ROWS)), parts=2), old, ["id"]).collect()[0]
    assert (same["status"], same["unpaired"], same["cells_changed"]) == ("matched", 0, 0)
    shifted = positional_diff(table(spark, [(0, "new", 0.0, None)] + ROWS), old, ["id"]).collect()[0]
    assert shifted["unpaired"] == 1 and shifted["cells_changed"] > 0
    typed = positional_diff(old.withColumn("score", old.score.cast("string")), old, ["id"]).collect()[0]
    assert list(typed["columns_missing"]) == ["score"] and list(typed["columns_added"]) == ["score"]


def test_one_changed_cell_is_always_found(spark):
    old = table(spark)
    for i, row in enumerate(ROWS):
        changed = list(ROWS)
        changed[i] = (row[0], (row[1] or "") + "!", row[2], row[3])
        assert sum(r["changed"] for r in diff_counts(table(spark, changed), old, ["id"]).collect()) == 1


def test_maps_compare_by_entries(spark):
    schema = "id long, m map<string,int>"
    a = spark.createDataFrame([(1, {"x": 1, "y": 2})], schema)
    b = spark.createDataFrame([(1, {"y": 2, "x": 1})], schema)
    c = spark.createDataFrame([(1, {"x": 1})], schema)
    assert status(compare_by_key(a, b, ["id"])) == "matched"
    assert status(compare_by_key(a, c, ["id"])) == "different"


def test_nested_maps_compare_by_entries(spark):
    schema = "id long, s struct<m: map<string,int>, n: int>, a array<map<string,string>>"
    a = spark.createDataFrame([(1, ({"x": 1, "y": 2}, 1), [{"p": "q", "r": "s"}]), (2, None, None)], schema)
    b = spark.createDataFrame([(1, ({"y": 2, "x": 1}, 1), [{"r": "s", "p": "q"}]), (2, None, None)], schema)
    c = spark.createDataFrame([(1, ({"x": 1, "y": 3}, 1), [{"r": "s", "p": "q"}]), (2, None, [])], schema)
    assert status(compare_by_key(a, b, ["id"])) == "matched"
    counts = {r["column_name"]: r["changed"] for r in diff_counts(c, a, ["id"]).collect()}
    assert counts == {"s": 1, "a": 1}


def test_a_user_column_named_index_is_compared(spark):
    old = table(spark).withColumnRenamed("score", "index")
    new = table(spark, [(1, "a", 9.0, ROWS[0][3])] + ROWS[1:]).withColumnRenamed("score", "index")
    assert status(compare_by_key(new, old, ["id"])) == "different"
    assert positional_diff(new, old, ["id"]).first()["cells_changed"] == 1


def test_alignment_needs_a_key(spark, workdir):
    with pytest.raises(ValueError, match="empty"):
        compare_by_key(table(spark), table(spark), [])
    with pytest.raises(ValueError, match="empty"):
        positional_diff(table(spark), table(spark), [])
    with pytest.raises(ValueError, match="empty"):
        snapshot_check(table(spark), f"{workdir}/snap-without-key", [])
    with pytest.raises(SnapshotNotFound):
        read_snapshot(spark, f"{workdir}/snap-without-key")


def test_positional_diff_with_unique_keys_agrees(spark):
    old = table(spark)
    cases = [table(spark, list(reversed(ROWS)), parts=2), table(spark, [(0, "new", 0.0, None)] + ROWS),
             table(spark, ROWS[1:]), table(spark, [])]
    for new in cases:
        general = positional_diff(new, old, ["id"]).collect()
        keyed = positional_diff(new, old, ["id"], unique_keys=True).collect()
        assert general == keyed
