"""Column profiles of awkward column types, built by the test."""

from __future__ import annotations

from tablewright.operators.profile import approx_column_profile, column_profile


def test_maps_count_as_equal_whatever_their_entry_order(spark):
    df = spark.createDataFrame([({"a": 1, "b": 2},), ({"b": 2, "a": 1},), ({"a": 1},), (None,)], "m map<string,int>")
    (exact,) = column_profile(df).collect()
    (approx,) = approx_column_profile(df).collect()
    assert (exact["rows"], exact["nulls"], exact["distinct_values"]) == (4, 1, 2)
    assert approx["approx_distinct"] == 2


def test_empty_strings_are_values_not_nulls(spark):
    df = spark.createDataFrame([("",), ("",), ("x",), (None,)], "s string")
    (exact,) = column_profile(df).collect()
    (approx,) = approx_column_profile(df).collect()
    assert (exact["nulls"], exact["empties"], exact["distinct_values"], exact["min_length"]) == (1, 2, 2, 0)
    assert approx["approx_distinct"] == 2
