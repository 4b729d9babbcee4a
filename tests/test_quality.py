"""Declared checks, the gate and the report on small hand-made tables."""

from __future__ import annotations

import pytest


def flags(spark, values):
    return spark.createDataFrame([(v,) for v in values], "flag string")


def test_row_filter_literals_survive_quotes_and_backslashes(spark):
    from pyspark.sql import functions as F

    from tablewright.plans.flowers import sql_string

    values = ["Iris-setosa", "it's", "back\\slash", "q'\\'x"]
    got = [spark.range(1).select(F.expr(sql_string(v))).first()[0] for v in values]
    assert got == values
