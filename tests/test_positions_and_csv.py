"""Dense positions under any partitioning, grouped exact quantiles, and the
fixed-schema CSV readers on odd lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.indexing import align_by_position, dense_positions, pair_with_previous
from tablewright.operators.stats import exact_quantiles
from tablewright.sources.csv import FLOWER_SCHEMA, parse_lines, read_csv_files, read_csv_typed, write_csv


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 5, None if i % 7 == 0 else f"s{i % 3}", float(i % 4)) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, s string, x double")
    order = ["a", "s", "x"]
    one = sorted(map(tuple, dense_positions(df.repartition(1), order).collect()))
    many = sorted(map(tuple, dense_positions(df.repartition(9, "x"), order).collect()))
    assert one == many
    assert [r[0] for r in one] == list(range(200))
    # Nulls sort first, so the first rows have a = 0 and s null.
    assert one[0][1:3] == (0, None)


def test_grouped_positions_restart_per_group(spark):
    df = spark.createDataFrame([("hot", float(i)) for i in range(50)] + [("cold", 1.0), ("cold", 0.0)],
                               "g string, v double").repartition(4)
    got = {(r["g"], r["v"]): r["p"] for r in dense_positions(df, ["v"], group=["g"], position="p").collect()}
    assert got[("hot", 0.0)] == 0 and got[("hot", 49.0)] == 49
    assert got[("cold", 0.0)] == 0 and got[("cold", 1.0)] == 1


def test_exact_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 10]] + [("b", 5.0), ("c", None)],
                               "g string, v double")
    got = {r["g"]: (r["n"], r["q1"], r["q3"]) for r in
           exact_quantiles(df, "g", "v", [0.25, 0.75], ["q1", "q3"]).collect()}
    assert got == {"a": (5, 2.0, 4.0), "b": (1, 5.0, 5.0)}


def test_align_keeps_rows_without_partner(spark):
    left = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    right = spark.createDataFrame([(1,), (5,)], "k long")
    got = sorted(tuple(r) for r in align_by_position(left, right, ["k"]).collect())
    assert got == [(0, 1, 1), (1, 2, 5), (2, 3, None)]


LINES = [
    ("5.1,3.5,1.4,0.2,Iris-setosa", (5.1, 3.5, 1.4, 0.2, "Iris-setosa")),
    ("petal_length,petal_width,sepal_length,sepal_width,species", (None, None, None, None, "species")),
    ("5.1,1,5,1.4,0.2,Iris-setosa", (5.1, 1.0, 5.0, 1.4, "0.2")),
    ("NA,?,5.1cm,nan,Iris-virginica", (None, None, None, None, "Iris-virginica")),
    ("-,,1e1,.5,", (None, None, 10.0, 0.5, None)),
    ('6.0,3.0,4.8,2.3,"Iris-versicolor"', (6.0, 3.0, 4.8, 2.3, "Iris-versicolor")),
    ("6.0,3.0,4.8,2.3,Iris-virginica ", (6.0, 3.0, 4.8, 2.3, "Iris-virginica ")),
    ("4.9,2.8,1.4,0.3", (4.9, 2.8, 1.4, 0.3, None)),
    (" 4.9,2.8,1.4,0.3,x", (None, 2.8, 1.4, 0.3, "x")),
]


def test_parse_lines_binds_fields_by_position(spark):
    # Made-up delivered lines, a header, bad numbers and an empty line among them.
    lines = [(i, text) for i, (text, _) in enumerate(LINES)] + [(len(LINES), "")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r["line_no"]: tuple(r)[1:] for r in parse_lines(df, FLOWER_SCHEMA, "line", keep=("line_no",)).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(LINES)}


def test_csv_files_read_like_lines(spark, workdir):
    folder = f"{workdir}/files"
    spark.createDataFrame([(text,) for text, _ in LINES] + [("",)], "value string").coalesce(2).write.text(folder)
    got = sorted(map(tuple, read_csv_files(spark, folder).collect()), key=repr)
    assert got == sorted((expected for _, expected in LINES), key=repr)


def test_typed_csv_round_trip_keeps_values_and_types(spark, workdir):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType()),
    ])
    # Made-up rows with commas, quotes, line breaks and edge white space in text.
    rows = [(1, "plain", 1, 1.5), (2, "a, b", -2, -0.25), (3, 'say "hi"', 0, 1e300), (4, "two\nlines", None, None),
            (5, "  padded  ", 7, 0.1), (6, None, 3, 2.0)]
    df = spark.createDataFrame(rows, schema)
    back = read_csv_typed(spark, write_csv(df, f"{workdir}/csv"), schema)
    assert back.schema == schema
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_scan_keeps_one_row_per_non_empty_line(spark, data_root, scale):
    from tablewright.plans import jobs

    lines = spark.read.parquet(f"{data_root}/{scale}/flower_lines.parquet")
    assert jobs.csv_scan(spark, f"{data_root}/{scale}").count() == lines.filter(F.col("line") != "").count()


def test_pair_with_previous_matches_lag_for_a_hot_group(spark):
    rows = [("hot", i, f"v{i % 4}") for i in range(300)] + [("cold", 5, "a"), ("cold", 9, None), ("lone", 1, "x")]
    df = spark.createDataFrame(rows, "g string, r int, v string").repartition(7)
    got = sorted(tuple(r) for r in pair_with_previous(df, ["g"], ["r"]).collect())
    expected = []
    for g in ("hot", "cold", "lone"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        expected += [(g, b[1], b[2], a[1], a[2]) for a, b in zip(mine, mine[1:])]
    assert got == sorted(expected)


def test_null_group_is_a_group_of_its_own(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 3.0), (None, 4.0), (None, 10.0)], "g string, v double")
    got = sorted((r["g"] or "", r["p"]) for r in dense_positions(df, ["v"], group=["g"], position="p").collect())
    assert got == [("", 0), ("", 1), ("", 2), ("a", 0), ("a", 1)]
    q = {r["g"]: r["p50"] for r in exact_quantiles(df, "g", "v", [0.5], ["p50"]).collect()}
    assert q == {"a": 1.5, None: 4.0}


def test_quotes_inside_quoted_fields(spark):
    # Made-up lines in the feed's format, with the quoting that has to be read.
    cases = [('"1\\",2,3,4,x', "x"), ('1,2,3,4,"a""b"', 'a"b'), ('1,2,3,4,a"b,c"d', 'a"b,c"d'), ('1,2,3,4,"x" ', '"x" '),
             ('1,2,3,4,"x,y"', "x,y"), ('1,2,3,4,"x,y', '"x,y'), ('1,2,3,4,""', None), ('1,2,3,4,"', '"'), (",,,,x", "x")]
    lines = spark.createDataFrame([(line,) for line, _ in cases], "line string").coalesce(1)
    assert [r["species"] for r in parse_lines(lines).collect()] == [species for _, species in cases]


def test_text_round_trip_keeps_line_breaks_and_empty_strings(spark, workdir):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    rows = [("one\rtwo", ""), ("x", None), (None, "line\nbreak"), ("", 'q"q'), ("\u0001", "NULL")]
    folder = write_csv(spark.createDataFrame(rows, schema).coalesce(1), f"{workdir}/csv")
    assert sorted(map(tuple, read_csv_typed(spark, folder, schema).collect()), key=repr) == sorted(rows, key=repr)


def test_long_decimals_keep_their_digits(spark):
    schema = T.StructType([T.StructField("a", T.DecimalType(22, 2))])
    lines = spark.createDataFrame([("123456789012345678.91",)], "line string")
    assert str(parse_lines(lines, schema).first()["a"]) == "123456789012345678.91"
