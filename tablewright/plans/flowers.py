"""The flower-measurement feed: parse delivered CSV lines, filter and verify.

The feed arrives as headerless CSV files. ``flowers_from_lines`` parses a table
of delivered lines (file name, line number, line text) with the fixed schema;
``read_csv_files`` in ``tablewright.sources.csv`` does the same for files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.quality import allowed_values_check, quality_gate
from tablewright.operators.relational import exclude_value
from tablewright.sources.csv import FLOWER_SCHEMA, line_fields, parse_lines, typed_fields
from tablewright.sources.feeds import FeedTable
from tablewright.sources.scratch import materialize

LINE_KEY = ["file_name", "line_no"]

MEASUREMENTS = ("petal_length", "petal_width", "sepal_length", "sepal_width")
SPECIES = ("Iris-setosa", "Iris-versicolor", "Iris-virginica")
FILTERED_SPECIES = "Iris-setosa"
REMAINING_SPECIES = ("Iris-versicolor", "Iris-virginica")


def flowers_from_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse delivered lines into flower rows (one per non-empty line)."""
    return parse_lines(lines, FLOWER_SCHEMA, "line", keep=keep)


def remaining_species_check(row_filter: str | None = None):
    """Error-level check that only the two remaining species occur."""
    return allowed_values_check(
        107, "species", REMAINING_SPECIES, level="Error", row_filter=row_filter,
        description="after the filter only two species remain",
    )


def filter_and_verify(flowers: DataFrame, drop: str = FILTERED_SPECIES) -> DataFrame:
    """Drop one species, then stop unless only the two others remain.

    Returns the kept rows unchanged, or raises ``QualityGateError`` with the
    failed-check report before any row is returned.
    """
    kept = exclude_value(flowers, "species", drop)
    return quality_gate(kept, [remaining_species_check()])


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def gate_with_row_filter(flowers: DataFrame, drop: str = FILTERED_SPECIES) -> DataFrame:
    """Run the species check on the rows a filter would keep, but return all
    rows (the dropped species included) when it passes."""
    check = remaining_species_check(row_filter=f"species <> {sql_string(drop)}")
    return quality_gate(flowers, [check])


def _faults(n_fields: Column) -> Column:
    """Why a parsed line breaks the feed's schema; empty for a sound line."""
    missing = [F.when(F.col(m).isNull(), F.lit(f"{m} is no number")) for m in MEASUREMENTS]
    species = (F.when(F.col("species").isNull(), F.lit("species is missing"))
               .when(~F.col("species").isin(*SPECIES), F.lit("species is unknown")))
    count = F.when(n_fields != len(FLOWER_SCHEMA), F.concat(F.lit(f"{len(FLOWER_SCHEMA)} fields expected, found "), n_fields.cast("string")))
    return F.filter(F.array(count, *missing, species), lambda r: r.isNotNull())


def load_feed(lines: DataFrame, root: str) -> FeedTable:
    """Load delivered flower lines into the feed table at ``root``.

    The table holds file_name, line_no and the five declared columns, none of
    them null, with one of the known species. Every other line that is not
    empty, headers included, goes to quarantine untouched, with all its
    ``reasons``. Loading a file again changes nothing, and a line that comes
    again in good order leaves the quarantine.
    """
    feed = FeedTable(lines.sparkSession, root, LINE_KEY)
    split = lines.filter("line != ''").select(*LINE_KEY, "line", line_fields(F.col("line")).alias("_tw_fields"))
    typed = split.select(*LINE_KEY, "line", F.size("_tw_fields").alias("_tw_count"), *typed_fields(F.col("_tw_fields")))
    reasoned = typed.withColumn("reasons", _faults(F.col("_tw_count"))).drop("_tw_count")
    # Stored, as a filter on the reasons would otherwise split every line again for each field it tests.
    judged = materialize(reasoned.withColumn("line", F.when(F.size("reasons") > 0, F.col("line"))), "feed-lines")
    feed.load(judged.filter("size(reasons) = 0").select(*LINE_KEY, *FLOWER_SCHEMA.names),
              judged.filter("size(reasons) > 0").select(*LINE_KEY, "line", "reasons"))
    return feed
