"""Headerless CSV with a fixed schema bound by position.

Fields are read as text first and typed afterwards by one rule for every
source (files or a table of delivered lines): a numeric field becomes a number
only when it is a plain decimal literal, and an empty field is null in every
column. Types are never inferred and a header line is data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import decimal_number

# The flower-measurement feed, bound by position. The first four names are
# historical (the sepal pair is usually listed first) and bind by position only.
FLOWER_SCHEMA = T.StructType(
    [
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("species", T.StringType()),
    ]
)

# Options for CSV that round-trips text: RFC 4180 quoting (a quote inside a
# quoted field is doubled) and no trimming of edge white space.
_ROUNDTRIP_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# One field with the comma before it: runs of other characters, and quoted
# parts, in which commas count as text. An open quote runs to the line's end.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
# A field that is one quoted text, in which a quote is written twice.
_QUOTED = r'\A"(?:[^"]++|"")*+"\z'


def line_fields(line: Column) -> Column:
    """The fields of a CSV line as delivered, quotes included. Fields end at
    commas outside double quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def _unquoted(field: Column) -> Column:
    """A field wholly in double quotes without them; any other as it is."""
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_QUOTED), inner).otherwise(field)


def typed_fields(fields: Column, schema: T.StructType = FLOWER_SCHEMA) -> list[Column]:
    """The columns of ``schema``, bound by position to a line's ``fields``.
    Missing trailing fields are null and fields past the schema are ignored."""
    return [_typed_col(_unquoted(F.get(fields, F.lit(i))), f) for i, f in enumerate(schema.fields)]


def parse_lines(lines: DataFrame, schema: T.StructType = FLOWER_SCHEMA, line_col: str = "line",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a column of CSV lines with a fixed schema bound by position.

    Empty lines give no row; fields split at commas outside double quotes and a
    field wholly in double quotes loses them; missing trailing fields are null
    and fields past the schema are ignored. ``keep`` names columns of ``lines``
    to carry through in front of the parsed fields (for example a file name and
    line number). Runs as one projection with built-in expressions.
    """
    split = lines.filter(F.col(line_col) != "").select(*keep, line_fields(F.col(line_col)).alias("_tw_fields"))
    return split.select(*keep, *typed_fields(F.col("_tw_fields"), schema))


def _typed_col(field_text, f: T.StructField):
    """Type one text field by its declared type; empty text is null everywhere."""
    text = F.when(field_text != "", field_text)
    if isinstance(f.dataType, T.StringType):
        return text.alias(f.name)
    if isinstance(f.dataType, T.DecimalType):  # straight from the text, so that no digit is lost
        return F.when(decimal_number(text, trim=False).isNotNull(), text.try_cast(f.dataType)).alias(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        return decimal_number(text, trim=False).cast(f.dataType).alias(f.name)
    if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(f.dataType)).alias(f.name)
    return text.try_cast(f.dataType).alias(f.name)


def read_csv_files(spark: SparkSession, path: str | list[str],
                   schema: T.StructType = FLOWER_SCHEMA) -> DataFrame:
    """Read headerless CSV files with a fixed schema bound by position.

    The files are read as lines by Spark's text reader (splittable, one task
    per split), then parsed by the same rule as ``parse_lines``.
    """
    return parse_lines(spark.read.text(path), schema, "value")


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as headerless CSV to a new folder; fields that hold commas,
    quotes or line breaks are quoted, and edge white space is kept."""
    df.write.options(**_ROUNDTRIP_OPTIONS).mode("errorifexists").csv(folder)
    return folder


def read_csv_typed(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV written by ``write_csv`` with a fixed schema.

    ``multiLine`` lets quoted fields hold line breaks; such files are read one
    task per file, so writers should produce many files for large tables.
    """
    return (
        spark.read.schema(schema)
        .options(**_ROUNDTRIP_OPTIONS)
        .option("multiLine", "true")
        # Without it the first line break met, maybe inside a field, would end all lines.
        .option("lineSep", "\n")
        # A text that no field holds, new for each read: an empty field is null and a quoted empty one is empty.
        .option("nullValue", uuid.uuid4().hex)
        .option("mode", "FAILFAST")
        .csv(folder)
    )
