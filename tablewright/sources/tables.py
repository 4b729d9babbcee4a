"""Named Parquet tables in a folder, and the fixed schemas of the survey.

A tables folder holds one ``<name>.parquet`` per table. Readers select the
columns they need, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The survey's answer columns, all strings, in the export's order.
SURVEY_ANSWERS = (
    "title",
    "company",
    "salary",
    "gender_ethnicity",
    "experience_years",
    "location",
    "duties",
    "work_history",
)

# Fixed schema of a survey export row: the key, the revision and the answers.
SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SURVEY_ANSWERS]
)

# Columns kept in a stored snapshot of the survey.
SNAPSHOT_COLUMNS = (
    "response_id",
    "revision",
    "submitted_at",
    "title",
    "company",
    "salary",
    "gender_ethnicity",
    "experience_years",
    "location",
)

# Free-text columns that the cleaning jobs drop.
LONG_TEXT_COLUMNS = ("duties", "work_history")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_fixed_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: the named columns, in order, cast to the
    declared types. Missing columns are an error; extra columns are dropped."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Full schema of the survey export as delivered (streams need it up front).
SURVEY_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SURVEY_ANSWERS]
)
