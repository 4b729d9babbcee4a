"""Readers and writers: Parquet tables, fixed-schema CSV, snapshots, versioned tables."""

from tablewright.sources.csv import (
    FLOWER_SCHEMA,
    parse_lines,
    read_csv_files,
    read_csv_typed,
    write_csv,
)
from tablewright.sources.snapshots import SnapshotNotFound, read_snapshot, write_snapshot
from tablewright.sources.tables import (
    LONG_TEXT_COLUMNS,
    SNAPSHOT_COLUMNS,
    SURVEY_ANSWERS,
    SURVEY_SCHEMA,
    read_table,
    table_path,
    with_fixed_schema,
)

__all__ = [
    "FLOWER_SCHEMA",
    "LONG_TEXT_COLUMNS",
    "SNAPSHOT_COLUMNS",
    "SURVEY_ANSWERS",
    "SURVEY_SCHEMA",
    "SnapshotNotFound",
    "parse_lines",
    "read_csv_files",
    "read_csv_typed",
    "read_snapshot",
    "read_table",
    "table_path",
    "with_fixed_schema",
    "write_csv",
    "write_snapshot",
]
