"""Named Parquet snapshots of a table.

A snapshot lives at a location on any Hadoop file system. Two layouts read
the same way:

- a plain Parquet file or folder (a snapshot stored by another tool);
- a versioned snapshot written by ``write_snapshot``: every write adds a new
  version folder and then a commit record (see ``VersionedTable``), and the
  newest recorded version is the snapshot. Writing never deletes anything, so
  a crashed write leaves the previous snapshot readable, and a folder that
  was only partly written is never read.

Reading a location where nothing is stored raises ``SnapshotNotFound``, which
callers can tell apart from every other read error. Writing to a location
that holds data this module did not write raises ``SnapshotLocationInUse``
rather than replacing it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.commits import VersionedTable
from tablewright.sources.paths import has_data


class SnapshotNotFound(LookupError):
    """Nothing is stored at the snapshot location."""

    def __init__(self, location: str):
        super().__init__(f"no snapshot stored at {location}")
        self.location = location


class SnapshotLocationInUse(FileExistsError):
    """The location holds data that was not written as a versioned snapshot."""

    def __init__(self, location: str):
        super().__init__(
            f"{location} holds data that is not a versioned snapshot; choose another location"
        )
        self.location = location


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read the snapshot at ``location`` with the schema it was stored with."""
    versions = VersionedTable(spark, location)
    stored = versions.read()
    if stored is not None:
        return stored
    try:
        return spark.read.parquet(location)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            raise SnapshotNotFound(location) from err
        raise


def write_snapshot(df: DataFrame, location: str) -> DataFrame:
    """Store ``df`` as the snapshot at ``location`` and return it read back.

    The new version supersedes every earlier one: reads see only its rows.
    """
    spark = df.sparkSession
    versions = VersionedTable(spark, location)
    if versions.latest() is None and has_data(spark, location):
        # Data is there, and it was not written as a versioned snapshot.
        raise SnapshotLocationInUse(location)
    return versions.commit(df, step="snapshot")


class SnapshotVersionNotFound(LookupError):
    """No version of that number was recorded."""


def list_snapshot_versions(spark: SparkSession, location: str) -> list[dict]:
    """The recorded versions at ``location``: number (from 1) and row count."""
    return [{"version": r["version"] + 1, "rows": r["rows"]} for r in VersionedTable(spark, location).log.records()]


def read_snapshot_version(spark: SparkSession, location: str, version: int) -> DataFrame:
    """Read one recorded version by its number; earlier ones stay as they were."""
    table = VersionedTable(spark, location)
    for record in table.log.records():
        if record["version"] + 1 == version:
            return table.read(record)
    raise SnapshotVersionNotFound(f"no version {version} recorded at {location}")
