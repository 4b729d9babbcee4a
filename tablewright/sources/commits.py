"""Commit records and versioned tables on a plain file system.

Spark writes a folder atomically at job commit, so a small JSON record written
after a data folder is a reliable completion marker: a reader that trusts only
recorded folders never sees partly written output, and a restarted job can see
which steps finished. No file is ever deleted; an unrecorded folder left by a
failed attempt is simply never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("info", T.StringType()),
    ]
)


class CommitLog:
    """An append-only list of (step, version, path, rows, info) records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_RECORD_SCHEMA).json(self.folder)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def records(self, since: int = 0) -> list[dict]:
        """Committed records from version ``since`` on, oldest first: one small
        record per committed step."""
        stored = self._stored()
        rows = [] if stored is None else stored.filter(F.col("version") >= since).collect()
        return sorted((r.asDict() for r in rows), key=lambda r: (r["version"], r["step"]))

    def newest(self, step: str) -> dict | None:
        """The newest record of one step."""
        stored = self._stored()
        found = None if stored is None else stored.filter(F.col("step") == step).orderBy(F.col("version").desc()).first()
        return None if found is None else found.asDict()

    def append(self, step: str, version: int, path: str, rows: int, info: dict | None = None) -> None:
        record = (step, int(version), path, int(rows), json.dumps(info or {}, sort_keys=True))
        (
            self.spark.createDataFrame([record], _RECORD_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self.folder)
        )


class VersionedTable:
    """A table whose every version is a separate Parquet folder.

    Versions live under ``<root>/_versions/`` and the commit records under
    ``<root>/_commits/``; both names start with ``_``, which Spark's file
    listing skips, so the root never reads as a mixed Parquet folder. Records
    hold folder names relative to the root, so the whole table can be moved.

    ``commit`` writes a new version beside the old ones and then records it;
    ``adopt`` records an existing dataset as a version without copying it;
    ``read`` returns the newest recorded version. Replacing the table is
    therefore atomic for readers, and a reader may keep using an older version
    while a writer produces the next. Nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def latest(self) -> dict | None:
        records = self.log.records()
        return records[-1] if records else None

    def version_path(self, record: dict) -> str:
        path = record["path"]
        if path.startswith("/") or ":/" in path:
            return path
        return f"{self.root}/{path}"

    def adopt(self, path: str, step: str = "adopt", info: dict | None = None) -> DataFrame:
        """Record an existing Parquet dataset as the next version without
        copying it; the dataset must not change afterwards."""
        data = self.spark.read.parquet(path)
        latest = self.latest()
        version = 0 if latest is None else latest["version"] + 1
        self.log.append(step, version, path, data.count(), info)
        return data

    def read(self, record: dict | None = None) -> DataFrame | None:
        """The version of ``record`` (the newest recorded one by default)."""
        latest = record if record is not None else self.latest()
        if latest is None:
            return None
        return self.spark.read.parquet(self.version_path(latest))

    def commit(self, df: DataFrame, step: str = "commit", info: dict | None = None,
               previous: dict | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it read back.

        ``previous`` is the newest record when the caller has just read the
        log (a single writer), which saves reading it again.
        """
        latest = previous if previous is not None else self.latest()
        version = 0 if latest is None else latest["version"] + 1
        name = f"_versions/v{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(f"{self.root}/{name}")
        written = self.spark.read.parquet(f"{self.root}/{name}")
        rows = written.count()
        self.log.append(step, version, name, rows, info)
        return written

    def committed_steps(self) -> set[str]:
        return {r["step"] for r in self.log.records()}
