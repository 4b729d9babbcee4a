"""A keyed table that keeps changes beside its base and merges them on read.

A merge writes only the rows it was given. Readers see, per key, the row with
the highest ``order`` value among the base and all changes since. When the
changes have grown as large as the base, or are many, they are merged into a
new base, so a row is rewritten only a few times however long the table lives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.relational import latest_per_key
from tablewright.sources.commits import CommitLog

BASE = "base"
MOST_CHANGES = 100  # change folders that a reader merges


class MergedTable:
    """The newest row per ``key`` under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, key: str, order: str):
        self.spark, self.root, self.key, self.order = spark, root.rstrip("/"), key, order
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def _live(self) -> list[dict]:
        """The newest base, if there is one, and the changes after it; at most ``MOST_CHANGES`` and one."""
        base = self.log.newest(BASE)
        return self.log.records(since=base["version"] if base else 0)

    def _write(self, rows: DataFrame, step: str, version: int) -> int:
        name = f"_parts/{version:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/{name}")
        n = self.spark.read.parquet(f"{self.root}/{name}").count()
        self.log.append(step, version, name, n)
        return n

    def _merged(self, parts: list[dict]) -> DataFrame:
        rows = self.spark.read.parquet(*[f"{self.root}/{p['path']}" for p in parts])
        return latest_per_key(rows, self.key, self.order)

    def merge(self, rows: DataFrame, step: str) -> None:
        """Add ``rows`` once: a ``step`` that was merged before changes nothing."""
        if self.log.newest(step) is not None:
            return
        live = self._live()
        version = live[-1]["version"] + 1 if live else 0
        added = self._write(latest_per_key(rows, self.key, self.order), step, version)
        base = sum(p["rows"] for p in live if p["step"] == BASE)
        changes = added + sum(p["rows"] for p in live if p["step"] != BASE)
        if live and (changes > base or len(live) >= MOST_CHANGES):
            self._write(self._merged(self._live()), BASE, version + 1)

    def read(self) -> DataFrame | None:
        """The newest row of each key; None before the first merge."""
        live = self._live()
        return self._merged(live) if live else None
