"""A table filled from a delivered feed, load by load, and the lines kept out of it.

Every load writes its new rows and its faulty lines to a folder of their own
and then records that folder, so a load that stops half-way leaves nothing
behind that a reader sees. Nothing already stored is written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import latest_per_key
from tablewright.sources.commits import CommitLog

LOAD = "_tw_load"


class FeedTable:
    """Loaded rows and quarantined lines under ``root``, each identified by ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def _stored(self, part: str) -> DataFrame | None:
        """All recorded rows of ``part``; None before the first load."""
        folders = [f"{self.root}/{r['path']}/{part}" for r in self.log.records()]
        return self.spark.read.parquet(*folders) if folders else None

    def load(self, sound: DataFrame, faulty: DataFrame) -> dict[str, int]:
        """Add the rows and lines that are not stored yet; returns how many.

        A row whose key is loaded already is left out, whatever it holds. A
        faulty line is left out when the same line is in quarantine; one that
        was delivered again with another fault is kept as the newer state. A
        key delivered twice in one load counts once.
        """
        loaded, held = self._stored("loaded"), self._stored("quarantine")
        sound, faulty = sound.dropDuplicates(self.key), faulty.dropDuplicates(self.key)
        if loaded is not None:
            sound = sound.join(loaded.select(*self.key), self.key, "left_anti")
            faulty = faulty.join(loaded.select(*self.key), self.key, "left_anti")
            faulty = faulty.join(held.select(*self.key, "line"), [*self.key, "line"], "left_anti")
        number = len(self.log.records()) + 1
        name = f"_loads/{number:08d}-{uuid.uuid4().hex[:8]}"
        sound.write.parquet(f"{self.root}/{name}/loaded")
        faulty.withColumn(LOAD, F.lit(number)).write.parquet(f"{self.root}/{name}/quarantine")
        counts = {part: self.spark.read.parquet(f"{self.root}/{name}/{part}").count() for part in ("loaded", "quarantine")}
        # Without anything new the first load is still recorded, for its schema.
        if number == 1 or any(counts.values()):
            self.log.append("load", number, name, counts["loaded"], counts)
        return counts

    def loaded(self) -> DataFrame | None:
        """All loaded rows; None before the first load."""
        return self._stored("loaded")

    def quarantined(self) -> DataFrame | None:
        """The lines that are still faulty, in their newest state: a line that
        was delivered again in good order has left the quarantine."""
        held = self._stored("quarantine")
        if held is None:
            return None
        return latest_per_key(held, self.key, LOAD).drop(LOAD).join(self.loaded().select(*self.key), self.key, "left_anti")
