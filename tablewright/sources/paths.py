"""File-system questions about a path, answered with Spark's own readers so
they work on any file system the cluster can read, and without reaching into
the JVM.

Spark's file listing skips names that start with ``_`` or ``.``, so folders
such as ``_commits`` and ``_versions`` are invisible to these helpers.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _first_files(spark: SparkSession, path: str) -> list[str] | None:
    """Up to two data files at or under ``path`` (a file lists itself), or None
    when nothing exists there. Only the listing is read, never the contents."""
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        return [row["path"] for row in listing.select("path").limit(2).collect()]
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    return _first_files(spark, path) is not None


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether any data file lies at or under ``path``."""
    return bool(_first_files(spark, path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder rather than a single file."""
    files = _first_files(spark, path)
    if files is None:
        return False
    target = path.rstrip("/")
    return not (len(files) == 1 and unquote(files[0]).endswith(unquote(target)))
