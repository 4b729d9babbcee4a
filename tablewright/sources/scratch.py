"""Where jobs put intermediate and output folders.

On a cluster the shared folder is ``spark.checkpoint.dir``; it is read from the
session. Only when it is unset in a local session does this module create a
private folder, so written intermediate tables work the same way everywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Local scratch folders made for sessions that name none, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder named by ``spark.checkpoint.dir``.

    A machine-local folder is only usable when every task runs on this
    machine, so one is made (once per application) only for a ``local``
    master that names no folder; a cluster session without the setting is an
    error. The setting itself is never changed: Spark does not allow it at
    run time.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    app = spark.conf.get("spark.app.id", "local")
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="tablewright-")
    return _LOCAL_ROOTS[app]


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the scratch root."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the scratch root and read it back.

    This cuts the lineage: later actions read the stored rows instead of
    recomputing a nondeterministic plan (sampled range bounds, partition ids),
    and a lost executor re-reads files instead of re-running the sort.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
