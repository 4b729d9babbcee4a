"""Command-line runner: ``python -m tablewright.plans.cli JOB --config conf.json``.

The configuration is a JSON object with ``tables_dir`` (folder of Parquet
tables), optional ``output`` (Parquet folder for the job's result) and optional
``spark`` settings applied when the session is built. Locally the runner
builds a ``local[*]`` session; on a cluster submit it with ``spark-submit``
(``spark-submit --py-files tablewright.zip --files conf.json
tablewright/plans/cli.py JOB --config conf.json``) and it joins the session that ``spark-submit`` prepared.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import jobs

# Session settings for large inputs; the configuration's "spark" entries
# override them. Adaptive execution coalesces small shuffle partitions, splits
# skewed join partitions and turns joins with a small side into broadcasts at
# run time; partitions aim at 256 MB so a task's share fits executor memory.
# spark.sql.shuffle.partitions should be set per cluster to about the largest
# shuffled input divided by 256 MB; adaptive execution then coalesces.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # What streams remember is kept on the executors' disks, not in their memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _runnable_jobs() -> dict:
    """Every public job of ``tablewright.plans.jobs``: the functions whose
    first two parameters are ``spark`` and ``tables_dir``."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


# Jobs that can be run by name.
JOBS = _runnable_jobs()


def run_job(spark: SparkSession, name: str, config: dict) -> DataFrame:
    """Run job ``name`` with ``config``; writes the result when ``output`` is set."""
    if name not in JOBS:
        raise ValueError(f"unknown job {name!r}; known jobs: {', '.join(sorted(JOBS))}")
    if "tables_dir" not in config:
        raise ValueError("the configuration needs 'tables_dir'")
    job = JOBS[name]
    output = config.get("output")
    if output and "out_dir" in inspect.signature(job).parameters:
        # The job writes its own output; give it the configured folder so the
        # rows are written once.
        return job(spark, config["tables_dir"], out_dir=output)
    result = job(spark, config["tables_dir"])
    if output:
        result.write.mode("errorifexists").parquet(output)
        result = spark.read.parquet(output)
    return result


def load_config(spark: SparkSession, path: str) -> dict:
    """Read a JSON configuration from any Hadoop file system path (a file, or a
    folder holding one text file)."""
    texts = [r[0] for r in spark.read.text(path, wholetext=True).limit(2).collect()]
    if len(texts) != 1:
        raise ValueError(f"{path} must hold exactly one configuration file")
    return json.loads(texts[0])


def run_job_from_config(spark: SparkSession, name: str, config_path: str) -> DataFrame:
    """Run job ``name`` with the JSON configuration stored at ``config_path``."""
    return run_job(spark, name, load_config(spark, config_path))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--config", required=True, help="JSON configuration file")
    args = parser.parse_args(argv)
    with open(args.config, encoding="utf-8") as fh:
        config = json.load(fh)
    builder = SparkSession.builder.appName(f"tablewright-{args.job}")
    given = SparkConf()  # what spark-submit was told comes before the defaults
    defaults = {k: v for k, v in SESSION_DEFAULTS.items() if not given.contains(k)}
    for key, value in {**defaults, **(config.get("spark") or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = run_job(spark, args.job, config)
    if not config.get("output"):
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
