"""Structured Streaming versions of the survey jobs.

Every stream reads survey export files from a folder (new files are new
input), keeps its progress in a checkpoint folder, and can be stopped and
started again at any time: the file source and the checkpoint make each input
file count exactly once.

- ``clean_stream``: stateless cleaning appended to a Parquet sink; the sink's
  own commit log makes the output exactly-once.
- ``upsert_stream``: each micro-batch is reduced to the newest revision per
  response and stored beside the table's other rows, which readers merge; a
  replayed batch is recognised by its batch id and skipped.
- ``daily_quality_stream`` and ``revisions_per_day_stream``: streaming
  aggregates in update mode; each batch's updated groups replace their rows
  in a versioned result table.
- ``watermarked_daily_counts``: daily counts by submission time that are
  final once the watermark passes the day plus an allowed lateness; rows
  arriving later than that are dropped and the state for the day is freed.

``run_until_caught_up`` runs a query with the ``availableNow`` trigger: it
processes everything present when it starts, in as many micro-batches as the
source limits allow, and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.numbers import decimal_number, salary_number
from tablewright.functions.rules import location_label
from tablewright.plans.survey import clean_survey
from tablewright.sources.commits import VersionedTable
from tablewright.sources.merged import MergedTable
from tablewright.sources.tables import SURVEY_EXPORT_SCHEMA


def read_survey_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of survey export rows from Parquet files in ``folder``.

    ``file_glob`` restricts the files read (for example one table's file in a
    folder of tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(SURVEY_EXPORT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a query with the ``availableNow`` trigger and wait for it to stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_with_state(writer: DataStreamWriter, checkpoint: str, spark: SparkSession) -> None:
    """``run_until_caught_up`` for a query that keeps state between batches.

    Each batch loads and stores the state of every shuffle partition, however
    little it holds. So a new query gets no more partitions than the cluster
    has cores, and the cost of a batch does not grow with
    ``spark.sql.shuffle.partitions``. A query that goes on from a checkpoint
    keeps the number it began with.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    # A query copies the session's settings when it starts.
    spark.conf.set(setting, str(min(int(usual), max(2, spark.sparkContext.defaultParallelism))))
    try:
        run_until_caught_up(writer, checkpoint)
    finally:
        spark.conf.set(setting, usual)


def clean_stream(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append cleaned survey rows to a Parquet folder; returns the output read back."""
    writer = clean_survey(stream).writeStream.format("parquet").option("path", output).outputMode("append")
    run_until_caught_up(writer, checkpoint)
    return stream.sparkSession.read.parquet(output)


def _versioned_sink(table: VersionedTable,
                    merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each batch into ``table`` once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id:012d}"
        records = table.log.records()
        if any(r["step"] == step for r in records):
            return
        latest = records[-1] if records else None
        current = table.read(latest) if latest is not None else None
        table.commit(merge(current, batch), step=step, previous=latest)

    return sink


def upsert_stream(stream: DataFrame, table_root: str, checkpoint: str,
                  key: str = "response_id", order: str = "revision") -> DataFrame:
    """Keep a table of the newest revision per key current as rows stream in.

    A row replaces the stored one only when its ``order`` value is higher, so
    late older revisions and re-delivered copies change nothing. Each batch
    writes only its own rows; they are merged with the stored ones on read.
    """
    table = MergedTable(stream.sparkSession, table_root, key, order)
    sink = lambda batch, batch_id: table.merge(batch, f"batch-{batch_id:012d}")
    run_until_caught_up(stream.writeStream.foreachBatch(sink), checkpoint)
    out = table.read()
    return out if out is not None else stream.sparkSession.createDataFrame([], stream.schema)


def replace_by_key(current: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    """``current`` with the rows of ``updates`` replacing rows of equal key."""
    if current is None:
        return updates
    kept = current.join(updates.select(*key), on=key, how="left_anti")
    return kept.unionByName(updates)


def _aggregate_to_table(aggregated: DataFrame, key: list[str], table_root: str, checkpoint: str) -> DataFrame:
    table = VersionedTable(aggregated.sparkSession, table_root)
    sink = _versioned_sink(table, lambda current, batch: replace_by_key(current, batch, key))
    run_with_state(aggregated.writeStream.outputMode("update").foreachBatch(sink), checkpoint, aggregated.sparkSession)
    out = table.read()
    return out if out is not None else aggregated.sparkSession.createDataFrame([], aggregated.schema)


def daily_quality_stream(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Per arrival day: rows, and rows whose salary, experience or location
    cannot be cleaned. Late rows update their day; none is dropped."""
    counts = stream.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(salary_number("salary").isNull()).alias("salary_null"),
        F.count_if(decimal_number("experience_years").isNull()).alias("experience_null"),
        F.count_if(location_label("location") == "other").alias("location_other"),
    )
    return _aggregate_to_table(counts, ["day"], table_root, checkpoint)


def revisions_per_day_stream(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Distinct (response_id, revision) pairs per submission day and location
    label; late rows update earlier days. The de-duplication state holds one
    entry per pair seen (in the state store, spread over the key shuffle)."""
    unique = stream.dropDuplicates(["response_id", "revision"])
    counts = unique.groupBy(
        F.to_date("submitted_at").alias("day"), location_label("location").alias("location")
    ).agg(F.count(F.lit(1)).alias("revisions"))
    return _aggregate_to_table(counts, ["day", "location"], table_root, checkpoint)


def watermarked_daily_counts(stream: DataFrame, output: str, checkpoint: str,
                             lateness: str = "2 days") -> DataFrame:
    """Daily distinct revisions by submission time, final after ``lateness``.

    A day's row is written once, when the watermark (latest submission time
    seen minus ``lateness``) passes the day's end; rows for a day that is
    already final are dropped, and the day's state is freed.
    """
    # Event time must be a TIMESTAMP (a watermark cannot use the zone-less
    # submitted_at), so each row's event time is the start of its submission
    # day: grouping by it is a one-day tumbling window keyed by its start, and
    # the day label converts back to the same date in the session's zone.
    timed = stream.withColumn("_day", F.to_timestamp(F.to_date("submitted_at"))).withWatermark("_day", lateness)
    unique = timed.dropDuplicatesWithinWatermark(["response_id", "revision"])
    counts = unique.groupBy("_day").agg(F.count(F.lit(1)).alias("revisions"))
    rows = counts.select(F.to_date("_day").alias("day"), "revisions")
    writer = rows.writeStream.format("parquet").option("path", output).outputMode("append")
    run_with_state(writer, checkpoint, stream.sparkSession)
    return stream.sparkSession.read.parquet(output)
