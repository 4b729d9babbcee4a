"""Jobs that must survive stops: resumable stages and streams restarted with
new input in between. Each ends equal to the batch answer over all input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators.relational import latest_per_key
from tablewright.plans import survey as survey_plans
from tablewright.sources.commits import CommitLog
from tablewright.sources.merged import MergedTable
from tablewright.streaming import (
    clean_stream,
    daily_quality_stream,
    read_survey_stream,
    revisions_per_day_stream,
    upsert_stream,
    watermarked_daily_counts,
)
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def survey(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/survey_responses.parquet")


def test_resumable_cleaning_resumes_and_ignores_partial_output(spark, survey, workdir):
    run = f"{workdir}/run"
    assert survey_plans.run_resumable(spark, survey, run, stop_after=3) is None
    done = [r["step"] for r in CommitLog(spark, f"{run}/_commits").records()]
    assert done == ["read", "drop_long_text", "clean_title"]
    # A stage stopped halfway leaves an unrecorded folder; it must never be read.
    spark.createDataFrame([(1,)], "junk int").write.parquet(f"{run}/stage-04-clean_experience-partial")
    out = survey_plans.run_resumable(spark, survey, run)
    assert_same(spark_rows(out), spark_rows(survey_plans.clean_survey(survey)))
    steps = len(CommitLog(spark, f"{run}/_commits").records())
    again = survey_plans.run_resumable(spark, survey, run)
    assert len(CommitLog(spark, f"{run}/_commits").records()) == steps
    assert_same(spark_rows(again), spark_rows(out))


def deliver(df, folder):
    """Append rows to the watched folder as new files, as an export would."""
    df.write.mode("append").parquet(folder)


def two_deliveries(survey, first):
    return survey.filter(first), survey.filter(~first)


def run_twice(spark, survey, first, workdir, start):
    """Deliver part of the rows, run the stream, deliver the rest, run it
    again with the same checkpoint, then once more with nothing new."""
    inbox = f"{workdir}/inbox"
    a, b = two_deliveries(survey, first)
    deliver(a, inbox)
    start(read_survey_stream(spark, inbox, max_files_per_trigger=2))
    deliver(b, inbox)
    start(read_survey_stream(spark, inbox, max_files_per_trigger=2))
    return start(read_survey_stream(spark, inbox, max_files_per_trigger=2))


def test_clean_stream_restarts_without_loss_or_repeats(spark, survey, workdir):
    early = F.col("received_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    out = run_twice(spark, survey, early, workdir,
                    lambda s: clean_stream(s, f"{workdir}/out", f"{workdir}/ckpt"))
    assert_same(spark_rows(out), spark_rows(survey_plans.clean_survey(survey)))


def test_upsert_stream_keeps_newest_revision_when_older_arrive_late(spark, survey, workdir):
    newer_first = F.col("revision") >= 2
    out = run_twice(spark, survey, newer_first, workdir,
                    lambda s: upsert_stream(s, f"{workdir}/table", f"{workdir}/ckpt"))
    assert_same(spark_rows(out), spark_rows(latest_per_key(survey, "response_id", "revision")))


def test_merges_write_their_own_rows_and_repeats_change_nothing(spark, workdir):
    table = MergedTable(spark, f"{workdir}/table", "k", "r")
    rows = lambda *r: spark.createDataFrame(list(r), "k long, r int, v string")
    assert table.read() is None
    newest = {}
    steps = [[(i, 1, "a") for i in range(50)], [(3, 2, "b"), (4, 0, "old")], [(3, 2, "b"), (60, 1, "new")], [(i, 3, "c") for i in range(70)], [(5, 9, "d")]]
    for n, step in enumerate(steps):
        for _ in range(2):
            table.merge(rows(*step), f"step-{n}")
        for k, r, v in step:
            newest[k] = max(newest.get(k, (-1, "")), (r, v))
        assert {r["k"]: (r["r"], r["v"]) for r in table.read().collect()} == newest
    # Rows written: each step's own, and one new base once the changes outgrew what was there.
    assert [(r["step"], r["rows"]) for r in table.log.records()] == [
        ("step-0", 50), ("step-1", 2), ("base", 50), ("step-2", 2), ("step-3", 70), ("base", 70), ("step-4", 1)]


def test_daily_quality_stream_updates_days_across_restarts(spark, survey, workdir):
    early = F.col("received_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    out = run_twice(spark, survey, early, workdir,
                    lambda s: daily_quality_stream(s, f"{workdir}/table", f"{workdir}/ckpt"))
    expected = daily_quality_stream_batch(survey)
    assert_same(spark_rows(out), spark_rows(expected))


def daily_quality_stream_batch(survey):
    from tablewright.functions.numbers import decimal_number, salary_number
    from tablewright.functions.rules import location_label

    return survey.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(salary_number("salary").isNull()).alias("salary_null"),
        F.count_if(decimal_number("experience_years").isNull()).alias("experience_null"),
        F.count_if(location_label("location") == "other").alias("location_other"),
    )


def test_revisions_per_day_count_each_revision_once(spark, survey, workdir):
    from tablewright.functions.rules import location_label

    # Both deliveries hold copies of the same revisions, so late copies must not count again.
    odd = (F.col("response_id") % 2) == 1
    out = run_twice(spark, survey.unionByName(survey.filter(odd)), odd, workdir,
                    lambda s: revisions_per_day_stream(s, f"{workdir}/table", f"{workdir}/ckpt"))
    pairs = survey.select("response_id", "revision", F.to_date("submitted_at").alias("day"),
                          location_label("location").alias("location")).distinct()
    expected = pairs.groupBy("day", "location").agg(F.count(F.lit(1)).alias("revisions"))
    assert_same(spark_rows(out.select("day", "location", "revisions")), spark_rows(expected))


def test_watermarked_days_are_written_once_and_never_overcount(spark, survey, workdir):
    early = F.col("received_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    out = run_twice(spark, survey, early, workdir,
                    lambda s: watermarked_daily_counts(s, f"{workdir}/out", f"{workdir}/ckpt", "2 days"))
    rows = out.collect()
    assert len({r["day"] for r in rows}) == len(rows)
    exact = {r["day"]: r["n"] for r in survey.select(F.to_date("submitted_at").alias("day"), "response_id", "revision")
             .distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in rows:
        assert 0 < r["revisions"] <= exact[r["day"]]


def test_workdirs_are_fresh(workdir):
    assert os.listdir(workdir) == []


def test_streams_read_a_table_stored_as_a_folder(spark, survey, workdir):
    from tablewright.plans import jobs

    # Large tables are folders of part files rather than one file.
    survey.repartition(3).write.parquet(f"{workdir}/tables/survey_responses.parquet")
    out = jobs.survey_clean_stream(spark, f"{workdir}/tables", work_dir=f"{workdir}/run")
    assert_same(spark_rows(out), spark_rows(survey_plans.clean_survey(survey)))


def test_reading_the_input_is_recorded_but_not_copied(spark, survey, workdir):
    run = f"{workdir}/run-read"
    assert survey_plans.run_resumable(spark, survey, run, stop_after=1) is None
    records = CommitLog(spark, f"{run}/_commits").records()
    assert [(r["step"], r["path"]) for r in records] == [("read", "")]
    out = survey_plans.run_resumable(spark, survey, run)
    assert_same(spark_rows(out), spark_rows(survey_plans.clean_survey(survey)))
    assert not [name for name in os.listdir(run) if "read" in name]


def test_state_partitions_follow_the_cores_not_the_setting(spark, survey, workdir):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    survey.limit(20).write.parquet(f"{workdir}/few")
    cores = max(2, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 9))
    try:
        watermarked_daily_counts(read_survey_stream(spark, f"{workdir}/few"), f"{workdir}/days", f"{workdir}/progress")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    for operator in os.scandir(f"{workdir}/progress/state"):
        assert sum(part.name.isdigit() for part in os.scandir(operator)) == cores
