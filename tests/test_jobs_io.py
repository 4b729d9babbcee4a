"""Jobs that write: reruns, catalog tables, recorded snapshots and the
command-line runner."""

from __future__ import annotations

import json

import pytest

from tablewright.plans import cli, jobs
from tablewright.plans import survey as survey_plans
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_merge_rerun_with_same_updates_changes_nothing(spark, tables, workdir):
    first = jobs.survey_latest_merge(spark, tables, table_dir=f"{workdir}/merged")
    again = jobs.survey_latest_merge(spark, tables, table_dir=f"{workdir}/merged")
    assert_same(spark_rows(again), spark_rows(first))
    stored = spark.read.parquet(f"{tables}/responses_snapshot.parquet")
    assert first.columns == stored.columns


def test_published_stage_tables_hold_each_stage(spark, tables, workdir):
    catalogue = jobs.publish_stage_tables(spark, tables, out_dir=f"{workdir}/stages").orderBy("stage_order").collect()
    raw = spark.read.parquet(f"{tables}/survey_responses.parquet")
    assert [r["stage_order"] for r in catalogue] == list(range(1, 9))
    assert {r["row_count"] for r in catalogue} == {raw.count()}
    assert list(catalogue[0]["columns"]) == raw.columns
    assert list(catalogue[-1]["columns"]) == survey_plans.enrich_survey(raw).columns
    for r in catalogue:
        assert spark.table(r["stage_name"]).count() == r["row_count"]
    # Publishing again replaces the registrations, not the earlier files.
    jobs.publish_stage_tables(spark, tables, out_dir=f"{workdir}/stages-again")
    assert spark.read.parquet(f"{workdir}/stages/01-read").count() == raw.count()


def test_snapshot_check_records_then_matches(spark, tables, workdir):
    location = f"{workdir}/snapshot"
    created = jobs.snapshot_check(spark, tables, location=location).first()
    assert (created["status"], created["rows_stored"]) == ("created", 0)
    matched = jobs.snapshot_check(spark, tables, location=location).first()
    assert (matched["status"], matched["rows_new"], matched["rows_stored"]) == ("matched", created["rows_new"],
                                                                             created["rows_new"])
    different = jobs.snapshot_check(spark, tables).first()
    assert different["status"] == "different"


def test_runner_reads_a_configuration_file(spark, tables, workdir):
    path = f"{workdir}/conf.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"tables_dir": tables, "output": f"{workdir}/out"}, fh)
    out = jobs.run_named_job(spark, tables, job="lineitem_filter_and_verify", config_path=path)
    lines = spark.read.parquet(f"{tables}/lineitem.parquet")
    assert out.count() == lines.filter("l_returnflag <> 'R'").count()
    assert spark.read.parquet(f"{workdir}/out").count() == out.count()
    with pytest.raises(ValueError, match="unknown job"):
        cli.run_job(spark, "no_such_job", {"tables_dir": tables})


def test_command_line_writes_the_output_once(spark, tables, workdir):
    path = f"{workdir}/conf.json"
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"tables_dir": tables, "output": f"{workdir}/clean"}, fh)
    assert cli.main(["survey_clean", "--config", path]) == 0
    raw = spark.read.parquet(f"{tables}/survey_responses.parquet")
    assert spark.read.parquet(f"{workdir}/clean").count() == raw.count()
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--config", path])


def test_quarantine_writes_each_row_to_exactly_one_table(spark, tables, workdir):
    flags = jobs.survey_validate_quarantine(spark, tables, out_dir=f"{workdir}/validated")
    raw = spark.read.parquet(f"{tables}/survey_responses.parquet")
    clean = spark.read.parquet(f"{workdir}/validated/clean")
    quarantine = spark.read.parquet(f"{workdir}/validated/quarantine")
    accepted = flags.filter("accepted").count()
    assert clean.count() == accepted and quarantine.count() == raw.count() - accepted
    assert clean.columns == survey_plans.clean_survey(raw).columns
    assert quarantine.columns == raw.columns + ["reasons"]
    assert quarantine.filter("size(reasons) = 0").count() == 0
