"""Physical-plan properties that matter at scale: cleaning is one projection
without a shuffle or Python, filters reach the Parquet scan, unused columns are
never read, and key reductions combine map-side before their one shuffle."""

from __future__ import annotations

import pytest

from tablewright.functions.numbers import salary_number
from tablewright.operators import relational
from tablewright.plans import jobs
from tablewright.plans import survey as survey_plans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def survey(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/survey_responses.parquet")


@pytest.mark.parametrize("build", [survey_plans.clean_survey, survey_plans.enrich_survey])
def test_cleaning_is_one_projection(survey, build):
    plan = plan_text(build(survey))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # The long free-text answers are never read.
    read_schema = plan[plan.index("ReadSchema"):]
    assert "duties" not in read_schema and "work_history" not in read_schema


def test_exclusion_filter_reaches_the_scan(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/lineitem.parquet")
    plan = plan_text(relational.exclude_value(lines, "l_returnflag", "R"))
    assert "PushedFilters: [IsNotNull(l_returnflag), Not(EqualTo(l_returnflag,R))]" in plan


def test_one_column_job_reads_only_its_columns(spark, survey):
    plan = plan_text(survey.select("response_id", "revision", salary_number("salary").alias("salary")))
    assert "ReadSchema: struct<response_id:bigint,revision:int,salary:string>" in plan


def test_newest_revision_combines_before_its_single_shuffle(survey):
    plan = plan_text(survey_plans.latest_revisions(survey))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan


def final_plan(df) -> str:
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0]


def test_outlier_bounds_are_broadcast_not_shuffled_by_label(spark, data_root):
    plan = final_plan(jobs.salary_outliers(spark, f"{data_root}/sf0.01"))
    # A join on the few location labels would put a label's rows in one task.
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_attaching_labels_needs_no_shuffle_beyond_the_newest_revisions(spark, data_root):
    plan = final_plan(jobs.attach_labels(spark, f"{data_root}/sf0.01"))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle by response_id per side, each with only the columns that side
    # uses; the exploded tokens and the join itself are never shuffled again.
    assert 1 <= len(shuffles) <= 2
    assert all("hashpartitioning(response_id" in line for line in shuffles)


def test_diff_reads_no_long_text(spark, data_root):
    df = jobs.diff_cells(spark, f"{data_root}/sf0.01")
    plan = final_plan(df)
    assert "duties" not in plan and "work_history" not in plan
