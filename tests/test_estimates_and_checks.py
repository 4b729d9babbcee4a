"""Estimates, samples and declared checks, held against exact answers that are
computed the slow way: one count per check, exact distinct counts, sorted
values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import canonical_company
from tablewright.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_quartiles_stay_within_one_percent_of_rank(spark, tables):
    values: dict[str, list[float]] = {}
    for r in jobs._latest_salaries(spark, tables).filter(F.col("salary").isNotNull()).collect():
        values.setdefault(r["location"], []).append(r["salary"])
    got = {r["location"]: r for r in jobs.salary_quantiles_by_location_approx(spark, tables).collect()}
    assert set(got) == set(values)
    for loc, vals in values.items():
        row, n = got[loc], len(vals)
        assert row["n"] == n
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = row[name]
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_distinct_company_estimate_within_five_percent(spark, tables):
    survey = spark.read.parquet(f"{tables}/survey_responses.parquet")
    exact = survey.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(canonical_company("company")).alias("companies"),
        F.count_distinct("response_id").alias("responses"),
    ).first()
    est = jobs.distinct_company_estimate(spark, tables).first()
    assert est["rows"] == exact["rows"]
    assert abs(est["approx_companies"] - exact["companies"]) <= 0.05 * exact["companies"]
    assert abs(est["approx_responses"] - exact["responses"]) <= 0.05 * exact["responses"]


def test_approx_profile_agrees_with_exact_profile(spark, tables):
    exact = {r["column_name"]: r for r in jobs.column_profile(spark, tables).collect()}
    approx = {r["column_name"]: r for r in jobs.approx_column_profile(spark, tables).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a["rows"], a["nulls"]) == (e["rows"], e["nulls"])
        if e["distinct_values"] < 100:
            assert a["approx_distinct"] == e["distinct_values"]
        else:
            assert abs(a["approx_distinct"] - e["distinct_values"]) <= 0.1 * e["distinct_values"]


def test_review_sample_is_real_stratified_and_repeatable(spark, tables):
    population = {r["response_id"]: (r["location"], r["salary"]) for r in
                  survey_labels(spark, tables).collect()}
    sample = jobs.sample_for_review(spark, tables).collect()
    again = jobs.sample_for_review(spark, tables).collect()
    assert sorted(map(tuple, sample)) == sorted(map(tuple, again))
    assert len({r["response_id"] for r in sample}) == len(sample)
    for r in sample:
        assert population[r["response_id"]] == (r["location"], r["salary"])
    sizes: dict[str, int] = {}
    for loc, _ in population.values():
        sizes[loc] = sizes.get(loc, 0) + 1
    for loc, n in sizes.items():
        chosen = sum(r["location"] == loc for r in sample)
        assert abs(chosen - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def survey_labels(spark, tables):
    from tablewright.functions.rules import location_label
    from tablewright.plans.survey import latest_revisions

    latest = latest_revisions(spark.read.parquet(f"{tables}/survey_responses.parquet"))
    return latest.select("response_id", location_label("location").alias("location"), "salary")


def test_failed_checks_are_reported_with_their_column(spark, data_root):
    rows = jobs.quality_report(spark, f"{data_root}/sf0.01").collect()
    assert {r["check_id"] for r in rows} == {106, 107}
    for r in rows:
        assert r["level"] == "Error" and r["ratio"] < r["min_ratio"]
        assert "species" in r["message"].lower()


def test_survey_gate_passes_every_row(spark, data_root):
    tables = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{tables}/survey_responses.parquet")
    assert jobs.quality_gate(spark, tables).count() == raw.count()


def test_employer_quartiles_stay_within_one_percent_of_rank(spark, tables):
    from tablewright.plans import survey as survey_plans
    from tablewright.functions import salary_number

    latest = survey_plans.latest_revisions(spark.read.parquet(f"{tables}/survey_responses.parquet"))
    rows = latest.select(canonical_company("company").alias("c"), salary_number("salary").alias("s")).collect()
    values: dict = {}
    counts: dict = {}
    for r in rows:
        counts[r["c"]] = counts.get(r["c"], 0) + 1
        if r["s"] is not None:
            values.setdefault(r["c"], []).append(r["s"])
    got = {r["company"]: r for r in jobs.salary_by_company(spark, tables).collect()}
    assert {k: r["responses"] for k, r in got.items()} == counts
    for company, row in got.items():
        vals = values.get(company, [])
        assert row["with_salary"] == len(vals)
        if not vals:
            assert row["p50"] is None
            continue
        n = len(vals)
        assert row["mean_salary"] == pytest.approx(sum(vals) / n)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = row[name]
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_checks_can_name_any_stored_table(spark, workdir):
    spark.createDataFrame([(1, "O"), (2, None)], "o_orderkey long, o_orderstatus string").write.parquet(f"{workdir}/orders.parquet")
    spark.createDataFrame(
        [(1, "orders", "o_orderstatus", "not_null", None, None, 1.0, "Warning", None, True, "status is set")],
        "check_id long, target_table string, column_name string, kind string, allowed_values array<string>, "
        "predicate string, min_ratio double, level string, row_filter string, enabled boolean, description string",
    ).write.parquet(f"{workdir}/quality_checks.parquet")
    assert [tuple(r) for r in jobs.checks_table_report(spark, workdir).collect()] == [(1, "orders", 2, 1, 0.5, "Warning")]


def test_history_keeps_other_runs_and_flags_drops(spark, data_root):
    got = jobs.check_results_history(spark, f"{data_root}/sf0.001")
    stored = spark.read.parquet(f"{data_root}/sf0.001/check_runs.parquet")
    new = got.filter("run_at = timestamp_ntz'2026-05-01 00:00:00'")
    assert got.count() == stored.count() + new.count() and new.count() > 0
    by_check: dict = {}
    for r in got.orderBy("check_id", "run_at").collect():
        before = by_check.get(r["check_id"])
        assert r["previous_ratio"] == before
        assert r["dropped"] == (None not in (before, r["ratio"]) and r["ratio"] < before)
        by_check[r["check_id"]] = before if r["ratio"] is None else r["ratio"]
