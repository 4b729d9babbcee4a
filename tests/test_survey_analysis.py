"""Survey analyses on small made-up surveys, with expected rows written by hand."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tablewright.functions.rules import Rule, RuleList
from tablewright.operators.stats import medians_of_counts
from tablewright.plans import jobs, survey_analysis
from tablewright.sources.tables import SURVEY_EXPORT_SCHEMA

FIELDS = SURVEY_EXPORT_SCHEMA.names


def survey(spark, *rows: dict):
    """Survey rows from the given answers; the others are null."""
    first = datetime.datetime(2024, 1, 1)
    base = {"response_id": 1, "revision": 1, "submitted_at": first, "received_at": first}
    return spark.createDataFrame([tuple((base | r).get(f) for f in FIELDS) for r in rows], SURVEY_EXPORT_SCHEMA)


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def test_moves_follow_the_years_up_to_the_present_employer(spark, workdir):
    raw = survey(
        spark,
        {"response_id": 1, "work_history": "Host at B (2010-2012); Editor at A (2001-2005)", "company": "C"},
        # The same employer in other spelling is no move; years beat the place in the text.
        {"response_id": 2, "work_history": " Cook at  THE b (2003-2004) ;Chef at look at b (2001-2002); nonsense;", "company": "B "},
        # Back and forth: one person, two moves from a to b.
        {"response_id": 3, "work_history": "x at A (2001-2002); x at B (2002-2003); x at A (2003-2004); y at B (20-30)", "company": "b"},
        {"response_id": 4, "revision": 1, "work_history": "x at Z (2001-2002)", "company": "q"},
        {"response_id": 4, "revision": 2, "work_history": None, "company": None},
        {"response_id": 5, "work_history": "", "company": "alone"},
    )
    got = sorted(map(tuple, survey_analysis.employer_moves(raw, f"{workdir}/rest").collect()))
    assert got == [("a", "b", 3, 2), ("b", "a", 1, 1), ("b", "c", 1, 1)]
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/rest").collect())) == [(2, "nonsense"), (3, "y at B (20-30)")]


def test_trend_shows_each_month_as_it_stood(spark):
    raw = survey(
        spark,
        {"response_id": 1, "submitted_at": at("2024-01-31T23:59:59"), "salary": "10", "location": "DC"},
        {"response_id": 1, "submitted_at": at("2024-01-31T23:59:59"), "salary": "10", "location": "DC"},
        {"response_id": 2, "submitted_at": at("2024-01-05"), "salary": "n/a", "location": "DC"},
        # Sent in after the higher revision: never stands.
        {"response_id": 3, "revision": 2, "submitted_at": at("2024-01-05"), "salary": "21", "location": "DC"},
        {"response_id": 3, "revision": 1, "submitted_at": at("2024-02-05"), "salary": "99", "location": "DC"},
        # Moves away in April; nothing is sent in during March.
        {"response_id": 1, "revision": 2, "submitted_at": at("2024-04-01"), "salary": "40", "location": "Paris"},
    )
    month = lambda m: datetime.date(2024, m, 1)
    got = sorted(map(tuple, survey_analysis.monthly_trend(raw).collect()))
    assert got == [(month(1), "dc", 3, 2, 15.5), (month(2), "dc", 3, 2, 15.5), (month(3), "dc", 3, 2, 15.5),
                   (month(4), "dc", 2, 1, 21.0), (month(4), "other", 1, 1, 40.0)]


def test_medians_of_counts_equal_medians_of_values(spark):
    values = [("a", v) for v in [1.0] * 5 + [2.0] * 5] + [(None, 3.0), (None, 8.0), (None, None)] + [("c", float(i % 97)) for i in range(2001)]
    table = spark.createDataFrame(values, "g string, v double")
    got = {r["g"]: (r["n"], r["median"]) for r in medians_of_counts(table.groupBy("g", "v").agg(F.count("*").alias("n")), "g", "v").collect()}
    assert got == {"a": (10, 1.5), None: (2, 5.5), "c": (2001, 47.0)}


FAMILY = RuleList("family", (Rule("equals", "editor", "news"), Rule("equals", "coder", "tech")), "none")
SENIORITY = RuleList("seniority", (Rule("equals", "senior", "high"),), "low")


@pytest.fixture(scope="module")
def responses(spark):
    rows = [("Editor", "white", "DC", "10"), ("senior editor", "Asian", "DC", "30"), ("Editor", "white", "D.C.", "20"),
            ("coder", "asian", "DC", "5"), ("coder", "asian", "DC", None), (None, None, None, "7"), ("Coder", "black", "SF", "0")]
    raw = survey(spark, *[{"response_id": i, "title": t, "gender_ethnicity": g, "location": l, "salary": s} for i, (t, g, l, s) in enumerate(rows)])
    return survey_analysis.labelled_responses(raw, FAMILY, SENIORITY)


def test_labels_and_pay_gaps(responses):
    assert sorted(map(tuple, responses.collect()), key=repr) == sorted([
        ("dc", "news", "low", "white", 10.0), ("dc", "news", "high", "asian", 30.0), ("dc", "news", "low", "white", 20.0),
        ("dc", "tech", "low", "asian", 5.0), ("dc", "tech", "low", "asian", None), ("other", None, None, None, 7.0),
        ("sf", "tech", "low", "black", 0.0)], key=repr)
    assert sorted(map(tuple, survey_analysis.pay_gaps(responses).collect()), key=repr) == sorted([
        ("dc", "news", "white", 2, 15.0, 3, 20.0, 0.75), ("dc", "news", "asian", 1, 30.0, 3, 20.0, 1.5),
        ("dc", "tech", "asian", 1, 5.0, 1, 5.0, 1.0), ("other", None, None, 1, 7.0, 1, 7.0, 1.0),
        ("sf", "tech", "black", 1, 0.0, 1, 0.0, None)], key=repr)


def test_release_keeps_only_shared_combinations(responses):
    labels = ["location", "title_family", "seniority", "ethnicity"]
    released = sorted(map(tuple, survey_analysis.releasable(responses, labels, 2).collect()), key=repr)
    assert released == sorted([("dc", "news", "low", "white", 10.0), ("dc", "news", "low", "white", 20.0),
                               ("dc", "tech", "low", "asian", 5.0), ("dc", "tech", "low", "asian", None)], key=repr)
    assert survey_analysis.releasable(responses, labels).isEmpty()


def test_snapshot_rows_are_traced_to_their_revision(spark):
    raw = survey(spark, *[{"response_id": i, "revision": r, "title": f"t{r}", "company": "c"}
                          for i, r in [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (4, 2)]])
    stored = raw.filter("revision = 1 and response_id < 4").distinct()
    stored = stored.withColumn("title", F.when(F.col("response_id") == 3, "T1 ").otherwise(F.col("title")))
    stored = stored.withColumn("company", F.when(F.col("response_id") != 3, F.col("company")))
    stored = stored.withColumn("company", F.when(F.col("response_id") == 3, None).otherwise("c"))
    lost = survey(spark, {"response_id": 4, "revision": 1}, {"response_id": 9, "revision": 1})
    got = {r["response_id"]: tuple(r)[1:] for r in survey_analysis.trace_snapshot(stored.unionByName(lost), raw).collect()}
    assert got == {1: ("current", []), 2: ("outdated", []), 3: ("altered", ["title", "company"]), 4: ("untraced", None), 9: ("withdrawn", None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_failing_rows_add_up_to_the_report(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    broken = {r["check_id"]: r["n"] for r in jobs.failed_check_rows(spark, tables).groupBy("check_id").agg(F.sum("copies").alias("n")).collect()}
    report = jobs.checks_table_report(spark, tables).filter("target_table = 'survey_responses'").collect()
    assert broken == {r["check_id"]: r["considered"] - r["passing"] for r in report if r["considered"] != r["passing"]}


def test_employers_outliers_and_families_by_hand(spark, workdir):
    rows = [{"response_id": i, "company": c, "salary": s, "location": "DC", "title": t} for i, (c, s, t) in enumerate([
        ("The  Post", "10", "Senior Editor"), ("post ", "11", "editor"), ("POST", "12", "Coder/Editor"), ("", "13", "x"), (None, "900", None)])]
    survey(spark, *rows).write.parquet(f"{workdir}/survey_responses.parquet")
    rules = [("title_family", 1, "equals", "coder", "tech"), ("title_family", 2, "equals", "editor", "news"), ("title_family", 9, "default", None, "none"),
             ("seniority", 1, "equals", "senior", "high"), ("seniority", 9, "default", None, "low")]
    spark.createDataFrame(rules, "rule_set string, rule_order int, match_kind string, pattern string, label string").write.parquet(
        f"{workdir}/label_rules.parquet")
    rows_of = lambda job: sorted(map(tuple, job(spark, workdir).collect()), key=repr)
    assert rows_of(jobs.company_canonical_counts) == [("post", 3, 3, 3), (None, 2, 2, 1)]
    assert rows_of(jobs.salary_outliers) == [(4, "dc", 900.0, 11.0, 13.0)]
    assert rows_of(jobs.title_family_label) == [(0, "news", "high"), (1, "news", "low"), (2, "tech", "low"), (3, "none", "low"), (4, None, None)]
    assert rows_of(jobs.salary_by_title_family) == sorted([
        ("news", "high", 1, 1, 10.0, 10.0), ("news", "low", 1, 1, 11.0, 11.0), ("tech", "low", 1, 1, 12.0, 12.0),
        ("none", "low", 1, 1, 13.0, 13.0), (None, None, 1, 1, 900.0, 900.0)], key=repr)
