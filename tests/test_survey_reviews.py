"""Reviews of rules, pay, distributions and deliveries, on small made-up surveys."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.pay import with_comparable_pay
from tablewright.functions.rules import ETHNICITY_RULES
from tablewright.operators.drift import distribution_drift
from tablewright.operators.regression import with_fitted_value
from tablewright.plans import deliveries, jobs, survey_reviews
from tests.test_survey_analysis import at, survey

PAY = {
    "40,000-45,000": (None, 40000, 45000, 42500), "45.000 EUR": ("EUR", 45000, 45000, 45000), "$15.50/hr": ("USD", 15.5, 15.5, 32240),
    "-300": (None,) * 4, " Approx. 28500 ": (None, 28500, 28500, 28500), "40-45K": (None, 40000, 45000, 42500),
    "40k-45": (None, 45, 40000, 20022.5), "$40k - €50k": (None,) * 4, "$40k-50k usd": ("USD", 40000, 50000, 45000), "£45,000": ("GBP", 45000, 45000, 45000),
    "1,234,567.5": (None, 1234567.5, 1234567.5, 1234567.5), "1234,567": (None,) * 4, "1.234": (None, 1234, 1234, 1234), "12.345.67": (None, 12345.67, 12345.67, 12345.67),
    "5.": (None,) * 4, "": (None,) * 4, "$": (None,) * 4, "€5 usd": (None,) * 4, "60000;1": (None,) * 4, "٣": (None,) * 4, None: (None,) * 4,
}


def test_typed_pay_is_read_as_yearly_amounts(spark):
    typed = spark.createDataFrame([(t,) for t in PAY], "salary string")
    got = {r["salary"]: tuple(r)[1:] for r in with_comparable_pay(typed).collect()}
    assert got == PAY


def test_rules_that_move_show_whom_they_move(spark, workdir):
    new = survey_reviews.moved_last(ETHNICITY_RULES, "american")
    raw = survey(spark, *[{"response_id": i, "gender_ethnicity": g, "salary": s} for i, (g, s) in enumerate([
        ("African-American", "10"), ("mexican-american man", "20"), ("Native American", "30"), ("white", "50"), (None, "7"), ("f", None)])])
    got = {r[0]: tuple(r)[1:] for r in survey_reviews.rule_change_impact(raw, new, f"{workdir}/changes").collect()}
    assert got == {"white": (4, 2, 0, 25.0, 40.0), "black": (0, 1, 1, None, 10.0), "hispanic": (0, 1, 1, None, 20.0),
                   None: (1, 1, 0, 7.0, 7.0), "unknown/other": (1, 1, 0, None, None)}
    assert sorted(map(tuple, spark.read.parquet(f"{workdir}/changes").collect())) == [(0, "white", "black"), (1, "white", "hispanic")]
    same = survey_reviews.rule_change_impact(raw, ETHNICITY_RULES, f"{workdir}/none")
    assert same.filter("moved_in > 0 or responses_old <> responses_new").isEmpty()


def test_fit_equals_least_squares_on_all_columns(spark):
    rng = random.Random(5)
    # The second label repeats the first one, so their effects cannot be told apart.
    rows = [(a, None if a == "x" else "b" + a, float(rng.randint(0, 9)), rng.random()) for a in rng.choices("xyz", k=60)]
    df = spark.createDataFrame(rows, "a string, b string, x double, y double").repartition(5)
    design = np.array([[1.0, *(a == v for v in "xyz"), x] for a, _, x, _ in rows])
    y = np.array([r[3] for r in rows])
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    got = {(r["a"], r["x"], r["y"]): r["fitted"] for r in with_fitted_value(df, "y", ["a", "b"], "x").collect()}
    assert [got[(r[0], r[2], r[3])] for r in rows] == pytest.approx(list(expected))
    assert with_fitted_value(df.filter("false"), "y", ["a", "b"], "x").isEmpty()
    alone = with_fitted_value(df.limit(1), "y", ["a", "b"], "x").first()
    assert alone["fitted"] == pytest.approx(alone["y"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pay_ratios_average_out_in_every_group(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    pay = jobs.expected_pay(spark, tables).withColumn("error", F.ln("pay_ratio"))
    labelled = pay.join(jobs.title_family_label(spark, tables), "response_id").join(
        jobs.survey_latest_revision(spark, tables).select("response_id", F.expr("try_cast(trim(experience_years) as double)").alias("x")), "response_id").toPandas()
    assert len(labelled) > 100
    for label in ("title_family", "seniority"):
        assert labelled.groupby(label, dropna=False)["error"].mean().abs().max() < 1e-9
    assert abs((labelled["error"] * labelled["x"]).mean()) < 1e-8


def brute_distance(ours: list, theirs: list, number: bool) -> float | None:
    ours, theirs = [v for v in ours if v is not None], [v for v in theirs if v is not None]
    if not ours or not theirs:
        return None
    if number:
        share = lambda side, x: sum(v <= x for v in side) / len(side)
        return max(abs(share(ours, x) - share(theirs, x)) for x in ours + theirs)
    return sum(abs(ours.count(v) / len(ours) - theirs.count(v) / len(theirs)) for v in {*ours, *theirs}) / 2


def test_drift_equals_a_comparison_of_all_values(spark):
    rng = random.Random(3)
    row = lambda top: (rng.choice([None, *map(float, range(top))]), rng.choice([None, *"abcdef"[:top]]))
    groups = {"near": [row(6) for _ in range(40)], "far": [row(2) for _ in range(9)], "empty": [(None, None)] * 3, "above": [(99.0, "z")] * 2,
              "below": [(-1.0, "a")]}
    stored = [row(6) for _ in range(50)]
    df = spark.createDataFrame([(g, *r) for g, rows in groups.items() for r in rows], "g string, x double, label string")
    for known in (stored, []):
        theirs = spark.createDataFrame(known, "x double, label string")
        got = {(r["g"], r["column_name"]): r for r in distribution_drift(df, theirs, "g", ["x"], ["label"]).collect()}
        assert len(got) == 2 * len(groups)
        for (g, rows), (i, column) in itertools.product(groups.items(), enumerate(["x", "label"])):
            found, wanted = got[(g, column)], brute_distance([r[i] for r in rows], [r[i] for r in known], column == "x")
            assert found["distance"] == (None if wanted is None else pytest.approx(wanted))
            assert (found["rows"], found["null_share"]) == (len(rows), pytest.approx(sum(r[i] is None for r in rows) / len(rows)))
            assert found["stored_null_share"] == (pytest.approx(sum(r[i] is None for r in known) / len(known)) if known else None)


@pytest.fixture(scope="module")
def delivered(spark):
    month = lambda m: {"received_at": at(f"2024-0{m}-10"), "company": "c", "location": "DC", "title": f"month {m}"}
    return survey(
        spark,
        month(1) | {"response_id": 1, "salary": "10"}, month(1) | {"response_id": 2, "revision": 5, "salary": "20"},
        # Half the salaries are missing: held, although response 1 has a newer revision here.
        month(2) | {"response_id": 1, "revision": 2, "salary": "11"}, month(2) | {"response_id": 3},
        # Sound; an older revision of response 2 arrives late, and response 1 comes once more.
        month(3) | {"response_id": 2, "revision": 4, "salary": "19"}, month(3) | {"response_id": 1, "salary": "10", "title": "month 1"},
        month(3) | {"response_id": 4, "salary": "40"},
        # No row for the second check to consider: held.
        month(4) | {"response_id": 5, "salary": "50", "company": "other"},
    )
