"""Reviews of the survey's rules, pay and distributions, before they are relied on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import decimal_number, salary_number
from tablewright.functions.pay import with_comparable_pay
from tablewright.functions.rules import ETHNICITY_RULES, RuleList, ethnicity_of, first_known, location_label
from tablewright.functions.text import tokenize
from tablewright.operators.drift import distribution_drift
from tablewright.operators.regression import with_fitted_value
from tablewright.operators.relational import join_null_safe
from tablewright.operators.stats import medians_of_counts
from tablewright.plans.survey import latest_revisions
from tablewright.sources.scratch import materialize


def moved_last(rules: RuleList, pattern: str) -> RuleList:
    """``rules`` with the rules for ``pattern`` tried after all others."""
    ordered = tuple(sorted(rules.rules, key=lambda r: r.pattern == pattern))
    return RuleList(rules.name, ordered, rules.default, rules.null_label)


def rule_change_impact(raw: DataFrame, new_rules: RuleList, changes_folder: str, old_rules: RuleList = ETHNICITY_RULES) -> DataFrame:
    """What another ethnicity rule list would do to the published figures, per
    label of either side: responses_old, responses_new, moved_in (responses that
    only the new rules give this label), median_old and median_new (salary).

    Every response whose label changes is written to ``changes_folder``
    (response_id, old_label, new_label).
    """
    latest = latest_revisions(raw.select("response_id", "revision", "gender_ethnicity", "salary"))
    labelled = materialize(latest.select(
        "response_id", salary_number("salary").alias("salary"), ethnicity_of("gender_ethnicity", old_rules)["label"].alias("old_label"),
        ethnicity_of("gender_ethnicity", new_rules)["label"].alias("new_label")), "labels-of-both-rules")
    changed = ~F.col("old_label").eqNullSafe(F.col("new_label"))
    labelled.filter(changed).select("response_id", "old_label", "new_label").write.mode("errorifexists").parquet(changes_folder)

    sides = F.array(F.struct(F.lit("old").alias("side"), F.col("old_label").alias("ethnicity"), F.lit(False).alias("moved")),
                    F.struct(F.lit("new").alias("side"), F.col("new_label").alias("ethnicity"), changed.alias("moved")))
    counts = materialize(labelled.select("salary", F.inline(sides)).groupBy("side", "ethnicity", "salary").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("moved").alias("moved")), "salaries-of-both-rules")
    total = lambda what, side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(what))), F.lit(0))
    sizes = counts.groupBy("ethnicity").agg(
        total("n", "old").alias("responses_old"), total("n", "new").alias("responses_new"), total("moved", "new").alias("moved_in"))
    medians = medians_of_counts(counts, ["side", "ethnicity"], "salary").groupBy("ethnicity").agg(
        *[F.max(F.when(F.col("side") == side, F.col("median"))).alias(f"median_{side}") for side in ("old", "new")])
    return join_null_safe(sizes, medians, ["ethnicity"], "left")


def comparable_pay(raw: DataFrame) -> DataFrame:
    """The newest revision of each response with its pay as a yearly amount."""
    latest = latest_revisions(raw.select("response_id", "revision", "salary"))
    return with_comparable_pay(latest).select("response_id", "currency", "low", "high", "yearly_pay")


def expected_pay(raw: DataFrame, family: RuleList, seniority: RuleList) -> DataFrame:
    """What people with a respondent's location, title_family, seniority and
    experience earn, beside their own pay: response_id, yearly_pay,
    expected_pay and pay_ratio.

    The logarithm of pay is fitted by least squares. Responses count when their
    pay is in US dollars or names no currency and lies from 10,000 to 1,000,000
    a year, and their experience from 0 to 60 years.
    """
    latest = latest_revisions(raw.select("response_id", "revision", "salary", "title", "location", "experience_years"))
    read = with_comparable_pay(latest).select("*", tokenize("title").alias("tokens"))
    # Stored before the filter, which would else repeat the reading of the pay for each of its conditions.
    people = materialize(read.select(
        "response_id", "currency", "yearly_pay", F.ln("yearly_pay").alias("log_pay"), decimal_number("experience_years").alias("experience"),
        location_label("location").alias("location"), first_known("tokens", family)["label"].alias("title_family"),
        first_known("tokens", seniority)["label"].alias("seniority")), "pay-model").filter(
        "(currency is null or currency = 'USD') and yearly_pay between 10000 and 1000000 and experience between 0 and 60")
    fitted = with_fitted_value(people, "log_pay", ["location", "title_family", "seniority"], "experience")
    expected = fitted.select("response_id", "yearly_pay", F.exp("fitted").alias("expected_pay"))
    return expected.withColumn("pay_ratio", F.col("yearly_pay") / F.col("expected_pay"))


def survey_drift(raw: DataFrame, stored: DataFrame, family: RuleList) -> DataFrame:
    """How far each month's cleaned answers are distributed from the stored
    snapshot's: month (of submission), column_name, revisions, null_share,
    stored_null_share and distance. A revision counts once, however often it
    was delivered."""
    answers = ["salary", "experience_years", "location", "gender_ethnicity", "title"]

    def cleaned(df: DataFrame, *keep: str) -> DataFrame:
        tokens = df.select(*keep, "salary", "experience_years", "location", tokenize("gender_ethnicity").alias("people"), tokenize("title").alias("title"))
        return tokens.select(
            *keep, salary_number("salary").alias("salary"), decimal_number("experience_years").alias("experience"),
            location_label("location").alias("location"), first_known("people", ETHNICITY_RULES)["label"].alias("ethnicity"),
            first_known("title", family)["label"].alias("title_family"))

    month = F.to_date(F.date_trunc("month", "submitted_at")).alias("month")
    revisions = raw.select("response_id", "revision", month, *answers).dropDuplicates(["response_id", "revision"])
    drift = distribution_drift(cleaned(revisions, "month"), cleaned(stored), "month",
                               numbers=["salary", "experience"], labels=["location", "ethnicity", "title_family"])
    return drift.withColumnRenamed("rows", "revisions")
