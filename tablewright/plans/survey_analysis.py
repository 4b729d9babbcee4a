"""Analyses over the survey's revisions: careers, trends, pay gaps, releases, traces.

Each takes DataFrames with the survey's columns. Pay and places are cleaned by
the survey's own rules (``salary_number``, ``location_label``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.histories import employers_in_order, history_pieces, moves
from tablewright.functions.numbers import salary_number
from tablewright.functions.rules import RuleList, ethnicity_of, first_known, location_label
from tablewright.functions.text import tokenize
from tablewright.operators.relational import join_null_safe
from tablewright.operators.stats import medians_of_counts
from tablewright.plans.survey import latest_revisions
from tablewright.sources.scratch import materialize


def employer_moves(raw: DataFrame, unreadable_folder: str) -> DataFrame:
    """How many people moved from one employer to another: from_employer,
    to_employer, moves, people.

    A person's employers are those of the readable pieces of ``work_history``
    in order of years, then the present ``company``. Pieces that hold text but
    cannot be read are written to ``unreadable_folder`` (response_id, piece).
    """
    latest = latest_revisions(raw.select("response_id", "revision", "work_history", "company"))
    read = latest.select("response_id", "company", history_pieces("work_history").alias("pieces"))
    unreadable = F.filter("pieces", lambda p: ~p["readable"] & (p["text"] != ""))
    people = materialize(read.select(
        "response_id", moves(employers_in_order(F.col("pieces"), F.col("company"))).alias("moves"),
        F.transform(unreadable, lambda p: p["text"]).alias("unreadable")), "careers")
    people.select("response_id", F.explode("unreadable").alias("piece")).write.mode("errorifexists").parquet(unreadable_folder)
    # A move that a person made before does not count that person again.
    steps = F.transform("moves", lambda m, i: F.struct(m.alias("move"), (F.array_position("moves", m) == i + 1).alias("new")))
    return people.select(F.inline(steps)).groupBy("move").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if("new").alias("people")).select("move.*", "moves", "people")


def standing_spans(raw: DataFrame) -> DataFrame:
    """The months at whose end each revision stands: location, salary, ``since``
    (first month), ``until`` (the month from which a higher revision stands;
    null while none does). Revisions that never stand at a month's end have none.

    A response is first reduced to its highest revision of each month, so the
    rows that are ordered per response are at most as many as there are months.
    """
    month = F.to_date(F.date_trunc("month", "submitted_at"))
    answers = raw.select("response_id", "revision", month.alias("month"), location_label("location").alias("location"),
                         salary_number("salary").alias("salary"))
    monthly = answers.groupBy("response_id", "month").agg(
        F.max("revision").alias("revision"), F.max_by(F.struct("location", "salary"), "revision").alias("answer"))
    months = Window.partitionBy("response_id").orderBy("month")
    highest = F.max("revision").over(months.rowsBetween(Window.unboundedPreceding, -1))
    risen = monthly.withColumn("highest", highest).filter("highest is null or revision > highest")
    return risen.select("answer.*", F.col("month").alias("since"), F.lead("month").over(months).alias("until"))


def monthly_trend(raw: DataFrame) -> DataFrame:
    """The survey as it stood at the end of each month: month, location,
    responses, with_salary and the exact median_salary.

    Responses with equal location, salary and span are counted together before
    they are spread over their months, so a response is never copied per month.
    """
    last = raw.agg(F.to_date(F.date_trunc("month", F.max("submitted_at")))).first()[0]
    spans = standing_spans(raw).groupBy("location", "salary", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    end = F.coalesce(F.add_months("until", -1), F.lit(last))
    stood = spans.select("location", "salary", "n", F.explode(F.sequence("since", end, F.expr("interval 1 month"))).alias("month"))
    counts = materialize(stood.groupBy("month", "location", "salary").agg(F.sum("n").alias("n")), "monthly-salaries")
    sizes = counts.groupBy("month", "location").agg(
        F.sum("n").alias("responses"), F.coalesce(F.sum(F.when(F.col("salary").isNotNull(), F.col("n"))), F.lit(0)).alias("with_salary"))
    medians = medians_of_counts(counts, ["month", "location"], "salary", median="median_salary")
    return join_null_safe(sizes, medians.drop("n"), ["month", "location"], "left")


def labelled_responses(raw: DataFrame, family: RuleList, seniority: RuleList) -> DataFrame:
    """The newest revision of each response as labels and a number: location,
    title_family, seniority, ethnicity, salary."""
    latest = latest_revisions(raw.select("response_id", "revision", "title", "gender_ethnicity", "location", "salary"))
    tokens = latest.select("response_id", tokenize("title").alias("title"), "gender_ethnicity", "location", "salary")
    return tokens.select(
        location_label("location").alias("location"), first_known("title", family)["label"].alias("title_family"),
        first_known("title", seniority)["label"].alias("seniority"), ethnicity_of("gender_ethnicity")["label"].alias("ethnicity"),
        salary_number("salary").alias("salary"))


def pay_gaps(responses: DataFrame) -> DataFrame:
    """Median pay of each ethnicity beside that of all its peers, who share
    location and title_family: location, title_family, ethnicity, responses,
    median_salary, peers, peer_median, pay_ratio.

    Both medians come from one table of how often each salary occurs, so no
    group's rows are gathered. Null labels are groups of their own.
    """
    peer, own = ["location", "title_family"], ["location", "title_family", "ethnicity"]
    paid = responses.filter("salary is not null")
    counts = materialize(paid.groupBy(*own, "salary").agg(F.count(F.lit(1)).alias("n")), "salary-counts")
    groups = medians_of_counts(counts, own, "salary", median="median_salary").withColumnRenamed("n", "responses")
    peers = medians_of_counts(counts.groupBy(*peer, "salary").agg(F.sum("n").alias("n")), peer, "salary",
                              median="peer_median").withColumnRenamed("n", "peers")
    return join_null_safe(groups, peers, peer).withColumn("pay_ratio", F.try_divide("median_salary", "peer_median"))


def releasable(responses: DataFrame, labels: list[str], fewest: int = 5) -> DataFrame:
    """``responses`` without those whose combination of ``labels`` fewer than
    ``fewest`` share (null equal to null). A combination stays or goes whole."""
    stored = materialize(responses, "labelled-responses")
    shared = stored.groupBy(*labels).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= fewest).drop("_n")
    return join_null_safe(stored, shared, labels, "left_semi")


TRACED = ("submitted_at", "title", "company", "salary", "gender_ethnicity", "experience_years", "location")


def trace_snapshot(snapshot: DataFrame, raw: DataFrame, columns: tuple[str, ...] = TRACED) -> DataFrame:
    """Where each stored row comes from: response_id, ``state`` and ``altered_columns``.

    The source of a row is the delivered revision of the same number. A row is
    ``withdrawn`` when its response is gone, ``untraced`` without a source,
    ``altered`` when a value differs from it, else ``current`` or, when a higher
    revision exists, ``outdated``.

    Revisions are reduced to one row each before the joins, so repeated
    deliveries and responses with very many revisions gather nowhere.
    """
    newest = raw.groupBy("response_id").agg(F.max("revision").alias("_newest"))
    sources = raw.groupBy("response_id", "revision").agg(F.first(F.struct(*columns)).alias("_source"))
    joined = snapshot.join(newest, "response_id", "left").join(sources, ["response_id", "revision"], "left")
    altered = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_source")[c]), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    altered = F.when(F.col("_source").isNotNull(), altered)
    state = (F.when(F.col("_newest").isNull(), "withdrawn").when(F.col("_source").isNull(), "untraced")
             .when(F.size("altered_columns") > 0, "altered").when(F.col("_newest") > F.col("revision"), "outdated").otherwise("current"))
    return joined.withColumn("altered_columns", altered).select("response_id", state.alias("state"), "altered_columns")
