"""Ready-to-run jobs over a folder of Parquet tables.

Every job has the signature ``job(spark, tables_dir, ...) -> DataFrame`` and
reads the tables it needs from ``tables_dir`` (one ``<name>.parquet`` per
table). Jobs that write take an output folder argument; without one they
write under a new folder in the session's shared scratch folder
(``spark.checkpoint.dir``).

Tables used: ``survey_responses`` (raw survey export, one row per delivered
revision), ``responses_snapshot`` (stored earlier copy, one row per response),
``flower_lines`` (delivered CSV lines of flower measurements),
``quality_checks`` (declared constraints), ``label_rules`` (ordered rule lists),
and ``lineitem``, ``customer``, ``orders``, ``documents``.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import decimal_number, salary_number
from tablewright.functions.rules import (
    ETHNICITY_RULES,
    LOCATION_RULES,
    first_known,
    location_label,
    normalized_location,
    rule_rows,
    rule_use,
    rules_from_table,
)
from tablewright.functions.text import canonical_company, strip_edges, token_stats, tokenize
from tablewright.operators import clustering, diff, indexing, profile, quality, relational, stats
from tablewright.operators.classifier import train_and_predict
from tablewright.operators.relational import join_null_safe
from tablewright.operators.similarity import one_edit_clusters
from tablewright.plans import flowers as flower_plans
from tablewright.plans import survey_analysis, survey_reviews
from tablewright.plans import survey as survey_plans
from tablewright.plans.deliveries import load_deliveries
from tablewright.plans.stages import Stage, run_chain
from tablewright.sources.commits import VersionedTable
from tablewright.sources.csv import read_csv_typed, write_csv
from tablewright.sources.paths import is_directory
from tablewright.sources.scratch import materialize, new_folder
from tablewright.sources.snapshots import list_snapshot_versions, read_snapshot, read_snapshot_version, write_snapshot
from tablewright.sources.tables import SNAPSHOT_COLUMNS, SURVEY_ANSWERS, read_table, table_path
from tablewright.streaming import (
    clean_stream,
    daily_quality_stream,
    read_survey_stream,
    revisions_per_day_stream,
    upsert_stream,
    watermarked_daily_counts,
)

SURVEY = "survey_responses"
SNAPSHOT = "responses_snapshot"
FLOWER_LINES = "flower_lines"


def _survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SURVEY)


def _latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The newest revision of each survey response with the key, the revision
    and ``columns``."""
    return survey_plans.latest_revisions(_survey(spark, tables_dir).select("response_id", "revision", *columns))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT)


def _flowers(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return flower_plans.flowers_from_lines(read_table(spark, tables_dir, FLOWER_LINES), keep=keep)


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir or new_folder(spark, purpose)


# --------------------------------------------------------------------------
# Cleaning operators, one column at a time (one row per survey row).
# --------------------------------------------------------------------------

def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job titles as lower-case ASCII-letter token lists."""
    return _survey(spark, tables_dir).select("response_id", "revision", tokenize("title").alias("title_tokens"))


def clean_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years of experience read as a number where the whole answer is one."""
    return _survey(spark, tables_dir).select(
        "response_id", "revision", decimal_number("experience_years").alias("experience")
    )


def clean_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed locations mapped to nyc, dc, sf or other."""
    return _survey(spark, tables_dir).select("response_id", "revision", location_label("location").alias("location"))


def clean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed salaries read as numbers the survey's way (cents cut, digits kept)."""
    return _survey(spark, tables_dir).select("response_id", "revision", salary_number("salary").alias("salary"))


def clean_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and ethnicity self-descriptions as token lists."""
    return _survey(spark, tables_dir).select("response_id", "revision", tokenize("gender_ethnicity").alias("tokens"))


def classify_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct normalised location text with its rule label."""
    texts = _survey(spark, tables_dir).select(normalized_location("location").alias("normalized")).distinct()
    return texts.select("normalized", LOCATION_RULES.classify("normalized").alias("label"))


def classify_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct demographic token with its ethnicity keyword label."""
    tokens = _survey(spark, tables_dir).select(F.explode(tokenize("gender_ethnicity")).alias("token")).distinct()
    return tokens.select("token", ETHNICITY_RULES.classify("token").alias("label"))


def first_known_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey row, the label of its first demographic token with a known label."""
    raw = _survey(spark, tables_dir)
    tokens = raw.select("response_id", "revision", tokenize("gender_ethnicity").alias("t"))
    enriched = survey_plans.add_ethnicity(tokens, "t")
    return enriched.select("response_id", "revision", "ethnicity")


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per demographic token with its 0-based position."""
    return _survey(spark, tables_dir).select(
        "response_id", "revision", F.posexplode(tokenize("gender_ethnicity")).alias("pos", "token")
    )


def labelled_tokens_by_key(latest: DataFrame) -> DataFrame:
    """Reduce exploded, labelled tokens to one row per response: the first
    token (by position) with a known label, else the last token.

    A grouped reduce with partial aggregation (``min_by``/``max_by``); it agrees
    with the array form ``first_known`` used by the cleaning jobs.
    """
    exploded = latest.select("response_id", F.posexplode(tokenize("gender_ethnicity")).alias("pos", "token"))
    labelled = exploded.withColumn("label", ETHNICITY_RULES.classify("token"))
    known = F.col("label") != F.lit(ETHNICITY_RULES.default)
    row = F.struct("token", "label")
    reduced = labelled.groupBy("response_id").agg(
        F.min_by(row, F.when(known, F.col("pos"))).alias("_first"),
        F.max_by(row, F.col("pos")).alias("_last"),
    )
    picked = F.coalesce(
        F.when(F.col("_first").isNotNull() & (F.col("_first")["label"] != ETHNICITY_RULES.default), F.col("_first")),
        F.struct(F.col("_last")["token"].alias("token"), F.lit(ETHNICITY_RULES.default).alias("label")),
    )
    return reduced.select("response_id", picked["token"].alias("genEth"), picked["label"].alias("ethnicity"))


def first_known_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response (newest revision), the deciding demographic token and label."""
    latest = _latest(spark, tables_dir, "gender_ethnicity")
    return labelled_tokens_by_key(latest)


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest revision per response, left-joined with its ethnicity label."""
    survey = _survey(spark, tables_dir).select("response_id", "revision", "company", "location", "gender_ethnicity")
    # Each side of the join keeps only the columns it uses, so each shuffles
    # its own narrow newest-revision table by response_id, and both arrive
    # partitioned for the join; the exploded tokens are never shuffled.
    latest = survey_plans.latest_revisions(survey)
    labels = labelled_tokens_by_key(latest)
    return latest.select("response_id", "revision", "company", "location").join(labels, "response_id", "left")


# --------------------------------------------------------------------------
# Flower feed.
# --------------------------------------------------------------------------

def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered flower CSV lines parsed with the fixed five-column schema."""
    return _flowers(spark, tables_dir)


def exclude_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flower rows without the Iris-setosa species (exact match; null dropped)."""
    return relational.exclude_value(_flowers(spark, tables_dir), "species", flower_plans.FILTERED_SPECIES)


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flower rows numbered densely from 0 in a total, partition-free order."""
    order = ["sepal_length", "sepal_width", "species", "petal_length", "petal_width"]
    return indexing.dense_positions(_flowers(spark, tables_dir), order, position="index")


def flower_filter_and_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, drop Iris-setosa, verify two species remain; rows or an error."""
    return flower_plans.filter_and_verify(_flowers(spark, tables_dir))


def species_gate_with_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The species check with a row filter; all rows back when it passes."""
    return flower_plans.gate_with_row_filter(_flowers(spark, tables_dir))


def compliance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-setosa flower rows whose species is allowed (null passes)."""
    kept = relational.exclude_value(_flowers(spark, tables_dir), "species", flower_plans.FILTERED_SPECIES)
    report = quality.evaluate_checks(kept, [flower_plans.remaining_species_check()])
    return report.select("considered", "passing", "ratio")


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observed species value: rows and whether the three-species check allows it."""
    return quality.value_breakdown(_flowers(spark, tables_dir), "species", flower_plans.SPECIES)


def flower_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flower rows with their number of occurrences."""
    return relational.count_copies(_flowers(spark, tables_dir), name="occurrences")


def species_measure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per species value: rows, mean of each measurement, sd of sepal_length."""
    return _flowers(spark, tables_dir).groupBy("species").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(m).alias(f"mean_{m}") for m in flower_plans.MEASUREMENTS],
        F.stddev_samp("sepal_length").alias("sd_sepal_length"),
    )


def flower_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means clusters of the flower measurements, with sizes and centres."""
    feats = list(flower_plans.MEASUREMENTS)
    points = _flowers(spark, tables_dir).select(*feats).dropna(subset=feats)
    _, assigned = clustering.kmeans_stable(points, feats, k=3)
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f"c_{f}") for f in feats]
    )


def species_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict species from the measurements; every fifth line is held out."""
    feats = list(flower_plans.MEASUREMENTS)
    rows = (
        _flowers(spark, tables_dir, keep=("file_name", "line_no"))
        .filter(F.col("species").isin(*flower_plans.SPECIES))
        .dropna(subset=feats)
    )
    scored = train_and_predict(rows, feats, "species", (F.col("line_no") % 5) == 0)
    return scored.select("file_name", "line_no", "species", "held_out", "predicted")


def flower_feed_load(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Delivered flower lines loaded into a table that keeps its declared
    schema; lines that break it go to a quarantine table with their reasons."""
    lines = read_table(spark, tables_dir, FLOWER_LINES)
    return flower_plans.load_feed(lines, _out(spark, table_dir, "flower-feed")).loaded()


# --------------------------------------------------------------------------
# Survey jobs.
# --------------------------------------------------------------------------

def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw survey without its long free-text columns (absent names ignored)."""
    return relational.drop_columns(_survey(spark, tables_dir), ["duties", "work_history", "notes"])


def survey_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the survey and write it as Parquet; returns the written rows."""
    cleaned = survey_plans.clean_survey(_survey(spark, tables_dir))
    return survey_plans.write_output(cleaned, _out(spark, out_dir, "survey-clean"))


def survey_enrich(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the survey, add the ethnicity label and deciding token, write it."""
    enriched = survey_plans.enrich_survey(_survey(spark, tables_dir))
    return survey_plans.write_output(enriched, _out(spark, out_dir, "survey-enrich"))


def sorted_preview(spark: SparkSession, tables_dir: str, n: int = 110) -> DataFrame:
    """The first ``n`` enriched survey rows by response_id and revision."""
    enriched = survey_plans.enrich_survey(_survey(spark, tables_dir))
    return enriched.orderBy("response_id", "revision").limit(n)


def stage_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reusable chain: drop long text, clean salary and location, keep rows
    with a salary."""
    stages = [
        Stage("drop_long_text", lambda df: relational.drop_columns(df, ["duties", "work_history"])),
        Stage("clean_salary", survey_plans.clean_salary),
        Stage("clean_location", survey_plans.clean_location),
        Stage("keep_with_salary", lambda df: df.filter(F.col("salary").isNotNull())),
    ]
    out = run_chain(_survey(spark, tables_dir), stages)
    return out.select("response_id", "revision", "company", "salary", "location")


def survey_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest revision of every response, all columns."""
    return survey_plans.latest_revisions(_survey(spark, tables_dir))


def survey_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows delivered more than once, with their number of copies."""
    return relational.repeated_rows(_survey(spark, tables_dir), ["response_id", "revision"])


def survey_clean_resumable(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Survey cleaning that stores each stage and resumes after a stop."""
    return survey_plans.run_resumable(spark, _survey(spark, tables_dir), _out(spark, run_dir, "survey-resumable"))


def publish_stage_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and register one catalog table per cleaning stage; list them."""
    return survey_plans.publish_stages(spark, _survey(spark, tables_dir), _out(spark, out_dir, "survey-stages"))


def survey_latest_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the survey export into a versioned copy of the stored snapshot."""
    table = VersionedTable(spark, _out(spark, table_dir, "survey-merged"))
    target = table.read()
    if target is None:
        # The stored snapshot becomes the first version as it is, uncopied.
        target = table.adopt(table_path(tables_dir, SNAPSHOT), step="initial")
    merged = survey_plans.merge_latest(target, _survey(spark, tables_dir))
    return table.commit(merged, step="merge")


def survey_validate_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split rows into accepted (cleaned) and quarantined (with reasons)."""
    return survey_plans.validate_and_quarantine(_survey(spark, tables_dir), _out(spark, out_dir, "survey-validated"))


def salary_summary_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned salary summary per location label, newest revisions only."""
    latest = _latest(spark, tables_dir, "salary", "location")
    cleaned = latest.select(location_label("location").alias("location"), salary_number("salary").alias("salary"))
    return stats.summary_by(cleaned, "location", "salary", count_name="responses")


def _latest_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir, "salary", "location")
    return latest.select(
        "response_id", location_label("location").alias("location"), salary_number("salary").alias("salary")
    )


def salary_quantiles_by_location_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary quartiles per location label (rank error below 1%)."""
    return stats.approx_quantiles(_latest_salaries(spark, tables_dir), "location", "salary",
                                  [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose salary lies outside 1.5 IQR of their location's quartiles."""
    # Location labels come from a fixed rule list, so the bounds table has at
    # most one row per label and is broadcast.
    out = stats.iqr_outliers(_latest_salaries(spark, tables_dir), "location", "salary",
                             groups=LOCATION_RULES.labels)
    return out.select("response_id", "location", "salary", "q1", "q3")


def ethnicity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per location label and ethnicity label (newest revisions)."""
    latest = survey_plans.latest_revisions(
        _survey(spark, tables_dir).select("response_id", "revision", "gender_ethnicity", "location")
    )
    labelled = survey_plans.add_ethnicity(
        latest.select(location_label("location").alias("location"), tokenize("gender_ethnicity").alias("t")), "t"
    )
    return labelled.groupBy("location", "ethnicity").agg(F.count(F.lit(1)).alias("responses"))


def title_token_frequency(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most frequent non-empty title tokens (newest revisions)."""
    latest = _latest(spark, tables_dir, "title")
    tokens = latest.select(F.explode(tokenize("title")).alias("token")).filter(F.col("token") != "")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(top)

    # ``ranked`` holds at most ``top`` rows, so numbering them in one partition is cheap.
    w = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "token", "occurrences")


def company_canonical_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, responses and raw spellings per folded employer name."""
    s = _survey(spark, tables_dir).select("response_id", "company")
    return s.groupBy(canonical_company("company").alias("canonical")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("company").alias("variants"),
    )


def distinct_company_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employers and responses, one cheap pass."""
    s = _survey(spark, tables_dir).select("response_id", "company")
    return s.agg(
        F.count(F.lit(1)).alias("rows"),
        profile.approx_distinct(canonical_company("company")).alias("approx_companies"),
        profile.approx_distinct(F.col("response_id")).alias("approx_responses"),
    )


def company_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer spellings grouped by equal folded names or one-edit neighbours."""
    companies = _survey(spark, tables_dir).select("company").filter(F.col("company").isNotNull()).distinct()
    return one_edit_clusters(companies, "company", canonical_company("company"), min_length=8)


def classify_by_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw location labelled by the work-mode rules of the rule table."""
    rules = rules_from_table(read_table(spark, tables_dir, "label_rules"), "work_mode")
    locs = _survey(spark, tables_dir).select("location").distinct()
    value = F.lower(strip_edges("location"))
    return locs.select("location", rules.classify(value).alias("label"))


def title_family_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job family and seniority per response from its title tokens."""
    table = read_table(spark, tables_dir, "label_rules")
    family = rules_from_table(table, "title_family")
    seniority = rules_from_table(table, "seniority")
    latest = _latest(spark, tables_dir, "title")
    tokens = latest.select("response_id", tokenize("title").alias("t"))
    return tokens.select(
        "response_id",
        first_known("t", family)["label"].alias("title_family"),
        first_known("t", seniority)["label"].alias("seniority"),
    )


def salary_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay per employer (folded name) over the newest revision of each
    response: responses, responses with a cleaned salary, mean salary and
    approximate quartiles within 0.1% of rank.

    Employers are many and one may hold a large share of the rows, so the
    quartiles come from mergeable sketches built map-side; no employer's
    salaries are ever gathered in one task.
    """
    latest = _latest(spark, tables_dir, "company", "salary")
    cleaned = latest.select(canonical_company("company").alias("company"), salary_number("salary").alias("salary"))
    v = F.col("salary")
    # Rank error 1/1000: ten times inside the 1% allowed, with sketches small
    # enough to keep one per employer when employers number in the millions.
    quartiles = F.percentile_approx(v, [0.25, 0.5, 0.75], 1_000)
    return cleaned.groupBy("company").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(v).alias("with_salary"),
        F.avg(v).alias("mean_salary"),
        quartiles.alias("_q"),
    ).select(
        "company", "responses", "with_salary", "mean_salary",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])],
    )


def salary_by_title_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay per job family and seniority (rule lists from the rule table) over
    the newest revision of each response: responses, responses with a cleaned
    salary, mean and exact median of the cleaned salary.

    The groups are bounded by the labels of the two rule lists, so the
    quantile tables are broadcast; the labelled rows are stored once because
    both the counts and the ranking read them.
    """
    table = read_table(spark, tables_dir, "label_rules")
    family = rules_from_table(table, "title_family")
    seniority = rules_from_table(table, "seniority")
    latest = _latest(spark, tables_dir, "title", "salary")
    tokens = latest.select(tokenize("title").alias("t"), salary_number("salary").alias("salary"))
    labelled = materialize(tokens.select(
        first_known("t", family)["label"].alias("title_family"),
        first_known("t", seniority)["label"].alias("seniority"),
        "salary",
    ), "title-family-salaries")
    groups = ["title_family", "seniority"]
    counts = labelled.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count("salary").alias("with_salary"),
        F.avg("salary").alias("mean_salary"),
    )
    medians = stats.exact_quantiles(labelled, groups, "salary", [0.5], ["median_salary"], few_groups=True)
    # At most one row per pair of labels on each side.
    return join_null_safe(counts, F.broadcast(medians.drop("n")), groups, "left")


def employer_moves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many people moved from one employer to another, read from their work
    histories; pieces that cannot be read are kept in a table of their own."""
    folder = _out(spark, out_dir, "employer-moves")
    return survey_analysis.employer_moves(_survey(spark, tables_dir), f"{folder.rstrip('/')}/unreadable_pieces")


def survey_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and median pay per location as the survey stood at each month's end."""
    return survey_analysis.monthly_trend(_survey(spark, tables_dir))


def _labelled_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = read_table(spark, tables_dir, "label_rules")
    return survey_analysis.labelled_responses(_survey(spark, tables_dir), rules_from_table(table, "title_family"),
                                              rules_from_table(table, "seniority"))


def pay_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median pay of each ethnicity label beside that of everyone in the same
    job family and location."""
    return survey_analysis.pay_gaps(_labelled_responses(spark, tables_dir))


def survey_public_release(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The checked survey's pay data without ids, for publication: only label
    combinations that at least five people share. Nothing is written when a
    declared check of the survey fails."""
    quality_gate(spark, tables_dir)
    labels = ["location", "title_family", "seniority", "ethnicity"]
    released = survey_analysis.releasable(_labelled_responses(spark, tables_dir), labels)
    return survey_plans.write_output(released, _out(spark, out_dir, "survey-release"))


def rule_change_impact(spark: SparkSession, tables_dir: str, changes_dir: str | None = None) -> DataFrame:
    """What testing the ethnicity keyword 'american' last would do to the counts
    and median pay per label; the responses that change are written out."""
    return survey_reviews.rule_change_impact(
        _survey(spark, tables_dir), survey_reviews.moved_last(ETHNICITY_RULES, "american"), _out(spark, changes_dir, "label-changes"))


def label_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the survey each classification rule matches and decides."""
    table = read_table(spark, tables_dir, "label_rules")
    latest = _latest(spark, tables_dir, "title", "location")
    count = F.count(F.lit(1)).alias("n")
    tokens = materialize(latest.select(F.explode(tokenize("title")).alias("value")).groupBy("value").agg(count), "title-tokens")
    locations = latest.groupBy(F.lower(strip_edges("location")).alias("value")).agg(count)
    used = [rule_use(values, "value", "n", rule_rows(table, name)).select(F.lit(name).alias("rule_set"), "*")
            for name, values in (("title_family", tokens), ("seniority", tokens), ("work_mode", locations))]
    return used[0].unionByName(used[1]).unionByName(used[2])


def comparable_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pay of each response as a yearly amount with its currency."""
    return survey_reviews.comparable_pay(_survey(spark, tables_dir))


def expected_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response's pay beside what people with the same job family,
    seniority, location and experience earn."""
    table = read_table(spark, tables_dir, "label_rules")
    return survey_reviews.expected_pay(_survey(spark, tables_dir), rules_from_table(table, "title_family"),
                                       rules_from_table(table, "seniority"))


def survey_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's cleaned answers are distributed from the snapshot's."""
    family = rules_from_table(read_table(spark, tables_dir, "label_rules"), "title_family")
    return survey_reviews.survey_drift(_survey(spark, tables_dir), _snapshot(spark, tables_dir), family)


def survey_delivery_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The survey as published from its sound monthly deliveries; the others are
    held back whole, with the checks that they failed."""
    checks = quality.checks_from_table(read_table(spark, tables_dir, "quality_checks"), target_table=SURVEY)
    return load_deliveries(_survey(spark, tables_dir), checks, _out(spark, root, "survey-deliveries"))


def sample_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A seeded 1% sample of responses in every location stratum."""
    latest = _latest(spark, tables_dir, "salary", "location")
    labelled = latest.select("response_id", location_label("location").alias("location"), "salary")
    return stats.hash_sample(labelled, "response_id", fraction, seed)


def _revision_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct revision of a response with the revision before it.

    Only the (response_id, revision) keys are numbered and paired, which is a
    small shuffle. Only equality of answers matters, so each is carried as a
    digest and the long texts never leave the scan.
    """
    survey = _survey(spark, tables_dir)
    answers = [F.sha2(c, 256).alias(c) for c in SURVEY_ANSWERS]
    rows = survey.select("response_id", "revision", *answers).dropDuplicates(["response_id", "revision"])
    keys = survey.select("response_id", "revision").distinct()
    pairs = indexing.pair_with_previous(keys, ["response_id"], ["revision"])
    current = rows.join(pairs, on=["response_id", "revision"], how="inner")
    before = rows.select(
        F.col("response_id"), F.col("revision").alias("previous_revision"),
        *[F.col(c).alias(f"previous_{c}") for c in SURVEY_ANSWERS],
    )
    return current.join(before, on=["response_id", "previous_revision"], how="inner")


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per revision after a response's first: the revision before it and the
    answer columns that changed (null-safe, text exact), in export order."""
    pairs = _revision_pairs(spark, tables_dir)
    flags = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"previous_{c}")), F.lit(c)) for c in SURVEY_ANSWERS
    ])
    return pairs.select(
        "response_id", "revision", F.col("previous_revision"),
        F.filter(flags, lambda x: x.isNotNull()).alias("changed"),
    )


def revision_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per answer column: how many consecutive revision pairs changed it, out
    of all pairs. One aggregate over the pairs."""
    pairs = _revision_pairs(spark, tables_dir)
    counts = pairs.agg(
        F.count(F.lit(1)).alias("_pairs"),
        *[F.count_if(~F.col(c).eqNullSafe(F.col(f"previous_{c}"))).alias(f"_c{i}")
          for i, c in enumerate(SURVEY_ANSWERS)],
    )
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("changes"), F.col("_pairs").alias("pairs"))
             for i, c in enumerate(SURVEY_ANSWERS)]
    return counts.select(F.inline(F.array(*items)))


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission day: rows, late (> 48 h) and early arrivals, longest delay."""
    s = _survey(spark, tables_dir).select("submitted_at", "received_at")
    # Both columns are wall-clock times without a zone. Their difference is an
    # interval that ignores daylight-saving changes in the session's zone.
    delay = (F.col("received_at") - F.col("submitted_at")).cast("interval second").cast("decimal(18, 6)")
    return s.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(48 * 3600)).alias("late_rows"),
        F.count_if(delay < 0).alias("early_rows"),
        F.max(F.floor(delay)).cast("bigint").alias("max_delay_seconds"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey tokenizer on long documents: pieces, non-empty pieces, letters."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", tokenize("text").alias("pieces"))
    # The token array is its own projection; the optimizer keeps an expensive
    # expression that is used three times computed once instead of inlining it.
    pieces, nonempty, letters = token_stats("pieces")
    return docs.select("doc_id", pieces.cast("int").alias("tokens"), nonempty.cast("int").alias("nonempty_tokens"),
                       letters.cast("bigint").alias("letters"))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every raw survey column."""
    return profile.column_profile(_survey(spark, tables_dir))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap profile of every raw survey column with estimated distinct counts."""
    return profile.approx_column_profile(_survey(spark, tables_dir))


# --------------------------------------------------------------------------
# Round trips through CSV.
# --------------------------------------------------------------------------

def csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer written as headerless CSV and read back with its schema."""
    customer = read_table(spark, tables_dir, "customer")
    folder = write_csv(customer, _out(spark, out_dir, "customer-csv"))
    return read_csv_typed(spark, folder, customer.schema)


def survey_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey answers written as headerless CSV and read back as eight strings."""
    answers = _survey(spark, tables_dir).select(*SURVEY_ANSWERS)
    folder = write_csv(answers, _out(spark, out_dir, "survey-csv"))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SURVEY_ANSWERS])
    return read_csv_typed(spark, folder, schema)


# --------------------------------------------------------------------------
# Lineitem slice.
# --------------------------------------------------------------------------

def lineitem_filter_and_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop returned lines (flag R), verify only A and N remain, return the rows."""
    lines = read_table(spark, tables_dir, "lineitem")
    kept = relational.exclude_value(lines, "l_returnflag", "R")
    check = quality.allowed_values_check(112, "l_returnflag", ["A", "N"], level="Error",
                                         description="returned lines are filtered out before use")
    return quality.quality_gate(kept, [check])


# --------------------------------------------------------------------------
# Snapshots and diffs.
# --------------------------------------------------------------------------

def snapshot_write(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the current survey view as a snapshot and read it back."""
    view = survey_plans.current_view(_survey(spark, tables_dir))
    return write_snapshot(view, _out(spark, location, "snapshot"))


def snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored survey snapshot with its stored schema."""
    return read_snapshot(spark, table_path(tables_dir, SNAPSHOT))


def snapshot_versions(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Every recorded version of the snapshot, read back by its number: the
    stored snapshot first, then the current view."""
    location = _out(spark, location, "snapshot-versions")
    write_snapshot(_snapshot(spark, tables_dir), location)
    write_snapshot(survey_plans.current_view(_survey(spark, tables_dir)), location)
    versions = [
        read_snapshot_version(spark, location, v["version"]).select(
            F.lit(v["version"]).cast("int").alias("version"), F.lit(v["rows"]).cast("long").alias("version_rows"), *SNAPSHOT_COLUMNS)
        for v in list_snapshot_versions(spark, location)
    ]
    out = versions[0]
    for version in versions[1:]:
        out = out.unionByName(version)
    return out


def snapshot_check(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Record the current view as a snapshot, or compare it with the stored one."""
    view = survey_plans.current_view(_survey(spark, tables_dir))
    return diff.snapshot_check(view, location or table_path(tables_dir, SNAPSHOT), ["response_id"])


def snapshot_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored row is current, outdated, altered, untraced or
    withdrawn, by the delivered revision it came from."""
    return survey_analysis.trace_snapshot(_snapshot(spark, tables_dir), _survey(spark, tables_dir))


def schema_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the raw survey against the stored snapshot."""
    return diff.schema_compare(_survey(spark, tables_dir), _snapshot(spark, tables_dir))


def align_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and stored responses paired by position in response_id order."""
    new = _latest(spark, tables_dir).select("response_id")
    old = _snapshot(spark, tables_dir).select("response_id")
    return indexing.align_by_position(new, old, ["response_id"])


def _diff_sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return survey_plans.current_view(_survey(spark, tables_dir)), _snapshot(spark, tables_dir)


def diff_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell that differs between the current view and the snapshot."""
    new, old = _diff_sides(spark, tables_dir)
    return diff.diff_cells(new, old, ["response_id"])


def diff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differing cells per column between the current view and the snapshot."""
    new, old = _diff_sides(spark, tables_dir)
    return diff.diff_counts(new, old, ["response_id"])


def table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-by-row comparison in response_id order, summarised."""
    new = survey_plans.latest_revisions(_survey(spark, tables_dir))
    # response_id is unique on both sides: one row per response on the new
    # side by construction, and the stored snapshot holds each id once.
    return diff.positional_diff(new, _snapshot(spark, tables_dir), ["response_id"], unique_keys=True)


def table_diff_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses added, removed or changed since the snapshot."""
    new, old = _diff_sides(spark, tables_dir)
    return diff.diff_by_key(new, old, ["response_id"])


# --------------------------------------------------------------------------
# Declared quality checks.
# --------------------------------------------------------------------------

def _check_target(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table a check names: the parsed flower feed, or the stored table of that name."""
    return _flowers(spark, tables_dir) if name == "flowers" else read_table(spark, tables_dir, name)


def _full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    checks = quality.checks_from_table(read_table(spark, tables_dir, "quality_checks"))
    names = sorted({c.target_table for c in checks})

    def report(name: str) -> DataFrame:
        mine = [c for c in checks if c.target_table == name]
        return quality.evaluate_checks(_check_target(spark, tables_dir, name), mine, name)

    # Each table is one pass of its own; the passes run side by side.
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        reports = [f.result() for f in [pool.submit(inheritable_thread_target(spark)(report), name) for name in names]]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def checks_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled declared check with its ratio and status (one pass per table)."""
    report = _full_report(spark, tables_dir)
    return report.select("check_id", "target_table", "considered", "passing", "ratio", "status")


def check_results_history(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                          run_at: str = "2026-05-01 00:00:00") -> DataFrame:
    """Add a run of the declared checks to the stored runs and return them all,
    each result beside the check's ratio before, and whether it dropped.

    The runs are kept as a versioned table in ``table_dir``, which begins with
    the rows of ``check_runs``. A run stored again replaces itself.
    """
    table = VersionedTable(spark, _out(spark, table_dir, "check-runs"))
    stored = table.read()
    if stored is None:
        stored = table.adopt(table_path(tables_dir, "check_runs"), step="initial")
    columns = ["check_id", "run_at", "target_table", "considered", "passing", "status"]
    new = checks_table_report(spark, tables_dir).withColumn("run_at", F.lit(run_at).cast("timestamp_ntz")).select(*columns)
    kept = stored.select(*columns).join(new, ["check_id", "run_at"], "left_anti")
    runs = table.commit(kept.unionByName(new), step=f"run {run_at}")
    ratio = F.try_divide(F.col("passing").cast("double"), F.col("considered").cast("double"))
    # A check has one row per run, so its history is short however large the tables are.
    before = Window.partitionBy("check_id").orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    history = runs.withColumn("ratio", ratio).withColumn("previous_ratio", F.last("ratio", ignorenulls=True).over(before))
    return history.withColumn("dropped", F.coalesce(F.col("ratio") < F.col("previous_ratio"), F.lit(False)))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enabled declared check that failed, with a message naming the column."""
    report = quality.failed_checks(_full_report(spark, tables_dir))
    return report.select("check_id", "level", "ratio", "min_ratio", "description", "message")


def failed_check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey rows that break each enabled check, with the value at fault
    and how often the row was delivered."""
    checks = quality.checks_from_table(read_table(spark, tables_dir, "quality_checks"), target_table=SURVEY)
    return quality.failing_rows(_survey(spark, tables_dir), checks, ["response_id", "revision"])


def suggest_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks that describe the stored snapshot, each tried on the newest
    revision of every response."""
    checks = quality.suggest_checks(_snapshot(spark, tables_dir))
    report = quality.evaluate_checks(survey_plans.current_view(_survey(spark, tables_dir)), checks)
    listed = [(c.check_id, c.kind, None if c.allowed_values is None else list(c.allowed_values)) for c in checks]
    proposed = spark.createDataFrame(listed, "check_id bigint, kind string, allowed_values array<string>")
    return report.join(F.broadcast(proposed), "check_id").select(
        "column_name", "kind", "allowed_values", "min_ratio", "considered", "passing", "status")


def quality_gate(spark: SparkSession, tables_dir: str, allow_warnings: bool = False) -> DataFrame:
    """The raw survey, unchanged, when its declared checks pass; else an error."""
    checks = quality.checks_from_table(read_table(spark, tables_dir, "quality_checks"), target_table=SURVEY)
    return quality.quality_gate(_survey(spark, tables_dir), checks, allow_warnings, SURVEY)


# --------------------------------------------------------------------------
# Streams over the survey export. Each reads the export's Parquet file(s) as a
# file stream, runs until it has caught up, and returns its sink read back.
# --------------------------------------------------------------------------

def _survey_stream(spark: SparkSession, tables_dir: str):
    """The survey table as a file stream. A table stored as a folder of part
    files is watched itself; a table stored as one file is watched through
    its folder with a file-name filter, as a stream source must be a folder."""
    path = table_path(tables_dir, SURVEY)
    if is_directory(spark, path):
        return read_survey_stream(spark, path)
    return read_survey_stream(spark, tables_dir, file_glob=f"{SURVEY}.parquet")


def survey_clean_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cleaned survey rows appended as the export arrives (exactly once)."""
    root = _out(spark, work_dir, "survey-clean-stream")
    return clean_stream(_survey_stream(spark, tables_dir), f"{root}/output", f"{root}/checkpoint")


def survey_upsert_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """A newest-revision-per-response table kept current by a stream."""
    root = _out(spark, work_dir, "survey-upsert-stream")
    return upsert_stream(_survey_stream(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")


def daily_quality_metrics(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming per-arrival-day counts of rows and uncleanable answers."""
    root = _out(spark, work_dir, "daily-quality")
    return daily_quality_stream(_survey_stream(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")


def responses_per_day_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming distinct revisions per submission day and location label."""
    root = _out(spark, work_dir, "revisions-per-day")
    return revisions_per_day_stream(_survey_stream(spark, tables_dir), f"{root}/table", f"{root}/checkpoint")


def responses_per_day_watermarked(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                  lateness: str = "2 days") -> DataFrame:
    """Daily distinct revisions by submission day, final after a lateness allowance."""
    root = _out(spark, work_dir, "revisions-watermarked")
    return watermarked_daily_counts(_survey_stream(spark, tables_dir), f"{root}/output", f"{root}/checkpoint",
                                    lateness)


def run_named_job(spark: SparkSession, tables_dir: str, job: str = "lineitem_filter_and_verify",
                  config_path: str | None = None) -> DataFrame:
    """Run a job by name from a configuration file, as the command line does.

    Without ``config_path`` a configuration naming ``tables_dir`` is written to
    a new folder in the scratch folder first.
    """
    from tablewright.plans.cli import run_job_from_config

    if config_path is None:
        config_path = new_folder(spark, "job-config")
        text = json.dumps({"tables_dir": tables_dir})
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(config_path)
    return run_job_from_config(spark, job, config_path)
