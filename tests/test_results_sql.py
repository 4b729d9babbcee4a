"""Each job whose result is stated in SQL returns what DuckDB returns for that SQL."""

from __future__ import annotations

import pytest

from tablewright.plans import jobs, results_sql
from tests.compare import assert_same, duckdb_rows, spark_rows

TABLES = ["survey_responses", "responses_snapshot", "lineitem", "customer", "documents", "flower_lines",
          "label_rules"]

CASES = [
    (jobs.clean_salary, results_sql.CLEAN_SALARY_SQL),
    (jobs.clean_experience, results_sql.CLEAN_EXPERIENCE_SQL),
    (jobs.clean_location, results_sql.CLEAN_LOCATION_SQL),
    (jobs.clean_titles, results_sql.CLEAN_TITLES_SQL),
    (jobs.clean_demographics, results_sql.CLEAN_DEMOGRAPHICS_SQL),
    (jobs.explode_tokens, results_sql.EXPLODE_TOKENS_SQL),
    (jobs.drop_columns, results_sql.DROP_COLUMNS_SQL),
    (jobs.survey_latest_revision, results_sql.LATEST_REVISION_SQL),
    (jobs.survey_exact_duplicates, results_sql.EXACT_DUPLICATES_SQL),
    (jobs.snapshot_write, results_sql.CURRENT_VIEW_SQL),
    (jobs.snapshot_read, results_sql.SNAPSHOT_READ_SQL),
    (jobs.lineitem_filter_and_verify, results_sql.LINEITEM_KEPT_SQL),
    (jobs.csv_roundtrip, results_sql.CUSTOMER_SQL),
    (jobs.salary_summary_by_location, results_sql.SALARY_SUMMARY_SQL),
    (jobs.company_canonical_counts, results_sql.COMPANY_CANONICAL_SQL),
    (jobs.late_arrival_counts, results_sql.LATE_ARRIVAL_SQL),
    (jobs.title_token_frequency, results_sql.TITLE_TOKEN_FREQUENCY_SQL),
    (jobs.document_tokens, results_sql.DOCUMENT_TOKENS_SQL),
    (jobs.diff_counts, results_sql.DIFF_COUNTS_SQL),
    (jobs.align_by_position, results_sql.ALIGN_BY_POSITION_SQL),
    (jobs.survey_clean, results_sql.SURVEY_CLEAN_SQL),
    (jobs.survey_enrich, results_sql.SURVEY_ENRICH_SQL),
    (jobs.sorted_preview, results_sql.SORTED_PREVIEW_SQL),
    (jobs.stage_chain, results_sql.STAGE_CHAIN_SQL),
    (jobs.first_known_label, results_sql.FIRST_KNOWN_LABEL_SQL),
    (jobs.first_known_by_key, results_sql.FIRST_KNOWN_BY_KEY_SQL),
    (jobs.attach_labels, results_sql.ATTACH_LABELS_SQL),
    (jobs.ethnicity_distribution, results_sql.ETHNICITY_DISTRIBUTION_SQL),
    (jobs.classify_location, results_sql.CLASSIFY_LOCATION_SQL),
    (jobs.classify_tokens, results_sql.CLASSIFY_TOKENS_SQL),
    (jobs.salary_outliers, results_sql.SALARY_OUTLIERS_SQL),
    (jobs.diff_cells, results_sql.DIFF_CELLS_SQL),
    (jobs.table_diff_by_key, results_sql.TABLE_DIFF_BY_KEY_SQL),
    (jobs.snapshot_check, results_sql.SNAPSHOT_CHECK_SQL),
    (jobs.schema_compare, results_sql.SCHEMA_COMPARE_SQL),
    (jobs.table_diff, results_sql.TABLE_DIFF_SQL),
    (jobs.column_profile, results_sql.COLUMN_PROFILE_SQL),
    (jobs.survey_validate_quarantine, results_sql.SURVEY_VALIDATE_QUARANTINE_SQL),
    (jobs.survey_latest_merge, results_sql.SURVEY_LATEST_MERGE_SQL),
    (jobs.survey_upsert_stream, results_sql.LATEST_REVISION_SQL),
    (jobs.survey_clean_stream, results_sql.SURVEY_CLEAN_SQL),
    (jobs.survey_clean_resumable, results_sql.SURVEY_CLEAN_SQL),
    (jobs.daily_quality_metrics, results_sql.DAILY_QUALITY_SQL),
    (jobs.responses_per_day_stream, results_sql.RESPONSES_PER_DAY_SQL),
    (jobs.quality_gate, results_sql.SURVEY_TABLE_SQL),
    (jobs.survey_csv_roundtrip, results_sql.SURVEY_ANSWERS_SQL),
    (jobs.run_named_job, results_sql.LINEITEM_KEPT_SQL),
    (jobs.csv_scan, results_sql.CSV_SCAN_SQL),
    (jobs.exclude_value, results_sql.EXCLUDE_VALUE_SQL),
    (jobs.check_allowed_values, results_sql.CHECK_ALLOWED_VALUES_SQL),
    (jobs.compliance_ratio, results_sql.COMPLIANCE_RATIO_SQL),
    (jobs.flower_distinct_rows, results_sql.FLOWER_DISTINCT_ROWS_SQL),
    (jobs.species_measure_summary, results_sql.SPECIES_MEASURE_SUMMARY_SQL),
    (jobs.row_index, results_sql.ROW_INDEX_SQL),
    (jobs.classify_by_rule_table, results_sql.CLASSIFY_BY_RULE_TABLE_SQL),
    (jobs.title_family_label, results_sql.TITLE_FAMILY_LABEL_SQL),
    (jobs.revision_changes, results_sql.REVISION_CHANGES_SQL),
    (jobs.rule_change_impact, results_sql.RULE_CHANGE_IMPACT_SQL),
    (jobs.label_rule_audit, results_sql.LABEL_RULE_AUDIT_SQL),
    (jobs.comparable_pay, results_sql.COMPARABLE_PAY_SQL),
    (jobs.revision_change_counts, results_sql.REVISION_CHANGE_COUNTS_SQL),
    (jobs.salary_by_title_family, results_sql.SALARY_BY_TITLE_FAMILY_SQL),
    (jobs.flower_feed_load, results_sql.FLOWER_FEED_SQL),
    (jobs.employer_moves, results_sql.EMPLOYER_MOVES_SQL),
    (jobs.survey_monthly_trend, results_sql.MONTHLY_TREND_SQL),
    (jobs.pay_gap_report, results_sql.PAY_GAP_SQL),
    (jobs.survey_public_release, results_sql.PUBLIC_RELEASE_SQL),
    (jobs.snapshot_trace, results_sql.SNAPSHOT_TRACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_results_sql(spark, data_root, job, sql, scale):
    tables_dir = f"{data_root}/{scale}"
    assert_same(spark_rows(job(spark, tables_dir)), duckdb_rows(sql, tables_dir, TABLES))
