"""Results over wall-clock timestamps do not depend on the session's zone."""

from __future__ import annotations

import pytest

from tablewright.plans import jobs
from tests.compare import spark_rows


@pytest.mark.parametrize("job", [jobs.late_arrival_counts, jobs.daily_quality_metrics, jobs.survey_latest_revision])
def test_same_result_in_a_daylight_saving_zone(spark, data_root, job):
    tables = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = spark_rows(job(spark, tables))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = spark_rows(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_new_york == in_utc
