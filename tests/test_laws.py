"""Laws the operators keep: two formulations of the deciding token agree, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.functions import tokenize
from tablewright.operators import diff
from tablewright.plans import jobs
from tablewright.plans import survey as survey_plans
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module")
def survey(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/survey_responses.parquet")


def test_array_form_equals_explode_and_reduce(survey):
    latest = survey_plans.latest_revisions(survey.select("response_id", "revision", "gender_ethnicity"))
    array_form = survey_plans.add_ethnicity(
        latest.select("response_id", tokenize("gender_ethnicity").alias("t")), "t"
    ).filter(F.col("t").isNotNull()).select("response_id", "genEth", "ethnicity")
    reduced = jobs.labelled_tokens_by_key(latest)
    assert_same(spark_rows(reduced), spark_rows(array_form))
