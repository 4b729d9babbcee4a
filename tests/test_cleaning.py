"""Cleaning functions on small hand-made inputs, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.functions import (
    ETHNICITY_RULES,
    canonical_company,
    decimal_number,
    ethnicity_of,
    location_label,
    salary_number,
    tokenize,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_tokenize_keeps_empty_pieces_and_ascii_letters(spark):
    # Made-up job titles for the test.
    values = ["Sr. Editor/Writer", "Editor / Writer", "Co-Host 2", "Editor ", "Rédacteur", "", None,
              "a\x0bb", "Biracial  WOMAN ", "/x/"]
    expected = [["sr", "editor", "writer"], ["editor", "", "", "writer"], ["cohost", ""], ["editor", ""],
                ["rdacteur"], [""], None, ["a", "b"], ["biracial", "", "woman", ""], ["", "x", ""]]
    assert one_column(spark, values, tokenize) == expected


def test_token_count_is_one_more_than_separators(spark):
    values = ["a b\tc\nd\re\ff/g", "  ", "x"]
    got = one_column(spark, values, lambda c: F.size(tokenize(c)))
    assert got == [7, 3, 1]


def test_experience_reads_whole_decimal_literals_only(spark):
    values = ["5", "2.5", " 3 ", "1e1", "-1", "10+", "5 years", "3-5", "", None, "NaN", "5d", ".5", "6 months"]
    expected = [5.0, 2.5, 3.0, 10.0, -1.0, None, None, None, None, None, None, None, 0.5, None]
    assert one_column(spark, values, decimal_number) == expected


def test_salary_keeps_the_quirks(spark):
    # Made-up salary answers for the test.
    values = ["$52,000.75", "48000", "65k", "$15.50/hr", "40,000-45,000", "-300", "45.000 EUR",
              "approx. 50000", "n/a", "", None, "£61,500"]
    expected = [52000.0, 48000.0, 65.0, 15.0, 4000045000.0, 300.0, 45.0, None, None, None, None, 61500.0]
    assert one_column(spark, values, salary_number) == expected


# Made-up location answers for the test, with the label each must get.
LOCATIONS = [
    ("Yonkers", "nyc"), ("The Bronx", "nyc"), ("Manhattan, KS", "nyc"), ("Maryland", "dc"),
    ("N.Y.C.", "nyc"), ("New York, NY", "nyc"), ("NY", "nyc"), ("San Francisco, CA", "sf"),
    ("Washington D.C.", "dc"), ("D.C.", "dc"), ("Washington, DC", "dc"), ("Brooklyn ", "nyc"),
    ("Bay Area", "sf"), (" Brooklyn", "other"), ("Brooklyn NY", "other"), ("Bronx", "other"),
    ("Springfield", "sf"), ("Tampa Bay", "sf"), ("Washington State", "dc"), ("Montgomery County", "nyc"),
    ("Chicago", "other"), ("", "other"), (None, "other"), ("São Paulo", "other"),
]


def test_location_rules_in_order(spark):
    values = [v for v, _ in LOCATIONS]
    assert one_column(spark, values, location_label) == [label for _, label in LOCATIONS]


# Made-up self-descriptions for the test, with the label each must get.
ETHNICITY = [
    ("White Female", "white"), ("Female/Latina", "hispanic"), ("Asian American man", "asian"),
    ("African American", "black"), ("African-American", "white"), ("Native American", "white"),
    ("Caucasian", "white"), ("WOC", "black"), ("non-white", "white"), ("black/white", "black"),
    ("cis female", "unknown/other"), ("", "unknown/other"), (None, None),
]


def test_first_known_ethnicity(spark):
    values = [v for v, _ in ETHNICITY]
    got = one_column(spark, values, lambda c: ethnicity_of(c)["label"])
    assert got == [label for _, label in ETHNICITY]


def test_deciding_token_is_last_when_none_known(spark):
    got = one_column(spark, ["cis female", "", "Asian American man"], lambda c: ethnicity_of(c)["token"])
    assert got == ["female", "", "asian"]


@pytest.mark.parametrize("keyword,label", [(r.pattern, r.label) for r in ETHNICITY_RULES.rules])
def test_each_ethnicity_keyword_alone(spark, keyword, label):
    assert one_column(spark, [keyword], lambda c: ethnicity_of(c)["label"]) == [label]


def test_empty_token_list_gives_null(spark):
    df = spark.createDataFrame([([],), (None,)], "t array<string>")
    from tablewright.functions import first_known

    assert [r[0] for r in df.select(first_known(F.col("t"), ETHNICITY_RULES)).collect()] == [None, None]


def test_canonical_company_folds_case_space_and_leading_the(spark):
    values = ["The Anan Review", "  the   anan review ", "ANAN REVIEW", "Theatre Weekly", "the ", None, "\tThe\tX"]
    expected = ["anan review", "anan review", "anan review", "theatre weekly", "the", None, "x"]
    assert one_column(spark, values, canonical_company) == expected


def test_full_match_rules_treat_only_newline_as_a_line_end(spark):
    from tablewright.functions.rules import Rule, RuleList

    rules = RuleList("mode", (Rule("full_match", ".*remote.*", "remote"),), default="onsite")
    values = ["remote\rus", "remote\x85us", "remote\u2028us", "remote\nus", "office"]
    assert one_column(spark, values, rules.classify) == ["remote", "remote", "remote", "onsite", "onsite"]
