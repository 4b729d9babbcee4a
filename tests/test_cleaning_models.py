"""The cleaning functions against plain-Python models of the same rules, on
generated text. Each generated list is checked in one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.functions import canonical_company, decimal_number, location_label, salary_number, tokenize

# Characters the rules treat specially, plus letters outside ASCII.
ALPHABET = "abcXYZ019 \t\n\x0b\f\r\x85\u2028/.,-+$eEéÉßÅ"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=60)

JAVA_SPACE = " \t\n\x0b\f\r"


def model_tokens(s: str | None) -> list[str] | None:
    if s is None:
        return None
    pieces = re.split(f"[{re.escape(JAVA_SPACE)}/]", s.lower())
    return [re.sub("[^a-z]", "", p) for p in pieces]


def model_salary(s: str | None) -> float | None:
    if s is None:
        return None
    # '.' stops at a line break, so the cut ends at the end of that line.
    cut = re.sub(r"\.[^\n\r\x85\u2028\u2029]*", "", s, count=0)
    digits = re.sub("[^0-9]", "", cut)
    return float(digits) if digits else None


DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def model_decimal(s: str | None) -> float | None:
    if s is None:
        return None
    body = s.strip(JAVA_SPACE)
    return float(body) if DECIMAL.fullmatch(body) else None


def model_company(s: str | None) -> str | None:
    if s is None:
        return None
    folded = re.sub(f"[{re.escape(JAVA_SPACE)}]+", " ", s.lower().strip(JAVA_SPACE))
    folded = folded[4:] if folded.startswith("the ") else folded
    return folded or None


def model_location(s: str | None) -> str:
    if s is None:
        return "other"
    text = re.sub(r",[^\n\r\x85\u2028\u2029]*", "", s.lower())
    text = re.sub("[^a-zA-Z ]", "", text)
    text = re.sub(f"[{re.escape(JAVA_SPACE)}]+$", "", text)
    rules = [
        (lambda t: t in ("yonkers", "the bronx", "manhattan"), "nyc"),
        (lambda t: t == "maryland", "dc"),
        (lambda t: re.fullmatch(".*n.*y.*c.*", t, re.S), "nyc"),
        (lambda t: re.fullmatch(".*new y.*", t, re.S), "nyc"),
        (lambda t: re.fullmatch("ny.*", t, re.S), "nyc"),
        (lambda t: re.fullmatch("s.*f.*", t, re.S), "sf"),
        (lambda t: re.fullmatch("w.*dc.*", t, re.S), "dc"),
        (lambda t: re.fullmatch("dc.*", t, re.S), "dc"),
        (lambda t: re.fullmatch("wash.*", t, re.S), "dc"),
        (lambda t: t == "brooklyn", "nyc"),
        (lambda t: re.fullmatch(".*bay.*", t, re.S), "sf"),
    ]
    for test, label in rules:
        if test(text):
            return label
    return "other"


def spark_column(spark, values, build):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(build(F.col("v"))).collect()]


SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts)
def test_tokenize_matches_model(spark, values):
    assert [None if t is None else list(t) for t in spark_column(spark, values, tokenize)] == \
        [model_tokens(v) for v in values]


@SETTINGS
@given(texts)
def test_salary_matches_model(spark, values):
    assert spark_column(spark, values, salary_number) == [model_salary(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[ \t]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?"
                                                  r"[ \t]{0,2}", fullmatch=True), st.text(alphabet=ALPHABET, max_size=8)),
                min_size=1, max_size=60))
def test_decimal_matches_model(spark, values):
    assert spark_column(spark, values, decimal_number) == [model_decimal(v) for v in values]


@SETTINGS
@given(texts)
def test_company_matches_model(spark, values):
    assert spark_column(spark, values, canonical_company) == [model_company(v) for v in values]


LOCATION_WORDS = ["new york", "ny", "nyc", "brooklyn", "bay area", "san francisco", "dc", "washington", "maryland",
                  "yonkers", "the bronx", "manhattan", "remote", "chicago", "springfield", ", ca", ", ny", " ", "."]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(LOCATION_WORDS), max_size=3).map("".join),
                          st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=60))
def test_location_matches_model(spark, values):
    assert spark_column(spark, values, location_label) == [model_location(v) for v in values]
