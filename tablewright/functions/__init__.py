"""Column builders: each takes and returns Spark ``Column`` expressions."""

from tablewright.functions.numbers import decimal_number, salary_number
from tablewright.functions.rules import (
    ETHNICITY_RULES,
    LOCATION_RULES,
    Rule,
    RuleList,
    ethnicity_of,
    first_known,
    location_label,
    normalized_location,
    rules_from_table,
)
from tablewright.functions.text import canonical_company, strip_edges, token_stats, tokenize

__all__ = [
    "ETHNICITY_RULES",
    "LOCATION_RULES",
    "Rule",
    "RuleList",
    "canonical_company",
    "decimal_number",
    "ethnicity_of",
    "first_known",
    "location_label",
    "normalized_location",
    "rules_from_table",
    "salary_number",
    "strip_edges",
    "token_stats",
    "tokenize",
]
