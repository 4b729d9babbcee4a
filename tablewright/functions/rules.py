"""Ordered rule lists that map a text value to a label.

A rule list is a sequence of (match kind, pattern, label) rules plus a default
label. The first matching rule wins. Lists compile to one ``CASE WHEN`` chain,
so classifying a column is a plain projection: no UDF, no join, no shuffle.

Match kinds:

- ``equals``: the value equals the pattern.
- ``contains``: the pattern occurs in the value.
- ``full_match``: the regular expression matches the whole value (Java syntax; only
  ``\\n`` ends a line for ``.``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.text import _col, tokenize

MATCH_KINDS = ("equals", "contains", "full_match")


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    label: str

    def __post_init__(self) -> None:
        if self.kind not in MATCH_KINDS:
            raise ValueError(f"unknown match kind {self.kind!r}; expected one of {MATCH_KINDS}")
        if self.pattern is None:
            raise ValueError("a rule needs a pattern")

    def test(self, value: Column) -> Column:
        if self.kind == "equals":
            return value == F.lit(self.pattern)
        if self.kind == "contains":
            return value.contains(F.lit(self.pattern))
        # (?d): only \n ends a line for '.', as in most regex dialects; plain
        # Java would also stop '.' at \r, U+0085, U+2028 and U+2029.
        return value.rlike(r"(?d)\A(?:" + self.pattern + r")\z")


@dataclass(frozen=True)
class RuleList:
    name: str
    rules: tuple[Rule, ...]
    default: str
    null_label: str | None = field(default=None)

    @property
    def labels(self) -> tuple[str, ...]:
        """Every label the list can give, the default included."""
        seen = dict.fromkeys([r.label for r in self.rules] + [self.default])
        if self.null_label is not None:
            seen[self.null_label] = None
        return tuple(seen)

    def classify(self, c: Column | str) -> Column:
        """Label each value by the first matching rule; no match gives the default.

        A null value gives ``null_label``; by default that is the default label.
        """
        value = _col(c)
        null_label = self.default if self.null_label is None else self.null_label
        expr = F.when(value.isNull(), F.lit(null_label))
        for rule in self.rules:
            expr = expr.when(rule.test(value), F.lit(rule.label))
        return expr.otherwise(F.lit(self.default))


# The survey's location rules, in order; each pattern must match the whole
# normalised text. Known faults kept on purpose: 'springfield' gives sf,
# 'montgomery county' gives nyc, 'washington state' gives dc.
LOCATION_RULES = RuleList(
    name="location",
    rules=(
        Rule("equals", "yonkers", "nyc"),
        Rule("equals", "the bronx", "nyc"),
        Rule("equals", "manhattan", "nyc"),
        Rule("equals", "maryland", "dc"),
        Rule("full_match", ".*n.*y.*c.*", "nyc"),
        Rule("full_match", ".*new y.*", "nyc"),
        Rule("full_match", "ny.*", "nyc"),
        Rule("full_match", "s.*f.*", "sf"),
        Rule("full_match", "w.*dc.*", "dc"),
        Rule("full_match", "dc.*", "dc"),
        Rule("full_match", "wash.*", "dc"),
        Rule("full_match", "brooklyn", "nyc"),
        Rule("full_match", ".*bay.*", "sf"),
    ),
    default="other",
)

# The survey's ethnicity keyword rules, in order; a token gets the label of the
# first keyword it contains. Known faults kept on purpose: 'africanamerican'
# and 'nonwhite' give white, 'woc' gives black (it contains 'oc').
ETHNICITY_RULES = RuleList(
    name="ethnicity",
    rules=(
        Rule("contains", "white", "white"),
        Rule("contains", "caucasian", "white"),
        Rule("contains", "american", "white"),
        Rule("contains", "euro", "white"),
        Rule("contains", "hispanic", "hispanic"),
        Rule("contains", "latin", "hispanic"),
        Rule("contains", "mexican", "hispanic"),
        Rule("contains", "asian", "asian"),
        Rule("contains", "chinese", "asian"),
        Rule("contains", "korean", "asian"),
        Rule("contains", "viet", "asian"),
        Rule("contains", "bengali", "asian"),
        Rule("contains", "black", "black"),
        Rule("contains", "african", "black"),
        Rule("contains", "oc", "black"),
    ),
    default="unknown/other",
)


def normalized_location(c: Column | str) -> Column:
    """Lower-case, cut from the first ',' to the end of the line, keep ASCII
    letters and spaces, drop trailing white space (the left end is kept)."""
    text = F.lower(_col(c))
    text = F.regexp_replace(text, ",.*", "")
    text = F.regexp_replace(text, "[^a-zA-Z ]", "")
    # Only letters and spaces are left here, so $ and \z agree.
    return F.regexp_replace(text, r"\s+$", "")


def location_label(c: Column | str, rules: RuleList = LOCATION_RULES) -> Column:
    """Normalise a typed location and label it; null gives the default label."""
    return rules.classify(normalized_location(c))


def first_known(tokens: Column | str, rules: RuleList) -> Column:
    """Pick the deciding token of a token list.

    Returns a struct ``(token, label)``: the first token, in token order, whose
    label is not the list's default; else the last token with the default
    label. A null or empty list gives null. Token order beats rule order.

    Each token is classified once. Callers that need both fields should put
    the struct in its own column first and then read the fields, so that the
    classification is not repeated per field.
    """
    t = _col(tokens)
    labelled = F.transform(
        t, lambda x: F.struct(x.alias("token"), rules.classify(x).alias("label"))
    )
    known = F.filter(labelled, lambda s: s["label"] != F.lit(rules.default))
    fallback = F.struct(
        F.get(t, F.size(t) - 1).alias("token"), F.lit(rules.default).alias("label")
    )
    return F.when(F.size(t) > 0, F.coalesce(F.get(known, 0), fallback))


def ethnicity_of(text: Column | str, rules: RuleList = ETHNICITY_RULES) -> Column:
    """Tokenize a self-description and return its deciding ``(token, label)``."""
    return first_known(tokenize(text), rules)


def rule_rows(table: DataFrame, rule_set: str) -> list[Row]:
    """The distinct rows of one list of a rule table, in the order in which they
    are tried; the ``default`` row comes last. A rule table is configuration and
    is read to Spark's driver whole."""
    rows = (
        table.filter(F.col("rule_set") == rule_set)
        .select("rule_order", "match_kind", "pattern", "label")
        .dropDuplicates()
        .orderBy("rule_order", "match_kind", "pattern")
        .collect()
    )
    return sorted(rows, key=lambda r: r["match_kind"] == "default")


def rules_from_table(table: DataFrame, rule_set: str) -> RuleList:
    """Build a rule list from a table of (rule_set, rule_order, match_kind,
    pattern, label) rows.

    Rules are ordered by ``rule_order``; the list's one ``default`` row gives the
    default label. The list is compiled into an expression.
    """
    rows = rule_rows(table, rule_set)
    defaults = [r for r in rows if r["match_kind"] == "default"]
    if len(defaults) != 1:
        raise ValueError(f"rule set {rule_set!r} needs exactly one default row, found {len(defaults)}")
    rules = tuple(
        Rule(r["match_kind"], r["pattern"], r["label"])
        for r in rows
        if r["match_kind"] != "default"
    )
    return RuleList(name=rule_set, rules=rules, default=defaults[0]["label"])


def rule_use(values: DataFrame, value: str, n: str, rules: list[Row]) -> DataFrame:
    """How many values each rule matches when taken alone (``matches``) and how
    many it decides, being the first to match (``decides``): one row per rule of
    ``rule_rows``, with its rule_order and label.

    ``values`` holds each distinct ``value`` with its count ``n``; all rules are
    tried in one pass. The default rule matches everything, null included, and
    no other rule matches null. A rule that decides nothing can be removed
    without changing a label.
    """
    tests = [F.lit(True) if r["match_kind"] == "default"
             else F.coalesce(Rule(r["match_kind"], r["pattern"], r["label"]).test(F.col(value)), F.lit(False)) for r in rules]
    tried = values.select(F.col(n).alias("n"), F.array(*tests).alias("hits")).withColumn("first", F.array_position("hits", True))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    counts = tried.agg(F.array(*[
        F.struct(F.lit(r["rule_order"]).cast("int").alias("rule_order"), F.lit(r["label"]).alias("label"),
                 total(F.col("hits")[i]).alias("matches"), total(F.col("first") == i + 1).alias("decides"))
        for i, r in enumerate(rules)]).alias("use"))
    return counts.select(F.inline("use"))
