"""Monthly deliveries of the survey: each is checked by itself and published or held back whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.quality import Check, evaluate_checks_by, failed_checks
from tablewright.operators.relational import latest_per_key
from tablewright.plans.stages import run_chain
from tablewright.plans.survey import ENRICHMENT_STAGES, KEY, REVISION
from tablewright.sources.commits import VersionedTable
from tablewright.sources.tables import LONG_TEXT_COLUMNS, SURVEY_SCHEMA

DELIVERY = "delivery"
ENRICHED = ("response_id", "revision", "title", "company", "salary", "gender_ethnicity", "experience", "location", "genEth", "ethnicity")


@dataclass(frozen=True)
class DeliveryTables:
    """Three versioned tables under one folder: ``published`` (one cleaned row per
    response), ``held`` (the untouched rows of held deliveries) and ``failures``
    (the failed checks of each held delivery)."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root.rstrip('/')}/{name}")

    def replace_deliveries(self, name: str, rows: DataFrame, loaded: list) -> DataFrame:
        """Store ``rows`` in place of what the table holds of the ``loaded`` deliveries."""
        table = self.table(name)
        stored = table.read()
        kept = rows if stored is None else stored.filter(~F.col(DELIVERY).isin(loaded)).unionByName(rows)
        return table.commit(kept, step="load")


def _cleaned(rows: DataFrame) -> DataFrame:
    """Raw rows with ``delivery``, cleaned and labelled; one row per response."""
    answers = [c for c in SURVEY_SCHEMA.names if c not in LONG_TEXT_COLUMNS]
    # A revision that came more than once counts as delivered the first time.
    newest = latest_per_key(rows.select(*answers, DELIVERY, _earliest()), KEY, [REVISION, "_earliest"])
    stages = [s for s in ENRICHMENT_STAGES if s.name not in ("read", "drop_long_text")]
    return run_chain(newest, stages).select(*ENRICHED, DELIVERY)


def _earliest():
    return (-F.unix_date(DELIVERY)).alias("_earliest")


def load_deliveries(raw: DataFrame, checks: list[Check], root: str) -> DataFrame:
    """Load survey rows into the tables at ``root`` (see ``DeliveryTables``) and
    return the published one: the columns of the enriched survey and ``delivery``.

    A delivery is all rows that arrived in one calendar month and must be loaded
    whole; ``delivery`` is its first day. It is held back when any of ``checks``
    does not succeed on it, warnings and checks without rows to consider
    included. The published row of a response is its highest revision among
    the published deliveries. Deliveries may be loaded together or one by one,
    in any order, and again.
    """
    spark = raw.sparkSession
    rows = raw.withColumn(DELIVERY, F.to_date(F.date_trunc("month", "received_at")))
    tables = DeliveryTables(spark, root)
    report = evaluate_checks_by(rows, checks, DELIVERY)
    # One value per month.
    loaded = [r[0] for r in rows.select(DELIVERY).distinct().collect()]
    held = [r[0] for r in failed_checks(report).select(DELIVERY).distinct().collect()]
    tables.replace_deliveries("failures", failed_checks(report), loaded)
    tables.replace_deliveries("held", rows.filter(F.col(DELIVERY).isin(held)), loaded)

    published = tables.table("published")
    new, stored = _cleaned(rows.filter(~F.col(DELIVERY).isin(held))), published.read()
    if stored is not None:
        both = stored.unionByName(new).select("*", _earliest())
        new = latest_per_key(both, KEY, [REVISION, "_earliest"]).drop("_earliest")
    return published.commit(new, step="load")
