"""The salary-survey jobs: cleaning, enrichment, and their durable variants.

Cleaning keeps one output row per input row and is a chain of projections;
Catalyst fuses the chain into a single projection over the scan, so cleaning
any number of rows costs one pass and no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import decimal_number, salary_number
from tablewright.functions.rules import ETHNICITY_RULES, first_known, location_label
from tablewright.functions.text import strip_edges, tokenize
from tablewright.operators.relational import drop_columns, latest_per_key
from tablewright.plans.stages import Stage, run_chain
from tablewright.sources.commits import CommitLog
from tablewright.sources.tables import LONG_TEXT_COLUMNS, SNAPSHOT_COLUMNS, SURVEY_SCHEMA, with_fixed_schema

KEY = "response_id"
REVISION = "revision"

def replace_column(df: DataFrame, name: str, value: Column, new_name: str | None = None) -> DataFrame:
    """Replace column ``name`` by ``value`` at the same position, optionally renamed."""
    out = new_name or name
    return df.select(*[value.alias(out) if c == name else F.col(f"`{c}`") for c in df.columns])


def read_fixed(df: DataFrame) -> DataFrame:
    """The survey's fixed string schema: key, revision and the eight answers."""
    return with_fixed_schema(df, SURVEY_SCHEMA)


def drop_long_text(df: DataFrame) -> DataFrame:
    """Project onto the fixed schema and drop the long free-text answers."""
    return drop_columns(read_fixed(df), LONG_TEXT_COLUMNS)


def clean_title(df: DataFrame) -> DataFrame:
    return replace_column(df, "title", tokenize("title"))


def clean_experience(df: DataFrame) -> DataFrame:
    return replace_column(df, "experience_years", decimal_number("experience_years"), "experience")


def clean_location(df: DataFrame) -> DataFrame:
    return replace_column(df, "location", location_label("location"))


def clean_salary(df: DataFrame) -> DataFrame:
    return replace_column(df, "salary", salary_number("salary"))


def clean_gender_ethnicity(df: DataFrame) -> DataFrame:
    return replace_column(df, "gender_ethnicity", tokenize("gender_ethnicity"))


def add_ethnicity(df: DataFrame, tokens: str = "gender_ethnicity") -> DataFrame:
    """Add ``genEth`` (the deciding token) and ``ethnicity`` (its label): the
    first token with a known label, else the last token and the default label;
    a null token list gives null for both."""
    decided = df.select("*", first_known(F.col(tokens), ETHNICITY_RULES).alias("_tw_decided"))
    return decided.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("_tw_decided.token").alias("genEth"),
        F.col("_tw_decided.label").alias("ethnicity"),
    )


# The survey cleaning stages, in order. Stage one is the raw table itself.
CLEANING_STAGES = (
    Stage("read", lambda df: df, stored=False),
    Stage("drop_long_text", drop_long_text),
    Stage("clean_title", clean_title),
    Stage("clean_experience", clean_experience),
    Stage("clean_location", clean_location),
    Stage("clean_salary", clean_salary),
    Stage("clean_gender_ethnicity", clean_gender_ethnicity),
)
ENRICHMENT_STAGES = CLEANING_STAGES + (Stage("add_ethnicity", add_ethnicity),)


def clean_survey(raw: DataFrame) -> DataFrame:
    """Clean raw survey rows: token lists, numbers and a location label.

    One row per input row; columns response_id, revision, title (tokens),
    company, salary, gender_ethnicity (tokens), experience, location (label).
    """
    return run_chain(raw, CLEANING_STAGES)


def enrich_survey(raw: DataFrame) -> DataFrame:
    """``clean_survey`` plus ``genEth`` and ``ethnicity`` per row."""
    return add_ethnicity(clean_survey(raw))


def latest_revisions(raw: DataFrame) -> DataFrame:
    """One row per response: the row with the highest revision."""
    return latest_per_key(raw, KEY, REVISION)


def current_view(raw: DataFrame) -> DataFrame:
    """The newest revision of each response, with the snapshot's columns."""
    return latest_revisions(raw.select(*SNAPSHOT_COLUMNS))


def write_output(df: DataFrame, folder: str) -> DataFrame:
    """Write rows to a Parquet folder and return them read back from it."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def run_resumable(spark: SparkSession, raw: DataFrame, run_folder: str,
                  stages=CLEANING_STAGES, stop_after: int | None = None) -> DataFrame | None:
    """Run ``stages`` storing each stage's output, resuming after a stop.

    Each stage's output is written to its own new folder and then recorded in
    the run's commit log; the record is the completion marker. On a restart
    the newest recorded stage is read back and only later stages run, so a
    completed stage is never repeated and a folder without a record (a stage
    that was stopped mid-write) is never read. When every stage is recorded the
    stored final output is returned without recomputing anything.

    A stage with ``stored=False`` (reading the input) is recorded without
    writing its output; after a restart it is recomputed, lazily, from the
    nearest stored stage before it or from ``raw``.

    ``stop_after`` ends the run after that many stages (to stop a run on
    purpose); it returns None then.
    """
    log = CommitLog(spark, f"{run_folder.rstrip('/')}/_commits")
    done = {r["step"]: r for r in log.records()}
    names = [s.name for s in stages]
    finished = max((i + 1 for i, name in enumerate(names) if name in done), default=0)
    # The newest stored output at or before the last finished stage.
    base, current = 0, raw
    for i in range(finished, 0, -1):
        if done.get(names[i - 1], {}).get("path"):
            base, current = i, spark.read.parquet(done[names[i - 1]]["path"])
            break
    for i in range(base, finished):
        current = stages[i](current)
    for i in range(finished, len(stages)):
        if stop_after is not None and i >= stop_after:
            return None
        stage = stages[i]
        if not stage.stored:
            current = stage(current)
            log.append(stage.name, i + 1, "", -1)
            continue
        path = f"{run_folder.rstrip('/')}/stage-{i + 1:02d}-{stage.name}-{_attempt_id()}"
        stage(current).write.parquet(path)
        current = spark.read.parquet(path)
        log.append(stage.name, i + 1, path, -1)
    return current


def _attempt_id() -> str:
    return uuid.uuid4().hex[:12]


def publish_stages(spark: SparkSession, raw: DataFrame, folder: str, stages=ENRICHMENT_STAGES,
                   database: str | None = None, prefix: str = "survey_") -> DataFrame:
    """Write each stage's output as a named catalog table and list them.

    Stage k reads the table written by stage k-1, so every stage runs once.
    Each stage is written to its own new Parquet folder under ``folder`` and
    registered as the external table ``<prefix><stage name>`` (in ``database``
    when given). An earlier external registration of that name is replaced;
    dropping an external table removes only its catalog entry, never files. A
    managed table of that name is an error. Returns one row per stage:
    stage_order, stage_name, row_count, columns.
    """
    catalogue = []
    current = raw
    for i, stage in enumerate(stages, start=1):
        table = f"{prefix}{stage.name}"
        name = f"{database}.{table}" if database else table
        path = f"{folder.rstrip('/')}/{i:02d}-{stage.name}"
        stage(current).write.mode("errorifexists").parquet(path)
        _register_external(spark, name, path)
        current = spark.table(name)
        catalogue.append((i, name, current.count(), list(current.columns)))
    schema = "stage_order int, stage_name string, row_count bigint, columns array<string>"
    return spark.createDataFrame(catalogue, schema)


def _register_external(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet folder ``path`` as the external table ``name``."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        quoted = ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
        spark.sql(f"DROP TABLE {quoted}")
    spark.catalog.createTable(name, path=path, source="parquet")


def merge_latest(target: DataFrame, updates: DataFrame, key: str = KEY, order: str = REVISION) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``key``, keeping the newest revision.

    Updates are cut to the target's columns. Per key the row with the highest
    ``order`` wins; on a tie the update wins over the target. Target keys that
    no update mentions are kept unchanged. One shuffle on the key.
    """
    cols = target.columns
    both = target.select(*cols, F.lit(0).alias("_tw_src")).unionByName(
        updates.select(*cols, F.lit(1).alias("_tw_src"))
    )
    return latest_per_key(both, key, [order, "_tw_src"]).select(*cols)


# Quarantine rules, in report order.
QUARANTINE_RULES = (
    "salary_unreadable",
    "experience_unreadable",
    "location_missing",
    "arrival_before_submission",
)


def quarantine_reasons(raw: DataFrame) -> Column:
    """The failed quarantine rules of a raw survey row, in rule order."""
    tests = {
        "salary_unreadable": salary_number("salary").isNull(),
        "experience_unreadable": decimal_number("experience_years").isNull(),
        "location_missing": F.col("location").isNull() | (strip_edges("location") == ""),
        "arrival_before_submission": F.coalesce(F.col("received_at") < F.col("submitted_at"), F.lit(False)),
    }
    flags = F.array(*[F.when(tests[r], F.lit(r)) for r in QUARANTINE_RULES])
    return F.filter(flags, lambda x: x.isNotNull())


def validate_and_quarantine(raw: DataFrame, folder: str) -> DataFrame:
    """Flag every raw row with its failed quarantine rules and split the table.

    The rules are deterministic expressions over the row, so each output is
    computed from ``raw`` directly and every row is written once: the clean
    table (``<folder>/clean``: cleaned accepted rows) and the quarantine table
    (``<folder>/quarantine``: original columns plus ``reasons``). Returns
    response_id, revision, accepted, reasons for every row; Parquet column
    pruning means that result reads only the columns the rules use.
    """
    root = folder.rstrip("/")
    reasons = quarantine_reasons(raw)
    accepted = F.size(reasons) == 0
    clean_survey(raw.filter(accepted)).write.mode("errorifexists").parquet(f"{root}/clean")
    raw.select("*", reasons.alias("reasons")).filter(~accepted).write.mode("errorifexists").parquet(
        f"{root}/quarantine"
    )
    return raw.select("response_id", "revision", accepted.alias("accepted"), reasons.alias("reasons"))
