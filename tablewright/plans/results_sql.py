"""DuckDB SQL that states what many jobs return, over the tables registered
as views under their names. Tests run each statement and compare it with the
job's rows, so the SQL is written independently of the Spark code.

Spark and DuckDB regex dialects differ: DuckDB needs the 'g' flag to replace
every match, its \\s lacks the vertical tab (written \\x0B here), and lists
count from 1.
"""

from __future__ import annotations

from tablewright.sources.tables import SURVEY_ANSWERS

_LOCATION_NORMALIZED_SQL = (
    r"regexp_replace(regexp_replace(regexp_replace(lower(location), ',.*', '', 'g'), "
    r"'[^a-zA-Z ]', '', 'g'), '[\s\x0B]+$', '', 'g')"
)

_LOCATION_LABEL_SQL = f"""CASE
    WHEN location IS NULL THEN 'other'
    WHEN {_LOCATION_NORMALIZED_SQL} IN ('yonkers', 'the bronx', 'manhattan') THEN 'nyc'
    WHEN {_LOCATION_NORMALIZED_SQL} = 'maryland' THEN 'dc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, '.*n.*y.*c.*') THEN 'nyc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, '.*new y.*') THEN 'nyc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, 'ny.*') THEN 'nyc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, 's.*f.*') THEN 'sf'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, 'w.*dc.*') THEN 'dc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, 'dc.*') THEN 'dc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, 'wash.*') THEN 'dc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, 'brooklyn') THEN 'nyc'
    WHEN regexp_full_match({_LOCATION_NORMALIZED_SQL}, '.*bay.*') THEN 'sf'
    ELSE 'other' END"""

_SALARY_DIGITS_SQL = r"regexp_replace(regexp_replace(salary, '\..*', '', 'g'), '[^0-9]', '', 'g')"
_SALARY_SQL = f"CASE WHEN {_SALARY_DIGITS_SQL} = '' THEN NULL ELSE TRY_CAST({_SALARY_DIGITS_SQL} AS DOUBLE) END"


def _tokens_sql(column: str) -> str:
    return (
        rf"list_transform(string_split_regex(lower({column}), '[\s\x0B/]'), "
        rf"lambda x: regexp_replace(x, '[^a-z]', '', 'g'))"
    )


CLEAN_SALARY_SQL = f"SELECT response_id, revision, {_SALARY_SQL} AS salary FROM survey_responses"

_EXPERIENCE_SQL = r"""CASE WHEN regexp_full_match(experience_years,
                 '[\s\x0B]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\x0B]*')
            THEN TRY_CAST(regexp_replace(experience_years, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS DOUBLE)
       END"""

CLEAN_EXPERIENCE_SQL = f"SELECT response_id, revision, {_EXPERIENCE_SQL} AS experience FROM survey_responses"

CLEAN_LOCATION_SQL = f"SELECT response_id, revision, {_LOCATION_LABEL_SQL} AS location FROM survey_responses"

CLEAN_TITLES_SQL = f"SELECT response_id, revision, {_tokens_sql('title')} AS title_tokens FROM survey_responses"

CLEAN_DEMOGRAPHICS_SQL = (
    f"SELECT response_id, revision, {_tokens_sql('gender_ethnicity')} AS tokens FROM survey_responses"
)

EXPLODE_TOKENS_SQL = f"""
SELECT response_id, revision, CAST(p.pos - 1 AS INTEGER) AS pos, p.token
FROM (SELECT response_id, revision, {_tokens_sql('gender_ethnicity')} AS t FROM survey_responses) s,
     LATERAL (SELECT unnest(generate_series(1, len(s.t))) AS pos, unnest(s.t) AS token) p
"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (duties, work_history) FROM survey_responses"

LATEST_REVISION_SQL = """
SELECT * FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY revision DESC) = 1
"""

EXACT_DUPLICATES_SQL = """
SELECT response_id, revision, CAST(count(*) AS BIGINT) AS copies
FROM survey_responses GROUP BY ALL HAVING count(*) > 1
"""

CURRENT_VIEW_SQL = """
SELECT response_id, revision, submitted_at, title, company, salary, gender_ethnicity, experience_years, location
FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY revision DESC) = 1
"""

SNAPSHOT_READ_SQL = "SELECT * FROM responses_snapshot"

LINEITEM_KEPT_SQL = "SELECT * FROM lineitem WHERE l_returnflag <> 'R'"

CUSTOMER_SQL = "SELECT * FROM customer"

SALARY_SUMMARY_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
cleaned AS (SELECT {_LOCATION_LABEL_SQL} AS location, {_SALARY_SQL} AS salary FROM latest)
SELECT location, CAST(count(*) AS BIGINT) AS responses, CAST(count(salary) AS BIGINT) AS with_salary,
       avg(salary) AS mean_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM cleaned GROUP BY location
"""

COMPANY_CANONICAL_SQL = r"""
WITH c AS (
  SELECT response_id, company,
         regexp_replace(regexp_replace(regexp_replace(lower(company), '^[\s\x0B]+|[\s\x0B]+$', '', 'g'),
                        '[\s\x0B]+', ' ', 'g'), '^the ', '') AS f
  FROM survey_responses)
SELECT CASE WHEN f = '' THEN NULL ELSE f END AS canonical,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT response_id) AS BIGINT) AS responses,
       CAST(count(DISTINCT company) AS BIGINT) AS variants
FROM c GROUP BY 1
"""

LATE_ARRIVAL_SQL = """
SELECT CAST(submitted_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(epoch_us(received_at) - epoch_us(submitted_at) > CAST(172800000000 AS BIGINT)) AS BIGINT)
         AS late_rows,
       CAST(count_if(received_at < submitted_at) AS BIGINT) AS early_rows,
       CAST(max(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM survey_responses GROUP BY 1
"""

TITLE_TOKEN_FREQUENCY_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
tokens AS (SELECT unnest({_tokens_sql('title')}) AS token FROM latest),
counts AS (SELECT token, CAST(count(*) AS BIGINT) AS occurrences FROM tokens WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences
FROM counts ORDER BY occurrences DESC, token LIMIT 100
"""

DOCUMENT_TOKENS_SQL = f"""
WITH t AS (SELECT doc_id, {_tokens_sql('text')} AS pieces FROM documents)
SELECT doc_id, CAST(len(pieces) AS INTEGER) AS tokens,
       CAST(len(list_filter(pieces, lambda x: length(x) > 0)) AS INTEGER) AS nonempty_tokens,
       CAST(list_sum(list_transform(pieces, lambda x: length(x))) AS BIGINT) AS letters
FROM t
"""

DIFF_COUNTS_SQL = f"""
WITH n AS ({CURRENT_VIEW_SQL}), s AS (SELECT * FROM responses_snapshot),
j AS (SELECT n.*, s.revision AS s_revision, s.submitted_at AS s_submitted_at, s.title AS s_title,
             s.company AS s_company, s.salary AS s_salary, s.gender_ethnicity AS s_gender_ethnicity,
             s.experience_years AS s_experience_years, s.location AS s_location
      FROM n JOIN s USING (response_id))
SELECT * FROM (VALUES
  ('revision', (SELECT CAST(count_if(revision IS DISTINCT FROM s_revision) AS BIGINT) FROM j)),
  ('submitted_at', (SELECT CAST(count_if(submitted_at IS DISTINCT FROM s_submitted_at) AS BIGINT) FROM j)),
  ('title', (SELECT CAST(count_if(title IS DISTINCT FROM s_title) AS BIGINT) FROM j)),
  ('company', (SELECT CAST(count_if(company IS DISTINCT FROM s_company) AS BIGINT) FROM j)),
  ('salary', (SELECT CAST(count_if(salary IS DISTINCT FROM s_salary) AS BIGINT) FROM j)),
  ('gender_ethnicity', (SELECT CAST(count_if(gender_ethnicity IS DISTINCT FROM s_gender_ethnicity) AS BIGINT) FROM j)),
  ('experience_years', (SELECT CAST(count_if(experience_years IS DISTINCT FROM s_experience_years) AS BIGINT) FROM j)),
  ('location', (SELECT CAST(count_if(location IS DISTINCT FROM s_location) AS BIGINT) FROM j))
) AS t(column_name, changed)
"""

ALIGN_BY_POSITION_SQL = f"""
WITH n AS (SELECT response_id, row_number() OVER (ORDER BY response_id) - 1 AS idx
           FROM (SELECT DISTINCT response_id FROM survey_responses)),
s AS (SELECT response_id, row_number() OVER (ORDER BY response_id) - 1 AS idx FROM responses_snapshot)
SELECT CAST(coalesce(n.idx, s.idx) AS BIGINT) AS "index", n.response_id AS new_response_id,
       s.response_id AS stored_response_id
FROM n FULL OUTER JOIN s ON n.idx = s.idx
"""

# The ethnicity keyword rules in order; the keywords of one label are
# consecutive in the list, so grouping them with OR keeps the rule order.
def _ethnicity_label_sql(x: str) -> str:
    return f"""CASE
    WHEN contains({x}, 'white') OR contains({x}, 'caucasian') OR contains({x}, 'american') OR contains({x}, 'euro')
      THEN 'white'
    WHEN contains({x}, 'hispanic') OR contains({x}, 'latin') OR contains({x}, 'mexican') THEN 'hispanic'
    WHEN contains({x}, 'asian') OR contains({x}, 'chinese') OR contains({x}, 'korean') OR contains({x}, 'viet')
      OR contains({x}, 'bengali') THEN 'asian'
    WHEN contains({x}, 'black') OR contains({x}, 'african') OR contains({x}, 'oc') THEN 'black'
    ELSE 'unknown/other' END"""


def _known_tokens_sql(toks: str) -> str:
    """Tokens of ``toks`` with a known ethnicity label, as (token, label) structs in token order."""
    return (
        f"list_filter(list_transform({toks}, lambda x: {{'token': x, 'label': {_ethnicity_label_sql('x')}}}), "
        f"lambda s: s.label <> 'unknown/other')"
    )


def _decided_sql(toks: str, known: str) -> str:
    """genEth and ethnicity columns from a token list and its known tokens."""
    return f"""CASE WHEN {toks} IS NULL OR len({toks}) = 0 THEN NULL
            WHEN len({known}) > 0 THEN struct_extract({known}[1], 'token') ELSE {toks}[len({toks})] END AS "genEth",
       CASE WHEN {toks} IS NULL OR len({toks}) = 0 THEN NULL
            WHEN len({known}) > 0 THEN struct_extract({known}[1], 'label') ELSE 'unknown/other' END AS ethnicity"""


SURVEY_CLEAN_SQL = f"""
SELECT response_id, revision, {_tokens_sql('title')} AS title, company, {_SALARY_SQL} AS salary,
       {_tokens_sql('gender_ethnicity')} AS gender_ethnicity, {_EXPERIENCE_SQL} AS experience,
       {_LOCATION_LABEL_SQL} AS location
FROM survey_responses
"""

SURVEY_ENRICH_SQL = f"""
WITH c AS ({SURVEY_CLEAN_SQL}),
k AS (SELECT *, {_known_tokens_sql('gender_ethnicity')} AS known FROM c)
SELECT response_id, revision, title, company, salary, gender_ethnicity, experience, location,
       {_decided_sql('gender_ethnicity', 'known')}
FROM k
"""

SORTED_PREVIEW_SQL = f"WITH e AS ({SURVEY_ENRICH_SQL}) SELECT * FROM e ORDER BY response_id, revision LIMIT 110"

STAGE_CHAIN_SQL = f"""
SELECT response_id, revision, company, {_SALARY_SQL} AS salary, {_LOCATION_LABEL_SQL} AS location
FROM survey_responses WHERE {_SALARY_SQL} IS NOT NULL
"""

FIRST_KNOWN_LABEL_SQL = f"""
WITH t AS (SELECT response_id, revision, {_tokens_sql('gender_ethnicity')} AS toks FROM survey_responses),
k AS (SELECT *, {_known_tokens_sql('toks')} AS known FROM t)
SELECT response_id, revision, ethnicity FROM (SELECT response_id, revision, {_decided_sql('toks', 'known')} FROM k)
"""

_LATEST_LABELS_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
t AS (SELECT response_id, {_tokens_sql('gender_ethnicity')} AS toks FROM latest),
k AS (SELECT *, {_known_tokens_sql('toks')} AS known FROM t WHERE toks IS NOT NULL)
SELECT response_id, {_decided_sql('toks', 'known')} FROM k
"""

FIRST_KNOWN_BY_KEY_SQL = _LATEST_LABELS_SQL

ATTACH_LABELS_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}), labels AS ({_LATEST_LABELS_SQL})
SELECT l.response_id, l.revision, l.company, l.location, b."genEth", b.ethnicity
FROM latest l LEFT JOIN labels b ON l.response_id = b.response_id
"""

ETHNICITY_DISTRIBUTION_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
t AS (SELECT {_LOCATION_LABEL_SQL} AS location, {_tokens_sql('gender_ethnicity')} AS toks FROM latest),
k AS (SELECT *, {_known_tokens_sql('toks')} AS known FROM t),
d AS (SELECT location, {_decided_sql('toks', 'known')} FROM k)
SELECT location, ethnicity, CAST(count(*) AS BIGINT) AS responses FROM d GROUP BY ALL
"""

CLASSIFY_LOCATION_SQL = f"""
SELECT DISTINCT {_LOCATION_NORMALIZED_SQL} AS normalized, {_LOCATION_LABEL_SQL} AS label FROM survey_responses
"""

CLASSIFY_TOKENS_SQL = f"""
WITH t AS (SELECT DISTINCT unnest({_tokens_sql('gender_ethnicity')}) AS token FROM survey_responses)
SELECT token, {_ethnicity_label_sql('token')} AS label FROM t
"""

SALARY_OUTLIERS_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
v AS (SELECT response_id, {_LOCATION_LABEL_SQL} AS location, {_SALARY_SQL} AS salary FROM latest),
q AS (SELECT location, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3
      FROM v WHERE salary IS NOT NULL GROUP BY location)
SELECT v.response_id, v.location, v.salary, q.q1, q.q3
FROM v JOIN q ON v.location = q.location
WHERE v.salary < q.q1 - 1.5 * (q.q3 - q.q1) OR v.salary > q.q3 + 1.5 * (q.q3 - q.q1)
"""

# The snapshot's non-key columns in its order, and their text form in a diff.
_SNAPSHOT_VALUE_COLUMNS = (
    "revision", "submitted_at", "title", "company", "salary", "gender_ethnicity", "experience_years", "location",
)

DIFF_CELLS_SQL = f"""
WITH n AS ({CURRENT_VIEW_SQL}),
j AS (SELECT n.response_id, {', '.join(f'n.{c} AS n_{c}, s.{c} AS s_{c}' for c in _SNAPSHOT_VALUE_COLUMNS)}
      FROM n JOIN responses_snapshot s ON n.response_id = s.response_id)
{' UNION ALL '.join(
    f"SELECT response_id, '{c}' AS column_name, CAST(n_{c} AS VARCHAR) AS new_value, "
    f"CAST(s_{c} AS VARCHAR) AS stored_value FROM j WHERE n_{c} IS DISTINCT FROM s_{c}"
    for c in _SNAPSHOT_VALUE_COLUMNS)}
"""

TABLE_DIFF_BY_KEY_SQL = f"""
WITH n AS ({CURRENT_VIEW_SQL}),
j AS (SELECT coalesce(n.response_id, s.response_id) AS response_id, n.response_id IS NULL AS only_stored,
             s.response_id IS NULL AS only_new,
             list_filter([{', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _SNAPSHOT_VALUE_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS cols
      FROM n FULL OUTER JOIN responses_snapshot s ON n.response_id = s.response_id)
SELECT response_id,
       CASE WHEN only_new THEN 'added' WHEN only_stored THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN only_new OR only_stored THEN CAST([] AS VARCHAR[]) ELSE cols END AS columns
FROM j WHERE only_new OR only_stored OR len(cols) > 0
"""

SNAPSHOT_CHECK_SQL = f"""
WITH n AS ({CURRENT_VIEW_SQL}),
j AS (SELECT n.response_id AS nk, s.response_id AS sk,
             {' + '.join(f"CAST(n.{c} IS DISTINCT FROM s.{c} AS INTEGER)" for c in _SNAPSHOT_VALUE_COLUMNS)} AS d
      FROM n FULL OUTER JOIN responses_snapshot s ON n.response_id = s.response_id),
t AS (SELECT CAST(count(nk) AS BIGINT) AS rows_new, CAST(count(sk) AS BIGINT) AS rows_stored,
             CAST(count_if(sk IS NULL) AS BIGINT) AS rows_added, CAST(count_if(nk IS NULL) AS BIGINT) AS rows_removed,
             CAST(coalesce(sum(CASE WHEN nk IS NOT NULL AND sk IS NOT NULL THEN d END), 0) AS BIGINT) AS cells_changed
      FROM j)
SELECT CASE WHEN rows_added = 0 AND rows_removed = 0 AND cells_changed = 0 THEN 'matched' ELSE 'different' END
         AS status, rows_new, rows_stored, rows_added, rows_removed, cells_changed
FROM t
"""

# Spark's names for the DuckDB types of the survey tables.
_SPARK_TYPE_SQL = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
    ELSE lower(data_type) END"""

SCHEMA_COMPARE_SQL = f"""
WITH n AS (SELECT column_name, {_SPARK_TYPE_SQL} AS t FROM information_schema.columns
           WHERE table_name = 'survey_responses'),
s AS (SELECT column_name, {_SPARK_TYPE_SQL} AS t FROM information_schema.columns
      WHERE table_name = 'responses_snapshot')
SELECT coalesce(n.column_name, s.column_name) AS column_name, n.t AS new_type, s.t AS stored_type,
       CASE WHEN n.t IS NULL THEN 'removed' WHEN s.t IS NULL THEN 'added'
            WHEN n.t = s.t THEN 'same' ELSE 'type_changed' END AS status
FROM n FULL OUTER JOIN s ON n.column_name = s.column_name
"""

TABLE_DIFF_SQL = f"""
WITH nv AS ({LATEST_REVISION_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY response_id) AS idx FROM nv),
s AS (SELECT *, row_number() OVER (ORDER BY response_id) AS idx FROM responses_snapshot),
ncols AS (SELECT column_name, {_SPARK_TYPE_SQL} AS t FROM information_schema.columns
          WHERE table_name = 'survey_responses'),
scols AS (SELECT column_name, {_SPARK_TYPE_SQL} AS t FROM information_schema.columns
          WHERE table_name = 'responses_snapshot'),
j AS (SELECT n.idx AS ni, s.idx AS si,
             {' + '.join(f"CAST(n.{c} IS DISTINCT FROM s.{c} AS INTEGER)" for c in ('response_id',) + _SNAPSHOT_VALUE_COLUMNS)} AS d
      FROM n FULL OUTER JOIN s ON n.idx = s.idx),
t AS (SELECT CAST(count(ni) AS BIGINT) AS rows_new, CAST(count(si) AS BIGINT) AS rows_stored,
             CAST(count_if(ni IS NULL OR si IS NULL) AS BIGINT) AS unpaired,
             CAST(coalesce(sum(CASE WHEN ni IS NOT NULL AND si IS NOT NULL THEN d END), 0) AS BIGINT) AS cells_changed
      FROM j),
m AS (SELECT coalesce(list(column_name ORDER BY column_name), CAST([] AS VARCHAR[])) AS columns_missing
      FROM (SELECT column_name, t FROM scols EXCEPT SELECT column_name, t FROM ncols)),
a AS (SELECT coalesce(list(column_name ORDER BY column_name), CAST([] AS VARCHAR[])) AS columns_added
      FROM (SELECT column_name, t FROM ncols EXCEPT SELECT column_name, t FROM scols))
SELECT rows_new, rows_stored, unpaired, columns_missing, columns_added, cells_changed,
       CASE WHEN unpaired = 0 AND cells_changed = 0 AND len(columns_missing) = 0 AND len(columns_added) = 0
            THEN 'matched' ELSE 'different' END AS status
FROM t, m, a
"""

# The raw survey's columns in order, with whether each holds text.
_SURVEY_PROFILE_COLUMNS = (
    ("response_id", False), ("revision", False), ("submitted_at", False), ("received_at", False),
    ("title", True), ("company", True), ("salary", True), ("gender_ethnicity", True),
    ("experience_years", True), ("location", True), ("duties", True), ("work_history", True),
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({c}) AS BIGINT) AS nulls,
       CAST({f"count_if({c} = '')" if text else '0'} AS BIGINT) AS empties,
       CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values,
       {f'CAST(min(length({c})) AS INTEGER)' if text else 'CAST(NULL AS INTEGER)'} AS min_length,
       {f'CAST(max(length({c})) AS INTEGER)' if text else 'CAST(NULL AS INTEGER)'} AS max_length
FROM survey_responses"""
    for c, text in _SURVEY_PROFILE_COLUMNS
)

SURVEY_VALIDATE_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT response_id, revision,
         list_filter([CASE WHEN {_SALARY_SQL} IS NULL THEN 'salary_unreadable' END,
                      CASE WHEN ({_EXPERIENCE_SQL}) IS NULL THEN 'experience_unreadable' END,
                      CASE WHEN location IS NULL OR regexp_full_match(location, '[\\s\\x0B]*') THEN 'location_missing' END,
                      CASE WHEN received_at < submitted_at THEN 'arrival_before_submission' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM survey_responses)
SELECT response_id, revision, len(reasons) = 0 AS accepted, reasons FROM r
"""

SURVEY_LATEST_MERGE_SQL = f"""
WITH u AS (
  SELECT *, 0 AS src FROM responses_snapshot
  UNION ALL
  SELECT response_id, revision, submitted_at, title, company, salary, gender_ethnicity, experience_years, location,
         1 AS src FROM survey_responses)
SELECT response_id, revision, submitted_at, title, company, salary, gender_ethnicity, experience_years, location
FROM u QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY revision DESC, src DESC) = 1
"""

DAILY_QUALITY_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if({_SALARY_SQL} IS NULL) AS BIGINT) AS salary_null,
       CAST(count_if(({_EXPERIENCE_SQL}) IS NULL) AS BIGINT) AS experience_null,
       CAST(count_if({_LOCATION_LABEL_SQL} = 'other') AS BIGINT) AS location_other
FROM survey_responses GROUP BY 1
"""

RESPONSES_PER_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT response_id, revision, CAST(submitted_at AS DATE) AS day, {_LOCATION_LABEL_SQL} AS location
           FROM survey_responses)
SELECT day, location, CAST(count(*) AS BIGINT) AS revisions FROM d GROUP BY ALL
"""

SURVEY_TABLE_SQL = "SELECT * FROM survey_responses"

# CSV cannot tell an empty quoted field from a missing one, so an empty answer
# comes back as null.
SURVEY_ANSWERS_SQL = f"SELECT {', '.join(SURVEY_ANSWERS)} FROM survey_responses"

# Flower lines parsed as headerless CSV: fields split at commas outside double
# quotes, a wholly quoted field loses its quotes, a number only when the whole
# field is a plain decimal literal, an empty field null.
_CSV_FIELDS_SQL = """regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),', 1)"""


def _flower_field_sql(i: int, numeric: bool) -> str:
    raw = f"regexp_replace(f[{i}], '^\"(.*)\"$', '\\1')"
    if not numeric:
        return f"CASE WHEN len(f) >= {i} AND {raw} <> '' THEN {raw} END"
    return (
        f"CASE WHEN len(f) >= {i} AND regexp_full_match({raw}, "
        f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({raw} AS DOUBLE) END"
    )


CSV_SCAN_SQL = f"""
WITH l AS (SELECT {_CSV_FIELDS_SQL} AS f FROM flower_lines WHERE line <> '')
SELECT {_flower_field_sql(1, True)} AS petal_length, {_flower_field_sql(2, True)} AS petal_width,
       {_flower_field_sql(3, True)} AS sepal_length, {_flower_field_sql(4, True)} AS sepal_width,
       {_flower_field_sql(5, False)} AS species
FROM l
"""

EXCLUDE_VALUE_SQL = f"WITH p AS ({CSV_SCAN_SQL}) SELECT * FROM p WHERE species <> 'Iris-setosa'"

CHECK_ALLOWED_VALUES_SQL = f"""
WITH p AS ({CSV_SCAN_SQL})
SELECT species, CAST(count(*) AS BIGINT) AS rows,
       species IS NULL OR species IN ('Iris-setosa', 'Iris-versicolor', 'Iris-virginica') AS allowed
FROM p GROUP BY species
"""

COMPLIANCE_RATIO_SQL = f"""
WITH p AS ({CSV_SCAN_SQL}),
c AS (SELECT CAST(count(*) AS BIGINT) AS considered,
             CAST(count_if(species IN ('Iris-versicolor', 'Iris-virginica')) AS BIGINT) AS passing
      FROM p WHERE species <> 'Iris-setosa')
SELECT considered, passing, CASE WHEN considered > 0 THEN passing / considered END AS ratio FROM c
"""

FLOWER_DISTINCT_ROWS_SQL = f"""
WITH p AS ({CSV_SCAN_SQL})
SELECT petal_length, petal_width, sepal_length, sepal_width, species, CAST(count(*) AS BIGINT) AS occurrences
FROM p GROUP BY ALL
"""

SPECIES_MEASURE_SUMMARY_SQL = f"""
WITH p AS ({CSV_SCAN_SQL})
SELECT species, CAST(count(*) AS BIGINT) AS rows, avg(petal_length) AS mean_petal_length,
       avg(petal_width) AS mean_petal_width, avg(sepal_length) AS mean_sepal_length,
       avg(sepal_width) AS mean_sepal_width, stddev_samp(sepal_length) AS sd_sepal_length
FROM p GROUP BY species
"""

ROW_INDEX_SQL = f"""
WITH p AS ({CSV_SCAN_SQL})
SELECT CAST(row_number() OVER (ORDER BY sepal_length NULLS FIRST, sepal_width NULLS FIRST, species NULLS FIRST,
                                        petal_length NULLS FIRST, petal_width NULLS FIRST) - 1 AS BIGINT) AS "index",
       petal_length, petal_width, sepal_length, sepal_width, species
FROM p
"""


def _rule_labels_sql(rule_set: str, values: str, value_col: str) -> str:
    """Per distinct non-null ``value_col`` of the query ``values``: the label of
    the first rule of ``rule_set`` (label_rules, by rule_order) that matches."""
    return f"""(
  SELECT v.{value_col}, arg_min(r.label, r.rule_order) AS label
  FROM (SELECT DISTINCT {value_col} FROM ({values}) WHERE {value_col} IS NOT NULL) v
  JOIN (SELECT DISTINCT rule_order, match_kind, pattern, label FROM label_rules
        WHERE rule_set = '{rule_set}' AND match_kind <> 'default') r
    ON (r.match_kind = 'equals' AND v.{value_col} = r.pattern)
    OR (r.match_kind = 'contains' AND contains(v.{value_col}, r.pattern))
    OR (r.match_kind = 'full_match' AND regexp_full_match(v.{value_col}, r.pattern))
  GROUP BY v.{value_col})"""


def _rule_default_sql(rule_set: str) -> str:
    return f"(SELECT min(label) FROM label_rules WHERE rule_set = '{rule_set}' AND match_kind = 'default')"


CLASSIFY_BY_RULE_TABLE_SQL = f"""
WITH v AS (SELECT DISTINCT location,
                  lower(regexp_replace(location, '^[\\s\\x0B]+|[\\s\\x0B]+$', '', 'g')) AS value
           FROM survey_responses),
m AS {_rule_labels_sql('work_mode', 'SELECT value FROM v', 'value')}
SELECT v.location, coalesce(m.label, {_rule_default_sql('work_mode')}) AS label
FROM v LEFT JOIN m ON v.value = m.value
"""

TITLE_FAMILY_LABEL_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}),
t AS (SELECT response_id, {_tokens_sql('title')} AS toks FROM latest),
p AS (SELECT response_id, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS token FROM t),
fam AS {_rule_labels_sql('title_family', 'SELECT token FROM p', 'token')},
sen AS {_rule_labels_sql('seniority', 'SELECT token FROM p', 'token')},
firsts AS (SELECT p.response_id,
                  arg_min(fam.label, p.pos) FILTER (WHERE fam.label IS NOT NULL) AS title_family,
                  arg_min(sen.label, p.pos) FILTER (WHERE sen.label IS NOT NULL) AS seniority
           FROM p LEFT JOIN fam ON p.token = fam.token AND fam.label <> {_rule_default_sql('title_family')}
                  LEFT JOIN sen ON p.token = sen.token AND sen.label <> {_rule_default_sql('seniority')}
           GROUP BY p.response_id)
SELECT t.response_id,
       CASE WHEN t.toks IS NULL THEN NULL ELSE coalesce(f.title_family, {_rule_default_sql('title_family')}) END
         AS title_family,
       CASE WHEN t.toks IS NULL THEN NULL ELSE coalesce(f.seniority, {_rule_default_sql('seniority')}) END AS seniority
FROM t LEFT JOIN firsts f ON t.response_id = f.response_id
"""


_REVISION_PAIRS_SQL = f"""
WITH r AS (SELECT DISTINCT response_id, revision, {', '.join(SURVEY_ANSWERS)} FROM survey_responses),
w AS (SELECT *, {', '.join(f'lag({c}) OVER k AS p_{c}' for c in SURVEY_ANSWERS)},
             lag(revision) OVER k AS previous_revision, row_number() OVER k AS rn
      FROM r WINDOW k AS (PARTITION BY response_id ORDER BY revision))
SELECT * FROM w WHERE rn > 1
"""

REVISION_CHANGES_SQL = f"""
WITH p AS ({_REVISION_PAIRS_SQL})
SELECT response_id, revision, previous_revision,
       list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in SURVEY_ANSWERS)}],
                   lambda x: x IS NOT NULL) AS changed
FROM p
"""

REVISION_CHANGE_COUNTS_SQL = f"""
WITH p AS ({_REVISION_PAIRS_SQL})
{' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS DISTINCT FROM p_{c}) AS BIGINT) AS changes, "
    f"CAST(count(*) AS BIGINT) AS pairs FROM p"
    for c in SURVEY_ANSWERS)}
"""

SALARY_BY_TITLE_FAMILY_SQL = f"""
WITH f AS ({TITLE_FAMILY_LABEL_SQL}),
latest AS ({LATEST_REVISION_SQL}),
s AS (SELECT response_id, {_SALARY_SQL} AS salary FROM latest)
SELECT title_family, seniority, CAST(count(*) AS BIGINT) AS responses, CAST(count(salary) AS BIGINT) AS with_salary,
       avg(salary) AS mean_salary, quantile_cont(salary, 0.5) AS median_salary
FROM f JOIN s ON f.response_id = s.response_id GROUP BY ALL
"""

FLOWER_FEED_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_CSV_FIELDS_SQL} AS f FROM flower_lines WHERE line <> ''),
p AS (SELECT file_name, line_no, len(f) AS fields, {_flower_field_sql(1, True)} AS petal_length,
             {_flower_field_sql(2, True)} AS petal_width, {_flower_field_sql(3, True)} AS sepal_length,
             {_flower_field_sql(4, True)} AS sepal_width, {_flower_field_sql(5, False)} AS species FROM l)
SELECT * EXCLUDE (fields) FROM p
WHERE fields = 5 AND petal_length + petal_width + sepal_length + sepal_width IS NOT NULL
  AND species IN ('Iris-setosa', 'Iris-versicolor', 'Iris-virginica')
"""


def _canonical_company_sql(column: str) -> str:
    return (rf"nullif(regexp_replace(regexp_replace(regexp_replace(lower({column}), '^[\s\x0B]+|[\s\x0B]+$', '', 'g'), "
            r"'[\s\x0B]+', ' ', 'g'), '^the ', ''), '')")


_ROLE_SQL = r"'^(.*) at (.*) \(([0-9]{4})-([0-9]{4})\)$'"

EMPLOYER_MOVES_SQL = rf"""
WITH latest AS ({LATEST_REVISION_SQL}),
pieces AS (SELECT response_id, unnest(range(len(string_split(work_history, ';')))) AS place,
                  regexp_replace(unnest(string_split(work_history, ';')), '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS piece FROM latest),
jobs AS (SELECT response_id, regexp_extract(piece, {_ROLE_SQL}, 3) AS y1, regexp_extract(piece, {_ROLE_SQL}, 4) AS y2, place,
                {_canonical_company_sql(f'regexp_extract(piece, {_ROLE_SQL}, 2)')} AS employer
         FROM pieces WHERE regexp_matches(piece, {_ROLE_SQL})
         UNION ALL SELECT response_id, 'present', '', 0, {_canonical_company_sql('company')} FROM latest),
steps AS (SELECT response_id, employer AS to_employer,
                 lag(employer) OVER (PARTITION BY response_id ORDER BY y1, y2, place) AS from_employer
          FROM jobs WHERE employer IS NOT NULL)
SELECT from_employer, to_employer, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT response_id) AS BIGINT) AS people
FROM steps WHERE from_employer <> to_employer GROUP BY ALL
"""

MONTHLY_TREND_SQL = f"""
WITH months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(submitted_at)), date_trunc('month', max(submitted_at)),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month FROM survey_responses),
standing AS (SELECT month, response_id, {_LOCATION_LABEL_SQL} AS location, {_SALARY_SQL} AS salary
             FROM months JOIN survey_responses ON submitted_at < month + INTERVAL 1 MONTH
             QUALIFY row_number() OVER (PARTITION BY month, response_id ORDER BY revision DESC) = 1)
SELECT month, location, CAST(count(*) AS BIGINT) AS responses, CAST(count(salary) AS BIGINT) AS with_salary,
       median(salary) AS median_salary
FROM standing GROUP BY ALL
"""

_LABELLED_RESPONSES_SQL = f"""
WITH latest AS ({LATEST_REVISION_SQL}), families AS ({TITLE_FAMILY_LABEL_SQL}), labels AS ({_LATEST_LABELS_SQL})
SELECT {_LOCATION_LABEL_SQL} AS location, f.title_family, f.seniority, b.ethnicity, {_SALARY_SQL} AS salary
FROM latest l JOIN families f ON l.response_id = f.response_id LEFT JOIN labels b ON l.response_id = b.response_id
"""

PAY_GAP_SQL = f"""
WITH paid AS (SELECT * FROM ({_LABELLED_RESPONSES_SQL}) WHERE salary IS NOT NULL),
peers AS (SELECT location, title_family, CAST(count(*) AS BIGINT) AS peers, median(salary) AS peer_median FROM paid GROUP BY ALL),
own AS (SELECT location, title_family, ethnicity, CAST(count(*) AS BIGINT) AS responses, median(salary) AS median_salary
        FROM paid GROUP BY ALL)
SELECT own.*, peers, peer_median, CASE WHEN peer_median <> 0 THEN median_salary / peer_median END AS pay_ratio
FROM own JOIN peers ON own.location = peers.location AND own.title_family IS NOT DISTINCT FROM peers.title_family
"""

PUBLIC_RELEASE_SQL = f"""
SELECT * FROM ({_LABELLED_RESPONSES_SQL})
QUALIFY count(*) OVER (PARTITION BY location, title_family, seniority, ethnicity) >= 5
"""

_TRACED = ("submitted_at", "title", "company", "salary", "gender_ethnicity", "experience_years", "location")

SNAPSHOT_TRACE_SQL = f"""
WITH newest AS (SELECT response_id, max(revision) AS newest FROM survey_responses GROUP BY 1),
sources AS (SELECT DISTINCT response_id, revision, {', '.join(_TRACED)} FROM survey_responses),
t AS (SELECT s.response_id, s.revision, n.newest, q.revision AS source,
             list_filter([{', '.join(f"CASE WHEN s.{c} IS DISTINCT FROM q.{c} THEN '{c}' END" for c in _TRACED)}],
                         lambda x: x IS NOT NULL) AS altered
      FROM responses_snapshot s LEFT JOIN newest n ON s.response_id = n.response_id
           LEFT JOIN sources q ON s.response_id = q.response_id AND s.revision = q.revision)
SELECT response_id, CASE WHEN newest IS NULL THEN 'withdrawn' WHEN source IS NULL THEN 'untraced' WHEN len(altered) > 0 THEN 'altered'
                         WHEN newest > revision THEN 'outdated' ELSE 'current' END AS state,
       CASE WHEN source IS NOT NULL THEN altered END AS altered_columns
FROM t
"""

_LATE_AMERICAN_SQL = _ethnicity_label_sql("x").replace(" OR contains(x, 'american')", "").replace(
    "ELSE 'unknown/other'", "WHEN contains(x, 'american') THEN 'white' ELSE 'unknown/other'")


def _first_label_sql(label: str) -> str:
    return (f"CASE WHEN toks IS NOT NULL THEN coalesce(list_filter(list_transform(toks, lambda x: {label}), "
            "lambda l: l <> 'unknown/other')[1], 'unknown/other') END")


RULE_CHANGE_IMPACT_SQL = f"""
WITH t AS (SELECT {_tokens_sql('gender_ethnicity')} AS toks, {_SALARY_SQL} AS salary FROM ({LATEST_REVISION_SQL})),
l AS (SELECT salary, {_first_label_sql(_ethnicity_label_sql('x'))} AS old, {_first_label_sql(_LATE_AMERICAN_SQL)} AS new FROM t),
s AS (SELECT old AS ethnicity, 'old' AS side, salary, false AS moved FROM l
      UNION ALL SELECT new, 'new', salary, old IS DISTINCT FROM new FROM l)
SELECT ethnicity, CAST(count(*) FILTER (side = 'old') AS BIGINT) AS responses_old, CAST(count(*) FILTER (side = 'new') AS BIGINT) AS responses_new,
       CAST(count(*) FILTER (moved) AS BIGINT) AS moved_in, median(salary) FILTER (side = 'old') AS median_old,
       median(salary) FILTER (side = 'new') AS median_new
FROM s GROUP BY ethnicity
"""

LABEL_RULE_AUDIT_SQL = rf"""
WITH latest AS ({LATEST_REVISION_SQL}),
v AS (SELECT s.name, t.token AS value FROM (SELECT unnest({_tokens_sql('title')}) AS token FROM latest) t,
             (VALUES ('title_family'), ('seniority')) s(name)
      UNION ALL SELECT 'work_mode', regexp_replace(lower(location), '^[\s]+|[\s]+$', '', 'g') FROM latest),
c AS (SELECT name, value, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT DISTINCT rule_set, rule_order, match_kind, pattern, label FROM label_rules WHERE rule_set IN ('title_family', 'seniority', 'work_mode')),
hits AS (SELECT rule_set, rule_order, n, rule_order = min(rule_order) OVER (PARTITION BY name, value) AS decides
         FROM c JOIN r ON name = rule_set AND CASE match_kind WHEN 'default' THEN true WHEN 'equals' THEN value = pattern
              WHEN 'contains' THEN contains(value, pattern) ELSE regexp_full_match(value, pattern) END)
SELECT r.rule_set, r.rule_order, r.label, CAST(coalesce(sum(n), 0) AS BIGINT) AS matches,
       CAST(coalesce(sum(n) FILTER (decides), 0) AS BIGINT) AS decides
FROM r LEFT JOIN hits ON r.rule_set = hits.rule_set AND r.rule_order = hits.rule_order GROUP BY ALL
"""

_PAY_NUMBER_SQL = r"([0-9]{1,3}(?:[,.][0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?"


def _pay_amount_sql(i: int) -> str:
    return f"TRY_CAST(regexp_replace(p.n{i}, '[,.]', '', 'g') || p.c{i} AS DOUBLE)"


COMPARABLE_PAY_SQL = rf"""
WITH t AS (SELECT response_id, regexp_extract(lower(salary),
       '^[\s]*(approx\.)?[\s]*([$€£]?){_PAY_NUMBER_SQL}(k?)(?:[\s]*-[\s]*([$€£]?){_PAY_NUMBER_SQL}(k?))?[\s]*(usd|eur|gbp)?[\s]*(/hr)?[\s]*$',
       ['about', 's1', 'n1', 'c1', 'k1', 's2', 'n2', 'c2', 'k2', 'code', 'hourly']) AS p FROM ({LATEST_REVISION_SQL})),
named AS (SELECT *, list_distinct(list_filter([translate(p.s1, '$€£', 'UEG'), translate(p.s2, '$€£', 'UEG'), upper(p.code[1])],
                                              lambda x: x <> '')) AS codes FROM t),
amounts AS (SELECT *, {_pay_amount_sql(1)} * CASE WHEN p.k1 || p.k2 <> '' THEN 1000 ELSE 1 END AS a,
                   CASE WHEN p.n2 <> '' THEN {_pay_amount_sql(2)} * CASE WHEN p.k2 <> '' THEN 1000 ELSE 1 END END AS b
            FROM named WHERE p.n1 <> '' AND len(codes) < 2)
SELECT l.response_id, CASE codes[1] WHEN 'U' THEN 'USD' WHEN 'E' THEN 'EUR' WHEN 'G' THEN 'GBP' END AS currency,
       least(a, b) AS low, greatest(a, b) AS high, (least(a, b) + greatest(a, b)) / 2 * CASE WHEN p.hourly <> '' THEN 2080 ELSE 1 END AS yearly_pay
FROM (SELECT DISTINCT response_id FROM survey_responses) l LEFT JOIN amounts ON l.response_id = amounts.response_id
"""
