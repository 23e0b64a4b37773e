"""Reference SQL (DuckDB dialect) for the posting jobs.

Each constant states, over views named like the tables, what the job of the
same name returns; tests compare the jobs with them. Spark's lenient parsing is
spelled out with regular expressions: trim white space, accept an optional sign,
digits and an optional point with digits.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def lenient_int_sql(x: str, default: str | None = "0") -> str:
    """SQL for the lenient integer of ``x``; ``default`` replaces a failure."""
    t = _trim(x)
    parsed = (
        f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+([.][0-9]+)?$') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )
    return parsed if default is None else f"coalesce({parsed}, {default})"


def lenient_number_sql(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+([.][0-9]+)?$') THEN CAST({t} AS DOUBLE) END"


def _piece(i: int) -> str:
    return lenient_int_sql(f"(string_split(salary_range, '-'))[{i + 1}]", None)


CATEGORIES = ["employment_type", "required_experience", "required_education", "industry", "function"]

#: posting_clean: distinct postings with lenient flags, 0/1 label, salary bounds, imputed categories.
POSTING_CLEAN_SQL = f"""
SELECT job_id, employer_id, posted_at,
  {lenient_int_sql('telecommuting')} AS telecommuting,
  {lenient_int_sql('has_company_logo')} AS has_company_logo,
  {lenient_int_sql('has_questions')} AS has_questions,
  CAST(CASE WHEN {lenient_int_sql('fraudulent')} = 1 THEN 1 ELSE 0 END AS INTEGER) AS label,
  {_piece(0)} AS min_salary,
  {_piece(1)} AS max_salary,
  coalesce(employment_type, 'Unknown') AS employment_type,
  coalesce(required_experience, 'Unknown') AS required_experience,
  coalesce(required_education, 'Unknown') AS required_education,
  coalesce(industry, 'Unknown') AS industry,
  coalesce("function", 'Unknown') AS "function",
  coalesce(description, '') AS description
FROM (SELECT DISTINCT * FROM job_postings)
"""

#: posting_ingest: one row per distinct job_id with the 20 columns as delivered.
POSTING_INGEST_SQL = "SELECT DISTINCT * FROM job_postings"

#: posting_preview: the ten distinct postings with the smallest job_id.
POSTING_PREVIEW_SQL = "SELECT * FROM (SELECT DISTINCT * FROM job_postings) ORDER BY job_id LIMIT 10"

_SUMMARY = ["job_id", "telecommuting", "has_company_logo", "has_questions", "fraudulent"]

#: posting_summary_stats: numeric summary of the raw id, flag and label columns.
POSTING_SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT {('CAST(job_id AS DOUBLE)' if c == 'job_id' else lenient_number_sql(c))} AS v FROM job_postings)"""
    for c in _SUMMARY
)

#: label_distribution: rows per raw fraudulent string, NULL included.
LABEL_DISTRIBUTION_SQL = (
    "SELECT fraudulent AS label_value, CAST(count(*) AS BIGINT) AS rows FROM job_postings GROUP BY fraudulent"
)

_POSTING_COLUMNS = [
    "job_id", "employer_id", "posted_at", "title", "location", "department", "salary_range",
    "company_profile", "description", "requirements", "benefits", "telecommuting", "has_company_logo",
    "has_questions", "employment_type", "required_experience", "required_education", "industry",
    "function", "fraudulent",
]

#: null_counts_by_column: NULLs in each raw posting column.
NULL_COUNTS_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if(\"{c}\" IS NULL) AS BIGINT) AS null_rows FROM job_postings"
    for c in _POSTING_COLUMNS
)

_RAW_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM job_postings" for c in CATEGORIES
)

#: top_category_values: five most frequent raw values per category column.
TOP_CATEGORY_VALUES_SQL = f"""
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM (
  SELECT column_name, value, rows,
    row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS rank
  FROM (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM ({_RAW_LONG}) GROUP BY ALL)
) WHERE rank <= 5
"""

#: category_cardinality: distinct raw values per category column, NULL counting as one.
CATEGORY_CARDINALITY_SQL = f"""
SELECT column_name, CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
  AS distinct_values
FROM ({_RAW_LONG}) GROUP BY column_name
"""

_CLEAN_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS value, label FROM clean" for c in CATEGORIES
)

#: rare_category_values: industry and function values with fewer than 100 distinct postings.
RARE_CATEGORY_VALUES_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL})
SELECT column_name, value, CAST(count(*) AS BIGINT) AS postings
FROM ({_CLEAN_LONG}) WHERE column_name IN ('industry', 'function')
GROUP BY column_name, value HAVING count(*) < 100
"""

#: class_balance_ratio: class sizes, majority label and majority / minority.
CLASS_BALANCE_RATIO_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
c AS (SELECT CAST(count_if(label = 0) AS BIGINT) AS negatives, CAST(count_if(label = 1) AS BIGINT) AS positives FROM clean)
SELECT negatives, positives, CAST(CASE WHEN positives > negatives THEN 1 ELSE 0 END AS INTEGER) AS majority_label,
  CASE WHEN negatives > 0 AND positives > 0
    THEN CAST(greatest(negatives, positives) AS DOUBLE) / least(negatives, positives) END AS ratio
FROM c
"""

#: fraud_rate_by_category: postings, fraudulent and fraud rate per category value.
FRAUD_RATE_BY_CATEGORY_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL})
SELECT column_name, value, CAST(count(*) AS BIGINT) AS postings,
  CAST(count_if(label = 1) AS BIGINT) AS fraudulent, count_if(label = 1) / count(*) AS fraud_rate
FROM ({_CLEAN_LONG}) GROUP BY column_name, value
"""

#: salary_stats_by_class: per label, postings stating each bound and the bounds' means.
SALARY_STATS_BY_CLASS_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL})
SELECT label, CAST(count(*) AS BIGINT) AS postings, CAST(count(min_salary) AS BIGINT) AS with_min,
  CAST(count(max_salary) AS BIGINT) AS with_max, avg(min_salary) AS avg_min_salary, avg(max_salary) AS avg_max_salary
FROM clean GROUP BY label
"""

#: salary_standardize: salary bounds, NULL as 0, standardised over all distinct postings.
SALARY_STANDARDIZE_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
x AS (SELECT job_id, CAST(coalesce(min_salary, 0) AS DOUBLE) AS lo, CAST(coalesce(max_salary, 0) AS DOUBLE) AS hi FROM clean),
m AS (SELECT avg(lo) AS mlo, stddev_samp(lo) AS slo, avg(hi) AS mhi, stddev_samp(hi) AS shi FROM x)
SELECT job_id,
  CASE WHEN slo IS NULL OR slo = 0 THEN 0.0 ELSE (lo - mlo) / slo END AS scaled_min_salary,
  CASE WHEN shi IS NULL OR shi = 0 THEN 0.0 ELSE (hi - mhi) / shi END AS scaled_max_salary
FROM x, m
"""

#: employer_fraud_summary: postings, fraudulent and fraud rate per employer, with its name.
EMPLOYER_FRAUD_SUMMARY_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
g AS (SELECT employer_id, CAST(count(*) AS BIGINT) AS postings, CAST(count_if(label = 1) AS BIGINT) AS fraudulent
      FROM clean GROUP BY employer_id)
SELECT g.employer_id, e.employer_name, postings, fraudulent, fraudulent / postings AS fraud_rate
FROM g LEFT JOIN employers e ON g.employer_id = e.employer_id
"""
