"""Reference SQL (DuckDB dialect) for the feature jobs."""

from __future__ import annotations

from fraudscope.plans.postings_sql import CATEGORIES, POSTING_CLEAN_SQL

_LONG = "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM clean" for c in CATEGORIES)

_CODES = f"""
cnt AS (SELECT column_name, value, count(*) AS n FROM ({_LONG}) GROUP BY ALL),
m AS (SELECT column_name, value AS raw,
        CASE WHEN column_name IN ('industry', 'function') AND n < 100 THEN 'Other' ELSE value END AS value, n FROM cnt),
g AS (SELECT column_name, value, CAST(sum(n) AS BIGINT) AS postings FROM m GROUP BY ALL),
codes AS (SELECT column_name, value, postings,
            CAST(row_number() OVER (PARTITION BY column_name ORDER BY postings DESC, value ASC) - 1 AS DOUBLE) AS code
          FROM g),
lookup AS (SELECT m.column_name, m.raw, codes.code FROM m JOIN codes USING (column_name, value))"""

#: category_code_map: codes by falling frequency after merging rare industries and functions.
CATEGORY_CODE_MAP_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}), {_CODES}
SELECT column_name, value, postings, code FROM codes
"""

_JOINS = "\n".join(
    f"JOIN lookup l{i} ON l{i}.column_name = '{c}' AND l{i}.raw = clean.\"{c}\"" for i, c in enumerate(CATEGORIES)
)

#: structured_feature_table: three flags, five category codes and the label per posting.
STRUCTURED_FEATURE_TABLE_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}), {_CODES}
SELECT clean.job_id, telecommuting, has_company_logo, has_questions,
  {", ".join(f"l{i}.code AS {c}_code" for i, c in enumerate(CATEGORIES))}, label
FROM clean {_JOINS}
"""

_U = "CAST(('0x' || substr(md5('6944:{salt}:' || CAST(job_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"

#: train_test_assignment: keyed uniform value below 0.8 trains.
TRAIN_TEST_ASSIGNMENT_SQL = f"""
SELECT job_id, CASE WHEN {_U.format(salt='split')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT job_id FROM job_postings)
"""

#: balanced_training_rows: every majority row draws one minority row by its place in id order.
BALANCED_TRAINING_ROWS_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
t AS (SELECT job_id, label FROM clean WHERE {_U.format(salt='split')} < 0.8),
k AS (SELECT count_if(label = 0) AS n0, count_if(label = 1) AS n1 FROM t),
r AS (SELECT *, CASE WHEN n1 > n0 THEN 0 ELSE 1 END AS minority FROM k),
d AS (SELECT CAST(floor({_U.format(salt='oversample')} * least(n0, n1)) AS BIGINT) AS place, count(*) AS copies
      FROM t, r WHERE label <> minority GROUP BY 1),
m AS (SELECT job_id, label, row_number() OVER (ORDER BY job_id) - 1 AS place FROM t, r WHERE label = minority AND n0 > 0 AND n1 > 0)
SELECT job_id, label, CAST(copies AS INTEGER) AS copies FROM m JOIN d USING (place)
UNION ALL SELECT job_id, label, 1 FROM t, r WHERE n0 = 0 OR n1 = 0 OR label <> minority
"""
