"""Reference SQL (DuckDB dialect) for the employer-level jobs."""

from __future__ import annotations

from fraudscope.plans.postings_sql import POSTING_CLEAN_SQL, lenient_int_sql

#: near_top_salary_postings: upper salary within 5,000 of the employer's highest.
NEAR_TOP_SALARY_POSTINGS_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
s AS (SELECT job_id, employer_id, max_salary FROM clean WHERE employer_id IS NOT NULL AND max_salary IS NOT NULL)
SELECT job_id, employer_id, max_salary, max_salary + 5000 >= max(max_salary) OVER (PARTITION BY employer_id) AS near_top
FROM s
"""

#: employer_largest_logo: area of the logo with the longest diagonal, larger area on ties.
EMPLOYER_LARGEST_LOGO_SQL = """
SELECT employer_id, area FROM (
  SELECT employer_id, CAST(width AS BIGINT) * height AS area,
    row_number() OVER (PARTITION BY employer_id
      ORDER BY CAST(width AS BIGINT) * width + CAST(height AS BIGINT) * height DESC, CAST(width AS BIGINT) * height DESC) AS k
  FROM logo_images WHERE width IS NOT NULL AND height IS NOT NULL) WHERE k = 1
"""

#: salary_rank_vs_legit: legitimate upper salaries strictly below each fraudulent posting's.
SALARY_RANK_VS_LEGIT_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL})
SELECT p.job_id, p.max_salary,
  CAST((SELECT count(*) FROM clean c WHERE c.label = 0 AND c.max_salary < p.max_salary) AS BIGINT) AS below
FROM clean p WHERE p.label = 1 AND p.max_salary IS NOT NULL
"""

#: employer_temporal_holdout: position by posting time within the employer; later half held out.
EMPLOYER_TEMPORAL_HOLDOUT_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
r AS (SELECT job_id, employer_id, row_number() OVER (PARTITION BY employer_id ORDER BY posted_at, job_id) - 1 AS pos,
        count(*) OVER (PARTITION BY employer_id) AS n
      FROM clean WHERE employer_id IS NOT NULL AND posted_at IS NOT NULL)
SELECT job_id, employer_id, CAST(pos AS INTEGER) AS pos, pos >= floor(n / 2) AS holdout FROM r
"""

#: employer_fraud_rollup: postings and fraud per country and verified flag, with subtotals.
EMPLOYER_FRAUD_ROLLUP_SQL = f"""
WITH j AS (SELECT coalesce(country, 'Unknown') AS country, label,
    CASE WHEN e.employer_id IS NOT NULL THEN {lenient_int_sql('verified')} END AS verified
  FROM ({POSTING_CLEAN_SQL}) c LEFT JOIN employers e ON c.employer_id = e.employer_id)
SELECT 2 AS level, country, verified, count(*) AS postings, sum(label) AS fraudulent, sum(label) / count(*) AS fraud_rate FROM j GROUP BY country, verified
UNION ALL SELECT 1, country, NULL, count(*), sum(label), sum(label) / count(*) FROM j GROUP BY country
UNION ALL SELECT 0, NULL, NULL, count(*), sum(label), sum(label) / count(*) FROM j HAVING count(*) > 0
"""
