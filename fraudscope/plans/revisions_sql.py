"""Reference SQL (DuckDB dialect) for applying the revision feed."""

from __future__ import annotations

from fraudscope.sources.schemas import POSTING_COLUMNS

_REVISED = ["title", "salary_range", "employment_type", "fraudulent"]

_SELECT = ",\n  ".join(
    "coalesce(p.job_id, l.job_id) AS job_id" if c == "job_id"
    else f"CASE WHEN l.o = 'upsert' THEN l.\"{c}\" ELSE p.\"{c}\" END AS \"{c}\"" if c in _REVISED
    else f"p.\"{c}\""
    for c in POSTING_COLUMNS
)

#: apply_posting_revisions: the latest counted revision per posting updates, inserts or deletes it.
APPLY_POSTING_REVISIONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM job_postings),
c AS (SELECT *, lower(trim(op)) AS o FROM (SELECT DISTINCT * FROM posting_revisions)
      WHERE lower(trim(op)) IN ('upsert', 'delete')),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, revision_id DESC) AS k
                     FROM c) WHERE k = 1)
SELECT {_SELECT}
FROM p FULL OUTER JOIN l ON p.job_id = l.job_id
WHERE l.o IS NULL OR l.o = 'upsert'
"""

#: posting_history: for each version the earliest later revision of the posting ends it.
POSTING_HISTORY_SQL = """
WITH c AS (SELECT *, lower(trim(op)) AS o FROM (SELECT DISTINCT * FROM posting_revisions)
           WHERE lower(trim(op)) IN ('upsert', 'delete')),
r AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM c d WHERE d.job_id = c.job_id AND d.changed_at = c.changed_at AND d.revision_id > c.revision_id)),
v AS (SELECT DISTINCT job_id, CAST(NULL AS TIMESTAMP) AS valid_from, title, salary_range, employment_type, fraudulent FROM job_postings
      UNION ALL SELECT job_id, changed_at, title, salary_range, employment_type, fraudulent FROM r WHERE o = 'upsert')
SELECT v.job_id, valid_from, (SELECT min(changed_at) FROM r WHERE r.job_id = v.job_id AND (valid_from IS NULL OR changed_at > valid_from)) AS valid_to,
  title, salary_range, employment_type, fraudulent
FROM v
"""
