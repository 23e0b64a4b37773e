"""Reference SQL (DuckDB dialect) for the risk profile of postings."""

from __future__ import annotations

from fraudscope.plans.corpus_sql import WATCH_TERM_HITS_SQL
from fraudscope.plans.postings_sql import POSTING_CLEAN_SQL

#: posting_risk_profile: each count by a subquery of its own over the table it comes from.
POSTING_RISK_PROFILE_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}), hits AS ({WATCH_TERM_HITS_SQL}),
s AS (SELECT job_id, prediction, CASE WHEN NOT isnan(score) THEN score END AS score FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id, model_name ORDER BY scored_at DESC, score_id DESC) AS k FROM (SELECT DISTINCT * FROM score_log)) WHERE k = 1),
a AS (SELECT job_id, count(*) AS models, sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) AS flagged_by, max(score) AS max_score FROM s GROUP BY job_id),
v AS (SELECT job_id, count(DISTINCT seeker_id) AS viewers FROM board_events WHERE event_type = 'view' GROUP BY job_id),
r AS (SELECT job_id, count(DISTINCT seeker_id) AS reporters FROM board_events WHERE event_type = 'report' GROUP BY job_id),
h AS (SELECT job_id, count(DISTINCT term) AS watch_terms FROM hits GROUP BY job_id)
SELECT job_id, label, e.verified AS employer_verified, coalesce(models, 0) AS models, CAST(coalesce(flagged_by, 0) AS BIGINT) AS flagged_by, max_score,
  coalesce(viewers, 0) AS viewers, coalesce(reporters, 0) AS reporters, coalesce(watch_terms, 0) AS watch_terms
FROM clean LEFT JOIN (SELECT DISTINCT * FROM employers) e USING (employer_id)
LEFT JOIN a USING (job_id) LEFT JOIN v USING (job_id) LEFT JOIN r USING (job_id) LEFT JOIN h USING (job_id)
"""
