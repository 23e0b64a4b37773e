"""Reference SQL (DuckDB dialect) for the score-log evaluation, with the ROC
area stated over all (positive, negative) pairs."""

from __future__ import annotations

from fraudscope.plans.postings_sql import POSTING_CLEAN_SQL
from fraudscope.plans.revisions_sql import POSTING_HISTORY_SQL

#: score_log_evaluation: exact metrics of each production model's logged scores.
SCORE_LOG_EVALUATION_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
r AS (SELECT s.model_name, s.score, s.prediction, c.label
      FROM (SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL) s JOIN clean c USING (job_id)),
a AS (SELECT p.model_name,
        sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) / count(*) AS auc
      FROM r p JOIN r n ON p.model_name = n.model_name AND p.label = 1 AND n.label = 0 GROUP BY p.model_name),
k AS (SELECT model_name, count(*) AS rows, count_if(label = 1) AS positives,
        count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
        count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 1 AND prediction = 0) AS fn
      FROM r GROUP BY model_name),
c AS (SELECT *,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
        (tp + fn) / rows AS w1, (tn + fp) / rows AS w0 FROM k)
SELECT c.model_name, CAST(rows AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives, a.auc,
  w0 * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END
    + w1 * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
  w0 * p0 + w1 * p1 AS weighted_precision, w0 * r0 + w1 * r1 AS weighted_recall, (tp + tn) / rows AS accuracy,
  CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn
FROM c LEFT JOIN a USING (model_name)
"""

#: decision_thresholds: every distinct score of a model against all of the model's rows.
DECISION_THRESHOLDS_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
r AS (SELECT s.model_name, s.score, c.label
      FROM (SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL AND NOT isnan(score)) s JOIN clean c USING (job_id)),
t AS (SELECT DISTINCT model_name, score AS threshold FROM r),
k AS (SELECT t.model_name, threshold, sum(CASE WHEN score >= threshold THEN 1 ELSE 0 END) AS flagged,
        sum(CASE WHEN score >= threshold THEN label ELSE 0 END) AS caught, sum(label) AS p
      FROM t JOIN r USING (model_name) GROUP BY ALL),
f AS (SELECT *, 2 * caught / (flagged + p) AS f1 FROM k)
SELECT model_name, threshold, CAST(flagged AS BIGINT) AS flagged, CAST(caught AS BIGINT) AS caught, caught / flagged AS precision,
  CASE WHEN p > 0 THEN caught / p END AS recall, f1,
  row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1 AS best
FROM f
"""

#: score_calibration: the highest, over the scores up to this one, of the lowest share of positives from there to this score or a later one.
SCORE_CALIBRATION_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
r AS (SELECT s.model_name, s.score, count(*) AS rows, sum(c.label) AS positives
      FROM (SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL AND NOT isnan(score)) s JOIN clean c USING (job_id) GROUP BY ALL),
c AS (SELECT *, sum(rows) OVER w AS n, sum(positives) OVER w AS p FROM r WINDOW w AS (PARTITION BY model_name ORDER BY score)),
b AS (SELECT a.model_name, a.score AS low, z.score AS high, (z.p - a.p + a.positives) / (z.n - a.n + a.rows) AS share
      FROM c a JOIN c z ON a.model_name = z.model_name AND a.score <= z.score),
m AS (SELECT *, min(share) OVER (PARTITION BY model_name, low ORDER BY high DESC) AS least FROM b),
g AS (SELECT r.model_name, r.score, max(least) AS calibrated
      FROM r JOIN m ON r.model_name = m.model_name AND r.score = m.high GROUP BY ALL)
SELECT model_name, score, rows, CAST(positives AS BIGINT) AS positives, calibrated FROM r JOIN g USING (model_name, score)
"""

#: scoring_time_features: every score joined to all that was known before it.
SCORING_TIME_FEATURES_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
s AS (SELECT DISTINCT * FROM score_log), e AS (SELECT DISTINCT * FROM board_events), h AS ({POSTING_HISTORY_SQL}),
k AS (SELECT score_id, count_if(event_type = 'view') AS views, count(DISTINCT CASE WHEN event_type = 'view' THEN seeker_id END) AS viewers,
        count_if(event_type = 'apply_open') AS applications, count_if(event_type = 'report') AS reports,
        count(DISTINCT CASE WHEN event_type = 'report' THEN seeker_id END) AS reporters
      FROM s JOIN e ON e.job_id = s.job_id AND e.received_at < s.scored_at GROUP BY score_id)
SELECT s.score_id, s.job_id, s.scored_at, c.label, h.salary_range, h.employment_type,
  CAST(coalesce(views, 0) AS BIGINT), coalesce(viewers, 0), CAST(coalesce(applications, 0) AS BIGINT), CAST(coalesce(reports, 0) AS BIGINT), coalesce(reporters, 0)
FROM s LEFT JOIN clean c ON c.job_id = s.job_id LEFT JOIN k ON k.score_id = s.score_id
LEFT JOIN h ON h.job_id = s.job_id AND (valid_from IS NULL OR valid_from <= scored_at) AND (valid_to IS NULL OR scored_at < valid_to)
"""
