"""Reference SQL (DuckDB dialect) for the event-log jobs, stated by brute force
where the definition allows: all later entries, all runs, a replayed stack.
Timestamps are UTC, so the calendar day is the timestamp's date."""

from __future__ import annotations

from fraudscope.plans.postings_sql import POSTING_CLEAN_SQL

_EVENTS = "(SELECT DISTINCT * FROM board_events)"

_VIEWS = f"""
v AS (SELECT job_id, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS views FROM {_EVENTS}
      WHERE event_type = 'view' AND job_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY day) AS i FROM v)"""

#: board_event_ingest: each event once with its UTC day.
BOARD_EVENT_INGEST_SQL = f"SELECT *, CAST(ts AS DATE) AS event_day FROM {_EVENTS}"

#: posting_daily_engagement: views, applications, reports, events, distinct seekers per posting and day.
POSTING_DAILY_ENGAGEMENT_SQL = f"""
SELECT job_id, CAST(ts AS DATE) AS day,
  CAST(count_if(event_type = 'view') AS BIGINT) AS views,
  CAST(count_if(event_type = 'apply_open') AS BIGINT) AS applications,
  CAST(count_if(event_type = 'report') AS BIGINT) AS reports,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT seeker_id) AS BIGINT) AS seekers
FROM {_EVENTS} WHERE job_id IS NOT NULL GROUP BY 1, 2
"""

#: report_rate_by_label: postings, reported postings and reports per cleaned label.
REPORT_RATE_BY_LABEL_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
r AS (SELECT job_id, count(*) AS reports FROM {_EVENTS} WHERE event_type = 'report' GROUP BY job_id)
SELECT label, CAST(count(*) AS BIGINT) AS postings, CAST(count_if(r.reports > 0) AS BIGINT) AS reported_postings,
  CAST(coalesce(sum(r.reports), 0) AS BIGINT) AS reports
FROM clean LEFT JOIN r USING (job_id) GROUP BY label
"""


def _wait_sql(op: str) -> str:
    return f"""
WITH {_VIEWS}
SELECT a.job_id, a.day, a.views, CAST(coalesce(min(b.i) - a.i, 0) AS INTEGER) AS wait
FROM n a LEFT JOIN n b ON a.job_id = b.job_id AND b.i > a.i AND b.views {op} a.views
GROUP BY a.job_id, a.day, a.views, a.i
"""


#: days_until_more_views: entries until the first later day with strictly more views.
DAYS_UNTIL_MORE_VIEWS_SQL = _wait_sql(">")

#: days_until_views_recover: entries until the first later day with at least as many views.
DAYS_UNTIL_VIEWS_RECOVER_SQL = _wait_sql(">=")

#: shifted_view_series: each posting's daily view series rotated right by three entries.
SHIFTED_VIEW_SERIES_SQL = f"""
WITH {_VIEWS}
SELECT job_id, CAST((i - 1 + 3) % (count(*) OVER (PARTITION BY job_id)) AS INTEGER) AS pos, views FROM n
"""

#: best_net_apply_run: best sum of consecutive active days of applications minus reports.
BEST_NET_APPLY_RUN_SQL = f"""
WITH d AS (SELECT job_id, CAST(ts AS DATE) AS day,
             count_if(event_type = 'apply_open') - count_if(event_type = 'report') AS net
           FROM {_EVENTS} WHERE job_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT job_id, row_number() OVER w AS i, sum(net) OVER w AS ps FROM d
      WINDOW w AS (PARTITION BY job_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT *, coalesce(lag(ps) OVER (PARTITION BY job_id ORDER BY i), 0) AS before FROM p)
SELECT a.job_id, CAST(max(b.i) AS INTEGER) AS days, CAST(max(b.ps - a.before) AS BIGINT) AS best_run
FROM q a JOIN q b ON a.job_id = b.job_id AND b.i >= a.i GROUP BY a.job_id
"""

#: longest_distinct_session_stretch: per session, events and the longest run with no type repeated.
LONGEST_DISTINCT_SESSION_STRETCH_SQL = f"""
WITH e AS (SELECT session_id, event_type, row_number() OVER (PARTITION BY session_id ORDER BY ts, event_id) AS i
           FROM {_EVENTS}),
ok AS (SELECT a.session_id, a.i AS s, b.i AS t FROM e a JOIN e b ON a.session_id = b.session_id AND b.i >= a.i
       JOIN e x ON x.session_id = a.session_id AND x.i BETWEEN a.i AND b.i
       GROUP BY a.session_id, a.i, b.i HAVING count(DISTINCT x.event_type) = b.i - a.i + 1)
SELECT session_id, CAST(max(t) AS INTEGER) AS events, CAST(max(t - s + 1) AS INTEGER) AS longest FROM ok
GROUP BY session_id
"""



def _replayed(keys: str) -> str:
    """Markers replayed on a stack for every value of ``keys``."""
    return f"""
m AS (
  SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY ts, event_id) AS i,
    split_part(event_type, '_', 1) AS kind, event_type LIKE '%\\_open' ESCAPE '\\' AS is_open
  FROM {_EVENTS} WHERE event_type IN ('apply_open', 'apply_close', 'upload_open', 'upload_close')),
walk AS (
  SELECT DISTINCT {keys}, CAST(0 AS BIGINT) AS i, CAST([] AS VARCHAR[]) AS stack, true AS ok FROM m
  UNION ALL
  SELECT {", ".join("w." + k.strip() for k in keys.split(","))}, w.i + 1,
    CASE WHEN m.is_open THEN list_append(w.stack, m.kind)
         WHEN len(w.stack) = 0 THEN w.stack
         ELSE list_slice(w.stack, 1, len(w.stack) - 1) END,
    w.ok AND (m.is_open OR (len(w.stack) > 0 AND w.stack[len(w.stack)] = m.kind))
  FROM walk w JOIN m ON {" AND ".join(f"m.{k.strip()} = w.{k.strip()}" for k in keys.split(","))} AND m.i = w.i + 1)"""


#: apply_flow_validate: replay each session's markers on a stack.
APPLY_FLOW_VALIDATE_SQL = f"""
WITH RECURSIVE {_replayed("session_id")}
SELECT session_id, CAST(max(i) AS INTEGER) AS markers, arg_max(ok AND len(stack) = 0, i) AS valid
FROM walk WHERE i > 0 GROUP BY session_id
"""

#: posting_application_outcomes: visits of each posting by what a replay of their markers leaves.
POSTING_APPLICATION_OUTCOMES_SQL = f"""
WITH RECURSIVE {_replayed("session_id, job_id")},
j AS (SELECT session_id, job_id, arg_max(ok AND len(stack) = 0, i) AS valid FROM walk WHERE i > 0 GROUP BY ALL),
v AS (SELECT DISTINCT session_id, job_id FROM board_events WHERE job_id IS NOT NULL),
c AS (SELECT job_id, count(*) AS visits, count_if(valid) AS valid, count_if(NOT valid) AS broken, count_if(valid IS NULL) AS empty
      FROM v LEFT JOIN j USING (session_id, job_id) GROUP BY job_id)
SELECT job_id, coalesce(visits, 0) AS visits, coalesce(valid, 0) AS valid, coalesce(broken, 0) AS broken, coalesce(empty, 0) AS empty,
  coalesce(valid, 0) / visits AS valid_rate
FROM (SELECT DISTINCT job_id FROM job_postings) LEFT JOIN c USING (job_id)
"""


def _step(kind: str, before: str) -> str:
    return (f"SELECT p.session_id, min(pos) AS start, count(*) AS n FROM p JOIN {before} b ON p.session_id = b.session_id "
            f"WHERE event_type = '{kind}' AND pos > b.start GROUP BY ALL")


#: session_funnel: events of each step after the first counted one of the step before.
SESSION_FUNNEL_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts, event_id) AS pos FROM {_EVENTS}),
s AS (SELECT session_id, min(pos) AS start, count(*) AS n FROM p WHERE event_type = 'search' GROUP BY ALL),
v AS ({_step('view', 's')}), o AS ({_step('apply_open', 'v')}), c AS ({_step('apply_close', 'o')})
SELECT i.session_id, coalesce(s.n, 0) AS searches, coalesce(v.n, 0) AS views,
  coalesce(o.n, 0) AS apply_opens, coalesce(c.n, 0) AS apply_closes
FROM (SELECT DISTINCT session_id FROM p) i LEFT JOIN s USING (session_id) LEFT JOIN v USING (session_id)
LEFT JOIN o USING (session_id) LEFT JOIN c USING (session_id)
"""
