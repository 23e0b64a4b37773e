"""Reference SQL (DuckDB dialect) for the delivery jobs."""

from __future__ import annotations

from fraudscope.sources.schemas import POSTING_COLUMNS

_PER_COLUMN = [
    f"""SELECT job_id, '{c}' AS column_name, count(*) AS deliveries,
  count(DISTINCT "{c}") + CASE WHEN count("{c}") < count(*) THEN 1 ELSE 0 END AS versions
FROM posting_deliveries GROUP BY job_id"""
    for c in POSTING_COLUMNS
    if c != "job_id"
]

#: posting_dedup_conflicts: columns in which the deliveries of a posting differ.
POSTING_DEDUP_CONFLICTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(_PER_COLUMN) + "\n) WHERE versions > 1"

#: posting_csv_ingest: postings whose deliveries agree in every column.
POSTING_CSV_INGEST_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(f'"{c}"' for c in POSTING_COLUMNS)} FROM posting_deliveries)
SELECT * FROM r WHERE job_id IN (SELECT job_id FROM r GROUP BY job_id HAVING count(*) = 1)
"""
