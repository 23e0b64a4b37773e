"""Reference SQL (DuckDB dialect) for the rules about fraudulent postings."""

from __future__ import annotations

from fraudscope.plans.postings_sql import POSTING_CLEAN_SQL
from fraudscope.sources.schemas import CATEGORY_COLUMNS, FLAG_COLUMNS

_ATTRIBUTES = [f'"{c}"' for c in (*FLAG_COLUMNS, *CATEGORY_COLUMNS)]

#: fraud_patterns: every pattern of at least 100 postings against all others that set fewer of its values.
FRAUD_PATTERNS_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
c AS (SELECT {", ".join(_ATTRIBUTES)}, count(*) AS postings, CAST(sum(label) AS BIGINT) AS fraudulent
      FROM clean GROUP BY CUBE ({", ".join(_ATTRIBUTES)}) HAVING count(*) >= 100)
SELECT *, fraudulent / postings AS fraud_rate FROM c
WHERE fraudulent > 0 AND NOT EXISTS (
  SELECT 1 FROM c p WHERE {" AND ".join(f"(p.{a} IS NULL OR p.{a} = c.{a})" for a in _ATTRIBUTES)}
  AND ({" OR ".join(f"(p.{a} IS NULL AND c.{a} IS NOT NULL)" for a in _ATTRIBUTES)})
  AND p.fraudulent / p.postings >= c.fraudulent / c.postings)
"""
