"""Reference SQL (DuckDB dialect) for the text jobs. Words are the pieces of a
description split at every single space."""

from __future__ import annotations

from fraudscope.plans.postings_sql import POSTING_CLEAN_SQL

_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"


def _count(ch: str) -> str:
    return f"(length(title) - length(replace(title, '{ch}', '')))"


_TOP_VOWEL = "greatest(" + ", ".join(_count(c) for c in _VOWELS) + ")"
_TOP_CONSONANT = "greatest(" + ", ".join(_count(c) for c in _CONSONANTS) + ")"

_WORDS = """
d AS (SELECT DISTINCT job_id, description FROM job_postings WHERE description IS NOT NULL),
w AS (SELECT job_id, unnest(string_split(description, ' ')) AS word,
        unnest(range(len(string_split(description, ' ')))) AS pos FROM d),
t AS (SELECT DISTINCT term FROM watch_terms)"""

#: watch_term_hits: word positions whose word contains a watch term.
WATCH_TERM_HITS_SQL = f"""
WITH {_WORDS}
SELECT t.term, w.job_id, CAST(w.pos AS INTEGER) AS pos FROM w JOIN t ON contains(w.word, t.term)
"""

#: watch_term_fraud_lift: postings containing each term in a word, and their fraud share.
WATCH_TERM_FRAUD_LIFT_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}), {_WORDS},
h AS (SELECT DISTINCT t.term, w.job_id FROM w JOIN t ON contains(w.word, t.term)),
hl AS (SELECT h.term, h.job_id, c.label FROM h JOIN clean c USING (job_id))
SELECT t.term, CAST(count(hl.job_id) AS BIGINT) AS postings, CAST(coalesce(count_if(hl.label = 1), 0) AS BIGINT) AS fraudulent,
  CASE WHEN count(hl.job_id) > 0 THEN count_if(hl.label = 1) / count(hl.job_id) END AS fraud_rate
FROM t LEFT JOIN hl USING (term) GROUP BY t.term
"""

#: plain_word_counts: per industry, words and words free of < > & $.
PLAIN_WORD_COUNTS_SQL = f"""
WITH clean AS ({POSTING_CLEAN_SQL}),
w AS (SELECT industry, unnest(string_split(description, ' ')) AS word FROM clean)
SELECT industry, CAST(count(*) AS BIGINT) AS words,
  CAST(count_if(NOT regexp_matches(word, '[<>&$]')) AS BIGINT) AS plain_words
FROM w GROUP BY industry
"""

#: title_letter_peaks: top single-vowel and single-consonant counts per title.
TITLE_LETTER_PEAKS_SQL = f"""
SELECT job_id, CAST({_TOP_VOWEL} AS INTEGER) AS top_vowel, CAST({_TOP_CONSONANT} AS INTEGER) AS top_consonant,
  CAST({_TOP_VOWEL} + {_TOP_CONSONANT} AS INTEGER) AS peak_sum
FROM (SELECT DISTINCT job_id, title FROM job_postings WHERE title IS NOT NULL)
"""
