"""Description tokens and term buckets against a plain-Python statement of the rules."""

from __future__ import annotations

import os
import re

from pyspark.ml.feature import HashingTF, StopWordsRemover

from conftest import data_root
from fraudscope.plans import features
from fraudscope.plans.common import distinct_postings

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\f\r"


def java_split(text: str) -> list[str]:
    """String.split on single white-space characters: trailing empty pieces are dropped."""
    pieces = re.split("[" + re.escape(WHITE) + "]", text)
    while pieces and pieces[-1] == "" and len(pieces) > 1:
        pieces.pop()
    if pieces == [""] and text != "":
        return []
    return pieces


def expected_tokens(description: str | None, stop: set[str]) -> list[str]:
    kept = "".join(ch for ch in (description or "") if ("a" <= ch.lower() <= "z" and ch.isascii()) or ch in WHITE)
    return [t for t in java_split(kept.lower()) if t not in stop]


def test_tokens_follow_the_rules(spark):
    base = os.path.join(data_root(), "odd")
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    texts = {r["job_id"]: r["description"] for r in distinct_postings(spark, base).select("job_id", "description").collect()}
    got: dict[int, list[tuple[int, str]]] = {}
    for r in features.description_tokens(spark, base).collect():
        got.setdefault(r["job_id"], []).append((r["pos"], r["token"]))
    for job_id, text in texts.items():
        want = expected_tokens(text, stop)
        have = [t for _, t in sorted(got.get(job_id, []))]
        assert have == want, job_id


def test_buckets_follow_hashing_tf(spark):
    base = os.path.join(data_root(), "sf0.001")
    hasher = HashingTF(numFeatures=1000)
    tokens = {}
    for r in features.description_tokens(spark, base).collect():
        tokens.setdefault(r["job_id"], []).append(r["token"])
    bucket_of = {t: hasher.indexOf(t) for t in {t for ts in tokens.values() for t in ts}}
    counts: dict[tuple[int, int], int] = {}
    for job_id, ts in tokens.items():
        for t in ts:
            counts[(job_id, bucket_of[t])] = counts.get((job_id, bucket_of[t]), 0) + 1
    table = features.text_feature_table(spark, base).collect()
    assert {(r["job_id"], r["bucket"]): r["tf"] for r in table} == {k: float(v) for k, v in counts.items()}
    totals = {}
    for r in table:
        totals[r["job_id"]] = totals.get(r["job_id"], 0.0) + r["tf"]
    assert totals == {k: float(len(v)) for k, v in tokens.items()}


def test_top_terms_by_class(spark):
    base = os.path.join(data_root(), "sf0.01")
    from fraudscope.plans.common import cleaned_postings

    labels = {r["job_id"]: r["label"] for r in cleaned_postings(spark, base).select("job_id", "label").collect()}
    occurrences: dict[tuple[int, str], int] = {}
    postings: dict[tuple[int, str], set[int]] = {}
    for r in features.description_tokens(spark, base).collect():
        if r["token"] == "":
            continue
        key = (labels[r["job_id"]], r["token"])
        occurrences[key] = occurrences.get(key, 0) + 1
        postings.setdefault(key, set()).add(r["job_id"])
    want = []
    for label in sorted({k[0] for k in occurrences}):
        ranked = sorted((k for k in occurrences if k[0] == label), key=lambda k: (-occurrences[k], k[1]))[:20]
        want += [(label, i + 1, k[1], occurrences[k], len(postings[k])) for i, k in enumerate(ranked)]
    got = sorted(tuple(r) for r in features.top_terms_by_class(spark, base).collect())
    assert got == sorted(want)
