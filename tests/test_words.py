"""Keywords and words used alike, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from fraudscope.operators import neighbours, text
from fraudscope.plans import features
from fraudscope.plans.common import distinct_postings
from fraudscope.sources import schemas
from test_board_jobs import save


def words_of(description: str | None) -> list[str]:
    kept = "".join(c for c in description or "" if c in " \t\n\v\f\r" or unicodedata.category(c)[0] in "LM")
    return [w for w in re.split("[ \t\n\v\f\r]+", kept.lower()) if w]


def test_text_options(spark):
    rows = spark.createDataFrame([("Café, e-mail 24/7",), ("The  CAFE\nand 漢字 नमस्ते",), (None,), (" ",)], "t string")
    tokens = lambda **options: [r.tokens for r in text.token_arrays(rows, "t", **options).collect()]
    assert tokens(unicode=True, drop_empty=True) == [["café", "email"], ["cafe", "漢字", "नमस्ते"], [], []]
    assert tokens(drop_empty=True) == [["caf", "email"], ["cafe"], [], []]
    assert tokens()[1:3] == [["", "cafe"], [""]]
    assert tokens(unicode=True, drop_empty=True, words=["cafe"])[1] == ["the", "and", "漢字", "नमस्ते"]


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_keywords_equal_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    texts = {r.job_id: [w for w in words_of(r.description) if w not in stop] for r in distinct_postings(spark, base, "description").collect()}
    holding = Counter(w for t in texts.values() for w in set(t))
    expected = {}
    for job, words in texts.items():
        weighed = [(-round(n * math.log((len(texts) + 1) / (holding[w] + 1)), 9), w, n) for w, n in Counter(words).items()]
        expected |= {(job, rank): (w, n, holding[w]) for rank, (_, w, n) in enumerate(sorted(weighed)[:10], 1)}
    got = features.posting_keywords(spark, base).collect()
    assert {(r.job_id, r["rank"]): (r.word, r.tf, r.postings) for r in got} == expected and len(got) == len(expected)


#: Made-up deliveries: an exact copy, an id with two texts, rows without an id, and texts without words.
ODD = [(1, "Wire cash, cash", "1"), (1, "Wire cash, cash", "1"), (2, "cash job", "1"), (2, "cash wire wire", "1"), (2, "job", "0"),
       (None, "cash", "1"), (None, "job cash", "1"), (3, None, "1"), (4, "", "0"), (5, "the and", None), (6, "  job ", None)]


def save_odd(spark, folder) -> str:
    save(spark, folder, "job_postings", schemas.POSTINGS, [dict(zip(("job_id", "description", "fraudulent"), r)) for r in ODD])
    return str(folder)


def test_top_terms_of_odd_deliveries(spark, tmp_path):
    got = sorted(tuple(r) for r in features.top_terms_by_class(spark, save_odd(spark, tmp_path)).collect())
    assert got == [(0, 1, "job", 2, 2), (1, 1, "cash", 6, 3), (1, 2, "wire", 3, 2), (1, 3, "job", 2, 2)]


def test_keywords_of_odd_deliveries(spark, tmp_path):
    got = {(r.job_id, r["rank"]): (r.word, r.tf, r.postings) for r in features.posting_keywords(spark, save_odd(spark, tmp_path)).collect()}
    assert got == {
        (None, 1): ("cash", 2, 3), (None, 2): ("job", 1, 3), (1, 1): ("cash", 2, 3), (1, 2): ("wire", 1, 2),
        (2, 1): ("wire", 2, 2), (2, 2): ("cash", 2, 3), (2, 3): ("job", 2, 3), (6, 1): ("job", 1, 3)}


@pytest.mark.parametrize("share", [0, 0.05, 0.3, 2])
def test_keywords_do_not_depend_on_which_words_are_common(spark, monkeypatch, share):
    r = random.Random(5)
    texts = {i: [f"w{int(r.paretovariate(0.6)) % 300}" for _ in range(r.randrange(60))] for i in range(80)}
    holding = Counter(w for t in texts.values() for w in set(t))
    expected = set()
    for i, words in texts.items():
        weighed = sorted((-round(n * math.log(81 / (holding[w] + 1)), 9), w, n) for w, n in Counter(words).items())
        expected |= {(i, rank, w, n, holding[w]) for rank, (_, w, n) in enumerate(weighed[:4], 1)}
    monkeypatch.setattr(text, "COMMON_SHARE", share)
    tokens = spark.createDataFrame([*texts.items()], "job_id long, tokens array<string>")
    assert {tuple(x)[:5] for x in text.top_keywords(tokens, tokens.select("job_id"), k=4).collect()} == expected


def test_a_word_used_like_a_term_is_suggested(spark):
    r = random.Random(11)
    common = [f"w{i}" for i in range(400)]
    near = {t: r.sample(common, 12) for t in ("cash", "gift", "wire")}
    texts = []
    for _ in range(600):
        words = [r.choice(common) for _ in range(30)]
        for term, around in near.items():
            said = {"cash": r.choice(["cash", "money"])}.get(term, term)  # the new word takes half the places
            words += [*r.sample(around, 3), said, *r.sample(around, 3)]
        texts.append((words,))
    vectors = neighbours.word_vectors(spark.createDataFrame(texts + [([],), (["once", "only"],)], "tokens array<string>"))
    terms = spark.createDataFrame([("cash",), ("gift",), ("once",), ("never",)], "term string")
    got = neighbours.nearest_words(vectors, terms).orderBy("term", "rank").collect()
    assert got[0].word == "money" and Counter(g.term for g in got) == {"cash": 10, "gift": 10}
    assert all(-1 <= b.similarity <= a.similarity <= 1 for a, b in zip(got, got[1:]) if a.term == b.term)
    assert len({(g.term, g.word) for g in got}) == 20 and not {g.word for g in got} & {"cash", "gift"}
    lengths = vectors.groupBy("word").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(q.s - 1) < 1e-9 for q in lengths)


def test_few_words_fill_the_ranks(spark):
    texts = spark.createDataFrame([(["a", "b"],)] * 5 + [(["c", "d"],)] * 5, "tokens array<string>")
    got = neighbours.nearest_words(neighbours.word_vectors(texts), spark.createDataFrame([("a",)], "term string")).collect()
    assert sorted((g["rank"], g.word) for g in got) == [(1, "b"), (2, "c"), (3, "d")]
