"""Benchmark passages against a sweep over all windows, on texts made for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from fraudscope.llm.decontaminate import benchmark_passages


def _grams(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) if len(words) >= 5 else Counter([tuple(words)])


def _swept(text, item):
    """The highest similarity of a window of the item's length and where such windows start, if any is similar."""
    words, wanted = ([w for w in re.split("[ \t\n\v\f\r]+", (t or "").lower()) if w] for t in (text, item))
    found = {}
    for start in range(len(words) if wanted else 0):
        a, b = _grams(words[start : start + len(wanted)]), _grams(wanted)
        found.setdefault(sum((a & b).values()) / sum((a | b).values()), []).append(start)
    best = max(found, default=0)
    return (best, found[best]) if best >= 0.75 else None


def test_passages_equal_a_sweep_over_all_windows(spark):
    r = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(r.choice(words) for _ in range(n))) for i, n in enumerate([15, 20, 20, 40, 59, 7, 5, 4, 2, 1])]
    items += [(20, None), (21, " \t"), (22, "again and " * 12), (3, items[3][1])]
    texts = [None, "", "  ", "w1", items[0][1], f"\n {items[8][1].upper()}", "again and " * 40, items[4][1] + " x " + items[4][1]]
    for _ in range(120):
        piece = r.choice(items[:8])[1].split()
        for _ in range(r.choice([0, 1, 1, 2, 4])):
            at = r.randrange(len(piece))
            piece[at : at + 1] = r.choice([[], ["new"], [piece[at], "more"]])
        texts.append(" ".join([*(r.choice(words) for _ in range(r.randrange(30))), *piece, *(r.choice(words) for _ in range(r.randrange(30)))]))
    texts.append(" ".join(r.choice(words) for _ in range(30_000)) + " " + items[3][1])
    expected = {(d, i): found for d, text in enumerate(texts[:-1]) for i, item in items if (found := _swept(text, item))}
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, item string, start int")
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc string")
    got = {(q.doc_id, q.item_id): (q.start, q.similarity) for q in benchmark_passages(docs, benchmark).collect()}
    assert (len(texts) - 1, 3) in got
    assert {k for k in got if k[0] < len(texts) - 1} == set(expected)
    assert all(got[k][1] == best and got[k][0] in starts for k, (best, starts) in expected.items())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert benchmark_passages(docs, items).count() == 1
    assert benchmark_passages(docs.limit(0), items).count() == 0
    assert benchmark_passages(docs, items.limit(0)).count() == 0
