"""Hard negatives against brute force, on vectors made for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, ranges string"


def _rows(n=400, width=20):
    r = np.random.default_rng(2)
    centres = r.normal(size=(12, width))
    x = centres[r.integers(0, 12, n)] * 0.3 + r.normal(size=(n, width)) * 0.05
    x[50:90] = x[50]  # equal vectors, so equal scores
    rows = [(i, v.astype(np.float32).tolist(), int(r.integers(0, 3)), "x", "y") for i, v in enumerate(x)]
    odd = [(n, None, 1, None, None), (n + 1, [float("nan")] * width, 1, None, None), (n + 2, [0.5] * width, None, None, None), (n + 3, [None] * width, 2, None, None),
           (n + 4, [float("inf")] * width, 0, None, None), (n + 5, [0.4] * 3, 1, None, None), (n + 6, [], 1, None, None), (None, [0.1] * width, 1, None, None)]
    return rows + odd + rows[100:105]


def _brute_force(rows, step, width=20):
    good = {i: (label, np.floor(np.array(v + [0] * (width - len(v)), dtype=np.float32).astype(float) * 256).astype(int)) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)}
    out = []
    for a, (label, x) in good.items():
        if a % step:
            continue
        scores = sorted((-int(x @ y), i) for i, (_, y) in good.items() if i != a)
        for p, i in [(-s, i) for s, i in scores if good[i][0] == label][:5]:
            fit = [(i, -s) for s, i in scores if good[i][0] != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(a, i, rank + 1, j, p, s) for rank, (j, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("block", [hn.BLOCK_ANCHORS, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", block)  # the small one deals anchors and rows into many cells
    rows = _rows()
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _brute_force(rows, 10)


def test_no_rows_or_anchors(spark):
    rows = spark.createDataFrame(_rows()[:30], SCHEMA)
    assert hn.hard_negatives(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hn.hard_negatives(rows, F.lit(False)).count() == 0


def test_segments_bound_scores_more_closely_as_they_get_finer():
    x = np.floor(np.random.default_rng(1).normal(size=(60, 32)) * 50)
    widest = np.inf
    for segments in hn.SEGMENTS:
        mean, deviation = hn.summaries(x, segments)
        middle, reach = mean @ mean.T, deviation @ deviation.T
        assert (np.abs(x @ x.T - middle) <= reach + 1e-6).all()
        assert reach.mean() < widest
        widest = reach.mean()
