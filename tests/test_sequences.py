"""Sequence operators: worked examples, edge cases and brute-force checks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import sequences


def series(spark, values_by_key):
    rows = [(k, p, v) for k, vals in values_by_key.items() for p, v in enumerate(vals)]
    return spark.createDataFrame(rows, "key long, pos long, value long")


def waits_brute(vals, strict):
    out = []
    for i, v in enumerate(vals):
        j = next((j for j in range(i + 1, len(vals)) if (vals[j] > v if strict else vals[j] >= v)), None)
        out.append(0 if j is None else j - i)
    return out


@pytest.mark.parametrize("strict", [True, False])
def test_wait_examples_and_random_series(spark, strict):
    rng = random.Random(7)
    data = {1: [73, 74, 75, 71, 69, 72, 76, 73], 2: [70, 70, 71], 3: [5]}
    for k in range(4, 40):
        data[k] = [rng.randint(0, 6) for _ in range(rng.randint(1, 30))]
    df = series(spark, data).repartition(3)
    got = sequences.wait_until_exceeded(df, "key", "pos", "value", strict=strict).collect()
    by_key = {}
    for r in sorted(got, key=lambda r: (r["key"], r["pos"])):
        by_key.setdefault(r["key"], []).append(r["wait"])
    for k, vals in data.items():
        assert by_key[k] == waits_brute(vals, strict), k
    assert by_key[1] == [1, 1, 4, 2, 1, 1, 0, 0]
    assert by_key[2] == ([2, 1, 0] if strict else [1, 1, 0])


def test_max_sum_run(spark):
    rng = random.Random(3)
    data = {1: [5, 4, -1, 7, 8], 2: [-3, -1, -2]}
    for k in range(3, 30):
        data[k] = [rng.randint(-5, 5) for _ in range(rng.randint(1, 15))]
    got = {r["key"]: r["best_run"] for r in sequences.max_sum_run(series(spark, data), "key", "pos", "value").collect()}
    for k, vals in data.items():
        best = max(sum(vals[i:j + 1]) for i in range(len(vals)) for j in range(i, len(vals)))
        assert got[k] == best
    assert got[1] == 23 and got[2] == -1


def test_longest_distinct_run(spark):
    words = {1: "scene", 2: "abba", 3: "a", 4: "abcabcbb"}
    rows = [(k, p, ch) for k, w in words.items() for p, ch in enumerate(w)]
    df = spark.createDataFrame(rows, "key long, pos long, symbol string")
    got = {r["key"]: (r["events"], r["longest"]) for r in sequences.longest_distinct_run(df, "key", ["pos"], "symbol").collect()}
    assert got == {1: (5, 4), 2: (4, 2), 3: (1, 1), 4: (8, 3)}


def test_nesting_validate_bracket_cases(spark):
    pairs = {"(": ("p", True), ")": ("p", False), "[": ("s", True), "]": ("s", False), "{": ("c", True), "}": ("c", False)}
    cases = {1: "()", 2: "()[]{}", 3: "([)]", 4: ")", 5: "((", 6: "{[]}", 7: "(]"}
    rows = [(k, p, *pairs[ch]) for k, s in cases.items() for p, ch in enumerate(s)]
    df = spark.createDataFrame(rows, "key long, pos long, kind string, is_open boolean")
    got = {r["key"]: r["valid"] for r in sequences.nesting_validate(df, "key", ["pos"], "kind", "is_open").collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False}


def test_near_group_max_and_argmax(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([4, 2, 1, 1, 2])], "id long, key long, value long")
    flags = [r["near_top"] for r in sequences.near_group_max(df, "key", "value", 1).orderBy("id").collect()]
    assert flags == [True, False, False, False, False]
    dims = [(2, 5), (7, 4), (5, 3), (2, 4), (3, 10), (3, 5), (4, 5), (4, 4), (6, 5)]
    rect = spark.createDataFrame([(1, a * a + b * b, a * b) for a, b in dims] + [(2, 500000 ** 2, 0), (2, 500000 ** 2, 120000)],
                                 "key long, d long, area long")
    got = {r["key"]: r["area"] for r in sequences.group_argmax(rect, "key", "d", "area").collect()}
    assert got == {1: 30, 2: 120000}


def test_cyclic_shift(spark):
    df = series(spark, {1: [1, 2, 3, 4, 5]})
    got = sorted((r["pos"], r["value"]) for r in sequences.cyclic_shift(df, "key", "pos", 3, "new_pos").select(
        F.col("new_pos").alias("pos"), "value").collect())
    assert [v for _, v in got] == [3, 4, 5, 1, 2]


def test_count_below(spark):
    pop = spark.createDataFrame([(v,) for v in [1, 3, 3, 5]], "v long")
    probes = spark.createDataFrame([(1, 0), (2, 3), (3, 9), (4, 3)], "id long, v long")
    got = {r["id"]: r["below"] for r in sequences.count_below(pop, probes, "v", 2).collect()}
    assert got == {1: 0, 2: 1, 3: 4, 4: 1}
