"""Lenient parsing, cleaning and tokenising edge cases."""

from __future__ import annotations

from collections import Counter

from fraudscope.functions.parsing import lenient_int, range_piece
from fraudscope.operators import text


def test_lenient_int_edges(spark):
    values = ["abc", "1.5", " 7 ", "", "3000000000", "1e2", None, "1.0", "TRUE", " 1", "-2", "+4", "0 "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(lenient_int("v")).collect()]
    assert got == [0, 1, 7, 0, 0, 0, 0, 1, 0, 1, -2, 4, 0]


def test_range_pieces(spark):
    values = ["10-20", "10", "Oct-15", "-5-9", None, " 41000 - 58000 ", "41k-58k", "", "1-2-3"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(range_piece("v", 0), range_piece("v", 1)).collect()]
    assert got == [(10, 20), (10, None), (None, 15), (None, 5), (None, None), (41000, 58000), (None, None),
                   (None, None), (1, 2)]


def test_tokens(spark):
    rows = [(1, "A  b "), (2, ""), (3, "  "), (4, "The e-mail, it's café!"), (5, None)]
    df = spark.createDataFrame(rows, "job_id long, description string")
    got = {r["job_id"]: r["tokens"] for r in text.token_arrays(df).collect()}
    # 'a' is a stop word; the empty token from the double space stays.
    assert got[1] == ["", "b"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["email", "caf"]
    assert got[5] == [""]


def test_token_rows_keep_null_keys_and_skip_texts_without_tokens(spark):
    rows = [(1, ["b", "", "b"]), (1, ["b"]), (2, []), (3, None), (None, ["x", None])]
    got = text.token_rows(spark.createDataFrame(rows, "job_id long, tokens array<string>")).collect()
    assert Counter(map(tuple, got)) == Counter([(1, 0, "b"), (1, 1, ""), (1, 2, "b"), (1, 0, "b"), (None, 0, "x"), (None, 1, None)])


def test_term_counts_sum_to_token_count(spark):
    rows = [(1, "fraud wire fee wire"), (2, ""), (3, "one two three four five six")]
    tokens = text.token_arrays(spark.createDataFrame(rows, "job_id long, description string"))
    counts = text.hashed_term_counts(tokens)
    sums = {r["job_id"]: r["s"] for r in counts.groupBy("job_id").sum("tf").withColumnRenamed("sum(tf)", "s").collect()}
    lengths = {r["job_id"]: len(r["tokens"]) for r in tokens.collect()}
    assert sums == {k: float(v) for k, v in lengths.items()}
    idf = text.tf_idf(counts, tokens.select("job_id")).collect()
    assert all(r["bucket"] < 1000 for r in idf)
