"""Readers: declared schemas, rejection of incomplete files, CSV quoting."""

from __future__ import annotations

import os
import tempfile

import pytest

from fraudscope.plans.postings import ingest_postings
from fraudscope.sources.readers import MissingColumnsError, read_csv, read_table
from fraudscope.sources.schemas import POSTINGS


def test_missing_column_fails_before_writing(spark, sf_small):
    root = tempfile.mkdtemp(prefix="missing-")
    source = os.path.join(root, "postings")
    spark.read.parquet(os.path.join(sf_small, "job_postings.parquet")).drop("fraudulent").write.parquet(source)
    target = os.path.join(root, "out")
    with pytest.raises(MissingColumnsError):
        ingest_postings(spark, source, target)
    assert not os.path.exists(target)


def test_ingest_is_idempotent(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "postings")
    source = os.path.join(sf_small, "job_postings.parquet")
    first = sorted(map(tuple, ingest_postings(spark, source, target).collect()))
    second = sorted(map(tuple, ingest_postings(spark, source, target).collect()))
    assert first == second
    assert len(first) == read_table(spark, source, POSTINGS).select("job_id").distinct().count()


def test_csv_keeps_quotes_and_newlines(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("id", LongType()), StructField("text", StringType()),
                         StructField("tail", StringType())])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('id,text,tail\n1,"say ""hi"", ok",x\n2,"two\nlines",y\n')
    rows = sorted(map(tuple, read_csv(spark, path, schema).collect()))
    assert rows == [(1, 'say "hi", ok', "x"), (2, "two\nlines", "y")]


def test_newest_finished_version_is_found(spark, tmp_path):
    from fraudscope.sources.writers import new_version, newest_table, newest_version, write_table

    path = str(tmp_path / "table")
    assert newest_table(spark, path) is None
    first = write_table(spark.range(3), path)
    write_table(spark.range(5), path)
    unfinished = new_version(path)
    spark.range(9).write.parquet(unfinished + "/part/data")  # as a failed run leaves it
    assert newest_table(spark, path).count() == 5 and first.count() == 3
    assert newest_version(spark, path, "part/data").endswith(unfinished.rsplit("/", 1)[1])
