"""Readers that apply a declared schema and reject incomplete files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


#: What an absent CSV field is read as before it becomes NULL; no text holds it, so a quoted empty field stays ''.
_NO_TEXT = "\x00null\x00"


class MissingColumnsError(ValueError):
    """Raised when a file lacks columns that its declared schema names."""


def table_path(base_dir: str, table: str) -> str:
    """Path of ``table`` in a folder that holds one ``<table>.parquet`` per table."""
    return os.path.join(base_dir, f"{table}.parquet")


def _check_columns(found: list[str], schema: StructType, path: str) -> None:
    missing = [name for name in schema.fieldNames() if name not in set(found)]
    if missing:
        raise MissingColumnsError(f"{path} lacks declared columns: {', '.join(missing)}")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``; fail if the files miss any declared column.

    Only the file footers are read for the check. Columns beyond the declared
    ones are ignored, and column pruning and filter pushdown reach the scan.
    """
    _check_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export with a header row and a declared schema; nothing is inferred.

    Quotes inside fields are escaped by doubling them, and quoted fields may hold
    newlines. An empty field is NULL, a quoted empty field an empty string. Such files cannot be split, so ``multi_line=False`` is offered for
    exports known to keep every record on one line. The header must name every
    declared column, in order, or the read fails.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("nullValue", _NO_TEXT)
        .option("lineSep", "\n")
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was completely written at ``path`` (its commit marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def stream_reader(
    spark: SparkSession, schema: StructType, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of its files, with a declared schema.

    ``path`` may be a folder that new files land in, or a single file; for a
    single file its folder is watched for that file name only.
    """
    reader = stream_reader(spark, schema, max_files_per_trigger)
    if _is_dir(spark, path):
        _check_columns(spark.read.parquet(path).columns, schema, path)
        return reader.parquet(path)
    _check_columns(spark.read.parquet(path).columns, schema, path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)
