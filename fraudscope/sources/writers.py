"""Written tables: versions below one address, each complete or not seen at all."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Folders of a table that grows part by part.
_PART = "part"


def new_version(path: str) -> str:
    """A new folder below ``path`` whose name sorts after those of earlier versions."""
    return f"{path}/{_new_name()}"


def _new_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"


def add_part(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a further part of the table at ``path``; readers see all of the part or nothing of it."""
    df.write.partitionBy(*partition_by).parquet(f"{path}/{_PART}={_new_name()}")


def all_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all parts that :func:`add_part` completely wrote below ``path``, in the columns of ``schema``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().getParent().toString() for status in files.globStatus(folder.suffix(f"/{_PART}=*/_SUCCESS")) or []]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.fieldNames())


def newest_version(spark: SparkSession, path: str, part: str = "") -> str | None:
    """The newest version below ``path`` whose ``part`` was completely written, or None.

    Spark leaves a mark when it has written all of a folder, so what a failure left behind is passed over.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    mark = os.path.join("*", part, "_SUCCESS")
    found = [status.getPath().toString() for status in files.globStatus(folder.suffix(f"/{mark}")) or []]
    return max((p.removesuffix(mark[1:]) for p in found), key=os.path.basename, default=None)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it.

    A version is never overwritten, so tables that earlier runs returned stay whole. With
    ``partition_by`` the table is laid out in one folder per value. Other applications
    find it by :func:`newest_table`.
    """
    version = new_version(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.parquet(version)


def newest_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the table at ``path``, or None if none was ever finished."""
    version = newest_version(spark, path)
    return spark.read.parquet(version) if version else None
