"""Where jobs keep intermediate and output tables.

Jobs write tables, fitted encodings, models and stream checkpoints under the
shared folder that the cluster names in ``spark.checkpoint.dir``. Outputs are
keyed by the input paths below that folder, so a later application over the
same inputs finds them again. Only a purely local session without the setting
gets a temporary folder; on a cluster a missing setting is an error, because
executors do not share their local disks.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The configured shared folder; the same for every application of a cluster."""
    sc = spark.sparkContext
    path = sc.getConf().get(_CONF_KEY, None)
    current = sc.getCheckpointDir()
    if not path and current:
        # Spark checkpoints into a folder of its own below the one that was set.
        path = os.path.dirname(current.rstrip("/"))
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(f"set {_CONF_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="fraudscope-")
    if not current:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's outputs, keyed by the input paths it read.

    Keying by input keeps reruns over the same input idempotent while runs over
    different inputs never share state.
    """
    key = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "fraudscope", job, key)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder in the shared place for one run's intermediate files."""
    return os.path.join(shared_dir(spark), "fraudscope", "runs", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage like a checkpoint, and later reads take only the columns they need.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used by iterative jobs so that a lost executor recomputes one round, not the
    whole chain of rounds.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
