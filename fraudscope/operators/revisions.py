"""Merging a change feed of posting revisions into the postings table.

The stored table keeps, per posting, the time and id of the revision that
decided it and a ``deleted`` flag, so a merge is idempotent and order-free:
a revision applies only if it is newer than what decided the row, deleted rows
stay as tombstones (an older upsert arriving later cannot revive them), and
repeating a revision changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.operators.clean import distinct_by_key

#: Columns a revision replaces.
REVISED = ["title", "salary_range", "employment_type", "fraudulent"]
STATE = ["rev_changed_at", "rev_id", "deleted"]


def counted_revisions(revisions: DataFrame) -> DataFrame:
    """Distinct revisions whose op, trimmed and case-insensitive, is upsert or delete."""
    op = F.lower(F.trim(F.col("op")))
    return distinct_by_key(revisions, "revision_id").withColumn("op", op).where(op.isin("upsert", "delete"))


def latest_revision(revisions: DataFrame) -> DataFrame:
    """Per job_id, the counted revision with the latest ``changed_at``, then largest id.

    A grouped ``max`` over a struct, so it combines map-side and never sorts a
    posting's revisions in one task.
    """
    best = counted_revisions(revisions).groupBy("job_id").agg(
        F.max(F.struct("changed_at", "revision_id", "op", *REVISED)).alias("r")
    )
    return best.select(
        "job_id",
        F.col("r.changed_at").alias("changed_at"),
        F.col("r.revision_id").alias("revision_id"),
        F.col("r.op").alias("op"),
        *[F.col(f"r.{c}").alias(f"new_{c}") for c in REVISED],
    )


def initial_state(postings: DataFrame) -> DataFrame:
    """A postings table with empty revision state."""
    return postings.select(
        *postings.columns,
        F.lit(None).cast("timestamp").alias("rev_changed_at"),
        F.lit(None).cast("bigint").alias("rev_id"),
        F.lit(False).alias("deleted"),
    )


def merge_revisions(state: DataFrame, revisions: DataFrame, columns: list[str]) -> DataFrame:
    """Apply the newest counted revision per posting to a stateful postings table.

    ``columns`` are the posting columns in order. Returns the new state table,
    including tombstones.
    """
    latest = latest_revision(revisions)
    joined = state.join(latest, "job_id", "full_outer")
    newer = F.col("changed_at").isNotNull() & (
        F.col("rev_changed_at").isNull()
        | (F.struct("changed_at", "revision_id") > F.struct("rev_changed_at", "rev_id"))
    )
    out = []
    for c in columns:
        if c == "job_id":
            out.append(F.col("job_id"))
        elif c in REVISED:
            out.append(F.when(newer & (F.col("op") == "upsert"), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(
        *out,
        F.when(newer, F.col("changed_at")).otherwise(F.col("rev_changed_at")).alias("rev_changed_at"),
        F.when(newer, F.col("revision_id")).otherwise(F.col("rev_id")).alias("rev_id"),
        F.when(newer, F.col("op") == "delete").otherwise(F.coalesce(F.col("deleted"), F.lit(False))).alias("deleted"),
    )


def live_rows(state: DataFrame, columns: list[str]) -> DataFrame:
    """The postings visible in a stateful table: no tombstones, posting columns only."""
    return state.where(~F.col("deleted")).select(*columns)


def revision_history(postings: DataFrame, revisions: DataFrame) -> DataFrame:
    """``(job_id, valid_from, valid_to, *REVISED)``: what every posting said, and from when until when.

    The posting as first known has no ``valid_from``, the current version no ``valid_to``
    (which is exclusive). A delete ends a version without starting one. Of revisions of a
    posting at one moment only the one with the largest id counts.
    """
    decided = counted_revisions(revisions).groupBy("job_id", F.col("changed_at").alias("valid_from")).agg(
        F.max(F.struct("revision_id", "op", *REVISED)).alias("r")).select("job_id", "valid_from", "r.op", *[f"r.{c}" for c in REVISED])
    first = postings.select("job_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("upsert").alias("op"), *REVISED)
    following = Window.partitionBy("job_id").orderBy(F.asc_nulls_first("valid_from"))
    versions = first.unionByName(decided).withColumn("valid_to", F.lead("valid_from").over(following))
    return versions.where(F.col("op") == "upsert").select("job_id", "valid_from", "valid_to", *REVISED)
