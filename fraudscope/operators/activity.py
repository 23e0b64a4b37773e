"""What was known of a key at a given moment, from an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000
#: Output column, event type, and whether each seeker counts once.
COUNTS = [
    ("views", "view", False), ("viewers", "view", True), ("applications", "apply_open", False),
    ("reports", "report", False), ("reporters", "report", True),
]


def activity_before(moments: DataFrame, events: DataFrame, moment_id: str, at: str, key: str = "job_id") -> DataFrame:
    """``(moment_id, views, viewers, applications, reports, reporters)`` of the key's events received strictly before ``at``.

    Events and moments of a key are laid on one line of time and counted along it, within
    days first and then over the days' totals, so a busy key spreads over many tasks and
    no event is joined to every later moment. A seeker counts from the first event on.
    """
    events = events.where(F.col(key).isNotNull() & F.col("event_type").isin(*{kind for _, kind, _ in COUNTS}))
    first = events.groupBy(key, "seeker_id", "event_type").agg(F.min("received_at").alias("received_at"))

    def steps(rows: DataFrame, once: bool) -> DataFrame:
        marks = [(F.col("event_type") == kind if each == once else F.lit(False)).cast("long").alias(c) for c, kind, each in COUNTS]
        return rows.select(F.lit(None).cast(moments.schema[moment_id].dataType).alias(moment_id), key, F.unix_micros("received_at").alias("__at"), *marks)

    asked = moments.select(moment_id, key, F.unix_micros(at).alias("__at"), *[F.lit(0).cast("long").alias(c) for c, _, _ in COUNTS])
    line = asked.unionByName(steps(events, False)).unionByName(steps(first, True)).withColumn("__day", F.floor(F.col("__at") / _DAY))
    earlier = Window.partitionBy(key, "__day").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy(key, "__day").agg(*[F.sum(c).alias(c) for c, _, _ in COUNTS]).select(
        key, "__day", *[F.coalesce(F.sum(c).over(days_before), F.lit(0)).alias(f"__{c}") for c, _, _ in COUNTS])
    counted = line.withColumns({c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c, _, _ in COUNTS}).where(F.col(moment_id).isNotNull())
    return counted.join(days, [key, "__day"]).select(moment_id, *[(F.col(c) + F.col(f"__{c}")).alias(c) for c, _, _ in COUNTS])
