"""Streaming event landing and hourly engagement.

Both streams remember what they have seen in the tables that they write, not in
operator state, so a batch costs what a batch job over its rows costs, and one
that is replayed after a failure adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from fraudscope.functions.calendar import utc_day, utc_hour_start
from fraudscope.operators.clean import distinct_by_key
from fraudscope.sources.readers import stream_table
from fraudscope.sources.schemas import BOARD_EVENTS
from fraudscope.sources.writers import add_part, all_parts
from fraudscope.streaming.common import planned_adaptively, start

LATENESS = "24 hours"
#: What hourly engagement needs of an event.
ENGAGEMENT_COLUMNS = ["event_id", "ts", "received_at", "seeker_id", "event_type"]
HOURLY = "window_start timestamp, event_type string, events bigint, seekers bigint"


def _with_day(columns: list[str]) -> StructType:
    return StructType([BOARD_EVENTS[c] for c in columns]).add("event_day", DateType())


def land_new_events(events: DataFrame, target: str) -> None:
    """Add those of ``events`` to the table at ``target`` that it lacks, each once, partitioned by UTC day.

    Copies of an event are identical, so an earlier one can only be in the table's folder of the same day.
    """
    unique = distinct_by_key(events, "event_id").withColumn("event_day", utc_day("ts"))
    landed = all_parts(events.sparkSession, target, _with_day(events.columns))
    if not landed.isEmpty():
        days = [r.event_day for r in events.select(utc_day("ts").alias("event_day")).distinct().collect()]
        known = landed.where(F.col("event_day").isin(days) | F.col("event_day").isNull()).select("event_id")
        unique = unique.join(known, "event_id", "left_anti").select(unique.columns)
    add_part(unique.hint("rebalance", "event_day"), target, ["event_day"])


def run_event_dedup(spark: SparkSession, source: str, target: str, checkpoint: str,
                    until_done: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land each event once, however often or late it is delivered, partitioned by UTC day.

    Every batch adds a part to the table, so triggers should be minutes apart.
    """
    events = stream_table(spark, source, BOARD_EVENTS, max_files_per_trigger)
    land = planned_adaptively(lambda batch: land_new_events(batch, target))
    start(events.writeStream.foreachBatch(land), checkpoint, until_done)
    return all_parts(spark, target, _with_day(BOARD_EVENTS.fieldNames()))


def on_time(events: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Events that were received at most ``lateness`` after they happened."""
    return events.where(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness}"))


def hourly_engagement(events: DataFrame) -> DataFrame:
    """Counts and distinct seekers per UTC hour and event type, for distinct events.

    Seekers are counted by first grouping per (hour, type, seeker) and then per (hour, type).
    """
    per_seeker = events.groupBy(utc_hour_start("ts").alias("window_start"), "event_type", "seeker_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_seeker.groupBy("window_start", "event_type").agg(
        F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).cast("bigint").alias("seekers")
    )


def close_hours(spark: SparkSession, landed: str, target: str, at_end: bool = False) -> None:
    """Add the hours to the table at ``target`` that no event can change any more, or all of them ``at_end``.

    An hour is over once an event was received ``LATENESS`` after its end. Only hours
    after the last one in the table are open, so none is added twice.
    """
    last = all_parts(spark, target, StructType.fromDDL(HOURLY)).agg(F.max(F.unix_micros(F.expr("window_start + INTERVAL 1 HOUR"))))
    events = all_parts(spark, landed, _with_day(ENGAGEMENT_COLUMNS))
    after = last.first()[0]
    if after is not None:
        start_at = F.timestamp_micros(F.lit(after))
        events = events.where((F.col("event_day") >= utc_day(start_at)) & (F.col("ts") >= start_at))
    if not at_end:
        over = events.agg(F.max(F.unix_micros(F.expr(f"received_at - INTERVAL {LATENESS}")))).first()[0]
        events = events.where(F.col("ts") < utc_hour_start(F.timestamp_micros(F.lit(over).cast("bigint"))))
    if not events.isEmpty():
        add_part(hourly_engagement(events), target)


def run_hourly_engagement(spark: SparkSession, source: str, target: str, checkpoint: str,
                          until_done: bool = True, max_files_per_trigger: int | None = None,
                          at_end: bool = False) -> DataFrame:
    """Append each closed hour's counts to the hourly table, for events at most ``LATENESS`` late.

    Files must come in the order of their events' arrival, or all in one batch. ``at_end`` says that the
    input is complete: once all of it is read, the hours still open are closed too.
    """
    landed = os.path.join(checkpoint, "on_time_events")

    def add(batch: DataFrame) -> None:
        land_new_events(on_time(batch.select(*ENGAGEMENT_COLUMNS)), landed)
        close_hours(batch.sparkSession, landed, target)

    events = stream_table(spark, source, BOARD_EVENTS, max_files_per_trigger)
    start(events.writeStream.foreachBatch(planned_adaptively(add)), checkpoint, until_done)
    if at_end and until_done:
        close_hours(spark, landed, target, at_end=True)
    return all_parts(spark, target, StructType.fromDDL(HOURLY))
