"""Jobs over the board's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.functions.calendar import utc_day
from fraudscope.operators import sequences
from fraudscope.operators.approx import approx_distinct
from fraudscope.operators.clean import distinct_by_key
from fraudscope.plans.common import cleaned_postings, distinct_events, distinct_postings, load
from fraudscope.session import job_dir
from fraudscope.sources.readers import table_path
from fraudscope.sources.schemas import BOARD_EVENTS
from fraudscope.sources.writers import write_table

MARKERS = ["apply_open", "apply_close", "upload_open", "upload_close"]


def land_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` with the UTC day of ``ts`` it is filed under."""
    return distinct_by_key(events, "event_id").withColumn("event_day", utc_day("ts"))


def board_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated event log partitioned by UTC event day.

    Every run writes a table of its own, so a rerun or a restart after a failure
    leaves exactly one copy of every event. Large days are split over several files.
    """
    source = table_path(base_dir, "board_events")
    landed = land_events(load(spark, base_dir, "board_events")).select(*BOARD_EVENTS.fieldNames(), "event_day")
    written = write_table(landed.hint("rebalance", "event_day"), job_dir(spark, "board_events", source), ["event_day"])
    return written.select(*BOARD_EVENTS.fieldNames(), "event_day")


def posting_daily_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, application starts, reports, events and distinct seekers per posting and UTC day."""
    events = distinct_events(
        spark, base_dir, where=F.col("job_id").isNotNull(), columns=["job_id", "ts", "seeker_id", "event_type"]
    )
    return events.groupBy("job_id", utc_day("ts").alias("day")).agg(
        F.count_if(F.col("event_type") == "view").cast("bigint").alias("views"),
        F.count_if(F.col("event_type") == "apply_open").cast("bigint").alias("applications"),
        F.count_if(F.col("event_type") == "report").cast("bigint").alias("reports"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("seeker_id").cast("bigint").alias("seekers"),
    )


def report_rate_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned label: postings, postings reported at least once, and report events on them."""
    reports = (
        distinct_events(spark, base_dir, where=F.col("event_type") == "report", columns=["job_id"])
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    postings = cleaned_postings(spark, base_dir, "label")
    joined = postings.join(reports, "job_id", "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"),
        F.count_if(F.col("reports") > 0).cast("bigint").alias("reported_postings"),
        F.coalesce(F.sum("reports"), F.lit(0)).cast("bigint").alias("reports"),
    )


def daily_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each posting's view series: one entry per UTC day with at least one view."""
    views = distinct_events(
        spark, base_dir, where=(F.col("event_type") == "view") & F.col("job_id").isNotNull(), columns=["job_id", "ts"]
    )
    return views.groupBy("job_id", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).cast("bigint").alias("views"))


def days_until_more_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting and view day: entries until daily views first strictly exceed that day's."""
    return sequences.wait_until_exceeded(daily_views(spark, base_dir), "job_id", "day", "views", strict=True)


def days_until_views_recover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting and view day: entries until daily views first reach that day's again."""
    return sequences.wait_until_exceeded(daily_views(spark, base_dir), "job_id", "day", "views", strict=False)


def shifted_view_series(spark: SparkSession, base_dir: str, shift: int = 3) -> DataFrame:
    """Each posting's daily view series rotated right by ``shift`` entries."""
    rotated = sequences.cyclic_shift(daily_views(spark, base_dir), "job_id", "day", shift, "pos")
    return rotated.select("job_id", "pos", "views")


def best_net_apply_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting: active days and the best run of consecutive active days by
    application starts minus reports."""
    events = distinct_events(
        spark, base_dir, where=F.col("job_id").isNotNull(), columns=["job_id", "ts", "event_type"]
    )
    daily = events.groupBy("job_id", utc_day("ts").alias("day")).agg(
        (F.count_if(F.col("event_type") == "apply_open") - F.count_if(F.col("event_type") == "report")).alias("net")
    )
    return sequences.max_sum_run(daily, "job_id", "day", "net", "best_run").select("job_id", "days", "best_run")


def longest_distinct_session_stretch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session: events, and the longest run of consecutive events with no event type repeated."""
    events = distinct_events(spark, base_dir, columns=["session_id", "ts", "event_type"])
    return sequences.longest_distinct_run(events, "session_id", ["ts", "event_id"], "event_type")


def _markers(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Application and upload markers with ``columns``, their kind and whether they open."""
    events = distinct_events(spark, base_dir, where=F.col("event_type").isin(MARKERS), columns=["ts", "event_type", *columns])
    return events.select(
        *columns, "ts", "event_id",
        F.substring_index("event_type", "_", 1).alias("kind"),
        F.col("event_type").endswith("_open").alias("is_open"),
    )


def apply_flow_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session with markers: whether application and upload markers nest in matching pairs."""
    return sequences.nesting_validate(_markers(spark, base_dir, "session_id"), "session_id", ["ts", "event_id"], "kind", "is_open")


def posting_application_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting: visits with a well-formed application, with a broken one and without any.

    A visit is what one session did on one posting. A form that often leaves broken
    applications is probably faulty.
    """
    visit = ["session_id", "job_id"]
    on_postings = F.col("job_id").isNotNull()
    markers = _markers(spark, base_dir, *visit).where(on_postings)
    visits = load(spark, base_dir, "board_events").where(on_postings)
    judged = sequences.nesting_validate(markers, visit, ["ts", "event_id"], "kind", "is_open", keys=visits)
    counts = judged.groupBy("job_id").agg(
        F.count("*").alias("visits"), F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid") & (F.col("markers") > 0)).alias("broken"), F.count_if(F.col("markers") == 0).alias("empty"))
    return distinct_postings(spark, base_dir, "job_id").join(counts, "job_id", "left").fillna(0).withColumn(
        "valid_rate", F.when(F.col("visits") > 0, F.col("valid") / F.col("visits")))


def approx_seekers_per_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct seekers per posting (HyperLogLog sketch, about 0.8% error).

    Each posting's sketch stays a short list while it has few seekers, so
    memory per group follows the posting's own cardinality.
    """
    events = load(spark, base_dir, "board_events").where(F.col("job_id").isNotNull())
    return events.groupBy("job_id").agg(approx_distinct("seeker_id").cast("bigint").alias("seekers"))


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per session, how far seekers get: searches, then views, opened and closed applications.

    A step's event counts if a counted event of the step before it came earlier in the session.
    """
    log = distinct_events(spark, base_dir, columns=["session_id", "ts", "event_type"])
    log = log.withColumn("searches", F.col("event_type") == "search")
    earlier = Window.partitionBy("session_id").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    for step, kind, before in (
        ("views", "view", "searches"), ("apply_opens", "apply_open", "views"), ("apply_closes", "apply_close", "apply_opens"),
    ):
        log = log.withColumn(step, (F.col("event_type") == kind) & F.coalesce(F.max(before).over(earlier), F.lit(False)))
    steps = ["searches", "views", "apply_opens", "apply_closes"]
    return log.groupBy("session_id").agg(*[F.count_if(F.col(s)).cast("bigint").alias(s) for s in steps])
