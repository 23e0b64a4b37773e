"""Streams: the final table equals the batch job whatever the batching, across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of_spark
from fraudscope.plans import events as event_jobs
from fraudscope.plans import postings, revisions as revision_jobs
from fraudscope.plans import streams
from fraudscope.plans.common import distinct_postings, load
from fraudscope.sources.schemas import BOARD_EVENTS, POSTING_COLUMNS
from fraudscope.streaming import events as event_streams
from fraudscope.streaming import postings as posting_streams
from fraudscope.streaming import revisions as revision_streams


def _write_parts(df, folder, parts):
    """Write ``df`` as separate files under ``folder``, one per part number."""
    for i, part in enumerate(parts):
        df.where(part).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch{i}"))
        staged = os.path.join(folder, f"batch{i}")
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.rename(os.path.join(staged, name), os.path.join(folder, f"part-{i}.parquet"))


def test_posting_stream_across_batches_and_restart(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-postings-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    raw = load(spark, sf_small, "job_postings")
    # Repeats of every posting arrive in a later file than the original.
    _write_parts(raw, source, [F.col("job_id") % 2 == 0, F.col("job_id") % 2 == 1])
    target, checkpoint = os.path.join(root, "table"), os.path.join(root, "ck")
    posting_streams.run_posting_ingest(spark, source, target, checkpoint, max_files_per_trigger=1)
    _write_parts(raw, os.path.join(root, "late"), [F.lit(True)])
    os.rename(os.path.join(root, "late", "part-0.parquet"), os.path.join(source, "part-9.parquet"))
    streamed = posting_streams.run_posting_ingest(spark, source, target, checkpoint, max_files_per_trigger=1)
    batch = distinct_postings(spark, sf_small).select(*POSTING_COLUMNS)
    assert rows_of_spark(streamed.select(*POSTING_COLUMNS)) == rows_of_spark(batch)


def test_revision_stream_out_of_order_equals_batch(spark, sf_small):
    root = tempfile.mkdtemp(prefix="stream-revisions-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    revs = load(spark, sf_small, "posting_revisions")
    # Newer revisions arrive first.
    cut = revs.agg(F.expr("percentile_approx(changed_at, 0.5)")).collect()[0][0]
    _write_parts(revs, source, [F.col("changed_at") >= F.lit(cut), F.col("changed_at") < F.lit(cut)])
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "ck")
    streamed = revision_streams.run_revision_merge(
        spark, distinct_postings(spark, sf_small), source, table, checkpoint, max_files_per_trigger=1
    )
    batch = revision_jobs.apply_posting_revisions(spark, sf_small)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    assert rows_of_spark(postings.posting_ingest(spark, sf_small)) == rows_of_spark(distinct_postings(spark, sf_small))


def _arrivals(spark, base, folder):
    """The event log in a folder of three files in order of arrival, the last with repeats of the first."""
    events = load(spark, base, "board_events")
    cuts = [F.lit(c) for c in events.agg(F.expr("percentile_approx(received_at, array(0.3, 0.7))")).first()[0]]
    at = F.col("received_at")
    _write_parts(events, folder, [at < cuts[0], (at >= cuts[0]) & (at < cuts[1]), (at >= cuts[1]) | (at < cuts[0])])


def test_event_landing_across_batches_and_replay(spark, sf_small, tmp_path):
    source, target, checkpoint = (str(tmp_path / x) for x in ("in", "table", "ck"))
    _arrivals(spark, sf_small, str(tmp_path / "all"))
    os.makedirs(source)
    want = rows_of_spark(event_jobs.board_event_ingest(spark, sf_small))
    for names in (["part-0.parquet"], ["part-1.parquet", "part-2.parquet"]):
        for name in names:
            os.rename(tmp_path / "all" / name, os.path.join(source, name))
        landed = event_streams.run_event_dedup(spark, source, target, checkpoint, max_files_per_trigger=1)
    assert rows_of_spark(landed) == want
    assert landed.where("event_day = DATE'2000-01-01'").count() == 0
    event_streams.land_new_events(spark.read.schema(BOARD_EVENTS).parquet(source), target)  # a batch that is run again
    assert rows_of_spark(event_streams.run_event_dedup(spark, source, target, checkpoint)) == want
    # Few files a day, however many tasks a batch has.
    assert len(landed.inputFiles()) <= 3 * landed.select("event_day").distinct().count()


def test_hourly_engagement_of_a_folder_closes_every_hour_once(spark, sf_small, tmp_path):
    source = str(tmp_path / "board_events.parquet")
    _arrivals(spark, sf_small, source)
    on_time = event_streams.on_time(load(spark, sf_small, "board_events").distinct())
    hour = F.date_trunc("hour", "ts").alias("window_start")
    want = rows_of_spark(on_time.groupBy(hour, "event_type").agg(F.count("*"), F.count_distinct("seeker_id")))
    assert rows_of_spark(streams.stream_hourly_engagement(spark, str(tmp_path))) == want
    assert rows_of_spark(streams.stream_hourly_engagement(spark, str(tmp_path))) == want
    # In small batches, hours close as time goes by; the last ones stay open until the end.
    where = source, str(tmp_path / "table"), str(tmp_path / "ck")
    still_open = rows_of_spark(event_streams.run_hourly_engagement(spark, *where, max_files_per_trigger=1))
    assert 0 < len(still_open) < len(want) and set(still_open) < set(want)
    assert rows_of_spark(event_streams.run_hourly_engagement(spark, *where, at_end=True)) == want
