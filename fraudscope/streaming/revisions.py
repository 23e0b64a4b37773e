"""Streaming merge of the revision feed into the postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators import revisions
from fraudscope.sources.readers import stream_table
from fraudscope.sources.schemas import POSTING_COLUMNS, POSTING_REVISIONS
from fraudscope.sources.writers import newest_table, write_table
from fraudscope.streaming.common import start


def run_revision_merge(spark: SparkSession, postings: DataFrame, source: str, table: str, checkpoint: str,
                       until_done: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each batch of revisions into the table at ``table``, which starts from ``postings``.

    The table keeps the time and id of the revision that decided each posting, deleted
    ones included, so an older revision that arrives later changes nothing, and neither
    does a batch that is replayed after a failure. Each batch writes the newest version of
    the table; one that dies while writing leaves the version before it in force. As every
    batch writes all postings, triggers should be minutes apart on a large table.
    """
    if newest_table(spark, table) is None:
        write_table(revisions.initial_state(postings.select(*POSTING_COLUMNS)), table)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        write_table(revisions.merge_revisions(newest_table(batch.sparkSession, table), batch, POSTING_COLUMNS), table)

    start(stream_table(spark, source, POSTING_REVISIONS, max_files_per_trigger).writeStream.foreachBatch(merge), checkpoint, until_done)
    return revisions.live_rows(newest_table(spark, table), POSTING_COLUMNS)
