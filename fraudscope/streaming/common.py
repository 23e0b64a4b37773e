"""Starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Start a query with its checkpoint; with ``until_done``, process what is
    available now and wait for the query to finish."""
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def planned_adaptively(step: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """``step`` for ``foreachBatch``, with its own jobs planned adaptively.

    A stream's session has that switched off for the sake of state; only streams without any may use this.
    """
    def run(batch: DataFrame, _batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        step(batch)

    return run
