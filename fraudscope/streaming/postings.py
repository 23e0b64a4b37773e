"""Streaming posting ingest, label counts, scoring and watch-term alerts.

Repeated deliveries of a posting are dropped across batches by streaming
deduplication on ``job_id``, whose state keeps every id seen (postings never
expire). On a large cluster, configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators.clean import clean_postings
from fraudscope.sources.readers import stream_table
from fraudscope.sources.schemas import POSTING_COLUMNS, POSTINGS
from fraudscope.streaming.common import start


def posting_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Postings arriving as files under ``source``, one row per ``job_id`` across all batches."""
    return stream_table(spark, source, POSTINGS, max_files_per_trigger).dropDuplicates(["job_id"])


def run_posting_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                       until_done: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each newly seen posting to the Parquet table at ``target``."""
    stream = posting_stream(spark, source, max_files_per_trigger).select(*POSTING_COLUMNS)
    start(stream.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, until_done)
    return spark.read.parquet(target)


def run_label_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                     until_done: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a table of postings per cleaned label, rewritten after every batch."""
    labels = clean_postings(posting_stream(spark, source, max_files_per_trigger)).select("label")
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("postings"))

    def overwrite(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    start(counts.writeStream.outputMode("complete").foreachBatch(overwrite), checkpoint, until_done)
    return spark.read.parquet(target)


def run_posting_scoring(spark: SparkSession, source: str, model_dir: str, model_name: str, target: str,
                        checkpoint: str, until_done: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each newly seen posting with a saved model and its saved encodings; append the scores.

    The model is loaded, never refitted; a category value unseen at fit time
    takes the extra code.
    """
    from fraudscope.plans.models import score_with_saved

    cleaned = clean_postings(posting_stream(spark, source, max_files_per_trigger))
    scored = score_with_saved(cleaned, model_dir, model_name)
    start(scored.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, until_done)
    return spark.read.parquet(target)


def term_alerts(postings: DataFrame, terms: list[str]) -> DataFrame:
    """Rows ``(job_id, term, hits)``: matching word positions per posting and term.

    Stateless per posting, so alerts are appended as postings arrive.
    """
    words = F.split(F.col("description"), " ", -1)
    listed = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    counted = F.transform(
        listed, lambda t: F.struct(t.alias("term"), F.size(F.filter(words, lambda w: F.instr(w, t) > 0)).alias("hits"))
    )
    rows = postings.where(F.col("description").isNotNull()).select(
        "job_id", F.explode(F.filter(counted, lambda x: x["hits"] > 0)).alias("a")
    )
    return rows.select("job_id", F.col("a.term").alias("term"), F.col("a.hits").cast("bigint").alias("hits"))


def run_watch_term_alerts(spark: SparkSession, source: str, terms: DataFrame, target: str, checkpoint: str,
                          until_done: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert per arriving posting and watch term it contains.

    The watch list is a small static table that does not grow with the postings;
    it is read when the query starts.
    """
    listed = [r[0] for r in terms.select("term").distinct().collect()]
    alerts = term_alerts(posting_stream(spark, source, max_files_per_trigger), sorted(listed))
    start(alerts.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint, until_done)
    return spark.read.parquet(target)
