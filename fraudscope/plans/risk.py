"""All evidence of fraud on a posting in one row, for moderators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import corpus
from fraudscope.operators.clean import binarize_label, distinct_by_key
from fraudscope.plans.common import distinct_postings, load


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per posting, from each model's latest score: ``models``, ``flagged_by`` and ``max_score``."""
    latest = scores.groupBy("job_id", "model_name").agg(F.max_by(F.struct("prediction", "score"), F.struct("scored_at", "score_id")).alias("s"))
    score = F.when(~F.isnan("s.score"), F.col("s.score"))
    return latest.groupBy("job_id").agg(
        F.count("*").alias("models"), F.count_if(F.col("s.prediction") == 1).alias("flagged_by"), F.max(score).alias("max_score"))


def seeker_reactions(events: DataFrame) -> DataFrame:
    """Per posting, how many seekers viewed it (``viewers``) and reported it (``reporters``).

    Events are first reduced to one row for each posting and seeker, so neither repeated
    deliveries nor an account with very many views count twice.
    """
    did = lambda kind: F.max(F.col("event_type") == kind)
    seekers = events.where(F.col("job_id").isNotNull() & F.col("event_type").isin("view", "report")).groupBy("job_id", "seeker_id").agg(
        did("view").alias("viewed"), did("report").alias("reported"))
    return seekers.groupBy("job_id").agg(F.count_if("viewed").alias("viewers"), F.count_if("reported").alias("reporters"))


def posting_risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, employer status, model verdicts, seekers' reactions and watch terms of every posting.

    Each table is reduced to one row for a posting or employer before it is joined, so
    evidence from one never multiplies that from another.
    """
    terms = corpus.term_array(load(spark, base_dir, "watch_terms"))
    postings = distinct_postings(spark, base_dir, "employer_id", "fraudulent", "description").withColumn("terms", terms).select(
        "job_id", "employer_id", binarize_label("fraudulent").alias("label"), F.size(corpus.matched_terms("description", F.col("terms"))).cast("long").alias("watch_terms"))
    employers = distinct_by_key(load(spark, base_dir, "employers").select("employer_id", F.col("verified").alias("employer_verified")), "employer_id")
    joined = postings.join(employers, "employer_id", "left").join(latest_scores(load(spark, base_dir, "score_log")), "job_id", "left").join(
        seeker_reactions(load(spark, base_dir, "board_events")), "job_id", "left")
    return joined.fillna(0, ["models", "flagged_by", "viewers", "reporters"]).select(
        "job_id", "label", "employer_verified", "models", "flagged_by", "max_score", "viewers", "reporters", "watch_terms")
