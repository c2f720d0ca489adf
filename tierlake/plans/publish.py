"""Write each job's table to its lake tier.

The job functions in this package return DataFrames; the functions here run
a job and store its result where the platform keeps it: partitioned by the
day columns readers prune on, quarantines in the dead-letter tier, reports
stamped with their run.  Each returns the path written.  Partition
overwrites are dynamic, so rerunning a job replaces only what it produced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.retrieval import hashed_embedding
from tierlake.plans import audience, history, marts, quality, retrieval, silver, training
from tierlake.sources.lake import lake_write, table_location, write_partitioned
from tierlake.sources.tables import Tables

HASH_ENCODER = "hash-64"


def _stamp(df: DataFrame, run_id: str | None) -> DataFrame:
    return (df.withColumn("run_id", F.lit(run_id or uuid.uuid4().hex))
              .withColumn("run_date", F.lit(dt.date.today())))


def reviews_to_silver(spark: SparkSession, root: str, lake: str) -> str:
    """Silver reviews partitioned by review day; rejected reviews, with their
    reasons, to the dead-letter tier."""
    reviews = Tables(spark, root).reviews
    good, bad = silver.split_reviews(reviews)
    lake_write(bad, lake, "dlq", "reviews", "overwrite")
    return lake_write(good, lake, "silver", "reviews", "overwrite", ["review_date"])


def businesses_to_silver(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(silver.businesses_to_silver(spark, root), lake, "silver", "businesses", "overwrite")


def reviewers_to_silver(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(silver.reviewers_to_silver(spark, root), lake, "silver", "reviewers", "overwrite")


def tips_to_silver(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(silver.tips_to_silver(spark, root), lake, "silver", "tips", "overwrite", ["tip_date"])


def checkins_to_silver(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(silver.checkins_to_silver(spark, root), lake, "silver", "checkins", "overwrite",
                      ["checkin_date"])


def review_export_to_bronze(spark: SparkSession, root: str, lake: str) -> str:
    """The export, unchanged, into bronze; reloading the same files replaces
    their load days instead of adding copies."""
    return lake_write(silver.review_export_to_bronze(spark, root), lake, "bronze", "reviews",
                      "overwrite", ["ingest_date"])


def gold_daily_city_activity(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(marts.gold_daily_city_activity(spark, root), lake, "gold", "daily_city_activity",
                      "overwrite", ["review_date"])


def business_activity_timeline(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(audience.business_activity_timeline(spark, root), lake, "silver", "business_activity", "overwrite",
                      ["activity_date"])


def retrieval_evaluation(spark: SparkSession, root: str, lake: str, run_id: str | None = None) -> str:
    """The measures of one run, added to those of earlier runs."""
    return lake_write(_stamp(retrieval.retrieval_evaluation(spark, root), run_id), lake, "gold", "retrieval_evaluation")


def orphan_reviews(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(marts.orphan_reviews(spark, root), lake, "dlq", "orphan_reviews", "overwrite")


def business_scd2_build(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(history.business_scd2_build(spark, root), lake, "silver", "business_history",
                      "overwrite")


def reviewer_rolling_features(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(marts.reviewer_rolling_features(spark, root), lake, "gold",
                      "reviewer_rolling_features", "overwrite")


def review_chunks(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(retrieval.review_chunks(spark, root), lake, "gold", "review_chunks", "overwrite")


def review_hash_embeddings(spark: SparkSession, root: str, lake: str) -> str:
    """Vectors stored with their encoder id and the hash of the embedded text."""
    reviews = silver.silver_reviews(Tables(spark, root).reviews)
    n, vector = hashed_embedding("text", 64)
    out = reviews.select("review_id", F.lit(HASH_ENCODER).alias("encoder"),
                         F.sha2("text", 256).alias("text_sha256"), vector.alias("vector"),
                         F.current_timestamp().alias("embedded_at"))
    return lake_write(out, lake, "gold", "review_vectors", "replace_partitions", ["encoder"])


def apply_embedding_refresh(actions: DataFrame, texts: DataFrame, stored: DataFrame, encoder_id: str,
                            encode) -> DataFrame:
    """The vector store after a refresh: 'keep' rows unchanged, 'embed' rows
    re-encoded from ``texts`` (``review_id, text``) by ``encode`` (a Column
    function returning a vector), 'delete' rows gone; other encoders untouched."""
    mine = stored.filter(F.col("encoder") == encoder_id)
    others = stored.filter(F.col("encoder") != encoder_id)
    keep = mine.join(actions.filter("action = 'keep'").select("review_id"), "review_id", "left_semi")
    fresh = (actions.filter("action = 'embed'").select("review_id", "text_sha256")
             .join(texts.select("review_id", "text"), "review_id")
             .select("review_id", F.lit(encoder_id).alias("encoder"), "text_sha256",
                     encode(F.col("text")).alias("vector"), F.current_timestamp().alias("embedded_at")))
    return others.unionByName(keep).unionByName(fresh)


def review_training_split(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(training.review_training_split(spark, root), lake, "gold", "review_splits",
                      "overwrite", ["split"])


def classifier_run(spark: SparkSession, root: str, lake: str, run_id: str | None = None) -> str:
    """Fit the review classifier, store the model under the run id, the scores
    and the evaluation metrics of the run."""
    run_id = run_id or uuid.uuid4().hex
    models = table_location(lake, "gold", "models")
    scored = training.save_classifier(spark, root, f"{models}/{run_id}").persist()
    lake_write(_stamp(scored, run_id), lake, "gold", "classifier_scores", "append", ["run_id"])
    metrics = training.T.evaluate_predictions(scored, training.CLASSIFIER_RUN, "split", "label",
                                              "prediction")
    path = lake_write(_stamp(metrics, run_id), lake, "gold", "classifier_metrics", "append")
    scored.unpersist()
    return path


def review_expectations(spark: SparkSession, root: str, lake: str, run_id: str | None = None) -> str:
    """Append the quality report with its run date, for trend checks."""
    return lake_write(_stamp(quality.review_expectations(spark, root), run_id), lake, "gold",
                      "review_expectations", "append", ["run_date"])


def table_profile(spark: SparkSession, root: str, lake: str, exact: bool = True,
                  run_id: str | None = None) -> str:
    """Append the review table's profile to the catalog tables and expose the
    latest one as the ``review_profile`` view."""
    prof = quality.table_profile_exact(spark, root) if exact else quality.table_profile_approx(spark, root)
    path = lake_write(_stamp(prof.withColumn("table_name", F.lit("reviews")), run_id), lake, "gold",
                      "table_profiles", "append", ["table_name"])
    spark.read.parquet(path).createOrReplaceTempView("review_profile")
    return path


def prompt_assembly(spark: SparkSession, root: str, lake: str) -> str:
    return lake_write(retrieval.prompt_assembly(spark, root), lake, "gold", "prompts", "overwrite")


def finetune_examples(spark: SparkSession, root: str, lake: str) -> str:
    path = table_location(lake, "gold", "finetune_examples")
    write_partitioned(training.finetune_examples(spark, root), path, "overwrite")
    return path
