"""Kept versions of the silver review table, and what changed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.setops import table_changes
from tierlake.plans.silver import silver_reviews
from tierlake.session import path_join
from tierlake.sources.lake import path_exists, table_location


def version_path(lake: str, as_of: str) -> str:
    """Folder of the version that holds everything landed up to a time."""
    return path_join(table_location(lake, "silver", "review_versions"), "as_of=" + as_of.replace(" ", "T").replace(":", ""))


def keep_review_version(spark: SparkSession, reviews: DataFrame, lake: str, as_of: str) -> DataFrame:
    """Silver reviews as they stood at a UTC time, stored once and read from then on."""
    path = version_path(lake, as_of)
    if not path_exists(spark, path_join(path, "_SUCCESS")):
        landed = reviews.filter(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
        silver_reviews(landed).write.parquet(path)
    return spark.read.parquet(path)


def review_changes(spark: SparkSession, reviews: DataFrame, lake: str, earlier: str, later: str) -> DataFrame:
    """Reviews added, changed or removed between two times; both versions stay readable."""
    before, after = (keep_review_version(spark, reviews, lake, time) for time in (earlier, later))
    return table_changes(before, after, "review_id")
