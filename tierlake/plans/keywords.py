"""The stored keyword index of the silver reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.keyword_index import KeywordIndex
from tierlake.plans.retrieval import TOP_K, question_table
from tierlake.plans.silver import silver_businesses, silver_reviews
from tierlake.sources.tables import Tables


def index_reviews(index: KeywordIndex, reviews: DataFrame, after: str | None = None, until: str | None = None) -> None:
    """Bring the index up to date with the export rows ingested later than ``after``
    and not later than ``until`` (UTC; None: no bound).

    Only reviews with such rows are conformed and indexed again.  One whose current
    version is now rejected leaves the index.
    """
    rows = reviews if until is None else reviews.filter(F.col("ingested_at") <= F.lit(until).cast("timestamp"))
    fresh = rows if after is None else rows.filter(F.col("ingested_at") > F.lit(after).cast("timestamp"))
    ids = fresh.select("review_id").distinct()
    current = silver_reviews(rows if after is None else rows.join(ids, "review_id", "left_semi"))
    index.load(current.select(F.col("review_id").alias("doc_id"), "business_id", "text"),
               ids.select(F.col("review_id").alias("doc_id")))


def review_postings(index: KeywordIndex) -> DataFrame:
    """Every term of every current review, with its count and the review's length."""
    return index.postings().select("term", F.col("doc_id").alias("review_id"), "n_occurrences", "n_terms")


def search_reviews(spark: SparkSession, root: str, index: KeywordIndex, k: int = TOP_K) -> DataFrame:
    """The best ``k`` reviews for each question by BM25, from the stored index."""
    t = Tables(spark, root)
    return index.search(question_table(t), silver_businesses(t.businesses).select("business_id", "city"), k)
