"""Data-quality reports and catalog profiles of the raw review export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import is_blank
from tierlake.functions.time import parse_export_time
from tierlake.operators.aggregates import expectation_report, table_profile
from tierlake.operators.joins import presence_flags
from tierlake.sources.tables import Tables


def review_expectations(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Checked and failed rows per rule over every exported review row."""
    t = Tables(spark, root)
    r = presence_flags(t.reviews, {"business_exists": (t.businesses, "business_id", "business_id")})
    rules = [
        ("user_id_not_null", F.col("user_id").isNotNull()),
        ("stars_in_range", F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)),
        ("date_parses", parse_export_time("date").isNotNull()),
        ("text_not_blank", ~is_blank("text")),
        ("counts_non_negative", (F.col("useful") >= 0) & (F.col("funny") >= 0) & (F.col("cool") >= 0)),
        ("business_exists", F.col("business_exists")),
    ]
    report = expectation_report(r, rules, {"review_id_unique": "review_id"}, threshold)
    return report


def table_profile_exact(spark: SparkSession, root: str) -> DataFrame:
    """Catalog profile of the raw review table with exact distinct counts."""
    return table_profile(Tables(spark, root).reviews, exact=True)


def table_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Cheap catalog profile of the raw review table (HyperLogLog++ distincts)."""
    return table_profile(Tables(spark, root).reviews, exact=False)
