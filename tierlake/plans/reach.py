"""Distinct reviewers per city for any dates, from small stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.sources.lake import write_partitioned

PRECISION = 14  # 2**14 registers: a standard error of 0.8 percent


def store_daily_reach(facts: DataFrame, path: str) -> None:
    """Store one row per city and day: its reviews, and a mergeable sketch of their
    authors, by month."""
    summaries = facts.filter("city is not null").groupBy("review_month", "city", "review_date").agg(
        F.count("*").alias("n_reviews"), F.hll_sketch_agg("user_id", PRECISION).alias("users"))
    write_partitioned(summaries, path, "overwrite", ["review_month"])


def reach_in_ranges(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Reviews and an estimate of their distinct authors per range and city.

    Each range runs from its first date up to, not including, its second.  Sketches of days
    are merged, so someone active on several days counts once.
    """
    spans = F.array(*[F.struct(F.lit(a).cast("date").alias("range_start"), F.lit(b).cast("date").alias("range_end")) for a, b in ranges])
    inside = F.filter(spans, lambda r: (F.col("review_date") >= r["range_start"]) & (F.col("review_date") < r["range_end"]))
    return (summaries.select("city", "n_reviews", "users", F.inline(inside)).groupBy("range_start", "range_end", "city")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users_approx")))
