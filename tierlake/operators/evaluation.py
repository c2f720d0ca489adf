"""Measures of ranked lists against graded relevance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.ranking import top_n


def ranking_quality(rankings: dict[str, DataFrame], gains: DataFrame, k: int = 5) -> DataFrame:
    """Mean recall, reciprocal rank and discounted gain of each ranking's first ``k``.

    ``rankings``: ``question_id, rank, review_id`` by name.  ``gains``: one positive ``gain`` per
    ``question_id, review_id``.  Questions with a gain count, also where a ranking returns
    nothing for them; without any, the means are null.  Returns one row per ranking.
    """
    discounted = F.sum(F.col("gain") / F.log2(F.col("rank") + 1))
    best = (top_n(gains, [F.col("gain").desc(), F.col("review_id")], k, per=["question_id"])
            .groupBy("question_id").agg(discounted.alias("ideal")))
    wanted = gains.groupBy("question_id").agg(F.count("*").alias("wanted")).join(best, "question_id")
    stacked = reduce(DataFrame.unionByName, [df.select("question_id", "review_id", "rank", F.lit(name).alias("method"))
                                             for name, df in rankings.items()])
    found = (stacked.filter(F.col("rank") <= k).join(gains, ["question_id", "review_id"])
             .groupBy("method", "question_id").agg(F.count("*").alias("hits"), F.min("rank").alias("first"), discounted.alias("dcg")))
    names = F.explode(F.array(*[F.lit(name) for name in rankings])).alias("method")
    scores = wanted.select("*", names).join(found, ["method", "question_id"], "left").groupBy("method").agg(
        F.count("*").alias("n_questions"),
        F.avg(F.coalesce(F.col("hits") / F.col("wanted"), F.lit(0.0))).alias(f"recall_at_{k}"),
        F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias(f"mrr_at_{k}"),
        F.avg(F.coalesce(F.col("dcg") / F.col("ideal"), F.lit(0.0))).alias(f"ndcg_at_{k}"))
    every = gains.sparkSession.range(1).select(names)
    return every.join(scores, "method", "left").fillna(0, ["n_questions"])
