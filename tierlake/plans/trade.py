"""Tables for business owners: who competes nearby, and what customers say of a trade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import terms
from tierlake.operators.nearby import nearby_pairs
from tierlake.operators.ranking import top_n
from tierlake.plans.silver import silver_businesses, silver_reviews
from tierlake.sources.tables import Tables


def local_competitors(spark: SparkSession, root: str, radius_km: float = 5.0) -> DataFrame:
    """For each open business, the open ones that share a category within ``radius_km``:
    how many, how near, and its place among them by mean stars.

    Businesses without a valid position are left out.  A business without reviews has
    no place of its own and never counts as better.
    """
    t = Tables(spark, root)
    stars = silver_reviews(t.reviews).groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))
    places = (silver_businesses(t.businesses)
              .filter(F.col("is_open") & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
              .join(stars, "business_id", "left")
              .select(F.col("business_id").alias("id"), "latitude", "longitude", "categories", "avg_stars"))
    rivals = (nearby_pairs(places, "categories", radius_km).groupBy(F.col("place.id").alias("id"))
              .agg(F.count("*").alias("n"), F.min("km").alias("nearest_km"),
                   F.count_if(F.col("other.avg_stars") > F.col("place.avg_stars")).alias("better")))
    return places.join(rivals, "id", "left").select(
        F.col("id").alias("business_id"), F.coalesce("n", F.lit(0)).alias("n_competitors"), "nearest_km", "avg_stars",
        F.when(F.col("avg_stars").isNotNull(), F.coalesce("better", F.lit(0)) + 1).alias("local_rank"))


def contrast(n_good: Column, n_bad: Column, good: Column, bad: Column) -> Column:
    """How surely a term is more frequent in good texts (above 0) or bad ones (below 0):
    the log ratio of its smoothed shares over that ratio's standard error."""
    ratio = F.log(((n_good + 1) / (good + 2)) / ((n_bad + 1) / (bad + 2)))
    return F.round(ratio / F.sqrt(1 / (n_good + 1) + 1 / (n_bad + 1)), 6)


def category_praise_complaints(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` terms of each category that most set reviews of 4 and 5 stars apart from
    those of 1 and 2 (praise), and the ``n`` that do the opposite (complaints).

    Terms are counted by business before businesses spread over their categories, so
    texts never repeat for each category.
    """
    t = Tables(spark, root)
    reviews = (silver_reviews(t.reviews).filter("stars <> 3")
               .select("business_id", (F.col("stars") >= 4).alias("good"), F.array_distinct(terms("text")).alias("terms")))
    categories = silver_businesses(t.businesses).select("business_id", F.explode("categories").alias("category"))
    tally = [F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad")]

    def by_category(counts: DataFrame, *keys: str) -> DataFrame:
        return (counts.join(categories, "business_id").groupBy("category", *keys)
                      .agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad")))

    # Terms move before they are counted: few repeat within a task, and counting them there
    # would hold every term of its texts in memory.
    used = by_category(reviews.select("business_id", "good", F.explode("terms").alias("term"))
                              .repartition("business_id", "term").groupBy("business_id", "term").agg(*tally), "term")
    totals = by_category(reviews.groupBy("business_id").agg(*tally)).select(
        "category", F.col("n_good").alias("good"), F.col("n_bad").alias("bad"))
    scored = (used.join(totals, "category")
                  .withColumn("score", contrast(*[F.col(c) for c in ("n_good", "n_bad", "good", "bad")]))
                  .filter("score <> 0").withColumn("kind", F.when(F.col("score") > 0, "praise").otherwise("complaint")))
    best = top_n(scored, [F.abs("score").desc(), F.col("term")], n, per=["category", "kind"])
    return best.select("category", "kind", F.col("rank").cast("int").alias("rank"), "term", "n_good", "n_bad", "score")
