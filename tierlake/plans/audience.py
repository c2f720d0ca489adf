"""Tables about who reviews what, and when businesses can be visited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions.text import strip_ws
from tierlake.operators.ranking import top_n
from tierlake.operators.setops import union_evolving
from tierlake.plans.marts import business_hours_flatten
from tierlake.plans.silver import silver_businesses, silver_checkins, silver_reviewers, silver_reviews, silver_tips
from tierlake.sources.tables import Tables

WEEK_HOURS = 7 * 24


def shared_members(pairs: DataFrame, item: str, member: str, block: int = 200) -> DataFrame:
    """``item, other, n_shared``: how many members two items share, for all pairs of
    items that share any, in both directions.

    ``pairs`` lists distinct items and members.  The items of one member are cut into
    blocks of about ``block``, and each two blocks meet by themselves, so that the many
    pairs of a very active member spread over many tasks.  Each pair is counted in one
    direction, and moves before it is counted: few repeat within a task, and counting them
    there would hold all of its pairs in memory.
    """
    blocks = pairs.groupBy(member).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = pairs.join(blocks, member).withColumn("own", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select(member, item, F.col("own").alias("x"), every.alias("y"))
    right = dealt.select(member, F.col(item).alias("other"), every.alias("x"), F.col("own").alias("y"))
    counts = (left.join(right, [member, "x", "y"]).filter(F.col(item) < F.col("other")).select(item, "other")
                  .repartition(item, "other").groupBy(item, "other").agg(F.count("*").alias("n_shared")))
    ways = F.array(*[F.struct(F.col(a).alias(item), F.col(b).alias("other")) for a, b in ((item, "other"), ("other", item))])
    return counts.select(F.inline(ways), "n_shared")


def related_businesses(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` businesses that share the most reviewers with each business."""
    t = Tables(spark, root)
    pairs = (silver_reviews(t.reviews).select("business_id", "user_id").distinct()
             .join(t.businesses.select("business_id"), "business_id", "left_semi"))
    shared = shared_members(pairs, "business_id", "user_id")
    return top_n(shared, [F.col("n_shared").desc(), F.col("other")], n, per=["business_id"]).select(
        "business_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("related_business_id"),
        F.col("n_shared").alias("n_shared_reviewers"))


def reviewer_churn(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers active in one year and silent the next, per year of joining.  The latest
    active year is left out, because the year after it isn't known yet."""
    t = Tables(spark, root)
    joined = (silver_reviewers(t.reviewers).filter("member_since is not null")
              .select("user_id", F.year("member_since").alias("cohort_year")))
    years = (silver_reviews(t.reviews).select("user_id", F.year("review_ts").alias("activity_year")).distinct()
             .join(joined, "user_id"))
    following = F.lead("activity_year").over(Window.partitionBy("user_id").orderBy("activity_year"))
    churned = F.coalesce(following != F.col("activity_year") + 1, F.lit(True))
    counts = (years.withColumn("churned", churned).groupBy("cohort_year", "activity_year")
                   .agg(F.count("*").alias("n_active"), F.count_if("churned").alias("n_churned")))
    latest = counts.agg(F.max("activity_year").alias("latest"))
    return (counts.join(F.broadcast(latest), F.col("activity_year") < F.col("latest")).drop("latest")
                  .withColumn("churn_rate", F.col("n_churned") / F.col("n_active")))


def tip_text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Tip texts that several tips share, apart from case and surrounding white space."""
    tips = silver_tips(Tables(spark, root).tips)
    return (tips.select(F.lower(strip_ws("text")).alias("text"), "user_id", "business_id").filter("text <> ''")
                .groupBy("text").agg(F.count("*").alias("n_tips"), F.count_distinct("user_id").alias("n_users"),
                                     F.count_distinct("business_id").alias("n_businesses"))
                .filter("n_tips >= 2"))


def business_open_hours_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each city and hour of the week, how many of its businesses are open then.

    Opening times are laid on one weekly clock, on which Sunday night runs into Monday;
    an hour that two days' times cover counts once.
    """
    places = silver_businesses(Tables(spark, root).businesses).filter("is_open").select("business_id", "city")
    first = F.ceil(F.col("open_minute") / 60).cast("int")
    last = F.ceil(F.col("close_minute") / 60).cast("int") - 1
    hours = F.when(last >= first, F.sequence(first, last))
    open_hours = (business_hours_flatten(spark, root).select("business_id", "weekday", F.explode(hours).alias("hour"))
                  .select("business_id", ((F.col("weekday") - 1) * 24 + F.col("hour")).alias("hour"))
                  .select("business_id", (F.col("hour") % WEEK_HOURS).alias("hour")).distinct())
    counts = places.join(open_hours, "business_id").groupBy("city", "hour").agg(F.count("*").alias("n_open"))
    clock = (places.groupBy("city").agg(F.count("*").alias("n_businesses"))
                   .select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour")))
    n_open = F.coalesce("n_open", F.lit(0))
    return clock.join(counts, ["city", "hour"], "left").select(
        "city", F.floor(F.col("hour") / 24 + 1).cast("int").alias("weekday"), (F.col("hour") % 24).alias("hour"),
        "n_businesses", n_open.alias("n_open"), (n_open / F.col("n_businesses")).alias("open_share"))


def business_activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, tips and check-ins as one table; columns that a source lacks are null."""
    t = Tables(spark, root)
    kind = lambda df, name, ts: df.withColumnRenamed(ts, "activity_ts").withColumn("activity_type", F.lit(name))
    reviews = silver_reviews(t.reviews).select("business_id", "user_id", "review_ts", "review_id", "stars", "text")
    tips = silver_tips(t.tips).select("business_id", "user_id", "tip_ts", "compliment_count", "text")
    visits = silver_checkins(t.checkins).select("business_id", "checkin_ts")
    rows = union_evolving([kind(reviews, "review", "review_ts"), kind(tips, "tip", "tip_ts"), kind(visits, "checkin", "checkin_ts")])
    return rows.select("activity_type", "business_id", "user_id", "activity_ts", F.to_date("activity_ts").alias("activity_date"),
                       "review_id", "stars", "compliment_count", "text")
