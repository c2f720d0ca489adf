"""Gold marts and analytical tables built from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import split_list, strip_ws, words
from tierlake.operators.aggregates import entity_summary, pivot_counts
from tierlake.operators.joins import enrich_fact, presence_flags
from tierlake.operators.ranking import top_n
from tierlake.operators.windows import rolling_features, trend_metrics
from tierlake.plans.silver import (silver_businesses, silver_checkins, silver_reviewers,
                                   silver_reviews, silver_tips)
from tierlake.session import scratch_path
from tierlake.sources.lake import mart_export, read_export, refresh_day_partitions, write_partitioned
from tierlake.sources.tables import Tables

GOLD_COLUMNS = ["review_date", "city", "n_reviews", "n_users", "avg_stars", "n_five_star"]


def reviews_with_city(reviews: DataFrame, businesses: DataFrame, how: str = "left") -> DataFrame:
    """Silver reviews with their business's conformed city.

    ``how='left'`` keeps reviews of unknown businesses with a null city;
    ``how='inner'`` keeps only reviews whose business exists.
    """
    return enrich_fact(silver_reviews(reviews), silver_businesses(businesses),
                       "business_id", ["city"], how)


# ---------------------------------------------------------------- daily activity

def daily_city_activity(reviews_city: DataFrame) -> DataFrame:
    """Reviews, distinct reviewers, mean rating and five-star count per day and city."""
    return (reviews_city.groupBy("review_date", "city")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.avg("stars").alias("avg_stars"),
                 F.count_if(F.col("stars") == 5).alias("n_five_star")))


def gold_daily_city_activity(spark: SparkSession, root: str) -> DataFrame:
    """Flagship gold mart: daily review activity per city.

    Orphan reviews form a null-city group; city case and padding never split
    a group because the silver city is trimmed and lower-cased.
    """
    t = Tables(spark, root)
    return daily_city_activity(reviews_with_city(t.reviews, t.businesses)).select(*GOLD_COLUMNS)


def table_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the daily city mart, newest day first, then city
    (nulls last): a quick look without scanning the mart on the driver."""
    gold = gold_daily_city_activity(spark, root)
    return gold.orderBy(F.col("review_date").desc(), F.col("city").asc_nulls_last()).limit(n)


# ---------------------------------------------------------------- per-entity marts

def reviewer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-reviewer volume, rating habits, reach and active span."""
    t = Tables(spark, root)
    r = reviews_with_city(t.reviews, t.businesses)
    return (r.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("stars").alias("avg_stars"),
                 F.count_distinct("business_id").alias("n_businesses"),
                 F.count_distinct("city").alias("n_cities"),
                 F.min("review_ts").alias("first_review_ts"),
                 F.max("review_ts").alias("last_review_ts"),
                 (F.count_if(F.col("stars") == 5) / F.count(F.lit(1))).alias("share_five_star")))


def business_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-business rating statistics and activity span, orphans included."""
    s = entity_summary(silver_reviews(Tables(spark, root).reviews),
                       "business_id", "stars", "review_ts", distinct="user_id")
    return s.select("business_id", F.col("n").alias("n_reviews"),
                    F.col("n_distinct").alias("n_users"),
                    F.col("mean").alias("avg_stars"), F.col("stddev").alias("stddev_stars"),
                    F.col("median").alias("median_stars"),
                    F.col("first_ts").alias("first_review_ts"),
                    F.col("last_ts").alias("last_review_ts"))


def city_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly reviews per city against the same month a year earlier."""
    t = Tables(spark, root)
    monthly = (reviews_with_city(t.reviews, t.businesses, "inner")
               .groupBy("city", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_reviews")))
    earlier = monthly.select("city", F.add_months("month", 12).alias("month"),
                             F.col("n_reviews").alias("n_reviews_prev_year"))
    out = monthly.join(earlier, ["city", "month"], "left")
    prev = F.coalesce(F.col("n_reviews_prev_year"), F.lit(0)).cast("bigint")
    return out.select("city", "month", "n_reviews", prev.alias("n_reviews_prev_year"),
                      F.when(prev > 0, F.col("n_reviews") / prev - 1).alias("growth"))


def review_enrich_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Each silver review widened with business and reviewer attributes."""
    t = Tables(spark, root)
    biz = silver_businesses(t.businesses).select(
        "business_id", F.col("name").alias("business_name"), "city", "state", "categories")
    usr = silver_reviewers(t.reviewers).select(
        "user_id", F.col("name").alias("reviewer_name"), "member_since", "fans")
    r = silver_reviews(t.reviews)
    out = enrich_fact(enrich_fact(r, biz, "business_id",
                                  ["business_name", "city", "state", "categories"]),
                      usr, "user_id", ["reviewer_name", "member_since", "fans"])
    return out.select("review_id", "business_id", "user_id", "stars", "review_date",
                      "business_name", "city", "state", "categories",
                      "reviewer_name", "member_since", "fans")


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Silver reviews pointing at a business or reviewer missing from the exports."""
    t = Tables(spark, root)
    flagged = presence_flags(silver_reviews(t.reviews).select("review_id", "business_id", "user_id"), {
        "has_business": (t.businesses, "business_id", "business_id"),
        "has_user": (t.reviewers, "user_id", "user_id")})
    return (flagged.filter(~F.col("has_business") | ~F.col("has_user"))
                   .select("review_id", "business_id", "user_id",
                           (~F.col("has_business")).alias("missing_business"),
                           (~F.col("has_user")).alias("missing_user")))


# ---------------------------------------------------------------- cross-tabs and rollups

def city_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Review counts and mean stars by (city, category), by city and overall.

    One pass: each review is replicated once per category of its business plus
    once for its city and once for the total, then aggregated once.  A review
    counts once per level however many categories its business lists.
    """
    t = Tables(spark, root)
    biz = silver_businesses(t.businesses).select("business_id", "city", "categories")
    r = silver_reviews(t.reviews).select("business_id", "stars").join(biz, "business_id")
    key = "struct<level:string,city:string,category:string>"
    per_category = F.transform("categories", lambda c: F.struct(
        F.lit("city_category").alias("level"), F.col("city").alias("city"), c.alias("category")))
    city_key = F.struct(F.lit("city").alias("level"), F.col("city").alias("city"),
                        F.lit(None).cast("string").alias("category"))
    all_key = F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("city"),
                       F.lit(None).cast("string").alias("category"))
    keys = F.concat(per_category.cast(f"array<{key}>"),
                    F.array(city_key, all_key).cast(f"array<{key}>"))
    return (r.select("stars", F.explode(keys).alias("k"))
             .groupBy(F.col("k.level").alias("level"), F.col("k.city").alias("city"),
                      F.col("k.category").alias("category"))
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))


def star_distribution_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Review counts by star rating for each city, with the five-star share."""
    t = Tables(spark, root)
    r = reviews_with_city(t.reviews, t.businesses, "inner")
    p = pivot_counts(r, ["city"], F.col("stars"), [1, 2, 3, 4, 5], "n_")
    total = sum((F.col(f"n_{k}") for k in range(1, 6)), F.lit(0))
    return (p.withColumn("n_total", total.cast("bigint"))
             .withColumn("share_5", F.col("n_5") / F.col("n_total")))


def checkin_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Weekday (1 Monday .. 7 Sunday) by UTC hour counts of all check-ins."""
    c = silver_checkins(Tables(spark, root).checkins)
    hours = list(range(24))
    counts = (c.select((F.weekday("checkin_ts") + 1).alias("weekday"),
                       F.hour("checkin_ts").alias("hour"))
               .groupBy("weekday").agg(*[
                   F.count_if(F.col("hour") == h).alias(f"h{h:02d}") for h in hours]))
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return days.join(counts, "weekday", "left").select(
        "weekday", *[F.coalesce(F.col(f"h{h:02d}"), F.lit(0)).cast("bigint").alias(f"h{h:02d}")
                     for h in hours])


# ---------------------------------------------------------------- trends and leaderboards

def business_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rating per business with change, running total and 3-month mean."""
    monthly = (silver_reviews(Tables(spark, root).reviews)
               .groupBy("business_id", F.trunc("review_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))
    t = trend_metrics(monthly, ["business_id"], "month", "avg_stars", "n_reviews", n=3)
    return t.select("business_id", "month", "n_reviews", "avg_stars", "change_from_prev",
                    F.col("running_total").cast("bigint").alias("running_reviews"),
                    F.col("moving_avg").alias("moving_avg_3"))


def top_businesses_per_city(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most reviewed businesses of each city."""
    t = Tables(spark, root)
    stats = (silver_reviews(t.reviews).groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))
    biz = silver_businesses(t.businesses).select("business_id", "name", "city")
    ranked = top_n(stats.join(biz, "business_id"),
                   [F.col("n_reviews").desc(), F.col("avg_stars").desc(), F.col("business_id")],
                   n, per=["city"])
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "business_id", "name",
                         "n_reviews", "avg_stars")


# ---------------------------------------------------------------- engagement and reconciliation

def business_engagement_mart(spark: SparkSession, root: str) -> DataFrame:
    """One engagement row per business across reviews, tips and check-ins.

    The three activity tables are stacked and aggregated in a single shuffle on
    ``business_id`` (with map-side partial aggregation, so the hot business
    costs one row per task), then joined to the business dimension.
    """
    t = Tables(spark, root)
    activity = (silver_reviews(t.reviews)
                .select("business_id", F.lit("review").alias("kind"),
                        F.col("review_ts").alias("ts"), "stars")
                .unionByName(silver_tips(t.tips).select(
                    "business_id", F.lit("tip").alias("kind"), F.col("tip_ts").alias("ts"),
                    F.lit(None).cast("int").alias("stars")))
                .unionByName(silver_checkins(t.checkins).select(
                    "business_id", F.lit("checkin").alias("kind"),
                    F.col("checkin_ts").alias("ts"), F.lit(None).cast("int").alias("stars"))))
    agg = activity.groupBy("business_id").agg(
        F.count_if(F.col("kind") == "review").alias("n_reviews"),
        F.count_if(F.col("kind") == "tip").alias("n_tips"),
        F.count_if(F.col("kind") == "checkin").alias("n_checkins"),
        F.avg("stars").alias("avg_stars"),
        F.max("ts").alias("last_activity_ts"))
    biz = silver_businesses(t.businesses).select("business_id", "city")
    out = biz.join(agg, "business_id", "left")
    return out.select("business_id", "city", _zero("n_reviews"), _zero("n_tips"),
                      _zero("n_checkins"), "avg_stars", "last_activity_ts")


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def business_stats_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Displayed rating and review count against those computed from silver."""
    t = Tables(spark, root)
    stats = (silver_reviews(t.reviews).groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("computed_count"), F.avg("stars").alias("mean")))
    out = t.businesses.select("business_id", F.col("review_count").alias("stated_count"),
                              F.col("stars").alias("stated_stars")).join(stats, "business_id", "left")
    computed_stars = F.floor(F.col("mean") * 2 + 0.5) / 2
    return out.select(
        "business_id", "stated_count",
        F.coalesce(F.col("computed_count"), F.lit(0)).alias("computed_count"),
        "stated_stars", computed_stars.alias("computed_stars"),
        (F.col("stated_count") == F.coalesce(F.col("computed_count"), F.lit(0))).alias("count_matches"),
        F.coalesce(F.col("stated_stars") == computed_stars, F.lit(False)).alias("stars_match"))


# ---------------------------------------------------------------- reviewer analytics

def elite_review_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each city's yearly reviews written by that year's elite reviewers."""
    t = Tables(spark, root)
    r = reviews_with_city(t.reviews, t.businesses, "inner").withColumn("year", F.year("review_ts"))
    elite = silver_reviewers(t.reviewers).select("user_id", "elite_years")
    r = enrich_fact(r, elite, "user_id", ["elite_years"])
    is_elite = F.coalesce(F.array_contains("elite_years", F.col("year")), F.lit(False))
    return (r.groupBy("city", F.col("year").cast("int").alias("year"))
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(is_elite).alias("n_elite_reviews"))
             .withColumn("elite_share", F.col("n_elite_reviews") / F.col("n_reviews")))


def reviewer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer activity by year joined (cohort) and year active."""
    t = Tables(spark, root)
    members = (silver_reviewers(t.reviewers).filter(F.col("member_since").isNotNull())
               .select("user_id", F.year("member_since").cast("int").alias("cohort_year")))
    sizes = members.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (silver_reviews(t.reviews).select("user_id", F.year("review_ts").cast("int").alias("activity_year"))
              .join(members, "user_id")
              .groupBy("cohort_year", "activity_year")
              .agg(F.count_distinct("user_id").alias("n_active_users"),
                   F.count(F.lit(1)).alias("n_reviews")))
    return active.join(sizes, "cohort_year").select(
        "cohort_year", "activity_year", "n_active_users", "n_reviews", "cohort_size")


def mutual_friendships(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of reviewers who list each other as friends.

    Each listed friendship becomes an edge keyed by its unordered pair and
    marked with its direction; a pair is mutual when both directions occur.
    One aggregation on the pair, no self-join, so long friend lists cost
    linear work.
    """
    edges = (Tables(spark, root).reviewers
             .select("user_id", F.explode(F.array_distinct("friends")).alias("friend"))
             .filter(F.col("friend") != F.col("user_id")))
    a = F.least("user_id", "friend")
    b = F.greatest("user_id", "friend")
    return (edges.select(a.alias("user_a"), b.alias("user_b"),
                         (F.col("user_id") == a).alias("forward"))
                 .groupBy("user_a", "user_b")
                 .agg(F.count_distinct("forward").alias("directions"))
                 .filter(F.col("directions") == 2)
                 .select("user_a", "user_b"))


# ---------------------------------------------------------------- approximate marts

def approx_distinct_reviewers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact review count and HyperLogLog++ estimate of distinct reviewers per business."""
    r = silver_reviews(Tables(spark, root).reviews)
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))


def approx_review_length_quantiles(spark: SparkSession, root: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile review length (words) per city.

    ``percentile_approx`` keeps a bounded sketch per group, so a city with a
    third of all reviews still aggregates in fixed memory.
    """
    t = Tables(spark, root)
    r = reviews_with_city(t.reviews, t.businesses, "inner").withColumn(
        "n_words", F.size(words("text")))
    q = F.percentile_approx("n_words", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("city").agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("q"))
             .select("city", "n_reviews",
                     F.col("q")[0].cast("int").alias("p50_words"),
                     F.col("q")[1].cast("int").alias("p90_words"),
                     F.col("q")[2].cast("int").alias("p99_words")))


def review_text_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Review texts posted by two or more reviews, ignoring case and edge white space."""
    r = silver_reviews(Tables(spark, root).reviews)
    norm = F.lower(strip_ws("text"))
    return (r.select("review_id", "user_id", "business_id", F.sha2(norm, 256).alias("text_sha256"))
             .groupBy("text_sha256")
             .agg(F.count(F.lit(1)).alias("n_reviews"),
                  F.count_distinct("user_id").alias("n_users"),
                  F.count_distinct("business_id").alias("n_businesses"),
                  F.array_sort(F.collect_list("review_id")).alias("review_ids"))
             .filter(F.col("n_reviews") >= 2))


# ---------------------------------------------------------------- business dimension views

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def business_hours_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per open weekday with opening minutes; businesses without hours
    keep one row of nulls."""
    b = Tables(spark, root).businesses
    days = F.array(*[F.struct(F.lit(i + 1).alias("weekday"), F.col(f"hours.{d}").alias("span"))
                     for i, d in enumerate(WEEKDAYS)])
    open_days = F.filter(days, lambda x: x["span"].isNotNull())
    e = b.select("business_id", F.explode_outer(open_days).alias("d"))
    pat = r"^\s*(\d+):(\d+)\s*-\s*(\d+):(\d+)\s*$"
    def part(i: int):
        return F.regexp_extract("d.span", pat, i).try_cast("int")
    open_m = part(1) * 60 + part(2)
    close_raw = part(3) * 60 + part(4)
    close_m = F.when(close_raw <= open_m, close_raw + 1440).otherwise(close_raw)
    return e.select("business_id", F.col("d.weekday").cast("int").alias("weekday"),
                    open_m.cast("int").alias("open_minute"), close_m.cast("int").alias("close_minute"),
                    ((close_m - open_m) == 1440).alias("all_day"))


def business_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per business and category, in listed order; none gives a null row."""
    b = Tables(spark, root).businesses
    return (b.select("business_id", F.posexplode_outer(split_list("categories")).alias("pos", "category"))
             .select("business_id", (F.col("pos") + 1).cast("int").alias("position"), "category"))


# ---------------------------------------------------------------- publishing

def publish_gold_daily(spark: SparkSession, gold: DataFrame, path: str) -> None:
    """Write the daily city mart partitioned by ``review_date``."""
    write_partitioned(gold, path, "overwrite", ["review_date"])


def store_review_facts(reviews: DataFrame, businesses: DataFrame, path: str) -> None:
    """Store what city marts need of each silver review, without its text, by month."""
    facts = reviews_with_city(reviews, businesses).select(
        "user_id", "stars", "city", "review_date", F.trunc("review_date", "month").alias("review_month"))
    write_partitioned(facts, path, "overwrite", ["review_month"])


def read_review_facts(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored facts, of all days or of those in ``[start, end)``; only their months are read."""
    facts = spark.read.parquet(path)
    if start is not None:
        first, last = (F.lit(day).cast("date") for day in (start, end))
        facts = facts.filter((F.col("review_month") >= F.trunc(first, "month")) & (F.col("review_month") <= last)
                             & (F.col("review_date") >= first) & (F.col("review_date") < last))
    return facts


def refresh_daily_city_activity(spark: SparkSession, facts: str, path: str, start: str, end: str) -> None:
    """Rebuild the mart's days in ``[start, end)`` from the stored facts at ``facts`` as they
    are now, so late reviews of those days count."""
    gold = daily_city_activity(read_review_facts(spark, facts, start, end)).select(*GOLD_COLUMNS)
    refresh_day_partitions(spark, gold, path, "review_date", start, end)


def gold_mart_export(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily city mart as files sorted by day then city (nulls
    first), replacing the previous export, and return what was published."""
    path = scratch_path(spark, "gold_mart_export")
    mart_export(gold_daily_city_activity(spark, root), path,
                [F.col("review_date").asc(), F.col("city").asc_nulls_first()])
    return read_export(spark, path)


def reviewer_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 30-day and 365-day review activity of each review's author,
    counting only reviews strictly before the review's time."""
    r = silver_reviews(Tables(spark, root).reviews).select("review_id", "user_id", "review_ts", "stars")
    f = rolling_features(r, ["user_id"], "review_ts", "stars",
                         {"30d": 30 * 86_400, "365d": 365 * 86_400})
    return f.select("review_id", "user_id", "review_ts",
                    F.col("n_30d").alias("n_reviews_30d"), F.col("avg_30d").alias("avg_stars_30d"),
                    F.col("n_365d").alias("n_reviews_365d"), F.col("avg_365d").alias("avg_stars_365d"))
