"""Bronze and silver tables of the review platform.

Exports are conformed once here; every mart, feature and retrieval job reads
these silver definitions, so a fix to a rule reaches all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import blank_to_null, is_blank, split_list, strip_edges, strip_ws
from tierlake.functions.time import parse_export_time
from tierlake.operators.dedup import dedup_latest
from tierlake.operators.validate import validate_route
from tierlake.sources.tables import Tables, read_declared

REVIEW_ERRORS = ("user_id_required", "stars_invalid", "date_invalid", "text_required")


# ---------------------------------------------------------------- reviews

def review_export_bronze(reviews: DataFrame) -> DataFrame:
    """Every exported review row, unchanged, plus the UTC load day."""
    return reviews.withColumn("ingest_date", F.to_date("ingested_at"))


# Versions equal in ingested_at, useful and text are rare but possible; these
# columns then decide, so that the choice never depends on task order.
LATEST_TIE_BREAK = ("user_id", "business_id", "stars", "date", "funny", "cool")


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """The current version of each review: greatest ``ingested_at``, then
    highest ``useful``, then greatest text (exact repeats collapse), then
    :data:`LATEST_TIE_BREAK`."""
    return dedup_latest(reviews, ["review_id"], [
        F.col("ingested_at").desc(), F.col("useful").desc(),
        F.col("text").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in LATEST_TIE_BREAK]])


def review_rules(reviews: DataFrame):
    """Named rules a review version must pass to enter silver."""
    return [
        ("user_id_required", F.col("user_id").isNotNull()),
        ("stars_invalid", F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)),
        ("date_invalid", parse_export_time("date").isNotNull()),
        ("text_required", ~is_blank("text")),
    ]


def _non_negative(c: str):
    return F.when(F.col(c) >= 0, F.col(c))


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(silver, rejects)`` from the raw review export.

    An invalid latest version is rejected; it never falls back to an older one.
    """
    latest = latest_review_versions(reviews)
    valid, rejected = validate_route(latest, review_rules(latest))
    review_ts = parse_export_time("date")
    silver = valid.select(
        "review_id", "user_id", "business_id",
        F.col("stars").cast("int").alias("stars"),
        _non_negative("useful").alias("useful"),
        _non_negative("funny").alias("funny"),
        _non_negative("cool").alias("cool"),
        strip_edges("text").alias("text"),
        review_ts.alias("review_ts"),
        F.to_date(review_ts).alias("review_date"),
        "ingested_at")
    rejects = rejected.select("review_id", "user_id", "business_id", "stars", "date",
                              "text", "ingested_at", "errors")
    return silver, rejects


def silver_reviews(reviews: DataFrame) -> DataFrame:
    """One current, valid row per review (see :func:`split_reviews`)."""
    return split_reviews(reviews)[0]


def reviews_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver review table: conformed, validated, one current row per review."""
    return silver_reviews(Tables(spark, root).reviews)


def review_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of reviews whose current version breaks a rule, with every
    broken rule named; together with silver it covers each review once."""
    return split_reviews(Tables(spark, root).reviews)[1]


def review_export_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze review table: the export, read with its declared schema, without
    loss, plus its load day."""
    return review_export_bronze(read_declared(spark, root, "reviews"))


# ---------------------------------------------------------------- businesses

def silver_businesses(businesses: DataFrame) -> DataFrame:
    """Conformed business dimension: clean text, parsed categories, flags."""
    both_zero = (F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)
    return businesses.select(
        "business_id",
        strip_ws("name").alias("name"),
        F.lower(strip_ws("city")).alias("city"),
        "state",
        blank_to_null(strip_ws("address")).alias("address"),
        blank_to_null(strip_ws("postal_code")).alias("postal_code"),
        F.when(~F.coalesce(both_zero, F.lit(False)), F.col("latitude")).alias("latitude"),
        F.when(~F.coalesce(both_zero, F.lit(False)), F.col("longitude")).alias("longitude"),
        "stars", "review_count",
        (F.col("is_open") == 1).alias("is_open"),
        split_list("categories").alias("categories"),
        "attributes", "updated_at")


def businesses_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver business dimension."""
    return silver_businesses(Tables(spark, root).businesses)


# ---------------------------------------------------------------- reviewers

def elite_years(c) -> F.Column:
    """Parse packed elite years.  Entries are trimmed; an entry ``20`` directly
    followed by another ``20`` means 2020 (a year split by a stray comma);
    other four-digit entries are years.  Distinct and ascending."""
    joined = F.concat(F.lit(","), F.array_join(
        F.transform(F.split(F.col(c), ","), lambda x: strip_ws(x)), ","), F.lit(","))
    repaired = F.regexp_replace(joined, r",20,20(?=,)", ",2020")
    years = F.filter(F.split(repaired, ","), lambda x: x.rlike(r"^\d{4}$"))
    parsed = F.array_sort(F.array_distinct(F.transform(years, lambda x: x.cast("int"))))
    return F.coalesce(parsed, F.array().cast("array<int>"))


def silver_reviewers(reviewers: DataFrame) -> DataFrame:
    """Conformed reviewer dimension: join time, elite years, friend count."""
    friends = F.coalesce(F.col("friends"), F.array().cast("array<string>"))
    others = F.filter(friends, lambda x: (x != "") & (x != F.col("user_id")))
    return reviewers.select(
        "user_id",
        blank_to_null(strip_ws("name")).alias("name"),
        parse_export_time("member_since").alias("member_since"),
        "review_count", "average_stars", "useful", "funny", "cool", "fans",
        elite_years("elite").alias("elite_years"),
        F.size(F.array_distinct(others)).cast("int").alias("friend_count"))


def reviewers_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver reviewer dimension."""
    return silver_reviewers(Tables(spark, root).reviewers)


# ---------------------------------------------------------------- tips

def silver_tips(tips: DataFrame) -> DataFrame:
    """Distinct tips with a user and a parseable time; text stripped."""
    ts = parse_export_time("date")
    return (tips.dropDuplicates()
                .filter(F.col("user_id").isNotNull() & ts.isNotNull())
                .select("user_id", "business_id", strip_edges("text").alias("text"),
                        ts.alias("tip_ts"), F.to_date(ts).alias("tip_date"),
                        "compliment_count"))


def tips_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver tip table."""
    return silver_tips(Tables(spark, root).tips)


# ---------------------------------------------------------------- check-ins

def silver_checkins(checkins: DataFrame) -> DataFrame:
    """One row per distinct (business, visit time) from packed lists.

    Rows of the same business combine.  The distinct runs on the pair, so a
    business with thousands of visits spreads over many tasks.
    """
    entry = F.explode(F.split("date", ",")).alias("entry")
    ts = parse_export_time(strip_ws("entry"))
    return (checkins.select("business_id", entry)
                    .select("business_id", ts.alias("checkin_ts"))
                    .filter(F.col("checkin_ts").isNotNull())
                    .distinct()
                    .withColumn("checkin_date", F.to_date("checkin_ts")))


def checkins_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver check-in table."""
    return silver_checkins(Tables(spark, root).checkins)
