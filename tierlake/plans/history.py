"""Business history: current state, past versions and type-2 dimension from
the business store's change log, and joins of reviews to that history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import strip_ws
from tierlake.operators.history import (as_of_join, latest_per_key, live_rows, merge_upsert,
                                        scd2_apply, scd2_build)
from tierlake.plans.silver import silver_reviews
from tierlake.sources.tables import Tables

KEY = ["business_id"]
TRACKED = ["name", "city", "categories", "is_open", "stars"]
STATE_COLUMNS = ["business_id", "name", "city", "categories", "is_open", "stars", "changed_at", "seq"]
DIM_COLUMNS = ["business_id", "valid_from", "valid_to", "is_current", "name", "city",
               "categories", "is_open", "stars", "seq"]


def empty_state(changes: DataFrame) -> DataFrame:
    return changes.limit(0)


def business_state(changes: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Merge changes into the business table (with tombstones) and return the
    live rows: highest ``seq`` wins per business, deletes remove it."""
    merged = merge_upsert(empty_state(changes) if target is None else target,
                          changes, KEY, "seq", "op")
    return live_rows(merged, "op").select(*STATE_COLUMNS)


def snapshot_at(changes: DataFrame, version: int) -> DataFrame:
    """The business table as of commit ``version``: the change log replayed up
    to that sequence number.  Reading an old version never touches later ones."""
    return business_state(changes.filter(F.col("seq") <= F.lit(version)))


def business_change_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current silver business table from the whole change log."""
    return business_state(Tables(spark, root).business_changes)


def build_dimension(changes: DataFrame) -> DataFrame:
    """Business type-2 dimension from (a slice of) the change log."""
    return scd2_build(changes, KEY, "changed_at", "seq", "op", TRACKED).select(*DIM_COLUMNS)


def business_scd2_build(spark: SparkSession, root: str) -> DataFrame:
    """Slowly changing business dimension: one row per distinct consecutive state."""
    return build_dimension(Tables(spark, root).business_changes)


def apply_late_batch(dim: DataFrame, log: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of changes, late ones included, into a built dimension;
    only businesses in the batch are rebuilt, from the kept log plus the batch."""
    return scd2_apply(dim, log, batch, KEY, build_dimension).select(*DIM_COLUMNS)


def review_business_version(spark: SparkSession, root: str) -> DataFrame:
    """Each silver review with the business version valid when it was written.

    An as-of join on version start, then a check that the version had not
    ended: a review exactly at a version's end takes the next version.
    """
    t = Tables(spark, root)
    dim = build_dimension(t.business_changes)
    reviews = silver_reviews(t.reviews).select("review_id", "business_id", "review_ts")
    j = as_of_join(reviews, dim, KEY, "review_ts", "valid_from", ["seq"],
                   ["valid_to", "name", "city", "is_open"], prefix="v_")
    live = F.col("v_valid_from").isNotNull() & (
        F.col("v_valid_to").isNull() | (F.col("v_valid_to") > F.col("review_ts")))
    return j.select("review_id", "business_id", "review_ts",
                    F.when(live, F.col("v_valid_from")).alias("version_valid_from"),
                    F.when(live, F.col("v_name")).alias("name"),
                    F.when(live, F.col("v_city")).alias("city"),
                    F.when(live, F.col("v_is_open")).alias("is_open"))


def business_point_in_time_features(spark: SparkSession, root: str,
                                    max_age_days: int = 365) -> DataFrame:
    """Each review with the latest business change known at its time, taken
    whole, or nulls when none is at most ``max_age_days`` old."""
    t = Tables(spark, root)
    changes = latest_per_key(t.business_changes, ["seq"], "seq")
    reviews = silver_reviews(t.reviews).select("review_id", "business_id", "review_ts")
    j = as_of_join(reviews, changes, KEY, "review_ts", "changed_at", ["seq"],
                   ["seq", "op", "stars", "is_open"], prefix="f_")
    fresh = F.col("f_changed_at") >= F.col("review_ts") - F.expr(f"INTERVAL {max_age_days} DAYS")
    return j.select("review_id", "business_id", "review_ts",
                    *[F.when(fresh, F.col(src)).alias(dst) for src, dst in [
                        ("f_changed_at", "feature_ts"), ("f_seq", "feature_seq"), ("f_op", "op"),
                        ("f_stars", "stars"), ("f_is_open", "is_open")]])


def business_export_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The business export against the state derived from the change log."""
    t = Tables(spark, root)
    export = t.businesses.select("business_id", F.lit(True).alias("_e"), "name",
                                 F.lower(strip_ws("city")).alias("city"), "is_open", "stars")
    state = business_state(t.business_changes).select(
        "business_id", F.lit(True).alias("_l"), F.col("name").alias("l_name"),
        F.lower(strip_ws("city")).alias("l_city"), F.col("is_open").alias("l_is_open"),
        F.col("stars").alias("l_stars"))
    j = export.join(state, "business_id", "full")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"l_{c}")), F.lit(c))
        for c in ["name", "city", "is_open", "stars"]]))
    both = F.col("_e").isNotNull() & F.col("_l").isNotNull()
    status = (F.when(F.col("_l").isNull(), "export_only")
               .when(F.col("_e").isNull(), "log_only")
               .when(F.size(diffs) == 0, "same").otherwise("differs"))
    return j.select("business_id", status.alias("status"),
                    F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("diff_columns"))
