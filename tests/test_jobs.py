"""Jobs without a single fixed answer, checked by their laws: brute force,
round trips, held-out accuracy and error bounds."""

import datetime as dt
import json
import math
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tierlake.operators.setops import reconcile
from tierlake.plans import marts, quality, silver
from tierlake.sources.lake import mart_export, read_export, refresh_day_partitions
from tierlake.sources.tables import Tables


def test_approximate_marts_within_bounds(spark, root):
    approx = marts.approx_distinct_reviewers(spark, root)
    exact = silver.reviews_to_silver(spark, root).groupBy("business_id").agg(
        F.count_distinct("user_id").alias("exact"))
    bad = approx.join(exact, "business_id").filter(
        F.abs(F.col("n_users_approx") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0
    prof = {r.column_name: r for r in quality.table_profile_approx(spark, root).collect()}
    exact_prof = {r.column_name: r for r in quality.table_profile_exact(spark, root).collect()}
    for c, r in exact_prof.items():
        assert abs(prof[c].n_distinct - r.n_distinct) <= 0.05 * r.n_distinct
        assert (prof[c].n_rows, prof[c].n_nulls, prof[c].min_value) == (r.n_rows, r.n_nulls, r.min_value)


def test_length_quantiles_within_rank_bound(spark, root):
    q = {r.city: r for r in marts.approx_review_length_quantiles(spark, root).collect()}
    t = Tables(spark, root)
    words = (marts.reviews_with_city(t.reviews, t.businesses, "inner")
             .select("city", F.size(F.split(F.trim("text"), r"\s+")).alias("n")).collect())
    by = {}
    for r in words:
        by.setdefault(r.city, []).append(r.n)
    for city, lens in by.items():
        lens.sort()
        n = len(lens)
        for p, got in ((0.5, q[city].p50_words), (0.9, q[city].p90_words), (0.99, q[city].p99_words)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(lens) if x == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_mart_export_is_sorted_and_whole(spark, root):
    gold = marts.gold_daily_city_activity(spark, root)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "gold")
    mart_export(gold, path, [F.col("review_date"), F.col("city").asc_nulls_first()], n_files=4)
    back = read_export(spark, path)
    assert reconcile(back, gold).count() == 0
    keys = []
    for name in sorted(f for f in os.listdir(path) if f.endswith(".parquet")):
        table = pq.read_table(os.path.join(path, name), columns=["review_date", "city"]).to_pylist()
        keys += [(r["review_date"], r["city"] is not None, r["city"] or "") for r in table]
    assert len(keys) == gold.count() and keys == sorted(keys)


def test_daily_refresh_reruns_and_clears_empty_days(spark):
    d = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    old = spark.createDataFrame([(x, "c", 1) for x in d], "day date, city string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    refresh_day_partitions(spark, old, path, "day", "2024-01-01", "2024-01-07")
    new = old.filter(F.col("day") != d[2]).withColumn("n", F.lit(2))
    for _ in range(2):
        refresh_day_partitions(spark, new, path, "day", "2024-01-02", "2024-01-05")
    got = {(r.day, r.n) for r in spark.read.parquet(path).collect()}
    assert got == {(d[0], 1), (d[1], 2), (d[3], 2), (d[4], 1), (d[5], 1)}


def test_wider_refresh_gives_the_same_overlapping_days(spark):
    d = [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(10)]
    rows = spark.createDataFrame([(x, "c", i) for i, x in enumerate(d)], "day date, city string, n int")
    narrow = os.path.join(tempfile.mkdtemp(prefix="narrow-"), "t")
    wide = os.path.join(tempfile.mkdtemp(prefix="wide-"), "t")
    refresh_day_partitions(spark, rows, narrow, "day", "2024-02-03", "2024-02-06")
    refresh_day_partitions(spark, rows, wide, "day", "2024-02-01", "2024-02-11")
    overlap = "day >= '2024-02-03' AND day < '2024-02-06'"
    assert reconcile(spark.read.parquet(narrow), spark.read.parquet(wide).filter(overlap)).count() == 0
    assert spark.read.parquet(narrow).count() == 3 and spark.read.parquet(wide).count() == 10
