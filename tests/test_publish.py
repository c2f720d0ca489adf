"""Published tables read back as the jobs' results."""

import os
import tempfile

import pytest
from tierlake.operators.setops import reconcile
from tierlake.plans import marts, publish, silver


@pytest.fixture(scope="module")
def lake():
    return os.path.join(tempfile.mkdtemp(prefix="publish-"), "lake")


@pytest.mark.parametrize("name,job,drop", [
    ("reviews_to_silver", silver.reviews_to_silver, []),
    ("tips_to_silver", silver.tips_to_silver, []),
    ("checkins_to_silver", silver.checkins_to_silver, []),
    ("gold_daily_city_activity", marts.gold_daily_city_activity, []),
    ("review_export_to_bronze", silver.review_export_to_bronze, []),
])
def test_published_tables_round_trip(spark, small_root, lake, name, job, drop):
    path = getattr(publish, name)(spark, small_root, lake)
    want = job(spark, small_root)
    got = spark.read.parquet(path).select(*want.columns)
    assert reconcile(got, want).count() == 0


def test_rejects_go_to_dead_letters(spark, small_root, lake):
    publish.reviews_to_silver(spark, small_root, lake)
    dead = spark.read.parquet(os.path.join(lake, "dlq", "reviews"))
    assert reconcile(dead, silver.review_rejects(spark, small_root)).count() == 0


def test_reports_are_appended_with_their_run(spark, small_root, lake):
    for run in ("r1", "r2"):
        publish.review_expectations(spark, small_root, lake, run)
    rep = spark.read.parquet(os.path.join(lake, "gold", "review_expectations"))
    assert rep.select("run_id").distinct().count() == 2 and rep.count() == 14
    publish.table_profile(spark, small_root, lake, run_id="p1")
    assert spark.table("review_profile").filter("run_id = 'p1'").count() == 10
