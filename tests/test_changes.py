"""Table versions and erasure.  All rows are made up for the tests."""

import os

from tierlake.operators.setops import apply_changes, table_changes
from tierlake.plans.erasure import KEYS, erase_reviewers, personal_table, store_personal_tables
from tierlake.sources.tables import Tables


def test_changes_lead_from_one_version_to_the_next(spark):
    schema = "id string, a int, text string"
    before = spark.createDataFrame([("x", 1, None), ("y", 2, "b"), ("z", None, "c"), ("w", 4, "")], schema)
    after = spark.createDataFrame([("x", 1, None), ("y", 2, None), ("z", 0, "c"), ("v", 5, "e")], schema)
    changes = table_changes(before, after, "id")
    assert {(r["id"], r["change"]) for r in changes.collect()} == {("y", "changed"), ("z", "changed"), ("v", "added"), ("w", "removed")}
    assert sorted(map(str, apply_changes(before, changes, "id").collect())) == sorted(map(str, after.collect()))
    assert table_changes(after, after, "id").count() == 0


def files(folder):
    return {os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns
            for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_erased_reviewers_are_gone_from_all_tables(spark, small_root, tmp_path):
    t, lake = Tables(spark, small_root), str(tmp_path)
    store_personal_tables({name: getattr(t, name) for name in KEYS}, lake)
    gone = t.reviewers.orderBy("user_id").limit(2).select("user_id").collect()
    ids = spark.createDataFrame([tuple(r) for r in gone] + [(None,)], "user_id string")
    stored = files(personal_table(lake, "tips"))
    first = {r["table_name"]: r for r in erase_reviewers(spark, lake, ids).collect()}
    assert first["reviewers"]["n_removed"] == 2 and len(first) == 6
    untouched = files(personal_table(lake, "tips"))
    assert len([f for f in stored if untouched.get(f) == stored[f]]) >= len(stored) - 2
    names = [r["user_id"] for r in gone]
    left = spark.read.parquet(personal_table(lake, "reviewers"))
    assert left.count() == t.reviewers.count() - 2 and left.columns[0] == "user_id"
    assert not any(set(r["friends"] or []) & set(names) for r in left.collect())
    second = erase_reviewers(spark, lake, ids).collect()
    assert all(r["n_removed"] == 0 for r in second)
    assert {r["table_name"]: r["n_rows"] for r in second} == {
        name: r["n_rows"] - r["n_removed"] for name, r in first.items()}


def test_rows_are_stored_in_parts_without_being_moved(spark, tmp_path):
    reviewers = spark.range(0, 2000, 1, 3).selectExpr("cast(id as string) as user_id")
    store_personal_tables({"reviewers": reviewers}, str(tmp_path), parts=2)
    stored = personal_table(str(tmp_path), "reviewers")
    assert len(files(stored)) == 3 * 2 and spark.read.parquet(stored).count() == 2000
