"""Sources, sinks and generic operators on rows built here."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tierlake.operators.aggregates import entity_summary, olap_rollup, pivot_counts
from tierlake.operators.conform import flatten_nested, silver_conform
from tierlake.operators.joins import enrich_fact, referential_split
from tierlake.sources.lake import lake_scan, lake_write, raw_file_scan


def test_raw_json_scan_keeps_unreadable_lines(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(folder, "part.json"), "w") as f:
        f.write(json.dumps({"a": 1, "b": "x"}) + "\n")
        f.write('{"a": "z", "b": "x"}\n')
        f.write('{"a":\n')               # made up for the test: a cut-off record
        f.write(json.dumps({"a": 2}) + "\n")
    df = raw_file_scan(spark, folder, "json", "a long, b string, _corrupt_record string").collect()
    assert len(df) == 4
    bad = [r for r in df if r._corrupt_record is not None]
    assert len(bad) == 2 and all(r.source_file.endswith("part.json") for r in df)


def test_lake_round_trip_and_partition_pruning(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    df = spark.createDataFrame([(i, f"2024-01-0{i % 3 + 1}") for i in range(30)], "id int, day string")
    df = df.withColumn("day", F.to_date("day"))
    lake_write(df, lake, "silver", "t", "overwrite", ["day"])
    lake_write(df.filter("day = '2024-01-01'").withColumn("id", F.col("id") + 100), lake, "silver",
               "t", "replace_partitions", ["day"])
    back = lake_scan(spark, lake, "silver", "t")
    assert back.count() == 30
    assert back.filter("day = '2024-01-01'").agg(F.min("id")).first()[0] >= 100
    plan = lake_scan(spark, lake, "silver", "t", F.col("day") == F.lit("2024-01-02").cast("date"))
    assert "PartitionFilters: [isnotnull(day" in plan._jdf.queryExecution().executedPlan().toString()


def test_full_rebuild_leaves_no_stale_partition(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    for day in ("2024-01-01", "2024-01-02"):
        rows = spark.createDataFrame([(1, day)], "id int, day string")
        lake_write(rows, lake, "silver", "moved", "overwrite", ["day"])
    assert [(r["id"], str(r["day"])) for r in lake_scan(spark, lake, "silver", "moved").collect()] == [(1, "2024-01-02")]


def test_one_large_partition_is_written_by_several_tasks(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        rows = spark.range(400_000).select(F.xxhash64("id").alias("id"), F.lit("all").alias("kind"))
        path = lake_write(rows, lake, "silver", "constant", "overwrite", ["kind"])
    finally:
        spark.conf.unset(size)
    assert len([f for f in os.listdir(os.path.join(path, "kind=all")) if f.endswith(".parquet")]) > 1


def test_conform_and_flatten(spark):
    df = spark.createDataFrame([(" 12 ", " x ", {"a": 1}, [3, 4], ("p", 1)),
                                ("oops", "  ", None, None, None)],
                               "n string, s string, m map<string,int>, a array<int>, st struct<u:string,v:int>")
    out = silver_conform(df, {"n": ("n", "int", 0), "s": ("s", "string")}).collect()
    assert (out[0].n, out[0].s, out[0].cast_errors) == (12, "x", [])
    assert (out[1].n, out[1].s, out[1].cast_errors) == (0, None, ["n"])
    arr = flatten_nested(df, "a", ["s"]).collect()
    assert sorted((r.position, r.value) for r in arr if r.position) == [(1, 3), (2, 4)]
    assert sum(r.position is None for r in arr) == 1
    assert len(flatten_nested(df, "m", ["s"]).collect()) == 2
    assert flatten_nested(df, "st", ["s"], prefix="st_").columns == ["s", "st_u", "st_v"]


def test_joins_rollups_and_pivots(spark):
    fact = spark.createDataFrame([(1, "a", 2.0), (2, "b", 4.0), (3, None, 6.0), (4, "z", 8.0)],
                                 "id int, k string, v double")
    dim = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, attr string")
    assert enrich_fact(fact, dim, "k", ["attr"]).count() == 4
    matched, orphans = referential_split(fact, dim, "k")
    assert sorted(r.id for r in matched.collect()) == [1, 2] and sorted(r.id for r in orphans.collect()) == [3, 4]
    roll = olap_rollup(fact.join(dim, "k"), ["attr", "k"], [F.sum("v").alias("s")]).collect()
    levels = {(r.level, r.attr, r.k): r.s for r in roll}
    assert levels[(3, None, None)] == 6.0 and levels[(1, "x", None)] == 2.0
    piv = pivot_counts(fact, ["k"], F.col("id") % 2, [0, 1], "n_").filter("k = 'a'").first()
    assert (piv.n_0, piv.n_1) == (0, 1)
    s = entity_summary(fact.withColumn("t", F.current_timestamp()), "k", "v", "t").filter("k = 'a'").first()
    assert (s.n, s.mean, s.stddev, s.median) == (1, 2.0, None, 2.0)
