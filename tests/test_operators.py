"""Operator laws on small tables built here, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tierlake.operators.aggregates import expectation_report, table_profile
from tierlake.operators.history import as_of_join, merge_upsert, live_rows, scd2_build
from tierlake.operators.ranking import top_n
from tierlake.operators.setops import reconcile, union_evolving
from tierlake.operators.validate import validate_route
from tierlake.operators.windows import rolling_features
from tierlake.sources.rows import preview, rows_to_table

T0 = dt.datetime(2024, 1, 1)


def test_rows_to_table_infers_types_and_preview_orders(spark):
    people = rows_to_table(spark, [("Alice", 25), ("Bob", 17), ("Charlie", 32), ("Diana", 12)],
                           ["Name", "Age"])
    assert [f.dataType.simpleString() for f in people.schema.fields] == ["string", "bigint"]
    assert [r.Name for r in preview(people, 2, order_by=[F.col("Age")]).collect()] == ["Diana", "Bob"]
    assert preview(people).count() == 4


def test_validate_route_partitions_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (None, -1), (4, 3)], "a int, b int")
    valid, rejected = validate_route(df, [("a_required", F.col("a").isNotNull()),
                                          ("b_positive", F.col("b") > 0)])
    assert valid.count() + rejected.count() == df.count()
    errs = {r.a: r.errors for r in rejected.collect()}
    assert errs[2] == ["b_positive"]          # a null result fails the rule
    assert errs[None] == ["a_required", "b_positive"]


# The payloads below are made up for the test: cut-off, mistyped and odd JSON.
PAYLOADS = [
    ('{"event_id": "e1", "type": "review", "business_id": "b", "user_id": "u", '
     '"ts": "2024-06-01T00:00:00.000001Z", "stars": 4, "text": "ok"}', []),
    ('{"event_id": "e2", "type": "review", "business_id": "b", "user_id": "u", '
     '"ts": "2024-06-01T00:00:00Z", "stars": "4", "text": "ok"}', ["stars_invalid"]),
    ('{"event_id": "e3", "type": "tip", "business_id": "b", "user_id": null, '
     '"ts": "12/06/2024 22:09", "text": null}', ["user_id_required", "ts_invalid", "text_required"]),
    ('{"event_id": "e4", "type": "like"', ["malformed"]),
    ("null", ["malformed"]),
    ("", ["malformed"]),
    (None, ["malformed"]),
    ('{"event_id": 5, "type": "checkin", "business_id": "b", "user_id": "u", '
     '"ts": "2024-06-01T00:00:00Z"}', ["event_id_required"]),
    ('{"Event_ID": "e6", "type": "checkin", "business_id": "b", "user_id": "u", '
     '"ts": "2024-06-01T00:00:00Z"}', ["event_id_required"]),
]


def changes_df(spark, rows):
    return spark.createDataFrame(rows, "business_id string, seq long, op string, changed_at timestamp, "
                                       "name string, city string, categories string, is_open int, stars double")


CHANGES = [
    ("a", 1, "c", T0, "A", "x", "c1", 1, 3.0),
    ("a", 2, "u", T0 + dt.timedelta(days=1), "A", "x", "c1", 1, 3.0),      # no change
    ("a", 3, "u", T0 + dt.timedelta(days=2), "A2", "x", "c1", 1, 3.0),
    ("a", 4, "d", T0 + dt.timedelta(days=3), None, None, None, None, None),
    ("a", 5, "u", T0 + dt.timedelta(days=1, hours=1), "A1", "x", "c1", 1, 3.5),  # late in time
    ("a", 6, "c", T0 + dt.timedelta(days=4), "A3", "y", None, 0, None),
    ("b", 7, "d", T0, None, None, None, None, None),                          # delete without version
    ("b", 8, "c", T0 + dt.timedelta(days=1), "B", "z", "c2", 1, 4.0),
    ("b", 9, "u", T0 + dt.timedelta(days=1), "B!", "z", "c2", 1, 4.0),        # same instant, higher seq
    ("c", 10, "c", T0, "C", "w", "c3", 1, 2.0),
    ("c", 11, "d", T0 + dt.timedelta(days=1), None, None, None, None, None),
    ("c", 12, "u", T0, "C-old", "w", "c3", 1, 2.0),                           # older than the delete
]


def test_merge_upsert_is_order_free_and_idempotent(spark):
    changes = changes_df(spark, CHANGES)
    empty = changes.limit(0)
    whole = live_rows(merge_upsert(empty, changes, ["business_id"], "seq", "op"), "op")
    first, second = changes.filter("seq % 2 = 0"), changes.filter("seq % 2 = 1")
    step = merge_upsert(merge_upsert(empty, second, ["business_id"], "seq", "op"), first,
                        ["business_id"], "seq", "op")
    again = merge_upsert(step, first, ["business_id"], "seq", "op")
    assert sorted(live_rows(again, "op").collect()) == sorted(whole.collect())
    state = {r.business_id: r.seq for r in whole.collect()}
    assert state == {"a": 6, "b": 9, "c": 12}


def test_scd2_laws(spark):
    dim = scd2_build(changes_df(spark, CHANGES), ["business_id"], "changed_at", "seq", "op",
                     ["name", "city", "categories", "is_open", "stars"]).collect()
    by = {}
    for r in dim:
        by.setdefault(r.business_id, []).append(r)
    for rows in by.values():
        rows.sort(key=lambda r: r.valid_from)
        assert sum(r.is_current for r in rows) <= 1
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from
    a = [(r.seq, r.valid_to is None) for r in sorted(by["a"], key=lambda r: r.valid_from)]
    assert a == [(1, False), (5, False), (3, False), (6, True)]
    assert [r.name for r in by["b"]] == ["B!"]
    assert "c" in by and len(by["c"]) == 1 and not by["c"][0].is_current


def test_as_of_join_never_reads_the_future(spark):
    spine = spark.createDataFrame([("a", T0 + dt.timedelta(hours=h), h) for h in range(0, 200, 7)] +
                                  [("z", T0, -1)], "k string, t timestamp, id int")
    feats = spark.createDataFrame([("a", T0 + dt.timedelta(hours=h), h, float(h)) for h in range(3, 200, 11)],
                                  "k string, ft timestamp, seq long, v double")
    out = as_of_join(spine, feats, ["k"], "t", "ft", ["seq"], ["v"], bucket_seconds=86_400).collect()
    assert len(out) == spine.count()
    fs = sorted(r.ft for r in feats.collect())
    for r in out:
        earlier = [f for f in fs if f <= r.t] if r.k == "a" else []
        assert r.f_ft == (earlier[-1] if earlier else None)


def test_rolling_window_bounds(spark):
    ts = [T0, T0 + dt.timedelta(days=30), T0 + dt.timedelta(days=30), T0 + dt.timedelta(days=31)]
    df = spark.createDataFrame([(i, "u", t, float(i)) for i, t in enumerate(ts)],
                               "id int, u string, t timestamp, v double")
    out = {r.id: r for r in rolling_features(df, ["u"], "t", "v", {"30d": 30 * 86_400}).collect()}
    assert out[0].n_30d == 0 and out[0].avg_30d is None
    assert out[1].n_30d == 1 and out[2].n_30d == 1      # exactly one span earlier is in; same instant out
    assert out[3].n_30d == 2                            # day 0 is now older than 30 days


def test_reconcile_and_union(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "i int, s string")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "i int, s string")
    diff = {(r.i, r.s): (r.n_left, r.n_right) for r in reconcile(a, b).collect()}
    assert diff == {(1, None): (2, 1), (3, "y"): (0, 1)}
    assert reconcile(a, a).count() == 0
    u = union_evolving([a, spark.createDataFrame([(4, 1.5)], "i int, f double")])
    assert u.columns == ["i", "s", "f"] and u.count() == 4
    with pytest.raises(TypeError):
        union_evolving([a, spark.createDataFrame([("z",)], "i string")])


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("g", i, float(i % 3)) for i in range(10)] + [("h", 0, 1.0)],
                               "g string, i int, v double")
    out = top_n(df, [F.col("v").desc(), F.col("i")], 2, per=["g"]).collect()
    assert sorted((r.g, r.rank, r.i) for r in out) == [("g", 1, 2), ("g", 2, 5), ("h", 1, 0)]


def test_expectation_report_and_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), (None, 4)], "k string, v int")
    rep = {r.rule: r for r in expectation_report(df, [("v_present", F.col("v").isNotNull())],
                                                 {"k_unique": "k"}, 0.3).collect()}
    assert rep["v_present"].failed == 1 and rep["v_present"].passed
    assert rep["k_unique"].failed == 2 and not rep["k_unique"].passed
    prof = {r.column_name: r for r in table_profile(df).collect()}
    assert prof["k"].n_nulls == 1 and prof["k"].n_distinct == 2 and prof["v"].max_value == "4"


def test_scd2_same_across_bucket_sizes(spark):
    changes = changes_df(spark, CHANGES)
    args = (["business_id"], "changed_at", "seq", "op", ["name", "city", "categories", "is_open", "stars"])
    wide = scd2_build(changes, *args).collect()
    for seconds in (3600, 86_400):
        assert sorted(scd2_build(changes, *args, bucket_seconds=seconds).collect()) == sorted(wide)
