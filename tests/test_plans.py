"""Physical-plan properties: pruning, pushed filters, no Python on the
default paths, and no window without a partition key."""

import pytest

from tierlake.operators.keyword_index import term_counts
from tierlake.plans import history, marts, silver, trade
from tierlake.plans.audience import shared_members


def nodes(df):
    """All nodes of the physical plan before adaptive re-planning."""
    out, stack = [], [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def scans(df):
    """File scans keyed by the name of the file or folder they read."""
    return {n.relation().location().rootPaths().head().getName(): n
            for n in nodes(df) if n.nodeName().startswith("Scan")}


def test_flagship_prunes_columns_and_pushes_filters(spark, root):
    gold = marts.gold_daily_city_activity(spark, root)
    found = scans(gold)
    biz = found["businesses.parquet"]
    assert [f.name() for f in biz.requiredSchema().fields()] == ["business_id", "city"]
    assert "IsNotNull(business_id)" in biz.toString() or "isnotnull(business_id" in biz.toString()


def test_default_paths_run_no_python(spark, root):
    for df in (marts.gold_daily_city_activity(spark, root), silver.reviews_to_silver(spark, root),
               history.business_scd2_build(spark, root), marts.reviewer_rolling_features(spark, root)):
        names = {n.nodeName() for n in nodes(df)}
        assert not any("Python" in n or "Arrow" in n or "Pandas" in n for n in names), names


@pytest.mark.parametrize("job", [
    silver.reviews_to_silver, marts.business_rating_trend, marts.top_businesses_per_city,
    marts.reviewer_rolling_features, history.business_scd2_build, history.review_business_version,
    history.business_point_in_time_features])
def test_windows_have_partition_keys(spark, root, job):
    windows = [n for n in nodes(job(spark, root)) if n.nodeName() in ("Window", "WindowGroupLimit")]
    assert windows
    for w in windows:
        assert w.partitionSpec().size() > 0, w.toString()


def test_top_n_limits_each_group_before_the_shuffle(spark, root):
    names = [n.nodeName() for n in nodes(marts.top_businesses_per_city(spark, root))]
    assert "WindowGroupLimit" in names
    names = [n.nodeName() for n in nodes(silver.reviews_to_silver(spark, root))]
    assert names.count("WindowGroupLimit") >= 1


def first_heavy_step(df, source):
    """What rows meet first after the step whose text starts with ``source``: an exchange
    or an aggregate, whichever comes earlier; None without either."""
    def path(node):
        if node.toString().startswith(source):
            return []
        for i in range(node.children().size()):
            below = path(node.children().apply(i))
            if below is not None:
                return [*below, node.nodeName()]

    return next((name for name in path(df._jdf.queryExecution().sparkPlan()) if name == "Exchange" or "Aggregate" in name), None)


def test_terms_of_a_document_are_counted_by_row(spark):
    rows = [("a", 4, ["x", "y", "x", "x"]), ("b", 1, ["\u00e9"]), ("c", 0, [])]
    got = term_counts(spark.createDataFrame(rows, "doc_id string, n_terms int, terms array<string>"))
    assert sorted(map(tuple, got.collect())) == [("a", 4, "x", 3), ("a", 4, "y", 1), ("b", 1, "\u00e9", 1)]
    assert first_heavy_step(got, "Generate") is None


def test_shared_pairs_move_before_they_are_counted(spark):
    rows = [("p", "u"), ("q", "u"), ("r", "u"), ("p", "v"), ("q", "v"), ("s", "w")]
    got = shared_members(spark.createDataFrame(rows, "item string, member string"), "item", "member", block=1)
    assert first_heavy_step(got, "SortMergeJoin [member") == "Exchange"
    assert sorted(map(tuple, got.collect())) == [
        ("p", "q", 2), ("p", "r", 1), ("q", "p", 2), ("q", "r", 1), ("r", "p", 1), ("r", "q", 1)]


def test_terms_of_a_category_move_before_they_are_counted(spark, small_root):
    assert first_heavy_step(trade.category_praise_complaints(spark, small_root), "Generate explode(terms") == "Exchange"
