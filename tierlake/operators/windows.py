"""Window operators over ordered rows of one entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trend_metrics(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  count: str, n: int = 3) -> DataFrame:
    """Change from the previous row, running total of ``count`` and the mean of
    ``value`` over this and up to ``n - 1`` earlier rows, per entity.

    Run it on pre-aggregated rows (one per entity and period) so a hot entity
    contributes one row per period, not one per event.
    """
    ordered = Window.partitionBy(*keys).orderBy(period)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = ordered.rowsBetween(-(n - 1), Window.currentRow)
    return (df.withColumn("change_from_prev", F.col(value) - F.lag(value).over(ordered))
              .withColumn("running_total", F.sum(count).over(running))
              .withColumn("moving_avg", F.avg(value).over(trailing)))


def rolling_features(df: DataFrame, keys: Sequence[str], ts: str, value: str,
                     spans: dict[str, int]) -> DataFrame:
    """Trailing count and mean of ``value`` per entity over ``[ts - span, ts)``.

    ``spans`` maps a suffix to a span in seconds.  Rows at the same instant as
    the current row (and the row itself) are outside the window; a row exactly
    one span earlier is inside.  Frames are ranges over microseconds, so the
    bounds are exact.

    The work is split by time as well as by entity: rows fall into buckets one
    longest span wide, and each row is also copied into the next bucket as
    history.  A window over ``(entity, bucket)`` then sees every row it needs,
    so a very active entity spreads over many tasks (each holding at most two
    spans of its rows) instead of landing in one.
    """
    longest = max(spans.values()) * 1_000_000
    us = F.unix_micros(F.col(ts))
    base = df.withColumn("_us", us).withColumn("_bucket", F.floor(F.col("_us") / longest))
    rows = (base.withColumn("_target", F.lit(True))
                .unionByName(base.withColumn("_bucket", F.col("_bucket") + 1)
                                 .withColumn("_target", F.lit(False))))
    out = rows
    by_time = Window.partitionBy(*keys, "_bucket").orderBy("_us")

    def before(span_us: int) -> tuple:
        """Count and sum of all rows more than ``span_us`` before the current one."""
        w = by_time.rangeBetween(Window.unboundedPreceding, -span_us - 1)
        return F.count(value).over(w), F.coalesce(F.sum(value).over(w), F.lit(0))

    # Each span is the difference of two running totals, so the work grows with
    # the rows and not with the rows in a span.
    out = out.withColumns(dict(zip(("_n", "_sum"), before(0))))
    for suffix, seconds in spans.items():
        n, total = before(seconds * 1_000_000)
        out = (out.withColumns({f"n_{suffix}": F.col("_n") - n, "_rest": F.col("_sum") - total})
                  .withColumn(f"avg_{suffix}", F.when(F.col(f"n_{suffix}") > 0, F.col("_rest") / F.col(f"n_{suffix}"))))
    out = out.drop("_n", "_sum", "_rest")
    return out.filter(F.col("_target")).drop("_us", "_bucket", "_target")


def _bucketed(df: DataFrame, ts: str, width_us: int) -> DataFrame:
    return df.withColumn("_b", F.floor(F.unix_micros(F.col(ts)) / width_us))


def previous_in_key(df: DataFrame, keys: Sequence[str], ts: str, value, out: str,
                    bucket_seconds: int = 30 * 86_400) -> DataFrame:
    """Add ``out``: the ``value`` struct of the previous row of the same key in
    ``ts`` order (null for the first row).  ``ts`` must be unique per key.

    Equivalent to ``lag(value)`` over ``partitionBy(keys).orderBy(ts)``, but
    split by time bucket: each bucket's first row takes the last row of the
    earlier buckets, found by a per-key scan over one summary row per bucket.
    A key with a large share of the rows therefore spreads over many tasks.
    """
    width = bucket_seconds * 1_000_000
    b = _bucketed(df.withColumn("_v", value), ts, width)
    summary = b.groupBy(*keys, "_b").agg(F.max(F.struct(F.col(ts).alias("_t"), F.col("_v"))).alias("_last"))
    grid = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_b", F.last("_last", ignorenulls=True).over(grid)["_v"].alias("_carry"))
    w = Window.partitionBy(*keys, "_b").orderBy(ts)
    return (b.join(carry, [*keys, "_b"])
             .withColumn(out, F.coalesce(F.lag("_v").over(w), F.col("_carry")))
             .drop("_v", "_b", "_carry"))


def next_in_key(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str,
                bucket_seconds: int = 30 * 86_400) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``ts`` order
    (null for the last row), split by time bucket like :func:`previous_in_key`."""
    width = bucket_seconds * 1_000_000
    b = _bucketed(df, ts, width)
    summary = b.groupBy(*keys, "_b").agg(F.min(F.struct(F.col(ts).alias("_t"), F.col(value).alias("_v")))
                                         .alias("_first"))
    grid = Window.partitionBy(*keys).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(*keys, "_b", F.first("_first", ignorenulls=True).over(grid)["_v"].alias("_carry"))
    w = Window.partitionBy(*keys, "_b").orderBy(ts)
    return (b.join(carry, [*keys, "_b"])
             .withColumn(out, F.coalesce(F.lead(value).over(w), F.col("_carry")))
             .drop("_b", "_carry"))
