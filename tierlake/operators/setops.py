"""Set operations over whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_evolving(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack batches whose columns differ, filling missing ones with nulls.
    Columns present in several batches must agree in type."""
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name in types and types[f.name] != f.dataType:
                raise TypeError(f"column {f.name!r} is {types[f.name].simpleString()} in one batch "
                                f"and {f.dataType.simpleString()} in another")
            types.setdefault(f.name, f.dataType)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def reconcile(left: DataFrame, right: DataFrame, left_count: str = "n_left",
              right_count: str = "n_right") -> DataFrame:
    """Multiset comparison: one row per distinct row whose number of copies
    differs between the two tables, with both counts (0 when absent).

    Both sides are counted per distinct row and stacked, then summed in one
    aggregate, so nulls compare equal and no join on all columns is needed.
    """
    cols = left.columns
    lc = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("_l")).withColumn("_r", F.lit(0).cast("bigint"))
    rc = right.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_r")).withColumn(
        "_l", F.lit(0).cast("bigint"))
    both = lc.unionByName(rc).groupBy(*cols).agg(F.sum("_l").alias(left_count),
                                                 F.sum("_r").alias(right_count))
    return both.filter(F.col(left_count) != F.col(right_count))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """How a table changed between two versions with the same columns and unique keys.

    One row per key that is new (``change`` 'added'), gone ('removed') or different
    ('changed'), with the later row's columns, null where it is gone.  Versions are compared
    by two hashes of each row, so only the rows that changed are carried along.
    """
    cols = after.columns
    mark = lambda df, side: df.select(key, F.struct(F.xxhash64(*cols), F.xxhash64(F.lit(1), *cols)).alias(side))
    both = mark(before, "_old").join(mark(after, "_new"), key, "full")
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
               .when(F.col("_old") != F.col("_new"), "changed"))
    changed = both.select(key, change.alias("change")).filter("change is not null")
    return changed.join(after, key, "left").select(key, "change", *[c for c in cols if c != key])


def apply_changes(before: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The later version, from the earlier one and :func:`table_changes`."""
    kept = before.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.filter("change <> 'removed'").select(*before.columns))
