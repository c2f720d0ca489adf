"""Small tables from Python rows, and quick looks at a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def rows_to_table(spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """A table from tuples and column names, with types inferred from the values
    (Python ints become bigint, all columns nullable)."""
    return spark.createDataFrame(list(rows), list(columns))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.  A top-n when
    ordered, so no task sorts more than its own rows; returned as a table
    rather than printed, so callers decide where it goes."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
