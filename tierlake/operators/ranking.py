"""Top-n and leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int,
          per: Sequence[str] | None = None, rank_col: str = "rank",
          ties: bool = False) -> DataFrame:
    """The first ``n`` rows overall or per group, numbered from 1.

    Per group, a filter on ``row_number`` (or ``rank`` with ``ties``) lets
    Spark insert a group limit before the shuffle, so each task sends at most
    ``n`` rows per group.  Overall, ``orderBy().limit()`` becomes a single
    take-ordered step.
    """
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        fn = F.rank() if ties else F.row_number()
        return df.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= n)
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(rank_col, F.row_number().over(w))
