"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (for example newest
    first).  ``order`` must break every tie for the result to be repeatable.

    One shuffle on the keys; each key's rows are few, so no task holds more
    than its share even when one key is hot elsewhere.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             keep: Sequence[str]) -> DataFrame:
    """Smallest row per key by ``order`` (ascending, nulls last), as an
    aggregate: ``min(struct(order..., keep...))`` combines map-side before the
    shuffle, so repeated copies of a key cost little."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in keep])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_best"))
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep]))
