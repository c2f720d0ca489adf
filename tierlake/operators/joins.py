"""Joins of facts to dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_fact(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str,
                columns: Sequence[str], how: str = "left") -> DataFrame:
    """Add ``columns`` of a uniquely keyed dimension to each fact row; facts
    without a match keep null attributes.

    No broadcast hint: Catalyst broadcasts the dimension only when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
    sort-merge joins, and adaptive execution splits skewed fact keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return fact.join(dim.select(*keys, *columns), keys, how)


def referential_split(child: DataFrame, parent: DataFrame, on: Sequence[str] | str
                      ) -> tuple[DataFrame, DataFrame]:
    """``(matched, orphans)``: child rows with and without a parent key."""
    keys = [on] if isinstance(on, str) else list(on)
    parent_keys = parent.select(*keys).distinct()
    return (child.join(parent_keys, keys, "left_semi"),
            child.join(parent_keys, keys, "left_anti"))


def presence_flags(child: DataFrame, parents: dict[str, tuple[DataFrame, str, str]]
                   ) -> DataFrame:
    """Add one boolean per parent telling whether the child's key exists.

    ``parents`` maps a flag name to ``(parent, parent_key, child_key)``.  Each
    parent contributes its distinct keys once, joined with a left join.
    """
    out = child
    for flag, (parent, parent_key, child_key) in parents.items():
        keys = (parent.select(F.col(parent_key).alias(f"_{flag}_key"))
                      .distinct().withColumn(f"_{flag}_hit", F.lit(True)))
        out = (out.join(keys, out[child_key] == keys[f"_{flag}_key"], "left")
                  .withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False)))
                  .drop(f"_{flag}_key", f"_{flag}_hit"))
    return out
