"""Keyed table maintenance: upserts from a change log, slowly changing
dimensions (type 2) and as-of joins.

All of them are order-free formulations over the change log: a union, an
aggregate or a window per key.  None emits pairs of rows within a key, so a
key with many changes costs linear work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.operators.dedup import first_by
from tierlake.operators.windows import next_in_key, previous_in_key


def latest_per_key(changes: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """The change with the highest ``sequence`` for each key (redelivered
    copies of one sequence number collapse)."""
    cols = [c for c in changes.columns if c not in keys]
    neg = changes.withColumn("_neg_seq", -F.col(sequence))
    return first_by(neg, keys, ["_neg_seq"], cols)


def merge_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                 sequence: str, op: str, delete_value: str = "d") -> DataFrame:
    """Merge a batch of changes into a table that keeps tombstones.

    ``target`` and ``changes`` share columns, including ``sequence`` and
    ``op``.  The highest sequence per key wins, so the result does not depend
    on batch order or grouping, applying a batch twice changes nothing, and a
    kept delete (tombstone) stops an older update from reviving its key.
    Filter ``op != delete_value`` to read the live rows.
    """
    return latest_per_key(target.unionByName(changes), keys, sequence)


def live_rows(table: DataFrame, op: str, delete_value: str = "d") -> DataFrame:
    return table.filter(F.col(op) != delete_value)


def scd2_build(changes: DataFrame, keys: Sequence[str], ts: str, sequence: str,
               op: str, tracked: Sequence[str], delete_value: str = "d",
               bucket_seconds: int = 30 * 86_400) -> DataFrame:
    """Type-2 history from a change log.

    Per key, changes are ordered by ``ts``; of several at one instant only the
    highest ``sequence`` counts.  A create or update opens a version unless the
    current version has null-safe equal ``tracked`` values; a new version
    closes the current one; a delete closes it and opens nothing.  Output: one
    row per version with the opening change's image, ``valid_from``,
    ``valid_to`` (null while current) and ``is_current``.

    The previous change and the next boundary of each change are found by
    time-bucketed scans (:func:`previous_in_key`, :func:`next_in_key`), so a
    key with a long history is not confined to one task.
    """
    per_instant = first_by(changes.withColumn("_neg_seq", -F.col(sequence)),
                           [*keys, ts], ["_neg_seq"],
                           [c for c in changes.columns if c not in (*keys, ts)])
    prev = previous_in_key(per_instant, keys, ts,
                           F.struct(*[F.col(c).alias(c) for c in [op, *tracked]]), "_prev",
                           bucket_seconds)
    is_delete = F.col(op) == delete_value
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    opens = ~is_delete & (F.col("_prev").isNull() | (F.col(f"_prev.{op}") == delete_value) | ~same)
    boundaries = prev.filter(opens | is_delete).withColumn("_opens", opens).drop("_prev")
    versions = (next_in_key(boundaries, keys, ts, ts, "valid_to", bucket_seconds)
                .filter(F.col("_opens"))
                .withColumn("valid_from", F.col(ts))
                .withColumn("is_current", F.col("valid_to").isNull()))
    return versions.drop("_opens")


def scd2_apply(dim: DataFrame, log: DataFrame, batch: DataFrame, keys: Sequence[str],
               build) -> DataFrame:
    """Fold a batch of changes (late ones included) into a built dimension.

    Only keys touched by the batch are rebuilt, from the kept change log plus
    the batch; other keys keep their rows.  ``build`` turns changes into
    versions (for example a configured :func:`scd2_build`).
    """
    touched = batch.select(*keys).distinct()
    history = log.unionByName(batch).join(touched, list(keys), "left_semi")
    kept = dim.join(touched, list(keys), "left_anti")
    return kept.unionByName(build(history))


def as_of_join(spine: DataFrame, features: DataFrame, keys: Sequence[str],
               spine_ts: str, feature_ts: str, feature_order: Sequence[str],
               feature_cols: Sequence[str], prefix: str = "f_",
               bucket_seconds: int = 30 * 86_400) -> DataFrame:
    """For each spine row, the latest feature row of the same key with
    ``feature_ts`` at or before ``spine_ts`` (features sort first on equal
    times; among features of one instant the last by ``feature_order`` wins).

    The feature row is carried whole as one struct, so null fields never pick
    up older values.  Output columns are the spine's plus ``prefix + c`` for
    ``c`` in ``feature_cols`` and ``prefix + feature_ts``.

    No spine-by-feature pairs are formed: spine and feature rows are stacked
    and scanned in time order.  The scan is split by key *and* time bucket,
    so a key with a large share of the rows still spreads over many tasks;
    each bucket starts from the latest feature of earlier buckets, found by a
    small per-key scan over bucket summaries.
    """
    width = bucket_seconds * 1_000_000
    knames = [f"_k{i}" for i in range(len(keys))]
    onames = [f"_o{i}" for i in range(len(feature_order))]
    packed = F.struct(F.col(feature_ts).alias("_ts"), *[F.col(c).alias(c) for c in feature_cols])
    feat_type = features.select(packed.alias("p")).schema["p"].dataType
    spine_cols = spine.columns
    spine_struct = F.struct(*[F.col(c) for c in spine_cols])
    spine_type = spine.select(spine_struct.alias("s")).schema["s"].dataType

    def bucket(c: str):
        return F.floor(F.unix_micros(F.col(c)) / width)

    f = features.select(*[F.col(k).alias(n) for k, n in zip(keys, knames)],
                        F.col(feature_ts).alias("_t"),
                        *[F.col(c).cast("long").alias(n) for c, n in zip(feature_order, onames)],
                        packed.alias("_feat")).withColumn("_b", bucket("_t"))
    s = spine.select(*[F.col(k).alias(n) for k, n in zip(keys, knames)],
                     F.col(spine_ts).alias("_t"), spine_struct.alias("_spine")).withColumn("_b", bucket("_t"))

    # Latest feature of each (key, bucket), then for every bucket holding spine
    # rows the latest feature of any earlier bucket (the carry-in).
    last_in = (f.groupBy(*knames, "_b")
                .agg(F.max(F.struct("_t", *onames, "_feat")).alias("_m"))
                .select(*knames, "_b", F.col("_m._feat").alias("_lf")))
    grid = (s.select(*knames, "_b").distinct().withColumn("_lf", F.lit(None).cast(feat_type))
             .unionByName(last_in)
             .groupBy(*knames, "_b").agg(F.max("_lf").alias("_lf")))
    wb = (Window.partitionBy(*knames).orderBy("_b")
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = (grid.withColumn("_feat", F.last("_lf", ignorenulls=True).over(wb))
                 .filter(F.col("_feat").isNotNull())
                 .select(*knames, "_b", F.lit(None).cast("timestamp").alias("_t"),
                         *[F.lit(None).cast("long").alias(n) for n in onames], "_feat"))

    def side(df: DataFrame, n: int, with_spine: bool) -> DataFrame:
        return df.select(*knames, "_b", "_t", F.lit(n).alias("_side"),
                         *([F.col(o) for o in onames] if not with_spine
                           else [F.lit(None).cast("long").alias(o) for o in onames]),
                         F.col("_spine") if with_spine else F.lit(None).cast(spine_type).alias("_spine"),
                         F.lit(None).cast(feat_type).alias("_feat") if with_spine else F.col("_feat"))

    stacked = side(carry, 0, False).unionByName(side(f, 0, False)).unionByName(side(s, 1, True))
    w = (Window.partitionBy(*knames, "_b")
               .orderBy(F.col("_t").asc_nulls_first(), "_side", *onames)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = (stacked.withColumn("_hit", F.last("_feat", ignorenulls=True).over(w))
                     .filter(F.col("_side") == 1))
    return joined.select(*[F.col(f"_spine.{c}").alias(c) for c in spine_cols],
                         F.col("_hit._ts").alias(prefix + feature_ts),
                         *[F.col(f"_hit.{c}").alias(prefix + c) for c in feature_cols])
