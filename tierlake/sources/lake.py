"""Lake tiers (bronze, silver, gold) as partitioned Parquet tables.

A lake is one root, local or an object-store URI; a table lives at
``<root>/<tier>/<table>``.  Writes go through Spark's committers, so a failed
or retried job never leaves a half-written partition visible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.session import path_join

TIERS = ("bronze", "silver", "gold", "dlq")


def table_location(lake: str, tier: str, table: str) -> str:
    if tier not in TIERS:
        raise ValueError(f"unknown tier {tier!r}; expected one of {TIERS}")
    return path_join(lake, tier, table)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path, or any path that matches a pattern, exists in the Hadoop
    file system that owns it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def lake_scan(spark: SparkSession, lake: str, tier: str, table: str, where=None) -> DataFrame:
    """Read a tier table; a filter on partition columns prunes directories."""
    df = spark.read.parquet(table_location(lake, tier, table))
    return df if where is None else df.filter(where)


def lake_write(df: DataFrame, lake: str, tier: str, table: str, mode: str = "append",
               partition_by: Sequence[str] = ()) -> str:
    """Write a tier table and return its path; see :func:`write_partitioned`."""
    path = table_location(lake, tier, table)
    write_partitioned(df, path, mode, partition_by)
    return path


def write_partitioned(df: DataFrame, path: str, mode: str = "append",
                      partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Write a table, partitioned by ``partition_by``.

    ``append`` adds rows, ``overwrite`` replaces the whole table, and
    ``replace_partitions`` replaces only the partitions that have rows in ``df``.

    Rows are rebalanced by the partition columns first: each task writes few
    files, and adaptive execution splits a partition that is too large for one
    task.  Without ``gather`` rows stay where they are: nothing is shuffled, and each
    task writes a file for each partition it holds, which suits few partitions.
    """
    out = df.hint("rebalance", *partition_by) if partition_by and gather else df
    overwrite = "dynamic" if mode == "replace_partitions" else "static"
    writer = (out.write.mode("append" if mode == "append" else "overwrite")
                 .option("partitionOverwriteMode", overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _days(start: str, end: str) -> tuple[dt.date, dt.date]:
    return dt.date.fromisoformat(start), dt.date.fromisoformat(end)


def refresh_day_partitions(spark: SparkSession, rows: DataFrame, path: str, day_col: str,
                           start: str, end: str) -> None:
    """Rebuild the day partitions of ``path`` in ``[start, end)`` from ``rows``.

    Days outside the range are untouched.  Days in the range that now have no
    rows are replaced by empty partitions, so a rerun or a wider backfill
    leaves the same table.  The list of such days is bounded by the range.
    """
    lo, hi = _days(start, end)
    in_range = (F.col(day_col) >= F.lit(lo)) & (F.col(day_col) < F.lit(hi))
    fresh = rows.filter(in_range).persist()
    try:
        stale: list[dt.date] = []
        if path_exists(spark, path):
            old_days = spark.read.parquet(path).filter(in_range).select(day_col).distinct()
            new_days = fresh.select(day_col).distinct()
            stale = [r[0] for r in old_days.join(new_days, day_col, "left_anti").collect()]
        write_partitioned(fresh, path, "replace_partitions", [day_col])
        empty = fresh.drop(day_col).limit(0)
        for day in stale:
            empty.write.mode("overwrite").parquet(path_join(path, f"{day_col}={day.isoformat()}"))
    finally:
        fresh.unpersist()


def mart_export(df: DataFrame, path: str, sort_by: Sequence, fmt: str = "parquet",
                n_files: int | None = None) -> None:
    """Publish a mart as files sorted by ``sort_by`` across and within files,
    replacing the previous export as a whole.

    A range partitioning on the sort keys makes file ``i`` hold keys before
    those of file ``i + 1``; sampling picks the boundaries, so no task sorts
    the whole mart.
    """
    parts = n_files or df.sparkSession.sparkContext.defaultParallelism
    (df.repartitionByRange(parts, *sort_by)
       .sortWithinPartitions(*sort_by)
       .write.mode("overwrite").format(fmt).save(path))


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def raw_file_scan(spark: SparkSession, path: str, fmt: str, schema,
                  corrupt_col: str = "_corrupt_record") -> DataFrame:
    """Load JSON Lines, CSV or Parquet with a declared schema.

    Text formats run in PERMISSIVE mode and keep an unreadable line in
    ``corrupt_col`` instead of failing; every row carries its source file.
    """
    reader = spark.read.schema(schema)
    if fmt in ("json", "csv"):
        reader = (reader.option("mode", "PERMISSIVE")
                        .option("columnNameOfCorruptRecord", corrupt_col))
        if fmt == "csv":
            reader = reader.option("header", "true")
    df = reader.format(fmt).load(path)
    return df.withColumn("source_file", F.col("_metadata.file_path"))
