"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.session import scratch_path

# A word is a run of characters other than space and the controls tab to
# carriage return; these are the separators.
SEPARATORS = " \t\n\x0b\x0c\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its running tasks.  The table stays until the cluster's
    retention rule for the scratch folder removes it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Scratch tables of one job, removed together when its result is stored."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.root, self.tables = spark, scratch_path(spark, name), 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``, for a table that only this job reads."""
        self.tables += 1
        path = f"{self.root}/{self.tables}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in order, in the file system that owns it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath()) for status in found or [])


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return (F.when(trimmed.isNull() | (trimmed == ""), F.lit(0))
             .otherwise(F.size(F.split(trimmed, SEPARATOR_RUN))).cast("long"))


def cells_for(rows: int) -> int:
    """How many cells to deal ``rows`` rows into so that both the rows of a cell
    and the list of cells stay near the square root of the table."""
    return max(1, math.ceil(math.sqrt(rows)))


def running_offsets(df: DataFrame, within: list[str], cell: str, order: list[Column],
                    amount: Column, offset: str) -> DataFrame:
    """Add ``offset``: the sum of ``amount`` over all earlier rows of the same
    ``within`` group, in order of ``cell`` and then ``order``.

    Running totals are taken inside each cell and then shifted by the totals of
    the cells before it, so that no task ever holds a whole group.
    """
    keys = [*within, cell]
    rows = df.withColumn("_amount", amount.cast("long"))
    by_cell = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*within).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    base = (rows.groupBy(*keys).agg(F.sum("_amount").alias("_total"))
                .select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base")))
    return (rows.withColumn("_run", F.sum("_amount").over(by_cell) - F.col("_amount"))
                .join(base, keys)
                .withColumn(offset, F.col("_base") + F.col("_run"))
                .drop("_amount", "_run", "_base"))


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join every row to its group's one row in ``groups``.

    ``size`` is at most the number of rows a group has here.  Groups with more than a
    thousandth of all rows number fewer than a thousand; they are broadcast, so their
    rows stay where they are.  The rest meet by key.
    """
    large = F.broadcast(groups.filter(F.col(size) * 1000 > rows.count()))
    rest = rows.join(large.select(key), key, "left_anti").join(groups, key)
    return rows.join(large, key).unionByName(rest)


def possibly_in(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` occur in ``wanted``, and a few others, picked where they are.

    A join with ``wanted`` then moves these rows only.  Each wanted key sets one bit of a
    bitmap with sixteen bits for each key; the bitmap is broadcast and takes 4 MB at most,
    so beyond two million keys more of the other rows slip through.
    """
    page_bits, bits_per_key, most_pages = 8 * 4096, 16, 1024
    pages = min(most_pages, math.ceil(wanted.count() * bits_per_key / page_bits)) or 1
    place = F.pmod(F.xxhash64(*keys, F.lit(11)), F.lit(pages * page_bits))
    page, bit = F.floor(place / page_bits).alias("_page"), (place % page_bits).alias("_bit")
    bitmap = wanted.select(page, bit).groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))
    known = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    return rows.select("*", page, bit).join(F.broadcast(bitmap), "_page").filter(known).select(*rows.columns)


def hash_runs(frames: Iterator[pd.DataFrame], separator: str) -> Iterator[pd.DataFrame]:
    key, digest = None, None
    for frame in frames:
        done = []
        for own, value in zip(frame["key"], frame["value"]):
            if own != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            else:
                digest.update(separator.encode())
            digest.update(value.encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=["key", "sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "sha256"])


def joined_sha256(rows: DataFrame, order: str) -> DataFrame:
    """``key, sha256``: for each ``key``, the hash of its ``value`` strings in ``order``,
    joined by commas.  Values stream through the hash, so a key may have any number."""
    ordered = rows.repartition("key").sortWithinPartitions("key", order).select("key", "value")
    return ordered.mapInPandas(lambda frames: hash_runs(frames, ","), "key string, sha256 string")
