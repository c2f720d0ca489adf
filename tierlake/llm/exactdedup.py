"""Exact duplicates by an index of live texts that rows can join and leave.

Texts are equal when they agree in everything but white space.  The index keeps one
entry for each live text, dealt into shards by digest.  A shard's cuckoo filter says
at once that a digest is new; when it says that the digest may be known, the entries
of its bucket decide.  A full filter is built anew, twice as large, from the entries.
"""

from __future__ import annotations

import math
import uuid
from array import array
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.common import SEPARATORS, matching_paths, with_group
from tierlake.session import path_join

SLOTS = 4  # marks in a bucket
KICKS = 200  # marks moved before a filter counts as full
SHARD_TEXTS = 50_000  # live texts that a shard should hold
NO_ID = 2**63 - 1  # stands for a missing id, which comes after all others

CHANGE = "digest binary, copies long, chars long, id long, row string"
STATE = f"shard int, {CHANGE}, filter binary"
ROWS = "id long, chars long, digest binary, row string, change int"
COLUMNS = ["digest", "copies", "chars", "id", "row"]


class CuckooFilter:
    """16-bit marks of 64-bit hashes, each in one of two buckets."""

    def __init__(self, buckets: int, marks: bytes | None = None) -> None:
        self.marks = array("H", marks if marks else bytes(2 * SLOTS * buckets))
        self.mask = len(self.marks) // SLOTS - 1

    def places(self, value: int) -> tuple[int, int, int]:
        """A hash's mark and its two buckets; either follows from the other and the mark."""
        mark, first = (value >> 48) or 1, value & self.mask
        return mark, first, self.other(first, mark)

    def other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, bucket: int, mark: int) -> int:
        """Position of a mark in a bucket, or -1."""
        for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.marks[at] == mark:
                return at
        return -1

    def __contains__(self, value: int) -> bool:
        mark, first, second = self.places(value)
        return self.find(first, mark) >= 0 or self.find(second, mark) >= 0

    def add(self, value: int) -> bool:
        """Add a hash; False if the filter is full, which leaves another one out."""
        mark, first, second = self.places(value)
        for bucket in (first, second):
            if (at := self.find(bucket, 0)) >= 0:
                self.marks[at] = mark
                return True
        bucket = second
        for turn in range(KICKS):
            at = bucket * SLOTS + (mark + turn) % SLOTS
            mark, self.marks[at] = self.marks[at], mark
            bucket = self.other(bucket, mark)
            if (at := self.find(bucket, 0)) >= 0:
                self.marks[at] = mark
                return True
        return False

    def remove(self, value: int) -> None:
        """Take out one mark of a hash that was added."""
        mark, first, second = self.places(value)
        at = max(self.find(first, mark), self.find(second, mark))
        self.marks[at] = 0


def number(digest: bytes) -> int:
    return int.from_bytes(digest[8:16], "little")


class Shard:
    """The live texts of one shard: its filter, and entries in buckets by digest."""

    def __init__(self, entries: list[list], marks: bytes | None) -> None:
        self.content: dict[int, list[list]] = {}
        for entry in entries:
            self.content.setdefault(number(entry[0]), []).append(entry)
        self.filter = CuckooFilter(0, marks) if marks else None
        if self.filter is None:
            self.rebuild(1 << max(4, (len(entries) // 3).bit_length()))

    def rebuild(self, buckets: int) -> None:
        """Build the filter from the entries, with more buckets until all fit."""
        while True:
            self.filter = CuckooFilter(buckets)
            if all(self.filter.add(value) for value, bucket in self.content.items() for _ in bucket):
                return
            buckets *= 2

    def find(self, digest: bytes) -> list | None:
        value = number(digest)
        if value not in self.filter:
            return None
        return next((e for e in self.content.get(value, ()) if e[0] == digest), None)

    def insert(self, digest: bytes, copies: int, best: tuple) -> None:
        """Count more copies of a text; the best of all stays its keeper."""
        entry = self.find(digest)
        if entry:
            entry[1] += copies
            entry[2] = min(entry[2], best)
            return
        self.content.setdefault(number(digest), []).append([digest, copies, best])
        if not self.filter.add(number(digest)):
            self.rebuild(2 * (self.filter.mask + 1))

    def replace(self, digest: bytes, copies: int, best: tuple) -> None:
        """Set what is left of a text; without copies it leaves the index."""
        entry = self.find(digest)
        if entry and copies:
            entry[1:] = copies, best
        elif entry:
            self.content[number(digest)].remove(entry)
            self.filter.remove(number(digest))


def entries_of(frame: pd.DataFrame) -> Iterator[tuple]:
    for digest, copies, chars, doc, row in zip(*(frame[c] for c in COLUMNS)):
        yield digest, int(copies), (-int(chars), int(doc), row)


def update_shard(key: tuple, new: pd.DataFrame, old: pd.DataFrame, change: str) -> pd.DataFrame:
    """Bring changes into one shard and return all of it, its filter in a last row."""
    known = old["digest"].notna()
    marks = old.loc[~known, "filter"]
    shard = Shard([list(e) for e in entries_of(old[known])], marks.iloc[0] if len(marks) else None)
    for entry in entries_of(new):
        getattr(shard, change)(*entry)
    rows = [(key[0], digest, copies, -chars, doc, row, None)
            for bucket in shard.content.values() for digest, copies, (chars, doc, row) in bucket]
    rows.append((key[0], None, 0, 0, 0, None, shard.filter.marks.tobytes()))
    return pd.DataFrame(rows, columns=["shard", *COLUMNS, "filter"])


def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each text of a batch, so that many copies travel as few rows."""
    for frame in frames:
        ranked = frame.sort_values(["chars", "id", "row"], ascending=[False, True, True])
        best = ranked.drop_duplicates("digest")
        yield best.assign(copies=best["digest"].map(frame["digest"].value_counts()))[COLUMNS]


class TextIndex:
    """Live texts under ``folder``, one stored version after each change.

    Of equal texts, the row with the most characters stays, then the one with the
    smallest id (null last), then the one added first.  A null text is empty, and
    empty texts are equal.  An index opened on a folder that holds one goes on from its
    last version; a change that failed halfway is passed over.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.versions = [path.split("/")[-3] for path in matching_paths(spark, path_join(folder, "*/texts/_SUCCESS"))]
        self.shards = int(self.versions[-1].split("-")[1]) if self.versions else 1
        self.texts = self.entries().count()

    def rows(self) -> DataFrame:
        """Every row added so far (``change`` 1) or removed (-1)."""
        paths = [path_join(self.folder, version, "rows") for version in self.versions]
        return self.spark.read.schema(ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], ROWS)

    def state(self) -> DataFrame:
        if not self.versions:
            return self.spark.createDataFrame([], STATE)
        return self.spark.read.schema(STATE).parquet(path_join(self.folder, self.versions[-1], "texts"))

    def entries(self) -> DataFrame:
        """One row for each live text: ``digest, copies`` and its keeper's ``chars, id, row``."""
        return self.state().filter("digest is not null").drop("shard", "filter")

    def digested(self, docs: DataFrame, text: str, doc_id: str) -> DataFrame:
        body = F.coalesce(F.col(text), F.lit(""))
        digest = F.unhex(F.sha2(F.translate(body, SEPARATORS, ""), 256))
        row = F.format_string("%08d-%016x", F.lit(len(self.versions) + 1), F.monotonically_increasing_id())
        return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                           F.length(body).cast("long").alias("chars"), digest.alias("digest"), row.alias("row"))

    def advance(self, rows: DataFrame, changes: DataFrame | None, size: int) -> None:
        """Store ``rows`` and the texts after ``changes`` as the next version; without
        changes, the rows are new ones."""
        state, shards = self.state(), max(self.shards, math.ceil((size + self.texts) / SHARD_TEXTS))
        deal = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")
        if shards != self.shards:  # texts are dealt anew, and new filters follow from them
            state = state.filter("digest is not null").withColumn("shard", deal)
        version = f"{len(self.versions) + 1:08d}-{shards}-{uuid.uuid4().hex}"
        path = path_join(self.folder, version, "rows")
        rows.write.parquet(path)
        if changes is None:
            changes = self.spark.read.schema(ROWS).parquet(path).drop("change").mapInPandas(combine, CHANGE)
            change = "insert"
        else:
            change = "replace"
        (changes.withColumn("shard", deal).groupBy("shard").cogroup(state.groupBy("shard"))
                .applyInPandas(partial(update_shard, change=change), STATE)
                .write.parquet(path_join(self.folder, version, "texts")))
        self.versions.append(version)
        self.shards, self.texts = shards, self.entries().count()

    def add(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """Add all rows of ``docs``; returns them as ``id, chars, digest, row``."""
        self.advance(self.digested(docs, text, doc_id).withColumn("change", F.lit(1)), None, docs.count())
        return self.spark.read.schema(ROWS).parquet(path_join(self.folder, self.versions[-1], "rows")).drop("change")

    def remove(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> None:
        """Remove live rows that equal those of ``docs`` in id and text, one for one;
        rows that the index doesn't hold are ignored."""
        same = ["digest", "id", "chars"]
        asked = self.digested(docs, text, doc_id).groupBy(*same).agg(F.count("*").alias("asked"))
        live = (self.rows().join(asked.select("digest").distinct(), "digest", "left_semi")
                    .groupBy(*same, "row").agg(F.sum("change").alias("live")).filter("live > 0").join(asked, same, "left"))
        nth = F.row_number().over(Window.partitionBy(*same).orderBy(F.desc("row")))
        ranked = live.withColumn("gone", nth <= F.coalesce("asked", F.lit(0)))
        gone = ranked.filter("gone").select("id", "chars", "digest", "row", F.lit(-1).alias("change"))
        best = F.min(F.when(~F.col("gone"), F.struct((-F.col("chars")).alias("less"), "id", "row"))).alias("best")
        left = ranked.groupBy("digest").agg(F.count_if(~F.col("gone")).alias("copies"), best)
        self.advance(gone, left.select("digest", "copies", F.coalesce(-F.col("best.less"), F.lit(0)).alias("chars"),
                                       F.coalesce("best.id", F.lit(0)).alias("id"), "best.row"), 0)


def exact_duplicates(docs: DataFrame, index: TextIndex, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``docs`` to the index and say for each row which row of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row, dropped
    ones too; the group counts all live rows.  Of rows that repeat id and text, one stays.
    """
    rows = index.add(docs, text, doc_id)
    groups = index.entries().select("digest", F.col("copies").alias("group_size"),
                                    F.col("id").alias("keep_id"), F.col("row").alias("keep_row"))
    known = lambda name: F.when(F.col(name) != NO_ID, F.col(name))
    return with_group(rows, groups, "digest", "group_size").select(
        known("id").alias("doc_id"), known("keep_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
