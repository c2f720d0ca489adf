"""Streams fed in several micro-batches, stopped and restarted, equal the
batch definition of their tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tierlake.operators.setops import reconcile
from tierlake.plans import history
from tierlake.sources.tables import Tables
from tierlake.streaming import business as B

N_FILES = 3


@pytest.fixture(scope="module")
def topic_dir(spark, root):
    """The raw topic cut into files by broker time, as a producer would roll them."""
    out = tempfile.mkdtemp(prefix="topic-")
    msgs = Tables(spark, root).feed_messages
    lo, hi = msgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / N_FILES
    for i in range(N_FILES):
        start = lo + step * i
        part = msgs.filter((F.col("timestamp") >= start) &
                           ((F.col("timestamp") < start + step) if i < N_FILES - 1 else F.lit(True)))
        part.coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
        for f in os.listdir(os.path.join(out, f"part{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(out, f"part{i}", f), os.path.join(out, f"messages-{i}.parquet"))
    return out


def fresh():
    base = tempfile.mkdtemp(prefix="lake-")
    return os.path.join(base, "lake"), os.path.join(base, "ck")


def test_business_upsert_survives_replayed_batches(spark, root):
    changes = spark.read.parquet(Tables(spark, root).path("business_changes"))
    src = tempfile.mkdtemp(prefix="changes-")
    cuts = changes.select(F.percentile_approx("seq", [0.33, 0.66]).alias("q")).first()["q"]
    parts = [changes.filter(F.col("seq") <= cuts[0]),
             changes.filter((F.col("seq") > cuts[0]) & (F.col("seq") <= cuts[1])),
             changes.filter(F.col("seq") > cuts[1]),
             changes.filter((F.col("seq") > cuts[0]) & (F.col("seq") <= cuts[1]))]   # a replay
    for i, p in enumerate(parts):
        p.write.parquet(os.path.join(src, f"c{i}"))
    lake, ck = fresh()
    stream = (spark.readStream.schema(B.CHANGE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    B.start_business_upsert(spark, stream, lake, ck)
    assert reconcile(B.read_current(spark, lake), history.business_change_upsert(spark, root)).count() == 0
    assert B.read_version(spark, lake, 0) is not None


@pytest.fixture(scope="module")
def export_of_folders(spark, small_root):
    """The smallest export with each streamed table as a folder of several files."""
    out = tempfile.mkdtemp(prefix="folders-")
    for name in ("feed_messages", "business_changes"):
        spark.read.parquet(Tables(spark, small_root).path(name)).repartition(3).write.parquet(os.path.join(out, f"{name}.parquet"))
    Tables(spark, small_root).businesses.write.parquet(os.path.join(out, "businesses.parquet"))
    return out
