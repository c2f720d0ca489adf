"""Keep the silver business table current from the change log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.history import live_rows, merge_upsert
from tierlake.plans.history import KEY, STATE_COLUMNS
from tierlake.session import path_join
from tierlake.sources.lake import path_exists
from tierlake.streaming.sinks import run_to_end

CHANGE_SCHEMA = ("seq bigint, business_id string, op string, changed_at timestamp_ntz, name string, "
                 "city string, categories string, is_open int, stars double")


def versions_path(lake: str) -> str:
    return path_join(lake, "silver", "businesses_from_log")


def _committed(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Latest committed version (below ``before``), from the version folders."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name.split("=", 1)[1])
            if before is None or v < before:
                versions.append(v)
    return max(versions) if versions else None


def read_version(spark: SparkSession, lake: str, version: int | None = None) -> DataFrame | None:
    """The table with tombstones as committed by micro-batch ``version``
    (the latest when None).  Every committed version stays readable."""
    path = versions_path(lake)
    v = _committed(spark, path) if version is None else version
    return None if v is None else spark.read.parquet(path_join(path, f"version={v}"))


def read_current(spark: SparkSession, lake: str) -> DataFrame:
    return live_rows(read_version(spark, lake), "op").select(*STATE_COLUMNS)


def upsert_batch(spark: SparkSession, lake: str):
    path = versions_path(lake)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("changed_at", F.col("changed_at").cast("timestamp"))
        prev = _committed(spark, path, before=batch_id)
        target = (changes.limit(0) if prev is None
                  else spark.read.parquet(path_join(path, f"version={prev}")))
        merged = merge_upsert(target, changes, KEY, "seq", "op")
        merged.write.mode("overwrite").parquet(path_join(path, f"version={batch_id}"))
    return handle


def start_business_upsert(spark: SparkSession, changes: DataFrame, lake: str, checkpoint: str):
    """Merge each micro-batch of changes into the business table.

    Each batch commits a new version (the previous version merged with the
    batch, tombstones kept), written under its batch id: a replayed batch
    rewrites the same version, and the merge itself is order-free and
    idempotent.  On Parquet this rewrites the table per batch; a table format
    with MERGE (for example Delta Lake) applies the same rule in place.
    """
    return run_to_end(changes.writeStream.foreachBatch(upsert_batch(spark, lake)), checkpoint)
