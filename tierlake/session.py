"""Spark session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution (runtime
# coalescing and skew-join splitting) and Arrow for Python batches.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (de-duplication, windows, features) lives in RocksDB on
    # local disk with checkpointed changelogs instead of executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tierlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Exported timestamps carry no zone and mean UTC; reading them, casting them
    and taking calendar dates must not depend on the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only a local-mode session without one gets a fresh private
    folder, because there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running lake jobs")
    root = tempfile.mkdtemp(prefix="tierlake-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tierlake/{job}/{uuid.uuid4().hex}"


def path_join(*parts: str) -> str:
    """Join path parts with '/' (works for local paths and URIs alike)."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


__all__ = ["build_session", "ensure_utc", "checkpoint_root", "scratch_path",
           "path_join", "DEFAULT_CONF"]
