"""Read the platform's exported tables.

Exports are Parquet files named ``<table>.parquet`` under one root.  Their
timestamps carry no zone and mean UTC, so they are read as zoned timestamps
in a UTC session.  Only the columns a plan uses reach the scan: Catalyst
prunes the rest and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.session import ensure_utc, path_join


def table_path(root: str, name: str) -> str:
    return path_join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """One exported table as the source of a stream, whether the export is a single file
    or a folder of files.  Streams read folders and patterns; this pattern matches only
    the table itself."""
    return path_join(root, f"{{{name}.parquet}}")


def zone_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to zoned ones (the values mean UTC)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One exported table, with timestamps as UTC instants."""
    ensure_utc(spark)
    return zone_timestamps(spark.read.parquet(table_path(root, name)))


# Declared schemas of the exports that land in bronze unchanged.
EXPORT_SCHEMAS = {
    "reviews": ("review_id string, user_id string, business_id string, stars double, useful int, "
                "funny int, cool int, text string, date string, ingested_at timestamp_ntz"),
}


def read_declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An export read with its declared schema (columns and types fixed by the
    platform, not inferred from the files), timestamps as UTC instants."""
    ensure_utc(spark)
    return zone_timestamps(spark.read.schema(EXPORT_SCHEMAS[name]).parquet(table_path(root, name)))


class Tables:
    """Lazy accessor for the exported tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
