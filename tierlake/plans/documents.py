"""Load business documents that the operational store exports as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans.marts import WEEKDAYS
from tierlake.sources.lake import lake_write, raw_file_scan

FIELDS = ["business_id string", "name string", "address string", "city string", "state string", "postal_code string",
          "latitude double", "longitude double", "stars double", "review_count int", "is_open int", "attributes string",
          "categories string", f"hours struct<{', '.join(d + ': string' for d in WEEKDAYS)}>", "updated_at string"]


def load_business_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: the document's columns, or the whole line as ``unreadable_line``.

    Fields that a document leaves out are null.  A line that is cut off gives no columns,
    not even those before the cut.
    """
    return documents_by_file(spark, path).drop("source_file")


def documents_by_file(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join([*FIELDS, "_broken string"])
    doc = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})
    rows = raw_file_scan(spark, path, "text", "value string").withColumn("doc", doc)
    readable = F.col("doc").isNotNull() & F.col("doc._broken").isNull()
    columns = [F.when(readable, F.col(f"doc.{f.split()[0]}")).alias(f.split()[0]) for f in FIELDS]
    return (rows.select(*columns, F.when(~readable, F.col("value")).alias("unreadable_line"), "source_file")
                .withColumn("updated_at", F.col("updated_at").cast("timestamp")))


def land_business_documents(spark: SparkSession, path: str, lake: str) -> None:
    """Append readable documents to the bronze business table and unreadable lines, with
    their file, to the dead-letter tier."""
    rows = documents_by_file(spark, path)
    lake_write(rows.filter("unreadable_line is null").drop("unreadable_line"), lake, "bronze", "businesses")
    lake_write(rows.filter("unreadable_line is not null").select("unreadable_line", "source_file"), lake, "dlq", "businesses")
