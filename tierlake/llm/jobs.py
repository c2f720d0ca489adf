"""The corpus operators applied to the stored tables, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.common import stored, word_count
from tierlake.llm.exactdedup import TextIndex, exact_duplicates
from tierlake.llm.mixing import by_position, plan_mix
from tierlake.llm.neardup import duplicate_groups
from tierlake.llm.packing import pack, token_pieces
from tierlake.llm.pages import main_text
from tierlake.llm.personal import BASE_KINDS as PERSONAL_KINDS
from tierlake.llm.personal import personal_summary
from tierlake.llm.quality import judge
from tierlake.llm.secrets import BASE_KINDS, Ledger, blob_id, secret_summary
from tierlake.llm.sharding import shard_by_size
from tierlake.llm.spans import span_report
from tierlake.llm.tokenfiles import read_checksums, write_token_files
from tierlake.llm.tokenization import vocabulary
from tierlake.session import path_join, scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(root, f"{name}.parquet"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes of each document, in training order."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = by_position(plan_mix(stored(docs, "document-sizes"), F.col("size")))
    return planned.select("doc.doc_id", "size", "source_size", "target", "taken",
                          F.get(F.col("uses.position"), F.lit(0)).alias("position"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with shards of near-equal bytes."""
    sharded = shard_by_size(table(spark, root, "documents"), shards=24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def secret_scan(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Counts and places of secrets in every document.

    With the folder of a lasting ``ledger``, texts that an earlier run scanned are
    not scanned again; without one, all are.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = secret_summary(docs, Ledger(spark, ledger or scratch_path(spark, "secret-ledger")))
    report = span_report(docs.select("doc_id", blob_id("text").alias("blob")), found, "blob", BASE_KINDS)
    return report.drop("blob")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    rows, found = personal_summary(table(spark, root, "documents").select("doc_id", "text"))
    return span_report(rows.select("doc.doc_id", "row_no"), found, "row_no", PERSONAL_KINDS).drop("row_no")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 1024."""
    return pack(token_pieces(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json")))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from files."""
    return read_checksums(write_token_files(table(spark, root, "documents"), vocabulary("word_bpe_49k.json")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the learned rules keep it."""
    judged = judge(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *[f"counts.{c}" for c in counts], "base_failed", "kept")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document; one of each is kept."""
    groups = duplicate_groups(table(spark, root, "documents"), width=2)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(table(spark, root, "pages"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every document, and which row of it stays."""
    return exact_duplicates(table(spark, root, "documents"), TextIndex(spark, scratch_path(spark, "text-index")))
