"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept; all but the last
return documents.  ``run`` stores every stage's result, so a stage never repeats
the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.llm.common import stored
from tierlake.llm.mixing import mixed_corpus
from tierlake.llm.neardup import without_duplicates
from tierlake.llm.packing import pack, token_pieces
from tierlake.llm.quality import judge
from tierlake.llm.secrets import Ledger, mask_secrets
from tierlake.llm.tokenization import vocabulary
from tierlake.session import path_join, scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    labels = spark.read.parquet(path_join(root, "labels.parquet"))
    return judge(docs, labels).filter("kept").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_duplicates(docs)


def safe_documents(spark: SparkSession, docs: DataFrame, root: str, ledger: str | None = None) -> DataFrame:
    """Mask secrets in the texts.  Texts that a lasting ledger knows aren't scanned again."""
    return mask_secrets(docs, Ledger(spark, ledger or scratch_path(spark, "secret-ledger")))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the mix,
    in training order."""
    return mixed_corpus(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents' tokens into pieces and pack them into sequences."""
    return pack(token_pieces(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secret scans", safe_documents),
    ("source mixing", mixed_documents),
    ("sequence packing", packed_documents),
]


def run(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Apply all stages to the documents under ``root``.

    ``ledger`` is the folder of a secrets ledger that outlives the run.
    """
    docs = spark.read.parquet(path_join(root, "documents.parquet"))
    for name, stage in STAGES:
        options = {"ledger": ledger} if stage is safe_documents else {}
        docs = stored(stage(spark, docs, root, **options), name.replace(" ", "-"))
    return docs
