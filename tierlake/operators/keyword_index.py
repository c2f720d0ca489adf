"""A stored keyword index: which documents hold a term, and how often.

``postings`` lists terms by document, in folders by hash of the term, so a search
reads only the folders of its terms.  ``documents`` lists what each load indexed.  A
later load of a document replaces the earlier one; nothing stored is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions.text import counted, terms
from tierlake.operators.retrieval import bm25_ranking
from tierlake.session import path_join
from tierlake.sources.lake import path_exists

BUCKETS = 64  # folders of each load; all loads of an index need the same number


def bucket_of(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def term_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_terms, term, n_occurrences`` from documents with their ``terms``."""
    return docs.select("doc_id", "n_terms", F.inline(counted(F.col("terms"))))


class KeywordIndex:
    """The index in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.postings_path, self.documents_path = path_join(root, "postings"), path_join(root, "documents")

    def load(self, docs: DataFrame, replaced: DataFrame) -> None:
        """Index ``docs`` (``doc_id, business_id, text``) anew.

        Earlier entries of the ids in ``replaced`` (``doc_id``) no longer count,
        whether or not ``docs`` holds them again.  A load counts once its documents are
        written, which happens last; one that breaks off before leaves no trace in reads.
        """
        nth = 0
        if path_exists(self.spark, self.documents_path):
            nth = self.spark.read.parquet(self.documents_path).agg(F.coalesce(F.max("nth"), F.lit(-1))).first()[0] + 1
        load = f"load-{uuid.uuid4().hex}"
        split = docs.select("doc_id", "business_id", terms("text").alias("terms")).withColumn("n_terms", F.size("terms"))
        (term_counts(split)
              .select("term", "doc_id", "n_occurrences", "n_terms", F.lit(load).alias("load"), bucket_of("term").alias("bucket"))
              .hint("rebalance", "bucket").sortWithinPartitions("load", "bucket", "term")
              .write.mode("append").partitionBy("load", "bucket").parquet(self.postings_path))
        gone = replaced.select("doc_id").distinct().join(docs, "doc_id", "left_anti")
        (split.drop("terms").unionByName(gone, allowMissingColumns=True)
              .select("*", F.lit(load).alias("load"), F.lit(nth).alias("nth"))
              .write.mode("append").parquet(self.documents_path))

    def documents(self) -> DataFrame:
        """``doc_id, business_id, n_terms, load`` of every document now in the index."""
        latest = F.max_by(F.struct("business_id", "n_terms", "load"), "nth").alias("now")
        return (self.spark.read.parquet(self.documents_path).groupBy("doc_id").agg(latest)
                    .select("doc_id", "now.*").filter("n_terms is not null"))

    def postings(self, wanted: DataFrame | None = None) -> DataFrame:
        """``term, doc_id, n_occurrences, n_terms, business_id`` of all current documents,
        or only of the terms in ``wanted`` (``term``)."""
        rows = self.spark.read.parquet(self.postings_path)
        if wanted is not None:
            rows = rows.join(wanted.select("term", bucket_of("term").alias("bucket")).distinct(), ["bucket", "term"], "left_semi")
        return (rows.join(self.documents().drop("n_terms"), ["doc_id", "load"])
                    .select("term", "doc_id", "n_occurrences", "n_terms", "business_id"))

    def search(self, queries: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
        """The result of ``bm25_search`` without reading a text.

        ``cities`` gives the ``city`` of each ``business_id``.  Only the postings of the
        queries' terms are read and moved.
        """
        found = self.postings(queries.select(F.explode("qterms").alias("term")))
        used = F.flatten(F.collect_list(F.array_repeat("term", F.col("n_occurrences"))))
        docs = (found.groupBy("doc_id", "business_id", "n_terms").agg(used.alias("terms"))
                     .join(cities, "business_id", "left").select("doc_id", "business_id", "city", "terms", "n_terms"))
        totals = self.documents().agg(F.count("*").alias("n_docs"), F.avg("n_terms").alias("avgdl"))
        return bm25_ranking(docs, queries, totals, found.groupBy("term").agg(F.count("*").alias("df")), k)
