"""The corpus pipeline from stored documents to packed sequences."""

import os

import corpus_pipeline
from tierlake.llm.common import stored


def test_documents_become_sequences(spark, small_root):
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    columns, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small_root), "pipeline-test")
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left and left <= ids, name
        ids = left
    packed = stored(corpus_pipeline.STAGES[-1][1](spark, docs, small_root), "pipeline-test").toPandas()
    packed = packed.sort_values(["sequence_id", "offset"])
    sequences = packed.groupby("sequence_id")
    assert set(packed.doc_id) == ids and sequences.length.sum().max() <= 1024
    assert (sequences.length.cumsum() - packed.length == packed.offset).all()
