"""The stored keyword index against one built at once and against a search of the texts."""

import pytest

from tierlake.operators.keyword_index import KeywordIndex


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replaced_and_rejected_texts_leave_the_index(spark, tmp_path):
    docs = lambda *r: spark.createDataFrame(r, "doc_id string, business_id string, text string")
    index = KeywordIndex(spark, str(tmp_path))
    first = docs(("a", "x", "Good good pie"), ("b", "x", "cold soup"), ("c", None, None))
    index.load(first, first)
    later = docs(("a", "x", "bad pie"))
    index.load(later, docs(("a", None, None), ("b", None, None)))
    assert rows(index.postings().drop("business_id")) == [("bad", "a", 1, 2), ("pie", "a", 1, 2)]
    assert rows(index.documents().select("doc_id", "n_terms")) == [("a", 2), ("c", 0)]
