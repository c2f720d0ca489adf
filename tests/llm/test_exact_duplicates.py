"""Exact duplicates against plain grouping.  All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from tierlake.llm import exactdedup
from tierlake.llm.exactdedup import CuckooFilter, TextIndex, exact_duplicates

DOCS = "doc_id long, text string, digest string, row int"


def frame(spark, rows):
    """Documents with extra columns whose names the index uses itself."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], DOCS)


def plain_groups(rows):
    groups = {}
    for i, text in rows:
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(key, []).append((-len(text or ""), i is None, i))
    return {key: (min(members)[2], len(members)) for key, members in groups.items()}


def texts(count=900):
    rng = np.random.default_rng(5)
    rows = [(i, " " * int(rng.integers(0, 3)) + f"text {int(n)}\n") for i, n in enumerate(rng.integers(0, 400, count))]
    return rows + [(5000 + i, "hot text") for i in range(600)] + [
        (None, None), (9000, ""), (9001, " \t\n\x0b"), (9002, "\xa0"), (None, "text 1"), (9003, "é 😀 " * 30_000), (9003, "again"), (9003, "again")]


def test_groups_equal_plain_grouping(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exactdedup, "SHARD_TEXTS", 300)
    rows = texts()
    found = exact_duplicates(frame(spark, rows), TextIndex(spark, str(tmp_path))).collect()
    want = plain_groups(rows)
    assert len(found) == len(rows)
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in found} == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(want) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_rows_join_and_leave(spark, tmp_path, monkeypatch):
    """After each change the index equals one built from the rows then live."""
    monkeypatch.setattr(exactdedup, "SHARD_TEXTS", 200)
    first, second = texts(400), [(20_000 + i, f"text   {i}  ") for i in range(500)]
    index = TextIndex(spark, str(tmp_path))
    index.add(frame(spark, first))
    index = TextIndex(spark, str(tmp_path))
    index.add(frame(spark, second))
    gone = first[::3] + second[::2] + [(77, "never added"), (9003, "again")]
    index.remove(frame(spark, gone))
    live = list(first + second)
    for row in gone:
        if row in live:
            live.remove(row)
    none = exactdedup.NO_ID
    found = {r["digest"].hex(): (None if r["id"] == none else r["id"], r["copies"]) for r in index.entries().collect()}
    assert found == plain_groups(live)


def test_no_documents(spark, tmp_path):
    assert exact_duplicates(frame(spark, []), TextIndex(spark, str(tmp_path))).count() == 0


@pytest.mark.parametrize("count", [10, 5000])
def test_filter_finds_what_it_holds(count):
    values = [int(x) for x in np.random.default_rng(1).integers(0, 2**63, 2 * count)]
    held = CuckooFilter(1 << count.bit_length())
    assert all(held.add(v) for v in values[:count])
    assert all(v in held for v in values[:count])
    assert sum(v in held for v in values[count:]) < 0.01 * count + 1
    for v in values[:count]:
        held.remove(v)
    assert not any(held.marks)


def test_full_filter_says_so():
    held = CuckooFilter(4)
    assert not all(held.add(v << 40 | v) for v in range(1, 40))
