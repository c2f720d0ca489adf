"""The prefix trie against plain grouping of prefixes.  All turns are made up for the tests."""

import hashlib

import numpy as np
import pytest

from tierlake.llm import trie

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def plain_trie(conversations):
    """Nodes by grouping every prefix of every conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = lambda node: [other for other in members if other[:len(node)] == node]
    children = lambda node: sum(len(other) == len(node) + 1 for other in below(node))
    saved = lambda node: (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    rows = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children(node),
                  sum(children(other) == 0 for other in below(node)), sum(map(saved, below(node))),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("size", [3, 4096])
def test_nodes_equal_plain_grouping(spark, monkeypatch, size):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", size)
    rng = np.random.default_rng(size)
    roles = ["user", "assistant", ""]
    conversations = {int(c): [(roles[int(x) % 3], "word " * int(x)) for x in rng.integers(0, 3, rng.integers(0, 7))]
                     for c in rng.choice(10**6, 90, replace=False)}
    conversations |= {2_000_000 + i: [("user", "Hi there"), ("assistant", "Hello")] for i in range(40)}
    conversations |= {-5: [("user", "long " * 20_000)] * 30, 7: []}
    rows = [(c, i or None, role or None, text or None, "x", 1) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "Nobody's", "x", 1)]
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    rows = found.collect()
    assert {tuple(r) for r in rows} == plain_trie(conversations) and len(rows) == len({tuple(r) for r in rows})


def test_no_conversations(spark):
    empty = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(empty, empty).count() == 0
