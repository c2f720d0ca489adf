"""Prefix trie of conversations, grown from vertical bitmaps.

Conversations are dealt into shards of neighbouring ids.  A shard keeps, for each pair
of position and turn, the bitset of its conversations that have this turn there.  A
depth-first walk starts with all conversations; intersecting a node's bitset with such
postings gives its children, and bit counts give their sizes.  The same node of several
shards has the same key, a hash of its path, by which the shards' counts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import Workspace, joined_sha256, stored, with_group, word_count

SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 100_000  # a shard ends when it has either
ROOT = bytes(16)
NODES = "key binary, depth int, up array<binary>, conv_id long, n_convs long, words long, ends array<long>"


def walk(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """All nodes of one shard, whose conversations come in ascending order of id.

    ``up`` holds the keys of the ancestors 1, 2, 4, ... levels above.
    """
    postings: dict[tuple[int, bytes], int] = {}
    lengths: dict[int, int] = {}
    for i, own in enumerate(turns):
        lengths[len(own)] = lengths.get(len(own), 0) | 1 << i
        for place, (turn, _) in enumerate(own):
            postings[place, turn] = postings.get((place, turn), 0) | 1 << i
    path: list[bytes] = []
    open_nodes = [(0, ROOT, (1 << len(ids)) - 1)]
    while open_nodes:
        depth, key, members = open_nodes.pop()
        del path[depth:]
        path.append(key)
        lowest = (members & -members).bit_length() - 1
        up = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        ending = rest = members & lengths.get(depth, 0)
        ends = []
        while rest:
            ends.append(ids[(rest & -rest).bit_length() - 1])
            rest &= rest - 1
        yield key, depth, up, ids[lowest], members.bit_count(), turns[lowest][depth - 1][1] if depth else 0, ends
        rest = members & ~ending
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][depth][0]
            child = members & postings[depth, turn]
            open_nodes.append((depth + 1, hashlib.blake2b(key + turn, digest_size=16).digest(), child))
            rest &= ~child


def shard_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a sorted partition into shards at the starts of conversations; a row without
    a turn starts one."""
    def grown(block: int = 20_000) -> Iterator[pd.DataFrame]:
        nodes = walk(ids, turns) if ids else iter(())
        while part := [node for _, node in zip(range(block), nodes)]:
            yield pd.DataFrame(part, columns=[c.split()[0] for c in NODES.split(", ")])

    ids, turns, count = [], [], 0
    for frame in frames:
        for conv_id, turn, words in zip(frame["conv_id"], frame["digest"], frame["words"]):
            if turn is not None:
                turns[-1].append((turn, words))
                count += 1
                continue
            if len(ids) == SHARD_CONVERSATIONS or count >= SHARD_TURNS:
                yield from grown()
                ids, turns, count = [], [], 0
            ids.append(conv_id)
            turns.append([])
    yield from grown()


def subtree_sums(nodes: DataFrame, levels: int, values: list[str]) -> DataFrame:
    """``key`` and the sums of ``values`` over every node's subtree, itself included.

    After step k, a node has the sum over the 2**k levels from it down: its own, and
    those of the nodes 2**(k - 1) levels below, which send theirs up.
    """
    rows = nodes.select("key", "up", *values)
    for k in range(levels):
        sent = F.struct(F.get("up", F.lit(k)).alias("key"), F.lit(None).cast("array<binary>").alias("up"), *values)
        rows = (rows.select(F.inline(F.array(F.struct("key", "up", *values), sent))).filter("key is not null")
                    .groupBy("key").agg(F.first("up", ignorenulls=True).alias("up"), *[F.sum(v).alias(v) for v in values]))
    return rows.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` names all ids, also of
    conversations without turns.  Returns ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    of the subtree), ``saved_tokens`` (words that sharing prefixes saves in the subtree)
    and ``ends_sha256`` (of the ids of members that end here, ascending, joined by
    commas).  Turns are taken by number, null first, then by role and text; a missing
    role or text is empty.  Rows without a conversation id are left out.
    """
    work = Workspace(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(32)))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("kind"), "turn", role.alias("role"),
        digest.alias("digest"), word_count(F.col("text")).alias("words"))
    starts = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    rows = rows.unionByName(starts.withColumn("kind", F.lit(0)).withColumn("words", F.lit(0).cast("long")), allowMissingColumns=True)
    local = work.store(rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
                           .select("conv_id", "digest", "words").mapInPandas(shard_nodes, NODES), "shard-nodes")

    nodes = local.groupBy("key").agg(F.first("depth").alias("depth"), F.first("up").alias("up"), F.min("conv_id").alias("conv_id"),
                                     F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"))
    parent = F.get("up", F.lit(0))
    children = nodes.groupBy(parent.alias("key")).agg(F.count("*").alias("n_children")).filter("key is not null")
    nodes = work.store(nodes.join(children, "key", "left").fillna(0, ["n_children"])
                            .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                            .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = subtree_sums(nodes, deepest.bit_length(), ["n_leaves", "saved_tokens"])

    named = nodes.select("key", "conv_id", "depth", "n_convs", "n_children", parent.alias("parent"))
    parents = nodes.filter("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                    F.col("n_children").alias("size"))
    below = with_group(named.filter("depth > 0"), parents, "parent", "size").drop("parent", "size")
    named = below.unionByName(named.filter("depth = 0").drop("parent"), allowMissingColumns=True)
    ends = local.select(F.hex("key").alias("key"), F.explode("ends").alias("ending")).withColumn("value", F.col("ending").cast("string"))
    digests = joined_sha256(ends, "ending").select(F.unhex("key").alias("key"), "sha256")
    result = stored(named.join(sums, "key").join(digests, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")), "conversation-trie")
    work.remove()
    return result
