"""Shards of near-equal size, cut at sampled splitters.

Records are ordered by the hash of their text.  Size-weighted samples of the
keys propose quantile boundaries, one pass measures the exact bytes between
them, and every range that holds the border of two shards is sampled and cut
again until the border is exact enough.  Equal texts are neighbours in that
order, and a border inside a small group of them moves to the group's edge.
Larger groups, which would make shards uneven that way, are dealt first, and the
borders share out the room they leave.  Only a group that no shard has room for
is cut by record.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import cells_for, running_offsets, stored

GROUP = 16  # leading characters of a key that stand for the text


def range_number(cuts: list[str]) -> Column:
    """Number of cuts at or before a record's key: first the block of cuts, then
    the place in the block."""
    if not cuts:
        return F.lit(0)
    width = cells_for(len(cuts))
    blocks = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    key = F.col("key")
    block = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda cut: cut <= key)) - 1
    inside = F.size(F.filter(F.get(F.lit(blocks), F.greatest(block, F.lit(0))), lambda cut: cut <= key))
    return F.greatest(block, F.lit(0)) * width + inside


def total_bytes(records: DataFrame) -> int:
    return records.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]


def weighted_keys(records: DataFrame, total: int, expected: int) -> list[str]:
    """A repeatable sample of about ``expected`` keys, drawn with a chance in
    proportion to a record's bytes, in key order."""
    draw = F.pmod(F.xxhash64("key"), F.lit(2**30)) / F.lit(float(2**30))
    found = records.filter(draw < F.col("size") * F.lit(expected / max(total, 1))).select("key")
    return sorted(r[0] for r in found.collect())


def dealt_groups(records: DataFrame, room: list[float], least: float) -> dict[str, int]:
    """Shards of the groups of equal texts that weigh more than ``least``, the
    heaviest first, each where most room is left; takes it from ``room``.

    At most ``total / least`` groups are that heavy, whatever the size of the table.
    """
    groups = (records.groupBy(F.substring("key", 1, GROUP).alias("text"))
                     .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                     .filter((F.col("rows") > 1) & (F.col("bytes") > least)).collect())
    home = {}
    for text, size, _ in sorted(groups, key=lambda g: (-g["bytes"], g["text"])):
        shard = max(range(len(room)), key=lambda s: (room[s], -s))
        if size <= room[shard] + least:
            home[text] = shard
            room[shard] -= size
    return home


def splitters(records: DataFrame, room: list[float], cuts_per_round: int, sample_per_cut: int,
              slack: float) -> list[str]:
    """Keys that share out the records' bytes in proportion to each shard's
    ``room``, within ``slack`` bytes or half a record.

    The driver sees a sample of about ``cuts_per_round * sample_per_cut`` keys
    and one total for each range, whatever the size of the table.
    """
    total = total_bytes(records)
    free = [max(r, 0.0) for r in room]
    goals = [total * before / (sum(free) or 1.0) for before in accumulate(free[:-1])]
    cuts = {"": 0}  # bytes before each cut
    wide, weight = records, total
    while True:
        sample = weighted_keys(wide, weight, cuts_per_round * sample_per_cut)
        step = -(-len(sample) // cuts_per_round) or 1
        fresh = set(sample[step // 2::step]) - set(cuts)
        known = sorted({*cuts, *fresh})
        if fresh:
            spans = dict(tuple(r) for r in wide.groupBy(range_number(known)).agg(F.sum("size")).collect())
            at = 0
            for i, key in enumerate(known):
                at = cuts.setdefault(key, at) + spans.get(i + 1, 0)
        before = [cuts[k] for k in known] + [total]
        around = [bisect_right(before, g, hi=len(known)) - 1 for g in goals]
        uneven = {i for i, g in zip(around, goals)
                  if min(g - before[i], before[i + 1] - g) > slack}
        if not fresh or not uneven:
            return [known[i] if g - before[i] <= before[i + 1] - g or i + 1 == len(known) else known[i + 1]
                    for i, g in zip(around, goals)]
        cuts = {known[j]: before[j] for i in [0, *around] for j in (i, i + 1) if j < len(known)}
        weight = sum(before[i + 1] - before[i] for i in uneven)
        wide = records.filter(range_number(known).isin([i + 1 for i in uneven]))


def keep_groups(records: DataFrame, cuts: list[str], most: float) -> list[str]:
    """Move each cut that parts a group of equal texts to the nearer end of the
    group, if that shifts at most ``most`` bytes."""
    order = sorted(set(cuts))
    texts = sorted({k[:GROUP] for k in order if k})
    text = F.substring("key", 1, GROUP)
    found = (records.filter(text.isin(texts)).groupBy(text.alias("text"), range_number(order).alias("range"))
             .agg(F.sum("size").alias("bytes")).collect())
    moved = []
    for cut in cuts:
        parts = [(r["range"] <= order.index(cut), r["bytes"]) for r in found if r["text"] == cut[:GROUP]]
        left, right = (sum(size for before, size in parts if before == side) for side in (True, False))
        if left and min(left, right) <= most:
            cut = cut[:GROUP] if left <= right else cut[:GROUP] + "~"
        moved.append(cut)
    return list(accumulate(moved, max))


def shard_by_size(docs: DataFrame, shards: int = 24, text: str = "text", doc_id: str = "doc_id",
                  cuts_per_round: int = 128, sample_per_cut: int = 16,
                  tolerance: float = 0.002, group_slack: float = 0.01) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``: a document weighs its
    UTF-8 bytes plus 8 (a null text has none and the checksum of an empty one),
    and slots number the documents of a shard from 0 without gaps.  Documents of
    equal text share a shard unless none has room for them; a shard's size is kept
    to about ``tolerance + group_slack`` of its share.
    Repeated rows and rows without an id are records of their own; an empty
    table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    records = stored(docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.concat(*[F.lpad(F.hex(k), 16, "0") for k in (
            F.xxhash64(body), F.xxhash64(F.col(doc_id)), F.monotonically_increasing_id())]).alias("key")),
        "shard-records")
    share = total_bytes(records) / shards
    room = [share] * shards
    home = dealt_groups(records, room, group_slack * share)
    texts = sorted(home)
    text_no = range_number(texts) - 1
    dealt = F.when(F.get(F.lit(texts), text_no) == F.substring("key", 1, GROUP),
                   F.get(F.lit([home[t] for t in texts]), text_no)) if home else F.lit(None).cast("int")
    records = records.withColumn("dealt", dealt)
    rest = records.filter(F.col("dealt").isNull())
    cuts = splitters(rest, room, cuts_per_round, sample_per_cut, tolerance * share)
    cuts = keep_groups(rest, cuts, group_slack * share)
    cells = cells_for(records.count() // shards)
    placed = (records.withColumn("shard", F.coalesce("dealt", range_number(cuts)).cast("int"))
                     .withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(cells))))
    numbered = running_offsets(placed, ["shard"], "cell", [F.col("key")], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
