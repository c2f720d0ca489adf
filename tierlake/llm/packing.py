"""Pack token pieces into as few fixed-length sequences as possible.

Pieces are packed best-fit decreasing in many small parts at once.  A lower
bound from dual feasible functions certifies how many sequences a part needs at
least.  Parts that need more give up their unfilled sequences, and every part
gives up its emptiest one; the pieces so freed are dealt out anew and packed
again, until one part holds them all or no fewer are left than before.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.common import cells_for, stored
from tierlake.llm.tokenization import encoded


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and the end id; one longer than ``capacity`` is
    cut into pieces of that length, with the rest in front.  A null text is an
    empty one, so every row has at least the end id.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for name, ids in zip(frame["doc_id"], encoded(list(frame["text"]), vocabulary, end_id)):
                raw, edges = ids.astype("<u4").tobytes(), [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(name, i, a, b - a, zlib.crc32(raw[4 * a:4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield made.assign(doc_id=pd.array([r[0] for r in rows], dtype="Int64"))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each piece and free space of each bin, longest piece first.

    ``spaces`` has a bit for every amount of free space that some bin has, so the
    tightest bin that fits is the lowest set bit from the piece's length on.
    """
    bins, free, spaces = np.zeros(len(lengths), np.int64), [], 0
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fits = spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            at = open_bins[space].pop()
            if not open_bins[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, len(free)
            free.append(capacity)
        free[at] = left = space - size
        bins[i] = at
        if left:
            open_bins[left].append(at)
            spaces |= 1 << left
    return bins, np.array(free, np.int64)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of bins.

    For each threshold, a dual feasible function counts pieces above
    ``capacity - threshold`` as full bins and those below ``threshold`` as
    nothing; no packing can hold more than ``capacity`` of such sizes in a bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    low = np.arange(0, capacity // 2 + 1)
    high = capacity - low
    large = number[-1] - number[high]
    middle = tokens[high] - np.where(low > 0, tokens[low - 1], 0)
    return int(np.max(large + -(-middle // capacity)))


def pack_part(frame: pd.DataFrame, capacity: int, turn: int, last: bool) -> pd.DataFrame:
    """Pack one part; ``done`` marks the sequences that it keeps."""
    lengths = frame["length"].to_numpy()
    bins, free = best_fit(lengths, capacity)
    certified = last or len(free) == least_bins(lengths, capacity)
    done = np.ones(len(free), bool) if certified else free == 0
    if not last and free.max() > 0:
        done[np.argmax(free)] = False
    order = np.argsort(bins, kind="stable")
    frame, bins, lengths = frame.iloc[order], bins[order], lengths[order]
    before = np.cumsum(lengths) - lengths
    number = (turn << 48) + (int(frame["part"].iloc[0]) << 24) + bins
    return frame.drop(columns="part").assign(
        sequence_id=number, offset=before - before[np.searchsorted(bins, bins)], done=done[bins])


def pack(pieces: DataFrame, capacity: int = 1024, part_size: int = 1000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` up to
    ``capacity``.  Offsets have no gaps; sequence ids are unique, not dense.

    An empty table gives an empty result.  Parts exchange pieces while fewer and
    fewer wait; once that stops, they keep what they have, a valid packing.
    """
    columns = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    schema = f"{columns}, row_no long, sequence_id long, offset long, done boolean"
    waiting, packed = stored(pieces.withColumn("row_no", F.monotonically_increasing_id()), "pieces"), []
    before = math.inf
    for turn in itertools.count():
        count = waiting.count()
        parts = math.ceil(count / max(part_size, cells_for(count))) or 1
        last, before = parts == 1 or count >= before, count
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("row_no", F.lit(turn)), F.lit(parts)))
        result = stored(dealt.groupBy("part").applyInPandas(
            partial(pack_part, capacity=capacity, turn=turn, last=last), schema), "packed")
        packed.append(result.filter("done"))
        if last:
            break
        waiting = result.filter("not done").drop("sequence_id", "offset", "done")
    return reduce(DataFrame.unionByName, packed).drop("done", "row_no")
