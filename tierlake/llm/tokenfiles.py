"""Binary files of token ids, shuffled into byte planes.

Ids are written in blocks.  The bytes of a block are transposed so that all
lowest bytes come first, then all second bytes, and so on; each plane is
compressed with zstandard on its own, and the planes that are nearly constant
shrink to nothing.  An index of the blocks closes each file, so any range of ids
can be read without the rest.

A file is: the blocks' planes; the index, 64-bit integers of which each block has
``offset, ids, size of each plane``; the number of blocks; and the mark ``MAGIC``.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.common import stored
from tierlake.llm.tokenization import encoded
from tierlake.session import scratch_path

MAGIC = b"IDPLANE1"
WIDTH = 4  # bytes, and so planes, of an id
BLOCK = 1 << 16  # ids


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block, lowest bytes first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, WIDTH).T
    return [zstandard.compress(plane.tobytes(), 3) for plane in planes]


def from_planes(planes: Iterable[bytes], count: int) -> np.ndarray:
    rows = [np.frombuffer(zstandard.decompress(plane, max_output_size=count), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


def write_file(path: str, arrays: Iterable[np.ndarray]) -> Iterator[int]:
    """Write ids in order and yield the length of each array as it is taken."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    index: list[list[int]] = []
    with system.open_output_stream(name) as out:
        held, size = [], 0

        def flush(everything: bool) -> None:
            nonlocal held, size
            ids = np.concatenate(held) if held else np.zeros(0, np.uint32)
            stop = len(ids) if everything else len(ids) // BLOCK * BLOCK
            for at in range(0, stop, BLOCK):
                block = ids[at:min(at + BLOCK, stop)]
                planes = to_planes(block)
                index.append([out.tell(), len(block), *map(len, planes)])
                out.write(b"".join(planes))
            held, size = [ids[stop:]], len(ids) - stop

        for ids in arrays:
            held.append(ids)
            size += len(ids)
            if size >= BLOCK:
                flush(False)
            yield len(ids)
        flush(True)
        out.write(np.array(index, "<i8").tobytes() + np.array([len(index)], "<i8").tobytes() + MAGIC)


class TokenFile:
    """Reads ranges of ids; keeps the block read last."""

    def __init__(self, path: str) -> None:
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        count = int(np.frombuffer(tail[:8], "<i8")[0])
        row = 8 * (2 + WIDTH)
        self.index = np.frombuffer(self.file.read_at(count * row, size - 16 - count * row), "<i8").reshape(count, -1)
        self.held: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def block(self, number: int) -> np.ndarray:
        if self.held[0] != number:
            at, count, *sizes = map(int, self.index[number])
            raw, ends = self.file.read_at(sum(sizes), at), np.cumsum([0, *sizes])
            self.held = number, from_planes([raw[a:b] for a, b in zip(ends, ends[1:])], count)
        return self.held[1]

    def read(self, start: int, length: int) -> np.ndarray:
        """Ids ``start`` to ``start + length`` of the file."""
        parts = []
        for number in range(start // BLOCK, -(-(start + length) // BLOCK)):
            low = number * BLOCK
            parts.append(self.block(number)[max(start - low, 0):start + length - low])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 2, folder: str | None = None,
                      text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encode all documents and write their ids in ascending id order, null first.

    Returns the documents' index: ``doc_id, path, place`` (first id in the file),
    ``start`` (ids of all documents before) and ``n_tokens``.  Every text gets
    ``end_id``; a null text is an empty one.  Repeated rows are written as often as
    they occur.  A task that is run again writes a new file, and only files of
    finished tasks are in the index.
    """
    root = folder or scratch_path(docs.sparkSession, "token-files")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, place, names = f"{root}/{uuid.uuid4().hex}.ids", 0, []

        def arrays() -> Iterator[np.ndarray]:
            for frame in frames:
                names.extend(zip(frame["doc_id"], frame["part"]))
                yield from encoded(list(frame["text"]), vocabulary, end_id)

        rows = []
        for i, length in enumerate(write_file(path, arrays())):
            name, part = names[i]
            rows.append((None if pd.isna(name) else int(name), part, i, path, place, length))
            place += length
        made = pd.DataFrame(rows, columns=["doc_id", "part", "nth", "path", "place", "n_tokens"])
        yield made.assign(doc_id=pd.array([r[0] for r in rows], dtype="Int64"))

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("part", F.spark_partition_id()))
    index = stored(rows.mapInPandas(
        write, "doc_id long, part int, nth long, path string, place long, n_tokens long"), "token-index")
    files = (index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
                  .select("part", F.coalesce(F.sum("ids").over(
                      Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    return (index.join(files, "part")
                 .select("doc_id", "path", "place", (F.col("before") + F.col("place")).alias("start"), "n_tokens"))


def read_checksums(index: DataFrame) -> DataFrame:
    """Read every document's ids back from the files and add their count and
    CRC-32 as little-endian 32-bit integers: ``doc_id, start, n_tokens, ids_crc32``."""
    def read(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("place")
        file = TokenFile(frame["path"].iloc[0])
        ids = [file.read(int(a), int(n)) for a, n in zip(frame["place"], frame["n_tokens"])]
        return pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "start": frame["start"],
                             "n_tokens": [len(x) for x in ids],
                             "ids_crc32": [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]})

    return index.groupBy("path").applyInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
