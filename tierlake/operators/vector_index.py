"""A stored inverted-file index of vectors.

The index lies in one folder: ``centroids`` and, partitioned by cell, ``vectors`` with
their metadata, a code of one byte for each dimension, and the exact values.  Its number
of cells follows the square root of the table.  A search reads the codes of the probed
cells only, and the exact values of a short list of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.ranking import top_n
from tierlake.session import path_join
from tierlake.sources.lake import write_partitioned

SAMPLE = 20_000  # vectors that the centroids are learned from
CANDIDATES = 5  # short list for each wanted result


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors as rows of unit length."""
    rows = np.stack(column.to_numpy()).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_centroids(vectors: np.ndarray, cells: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means on a sample that fits in memory."""
    rng = np.random.default_rng(7)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(steps):
        cell = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def place(frames: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[pd.DataFrame]:
    """Add each vector's nearest cell and its code."""
    for frame in frames:
        for at in range(0, len(frame), 2_000):
            part = frame.iloc[at:at + 2_000]
            unit = matrix(part["vector"])
            codes = np.rint(unit * 127).astype(np.int8)
            yield part.assign(cell=(unit @ centroids.T).argmax(axis=1).astype(np.int32), code=[c.tobytes() for c in codes])


def build_index(vectors: DataFrame, folder: str, cells: int | None = None) -> None:
    """Store an index of ``vectors`` (``id, vector`` and any metadata) in a new folder.

    Centroids are learned from a sample of at most about ``SAMPLE`` vectors; every vector
    is indexed.  None may be null or zero.
    """
    spark, count = vectors.sparkSession, vectors.count()
    cells = cells or max(1, math.ceil(math.sqrt(count) / 4))
    # A few more than a cell's worth of vectors are sampled for each cell.
    share = min(1.0, max(SAMPLE, 40 * cells) / max(count, 1))
    sample = vectors.select("vector").sample(share, 7).toPandas()["vector"] if count else pd.Series(dtype=object)
    centroids = learn_centroids(matrix(sample), cells) if len(sample) else np.zeros((0, 0), np.float32)
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cell int, centroid array<float>").write.parquet(
        path_join(folder, "centroids"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema) + ", cell int, code binary"
    placed = vectors.mapInPandas(partial(place, centroids=centroids), schema)
    write_partitioned(placed, path_join(folder, "vectors"), "append", ["cell"])


def probe(frames: Iterator[pd.DataFrame], centroids: np.ndarray, probes: int) -> Iterator[pd.DataFrame]:
    """One row for each question and cell that it searches."""
    for frame in frames:
        unit = matrix(frame["vector"])
        near = np.argsort(-(unit @ centroids.T), axis=1, kind="stable")
        cells = [row if everywhere else row[:probes] for row, everywhere in zip(near, frame["everywhere"])]
        yield (frame.assign(cell=cells, query=[u.tobytes() for u in unit]).drop(columns=["vector", "everywhere"])
                    .explode("cell").astype({"cell": "int32"}))


def short_list(_: tuple, stored: pd.DataFrame, asked: pd.DataFrame, filters: list[str], keep: int) -> pd.DataFrame:
    """For each question, the ids of one block whose codes come nearest."""
    found = [pd.DataFrame({"question_id": [], "id": [], "near": []}).astype({"question_id": "int64", "id": "object", "near": "float64"})]
    if len(stored) and len(asked):
        codes = np.frombuffer(b"".join(stored["code"]), np.int8).reshape(len(stored), -1).astype(np.float32)
        queries = np.frombuffer(b"".join(asked["query"]), np.float32).reshape(len(asked), -1)
        near, ids = codes @ queries.T, stored["id"].to_numpy()
        for i, question in enumerate(asked.itertuples(index=False)):
            fits = np.ones(len(stored), bool)
            for name in filters:
                if not pd.isna(wanted := getattr(question, name)):
                    fits &= (stored[name] == wanted).to_numpy()
            rows = np.flatnonzero(fits)
            rows = rows[np.argsort(-near[rows, i], kind="stable")[:keep]]
            found.append(pd.DataFrame({"question_id": question.question_id, "id": ids[rows], "near": near[rows, i]}))
    return pd.concat(found[1:] or found)


def cosine(a: Column, b: Column) -> Column:
    total = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)
    return total(a, b) / F.sqrt(total(a, a) * total(b, b))


def search_index(spark: SparkSession, folder: str, questions: DataFrame, k: int = 10, probed: float = 0.3,
                 filters: tuple[str, ...] = (), block: int = 50_000) -> DataFrame:
    """The ``k`` nearest stored vectors of each question: ``question_id, rank, id, score``.

    ``questions``: ``question_id, vector`` and the ``filters``, metadata columns in which a
    result must equal the question where that isn't null.  A question without filters searches
    the nearest share ``probed`` of all cells, one with filters all of them.  Cells are cut
    into blocks of bounded size.  Scores are exact and rounded to six decimals; ties go to
    the smaller id.
    """
    rows = spark.read.parquet(path_join(folder, "centroids")).orderBy("cell").collect()
    centroids = np.array([r["centroid"] for r in rows], np.float32)
    if not rows:
        return spark.createDataFrame([], "question_id long, rank int, id string, score double")
    stored = spark.read.parquet(path_join(folder, "vectors"))
    everywhere = F.lit(False)
    for name in filters:
        everywhere = everywhere | F.col(name).isNotNull()
    names = ["question_id", *filters]
    schema = ", ".join(f"{n} {questions.schema[n].dataType.simpleString()}" for n in names) + ", cell int, query binary"
    routed = questions.select(*names, "vector", everywhere.alias("everywhere")).mapInPandas(
        partial(probe, centroids=centroids, probes=max(1, math.ceil(probed * len(rows)))), schema)

    sizes = stored.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    asked = routed.join(sizes, "cell").select(*names, "query", "cell", blocks)
    codes = stored.select("id", *filters, "code", "cell").join(sizes, "cell").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks")
    keep = CANDIDATES * k
    near = (codes.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInPandas(
        partial(short_list, filters=list(filters), keep=keep), "question_id long, id string, near double"))
    best = top_n(near, [F.col("near").desc(), F.col("id")], keep, per=["question_id"]).select("question_id", "id")
    exact = best.join(stored.select("id", "vector"), "id").join(
        questions.select("question_id", F.col("vector").alias("asked")), "question_id")
    scored = exact.select("question_id", "id", F.round(cosine(F.col("vector"), F.col("asked")), 6).alias("score"))
    return top_n(scored, [F.col("score").desc(), F.col("id")], k, per=["question_id"]).select(
        "question_id", F.col("rank").cast("int").alias("rank"), "id", "score")
