"""Spherical k-means for the inverted-file vector index.

MLlib's k-means (cosine distance, k-means|| seeding) gives the starting
centroids; Lloyd steps then run to a fixed point, where assigning every
vector to its nearest centroid reproduces the centroids as the unit-length
means of their members.  Each step is one pass over the vectors: every task
assigns its rows and reports per-centroid partial sums and counts (``k``
rows), which the driver adds up, so only ``k x partitions`` small rows move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

_PARTIALS = "cell int, s array<double>, n long, best double"


def _assign_partials(cents_bc):
    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cents = cents_bc.value
        k, dim = cents.shape
        sums = np.zeros((k, dim))
        counts = np.zeros(k, dtype=np.int64)
        worst_sim, worst_vec = np.inf, None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vector"]])
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            sims = x @ cents.T
            cell = np.argmax(sims, axis=1)              # ties go to the lowest number
            np.add.at(sums, cell, x)
            counts += np.bincount(cell, minlength=k)
            best = sims[np.arange(len(cell)), cell]
            i = int(np.argmin(best))
            if best[i] < worst_sim:
                worst_sim, worst_vec = float(best[i]), x[i]
        rows = [(c, sums[c].tolist(), int(counts[c]), None) for c in range(k) if counts[c]]
        if worst_vec is not None:
            rows.append((-1, worst_vec.tolist(), 0, worst_sim))
        yield pd.DataFrame(rows, columns=["cell", "s", "n", "best"])
    return partials


def _step(data: DataFrame, cents: np.ndarray):
    sc = data.sparkSession.sparkContext
    bc = sc.broadcast(cents)
    rows = data.mapInPandas(_assign_partials(bc), _PARTIALS).collect()
    bc.unpersist()
    k, dim = cents.shape
    sums, counts = np.zeros((k, dim)), np.zeros(k, dtype=np.int64)
    worst = sorted(((r["best"], r["s"]) for r in rows if r["cell"] == -1), key=lambda t: t[0])
    for r in rows:
        if r["cell"] >= 0:
            sums[r["cell"]] += np.asarray(r["s"])
            counts[r["cell"]] += r["n"]
    return sums, counts, [np.asarray(v) for _, v in worst]


def spherical_kmeans(vectors: DataFrame, k: int, seed: int = 7, max_steps: int = 200,
                     tol: float = 1e-9, seed_steps: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(centroids, n_members)`` for the vectors in column ``vector``.

    MLlib runs only ``seed_steps`` iterations: the Lloyd steps that follow
    converge anyway.  The input is checkpointed once so every step rereads a
    short plan.  An emptied cluster is reseeded with the vector worst served
    by its centroid.
    """
    data = vectors.select("vector").checkpoint()
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", featuresCol="features",
                   maxIter=seed_steps).fit(data.select(array_to_vector("vector").alias("features")))
    cents = np.asarray([np.asarray(c) for c in model.clusterCenters()], dtype=np.float64)
    cents /= np.linalg.norm(cents, axis=1, keepdims=True)
    for _ in range(max_steps):
        sums, counts, worst = _step(data, cents)
        empty = np.nonzero(counts == 0)[0]
        for c, v in zip(empty, worst):
            sums[c] = v
        for c in empty[len(worst):]:
            sums[c] = cents[c]  # reseeded in a later step
        new = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        shift = float(np.max(np.abs(new - cents)))
        cents = new
        if shift <= tol and not empty.size:
            break
    else:
        raise RuntimeError(f"k-means has no fixed point after {max_steps} steps; allow more steps or fewer clusters")
    _, counts, _ = _step(data, cents)
    return cents, counts
