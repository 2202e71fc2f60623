"""Clustering of vectors around centroids, in exact integer arithmetic.

The nearest centroid is found by a tournament.  The points as near to centroid a as to centroid b form
a plane, given by the normal 2 (b - a) and the limit |b|^2 - |a|^2, and one inner product tells on which
side of it a vector lies.  So k - 1 such tests leave one centroid, and only its distance is computed.
A vector on the plane itself stays with the smaller number.

Every round is one pass over the vectors: a task returns a count and sums per centroid, whatever the
number of its vectors.  Nothing is stored between rounds, so a lost executor costs its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.llm.vector_search import scaled_vector

RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid (ties: the smaller) and the squared distance to it; all int64."""
    norms = (centroids * centroids).sum(axis=1)
    normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
    limits = norms[None, :] - norms[:, None]
    best = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", points, normals[best, rival]) - limits[best, rival]
        best[side > 0] = rival
    apart = points - centroids[best]
    return best, np.einsum("ij,ij->i", apart, apart)


def _points(batch: pa.RecordBatch, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components of the vectors that take part."""
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False))
    values = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    fine = np.isfinite(values).all(axis=1)
    return batch.column(0).to_numpy()[fine], np.floor(values[fine] * scale).astype(np.int64)


def _totals(vectors: DataFrame, centroids: np.ndarray, scale: int) -> dict[int, tuple[int, int, list[int]]]:
    """Per centroid that has vectors: their number, their summed squared distance and their summed components."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, inertia = np.zeros(count, np.int64), np.zeros(count, np.int64)
        sums = np.zeros((count, dimensions), np.int64)
        for batch in batches:
            _, points = _points(batch, dimensions, scale)
            best, distance = nearest_centroids(points, centroids)
            rows += np.bincount(best, minlength=count)
            np.add.at(inertia, best, distance)
            for number in np.unique(best):
                sums[number] += points[best == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count, dtype=np.int32)), pa.array(rows), pa.array(inertia),
                                          pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "rows", "inertia", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster int, rows long, inertia long, sums array<long>")
    total = parts.filter("rows > 0").groupBy("cluster").agg(
        F.sum("rows").alias("rows"), F.sum("inertia").alias("inertia"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)])
    return {row[0]: (row[1], row[2], list(row[3:])) for row in total.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``vec_id, embedding``; other columns are ignored.

    Vectors take part if they have ``dimensions`` components, none of them null or non-finite; each component x
    becomes ``floor(scale * x)``.  The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``.  A round assigns all vectors and moves each centroid to the floor of its vectors' mean; a
    centroid without vectors stays.  A last assignment follows.  Returns ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``, the
    digest of the final centroid's components joined by commas.  Equal vectors may give equal centroids, of which the
    smaller number gets all vectors.  With fewer vectors than ``clusters`` there are as many centroids as vectors,
    and without any the result is empty.  Summed distances must fit into 64 bits.
    """
    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    drawn = (source.select("vec_id", scaled_vector(F.col("embedding"), scale).alias("point")).filter(F.size("point") == dimensions)
             .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "point").limit(clusters).collect())
    centroids = np.array([row["point"] for row in drawn], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], RESULT)
    for _ in range(rounds):
        for number, (rows, _, sums) in _totals(source, centroids, scale).items():
            centroids[number] = [s // rows for s in sums]
    inertia = np.zeros(len(centroids), np.int64)
    for number, (_, summed, _) in _totals(source, centroids, scale).items():
        inertia[number] = summed
    names = F.array(*[F.sha2(F.lit(",".join(map(str, c))), 256) for c in centroids.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = _points(batch, dimensions, scale)
            best, distance = nearest_centroids(points, centroids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best.astype(np.int32)), pa.array(distance),
                                              pa.array(inertia[best])], ["vec_id", "cluster", "distance", "cluster_inertia"])

    return (source.mapInArrow(assign, "vec_id long, cluster int, distance long, cluster_inertia long")
            .select("*", F.lit(int(inertia.sum())).cast("long").alias("inertia"), names[F.col("cluster")].alias("centroid_sha256")))
