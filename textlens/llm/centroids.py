"""Exact k-means on whole numbers, with the nearest centroid found by a tournament of bisectors.

The points as far from one centroid as from another form a plane. Its normal and threshold are
whole numbers, so the sign of one linear test tells without rounding which of the two is nearer.
One test for each further centroid leaves the nearest; its distance alone is then computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import persist_table

# Components below this give tests and distances that fit in 64 bits; larger ones take Python's integers.
_SMALL = 1 << 26
_ROWS = 4096


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * value)`` as exact integers."""
    scaled = np.floor(values * scale)
    if not len(scaled) or np.abs(scaled).max() < _SMALL:
        return scaled.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(scaled)


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds for all pairs: ``normal[a, b] @ x > threshold[a, b]`` if b is nearer than a."""
    squares = (centroids * centroids).sum(1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid's number and squared distance for each point; ties take the smaller number."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = (normals[winner, rival] * points).sum(1) - thresholds[winner, rival]
        winner[(side > 0).astype(bool)] = rival
    apart = points - centroids[winner]
    return winner, (apart * apart).sum(1)


def _points(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors, some thousand rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            flat = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part.column(0), _whole(flat.reshape(-1, size), scale)


def _first_centroids(vectors: DataFrame, k: int, size: int, scale: int) -> np.ndarray:
    """The k vectors whose ids have the smallest digests, in that order."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(digest, "embedding").limit(k).select("embedding").collect()
    return _whole(np.array([r[0] for r in rows], np.float64).reshape(-1, size), scale)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; one without vectors stays."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, size), object)
        for _, points in _points(batches, size, scale):
            winner, _ = nearest(points, centroids)
            counts += np.bincount(winner, minlength=k)
            for c in np.unique(winner):
                totals[c] += points[winner == c].sum(0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(used, size), pa.int32()), pa.array(np.tile(np.arange(size), len(used)), pa.int32()),
            pa.array(np.repeat(counts[used], size), pa.int64()),
            pa.array([str(int(t)) for t in totals[used].ravel()], pa.string())], ["cluster", "place", "n", "total"])

    found = (vectors.mapInArrow(sums, "cluster int, place int, n long, total string").groupBy("cluster", "place")
             .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    moved = centroids.astype(object)
    for r in found:
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return moved if np.abs(moved).max() >= _SMALL else moved.astype(np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64) -> DataFrame:
    """Cluster ``vec_id, embedding`` around k centroids, in whole numbers and so the same on every run.

    Components become ``floor(scale * value)``. Vectors without exactly ``size`` components, or
    with a null or non-finite one, are left out. The k vectors whose ids have the smallest
    digests are the first centroids (fewer vectors: fewer centroids); each round moves them to
    the means of their vectors. Returns ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia, inertia`` (distances summed) and ``centroid``, the final one. Repeated
    rows each count and get a row; a missing id is kept. Distances and their sums have to
    fit in 64 bits; if one does not, the job fails. An empty table gives an empty result.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & ~bad)
    centroids = _first_centroids(kept, k, size, scale)
    spark, id_type = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(kept, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _points(batches, size, scale):
            winner, distance = nearest(points, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(winner, pa.int32()), pa.array(distance.tolist(), pa.int64())], ["vec_id", "cluster", "distance"])

    assigned = persist_table(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clustered-vectors")
    ends = spark.createDataFrame([(c, [int(x) for x in row]) for c, row in enumerate(centroids)],
                                 "cluster int, centroid array<long>")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = sums.join(F.broadcast(ends), "cluster").withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # k rows at most
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
