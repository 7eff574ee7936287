"""Centroid clustering: k-means with Orchard's search for the nearest centroid.

Every centroid has a list of the others, nearest first.  A vector walks the list
of the best centroid so far and jumps to the list of a closer one as soon as it
meets it.  Centroids already compared are marked and skipped.  Once the next
centroid in a list lies strictly beyond twice the vector's distance, none of
the remaining ones can be as near, so the walk ends there.

Components are whole numbers and all sums are exact, so the result depends on
neither the number of tasks nor their order.  Each task adds up its vectors per
cluster; only these sums leave it, and only the centroids reach the driver.

Edge cases: vectors that are null, hold a null or have another number of
components take no part, nor do those with components of 2^27 or more, whose
squared distances would not fit 64 bits; with fewer vectors than centroids,
every vector starts one; centroids that no vector is nearest to stay where they
are; ties go to the smaller centroid number; a null id never starts a centroid
before others; repeated rows count each time; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2**27


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid and the squared distance to it.

    All vectors walk their lists at the same time, one step per turn.
    """
    apart = squared(centroids[:, None], centroids[None])
    lists = np.argsort(apart, axis=1, kind="stable")
    # Squared, "beyond twice the distance" is beyond four times; dividing keeps it within 64 bits.
    quarter = -(-apart // 4)
    best = np.zeros(len(vectors), np.int64)
    distance = squared(vectors, centroids[0])
    place = np.zeros(len(vectors), np.int64)
    seen = np.zeros((len(vectors), len(centroids)), bool)
    seen[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        other = lists[best[walking], place[walking]]
        reachable = quarter[best[walking], other] <= distance[walking]
        walking, other = walking[reachable], other[reachable]
        place[walking] += 1
        new = ~seen[walking, other]
        rows, met = walking[new], other[new]
        seen[rows, met] = True
        found = squared(vectors[rows], centroids[met])
        closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
        rows = rows[closer]
        best[rows], distance[rows], place[rows] = met[closer], found[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def matrix(values: pa.Array, width: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Count and component sums of every cluster: ``cluster``, ``place``, ``n`` and ``total``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        counts = np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), centroids.shape[1])
            best, _ = nearest(rows, centroids)
            counts += np.bincount(best, minlength=len(centroids))
            for cluster in np.unique(best):
                sums[cluster] += rows[best == cluster].sum(axis=0)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(full, pa.int32()), "n": pa.array(counts[full]),
            "sums": pa.array(list(sums[full]), pa.list_(pa.int64())),
        })

    parts = vectors.select("values").mapInArrow(add, "cluster int, n long, sums array<bigint>")
    return parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(matrix(batch.column(1), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0), "cluster": pa.array(best, pa.int32()), "distance": pa.array(distance)})

    return vectors.select(F.col("vec_id").cast("long"), "values").mapInArrow(
        search, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    width: int,
    k: int = 8,
    rounds: int = 10,
    seed: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Clusters of all vectors with ``width`` components, and the centroids.

    ``vectors`` has ``vec_id`` and ``values``, an array of whole numbers;
    ``store`` writes a table to a shared folder and reads it back.  The first
    centroids are the vectors whose ids, hashed with ``seed``, come first.
    Returns a table of ``vec_id``, ``cluster`` and squared ``distance``, and one
    of ``cluster`` and ``centroid``.
    """
    whole = (F.size("values") == width) & ~F.exists("values", lambda x: x.isNull()) & (
        F.greatest(F.array_max("values"), -F.array_min("values")) < LARGEST)
    kept = store(vectors.select("vec_id", "values").where(whole))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(drawn.asc_nulls_last(), "values").select("values").limit(k).collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        # A row per centroid and component.
        for row in cluster_sums(kept, centroids).collect():
            centroids[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    table = kept.sparkSession.createDataFrame(
        [(number, row) for number, row in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")
    return store(assign(kept, centroids)), table


def cluster_digests(assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assigned vectors with the inertia of their cluster and of all, and a hash of their centroid."""
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per cluster, beside a single total.
    about = centroids.join(inertia, "cluster").crossJoin(F.broadcast(total)).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256))
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
