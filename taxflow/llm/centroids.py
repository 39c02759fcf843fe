"""Clustering of embedding vectors around moving centroids, skipping the comparisons that geometry rules out.

Every vector keeps an upper bound of the distance to its own centroid and a lower bound of the
distance to all others. When centroids move, the lower bound must be loosened by as much as any
other centroid can have come closer. The full drift of a centroid is rarely needed: seen from the
middle M of its move, a vector x at angle t to the direction of the move gains at most
drift * cos(t), because |x - p| - |x - q| = 2 (x - M)(q - p) / (|x - p| + |x - q|) and the sum
below is at least 2 |x - M|. All vectors of a cluster lie in a sphere around their centroid, so the
smallest such angle of the sphere, found in the plane through its centre and the move, bounds the
loss of the whole cluster. Only vectors whose bounds still overlap are compared with all centroids.

One round is one pass over the vectors. Each task also writes the sums of its clusters, so the next
centroids come from a few numbers per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.llm.common import read_table
from taxflow.llm.vectors import as_matrix, row_slices, whole_numbers
from taxflow.session import release_scratch, scratch_path

#: Relative room for rounding when bounds are compared; within it, a vector is compared exactly.
SLACK = 1e-9

STATE = ("vec_id long, vector array<int>, cluster int, distance long, upper double, lower double, "
         "members long, total array<long>, radius double")


def loosening(centres: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """For each cluster, the most by which any other centroid can have come closer to its vectors.

    `radii` bound the vectors' distances to the old `centres`; never more than the largest drift.
    """
    moves = moved - centres
    drift = np.linalg.norm(moves, axis=1)
    from_middle = centres[:, None] - (centres + moves / 2)  # Sphere i seen from the middle of move j.
    far = np.linalg.norm(from_middle, axis=2)
    along = np.einsum("ijd,jd->ij", from_middle, moves)
    with np.errstate(divide="ignore", invalid="ignore"):
        centre_angle = np.arccos(np.clip(along / (far * drift), -1, 1))
        half_width = np.arcsin(np.clip(radii[:, None] / far, 0, 1))
    angle = np.clip(centre_angle - half_width, 0, np.pi / 2)
    closer = np.where((far <= radii[:, None]) | (drift == 0), drift, drift * np.cos(angle))
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1, initial=0) * (1 + SLACK)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors."""
    return (vectors**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * (vectors @ centroids.T)


def _round(centroids: np.ndarray, drift: np.ndarray, loosened: np.ndarray):
    """The task of one round: new assignments and bounds, then the sums of the task's clusters."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, total, radius = np.zeros(count, np.int64), np.zeros((count, width)), np.zeros(count)
        names = [f.split()[0] for f in STATE.split(", ")]
        empty = [pa.array([], t) for t in (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int64(), pa.float64(),
                                           pa.float64(), pa.int64(), pa.list_(pa.int64()), pa.float64())]
        for batch in row_slices(batches):
            vectors = as_matrix(batch["vector"], width)
            cluster = batch["cluster"].to_numpy(zero_copy_only=False).astype(np.int64)
            upper = batch["upper"].to_numpy(zero_copy_only=False) + drift[cluster]
            lower = batch["lower"].to_numpy(zero_copy_only=False) - loosened[cluster]
            own = ((vectors - centroids[cluster]) ** 2).sum(1)
            # The distance to the own centroid is wanted anyway, so it replaces the upper bound at once.
            upper = np.minimum(upper, np.sqrt(own) * (1 + SLACK))
            unsure = np.flatnonzero(upper * (1 + SLACK) >= lower)
            if len(unsure):
                found = squared_distances(vectors[unsure], centroids)
                nearest = found.argmin(1)  # The first of equals: the smaller number.
                cluster[unsure], own[unsure] = nearest, found.min(1)
                upper[unsure] = np.sqrt(own[unsure]) * (1 + SLACK)
                found[np.arange(len(unsure)), nearest] = np.inf
                lower[unsure] = np.sqrt(found.min(1)) * (1 - SLACK)
            total += np.eye(count)[cluster].T @ vectors
            members += np.bincount(cluster, minlength=count)
            np.maximum.at(radius, cluster, upper)
            columns = [batch["vec_id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(own.astype(np.int64)),
                       pa.array(upper), pa.array(lower), *[pa.nulls(len(own), e.type) for e in empty[6:]]]
            yield pa.RecordBatch.from_arrays([c.cast(e.type) for c, e in zip(columns, empty)], names)
        used = np.flatnonzero(members)
        columns = [*[pa.nulls(len(used), e.type) for e in empty[:2]], pa.array(used, pa.int32()),
                   *[pa.nulls(len(used), e.type) for e in empty[3:6]], pa.array(members[used]),
                   pa.array(list(total[used].astype(np.int64)), pa.list_(pa.int64())), pa.array(radius[used])]
        yield pa.RecordBatch.from_arrays(columns, names)

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64,
                    scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign every vector (vec_id, embedding) to the nearest of `clusters` centroids after `rounds` moves.

    Components become whole numbers (see `whole_numbers`); vectors without exactly `width` of them,
    or with a null or non-finite one, are left out. The first centroids are the vectors with the
    smallest SHA-256 of `seed:vec_id`, in that order; ids that repeat are ordered by their vectors,
    and rows without an id are clustered but never chosen. Each round moves every centroid that has
    vectors to the floor of their mean. Equal distances go to the smaller number.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256. Other
    columns of the input are not read. With fewer vectors than clusters there are fewer clusters;
    an empty table gives no rows.
    """
    spark = vectors.sparkSession
    kept = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("v"))
            .where(F.size("v") == width).select("vec_id", F.col("v").cast("array<int>").alias("vector")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(draw, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], float).reshape(-1, width)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    state = kept.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"),
                        F.lit(0.0).alias("lower"))
    drift = loosened = np.zeros(len(centroids))
    before = None
    for number in range(rounds + 1):
        path = scratch_path(spark, "centroids")
        state.mapInArrow(_round(centroids, drift, loosened), STATE).write.parquet(path)
        if before:
            release_scratch(spark, before)  # Two rounds at most take up space.
        before = path
        written = spark.read.schema(STATE).parquet(path)
        state = written.where("members IS NULL").select("vec_id", "vector", "cluster", "distance", "upper", "lower")
        if number == rounds:
            break
        sums = written.where("members IS NOT NULL").select("cluster", "members", "radius", F.posexplode("total"))
        sums = sums.groupBy("cluster", "pos").agg(F.sum("members"), F.max("radius"), F.sum("col")).collect()
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for cluster, pos, members, radius, total in sums:  # One number per cluster and component.
            moved[cluster, pos], radii[cluster] = total // members, radius
        drift = np.linalg.norm(moved - centroids, axis=1) * (1 + SLACK)
        loosened = loosening(centroids, radii, moved)
        centroids = moved
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())  # One number per cluster.
    numbers = [(c, i, sum(inertia.values()), hashlib.sha256(",".join(str(int(x)) for x in centroids[c]).encode()).hexdigest())
               for c, i in inertia.items()]
    per_cluster = spark.createDataFrame(numbers, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of the `embeddings` table."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
