"""Exact k-means on integer vectors, accelerated by heap-ordered bounds (Hamerly and Drake, 2015).

A vector's *gap* is its lower bound (the distance to the second-nearest centroid) minus its upper
bound (the distance to its assigned centroid). When the centroids move, a gap shrinks by at most the
shift of the assigned centroid plus the largest shift of any other. That sum is the same for a whole
cluster, and its running total over the iterations is the cluster's *drift*.

Bounds therefore never need updating. Each cluster keeps its vectors in a heap keyed by *expiry*:
the gap plus the drift at the time the gap was computed. Each iteration pops the vectors whose
expiry the drift has reached, recomputes their exact distances and pushes them back. The centroid
sums are updated incrementally from the vectors that changed cluster. The result is identical to
that of Lloyd's algorithm.

The heaps are tables on shared storage, and vectors are never shuffled. Only the centroids and their
sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsieve.frames import arrow_bounded, check_size, create_local_df, union_all
from boxsieve.storage import ScratchDir, materialize

N_CLUSTERS = 16
N_ROUNDS = 3
QUANTIZATION_SCALE = 64

#: Below this squared norm, every squared distance fits in a long.
MAX_SQUARED_NORM = 2.0**60
#: The heaps are compacted into a single run when they reach this many runs.
MAX_RUNS = 8
#: Approximate number of vector components and distances a task holds in memory at once.
BATCH_VALUES = 1 << 20
#: Approximate number of candidate vectors sent to the driver to pick the initial centroids.
MAX_SAMPLED_ROWS = 1 << 17

# Relative margin that keeps every bound conservative despite rounding errors in square roots.
_FLOAT_TOLERANCE = 1e-12
_HEAP_ENTRY_SCHEMA = (
    "vec_id long, vector array<long>, previous int, cluster int, expiry double"
)


@dataclass(frozen=True)
class ClusteringResult:
    """The output of k-means, with each vector assigned to its nearest final centroid."""

    #: One row per vector: ``vec_id``, ``cluster`` and the squared ``distance`` to its centroid.
    assignments: DataFrame
    #: ``cluster``, ``centroid``, ``n_vectors`` and ``inertia`` (the sum of squared distances).
    clusters: DataFrame
    #: Number of vectors scanned in each assignment step. The first step is a full scan.
    n_scanned: list[int]


def quantize(
    embeddings: DataFrame, n_components: int, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Quantize ``(vec_id, embedding)`` to ``(vec_id, vector)``, mapping x to ``floor(scale * x)``.

    Embeddings that are null, have the wrong dimension, or contain a null, NaN or infinity are
    dropped. Duplicate rows and rows with a null id are kept, and other columns are ignored.
    """
    valid_df = embeddings.filter(
        f"size(embedding) = {n_components} AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def init_centroids(
    vectors: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = 1
) -> np.ndarray:
    """Sample the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order.

    Returns fewer than ``n_clusters`` centroids if the input has fewer rows. Null ids sort last,
    and ties between duplicate ids are broken by vector.
    """
    if n_clusters < 1:
        raise ValueError(f"there must be a cluster at least, not {n_clusters}")
    check_size(n_clusters, "clusters")
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    # Each task sends its top rows to the driver, so coalesce to avoid one task per file.
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    vectors = vectors.coalesce(max(MAX_SAMPLED_ROWS // n_clusters, n_cores))
    sampled_rows = (
        vectors.orderBy(sort_key.asc_nulls_last(), "vector").limit(n_clusters).collect()
    )
    return np.array([row.vector for row in sampled_rows], np.int64)


def cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, n_rounds: int = N_ROUNDS
) -> ClusteringResult:
    """Run up to ``n_rounds`` k-means iterations from ``centroids`` on :func:`quantize` output.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index. Each
    centroid then moves to the floored mean of its vectors; an empty cluster keeps its centroid. All
    arithmetic is exact, and a vector whose norm is too large for that raises an error. Duplicate
    rows and rows with a null id are included, and an empty input yields no assignments.
    """
    check_size(centroids.size + len(centroids), "centroid components")
    spark = vectors.sparkSession
    drift = np.zeros(len(centroids))
    totals = np.zeros((len(centroids), centroids.shape[-1] + 1), np.int64)
    with ScratchDir(spark) as scratch:
        heaps = _ExternalHeaps(scratch)
        unassigned_df = vectors.selectExpr("vec_id", "vector", "int(NULL) AS cluster")
        scanned_df = heaps.push(_reassign_vectors(unassigned_df, centroids, drift))
        n_scanned = [scanned_df.count()]
        for _ in range(n_rounds if n_scanned[0] else 0):
            _update_cluster_totals(totals, scanned_df)
            sums, sizes = totals[:, :-1], totals[:, -1:]
            means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)
            if (means == centroids).all():
                break
            drift, centroids = drift + _compute_centroid_drift(centroids, means), means
            scanned_df = heaps.push(
                _reassign_vectors(heaps.pop(drift), centroids, drift)
            )
            n_scanned.append(scanned_df.count())
        assignments = materialize(_with_distances(heaps.entries(), centroids))
    return ClusteringResult(
        assignments, materialize(_summarize_clusters(assignments, centroids)), n_scanned
    )


class _ExternalHeaps:
    """One external-memory heap per cluster, stored as sorted runs (Sanders, 2000).

    A push writes a new run. A pop reads the head of every run through a filter pushed down to
    Parquet's page indexes, so unexpired entries are neither rescanned nor rewritten. Drift never
    decreases, so the drift at the last pop identifies the entries already removed from older runs.
    """

    def __init__(self, scratch: ScratchDir):
        self._scratch = scratch
        self._runs: list[tuple[DataFrame, Column]] = []

    def entries(self) -> DataFrame:
        return union_all(run.filter(is_live) for run, is_live in self._runs)

    def push(self, entries: DataFrame) -> DataFrame:
        """Write the entries as a new run and return the stored DataFrame."""
        if len(self._runs) >= MAX_RUNS:
            self._runs = [(self._write_run(self.entries()), F.lit(True))]
        run = self._write_run(entries)
        self._runs.append((run, F.lit(True)))
        return run

    def pop(self, drift: np.ndarray) -> DataFrame:
        """Remove and return the entries whose expiry is at most their cluster's drift."""
        expiry = F.col("expiry")
        cluster_drift = F.lit(drift)[F.col("cluster")]
        # The comparisons with constants are logically redundant, but enable predicate pushdown.
        expired_df = self.entries().filter(
            (expiry <= drift.max()) & (expiry <= cluster_drift)
        )
        is_live = (expiry > drift.min()) & (expiry > cluster_drift)
        self._runs = [(run, is_live) for run, _ in self._runs]
        return expired_df

    def _write_run(self, entries: DataFrame) -> DataFrame:
        return self._scratch.write(entries.sortWithinPartitions("cluster", "expiry"))


def _reassign_vectors(
    df: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    """Assign each vector to its nearest centroid and return the resulting heap entries."""
    batch_size = BATCH_VALUES // max(sum(centroids.shape), 1) + 1

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[i : i + batch_size] for b in batches for i in range(0, len(b), batch_size)
        ):
            sq_distances = _squared_distances(
                _vectors_to_matrix(batch["vector"]), centroids
            )
            cluster = sq_distances.argmin(axis=1)
            distances = np.sqrt(sq_distances)
            upper_bound = distances.min(axis=1)
            distances[np.arange(len(batch)), cluster] = np.inf
            expiry = (distances.min(axis=1) + drift[cluster]) * (
                1 - _FLOAT_TOLERANCE
            ) - upper_bound
            batch = batch.append_column("cluster", pa.array(cluster, pa.int32()))
            yield batch.append_column("expiry", pa.array(expiry))

    return df.selectExpr("vec_id", "vector", "cluster AS previous").mapInArrow(
        assign_batches, _HEAP_ENTRY_SCHEMA
    )


def _vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, of shape ``(n_vectors, n_centroids)``."""
    for points in vectors, centroids:
        if np.square(points, dtype=float).sum(axis=1).max() > MAX_SQUARED_NORM:
            raise OverflowError(
                "a vector is too long for exact distances; lower the scale"
            )
    vector_sq_norms, centroid_sq_norms = (
        np.square(points).sum(axis=1) for points in (vectors, centroids)
    )
    return vector_sq_norms[:, None] - 2 * (vectors @ centroids.T) + centroid_sq_norms


def _compute_centroid_drift(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return, for each cluster, its centroid's shift plus the largest shift of any other."""
    shifts = np.sqrt(np.square(new_centroids - old_centroids).sum(axis=1)) * (
        1 + _FLOAT_TOLERANCE
    )
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


def _update_cluster_totals(totals: np.ndarray, scanned_df: DataFrame) -> None:
    """Update each cluster's sums and size (the last column) in place from reassigned vectors."""
    deltas_df = (
        scanned_df.filter("NOT cluster <=> previous")
        .selectExpr("vector", "stack(2, cluster, 1, previous, -1) AS (cluster, sign)")
        .dropna(subset="cluster")
        .selectExpr(
            "cluster", "sign", "posexplode(array_append(vector, 1L)) AS (place, value)"
        )
        .groupBy("cluster", "place")
        .agg(F.expr("sum(sign * value)"))
    )
    cluster, component, delta = map(
        np.array, arrow_bounded(deltas_df, "centroid components").columns
    )
    totals[cluster, component] += delta


def _with_distances(entries: DataFrame, centroids: np.ndarray) -> DataFrame:
    @F.arrow_udf("long")
    def distance_udf(vectors: pa.Array, cluster: pa.Array) -> pa.Array:
        return pa.array(
            np.square(_vectors_to_matrix(vectors) - centroids[cluster.to_numpy()]).sum(
                axis=1
            )
        )

    return entries.select(
        "vec_id", "cluster", distance_udf("vector", "cluster").alias("distance")
    )


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    schema = "cluster int, centroid array<long>"
    clusters_df = create_local_df(
        assignments.sparkSession, enumerate(centroids.tolist()), schema
    )
    stats_df = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"), F.sum("distance").alias("inertia")
    )
    return clusters_df.join(stats_df, "cluster", "left").fillna(0)
