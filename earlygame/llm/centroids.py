"""K-means (Lloyd's algorithm) on integer vectors, with an incrementally updated distance matrix.

Each vector is stored with its dot product with every centroid. When a centroid moves, only its
changed components are needed to update the products, and these become few as the clusters converge.
All arithmetic is on integers, so no rounding error accumulates and results are independent of
partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlygame.sources.storage import IterationStore, create_local_table

# The centroids are serialized to every task, so their total number of components is capped.
MAX_COMPONENTS = 4_000_000
# The squared distance between two vectors within this squared norm fits in 63 bits.
MAX_SQUARED_LENGTH = 2.0**61 * 0.999
# `point` and `dots` are packed as binary, which Spark stores many times faster than arrays. The
# first row of each batch holds `arrivals`: the batch's net change to each cluster's count and sums.
_STATE_SCHEMA = "vec_id BIGINT, point BINARY, dots BINARY, cluster INT, distance BIGINT, arrivals ARRAY<BIGINT>"
_CLUSTERS_SCHEMA = "cluster INT, centroid ARRAY<BIGINT>, members BIGINT, cluster_inertia BIGINT, inertia BIGINT"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_points`.

    members: one row per vector, with `vec_id`, `cluster` and squared `distance` to the centroid.
    clusters: one row per cluster, with its `centroid`, its size as `members`, its sum of squared
        distances as `cluster_inertia`, and the total over all clusters as `inertia`.
    """

    members: DataFrame
    clusters: DataFrame


def quantize_embeddings(
    vectors: DataFrame, dimensions: int, scale: int = 1024
) -> DataFrame:
    """Return `vec_id` and `point`, which is `embedding` multiplied by `scale` and floored.

    Vectors that are null, have the wrong length, or contain a null or non-finite value are dropped.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    point = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    valid_vectors = vectors.where((F.size("embedding") == dimensions) & is_finite)
    return valid_vectors.select("vec_id", point.alias("point"))


def cluster_points(
    points: DataFrame, k: int, max_iterations: int, seed: int = 0
) -> ClusteringResult:
    """Run k-means on the output of `quantize_embeddings` for up to `max_iterations` iterations.

    The initial centroids are the points with the lowest SHA-256 of `<seed>:<vec_id>`; null ids sort
    last, and ties are broken by the point itself. Fewer than `k` points yield fewer clusters, and
    empty input yields none. Each iteration assigns every point to its nearest centroid (lowest
    cluster id on a tie) and moves each centroid to the floored mean of its points. An empty cluster
    keeps its centroid. Duplicate rows count as separate points, and other columns are ignored.
    Points whose squared distances could overflow 64 bits raise an error.

    Points are never shuffled: each iteration replaces the stored matrix with an updated one and
    aggregates only the points that were reassigned.
    """
    spark = points.sparkSession
    points = points.select(
        F.col("vec_id").cast("long"), F.col("point").cast("array<long>")
    )
    centroids = _init_centroids(points, k, seed)
    if not len(centroids):
        return _build_clustering_result(
            create_local_table(spark, [], _STATE_SCHEMA), centroids
        )
    store = IterationStore(spark, "centroids")
    state = store.save(
        points.mapInArrow(partial(_assign_initial_clusters, centroids), _STATE_SCHEMA)
    )
    totals = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
    for _ in range(max_iterations):
        totals += _aggregate_cluster_deltas(state).reshape(totals.shape)
        prev_centroids, (counts, sums) = centroids, np.hsplit(totals, [1])
        centroids = np.where(counts > 0, sums // np.maximum(counts, 1), prev_centroids)
        if np.array_equal(centroids, prev_centroids):
            break
        state = store.save(
            state.mapInArrow(
                partial(_reassign_clusters, prev_centroids, centroids), _STATE_SCHEMA
            )
        )
    return _build_clustering_result(state, centroids)


def _init_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    first_row = points.select(F.size("point")).first()
    dimensions = first_row[0] if first_row else 0
    if k < 1 or k * dimensions > MAX_COMPONENTS:
        raise ValueError(
            f"need one or more clusters with at most {MAX_COMPONENTS} components"
        )
    sort_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    ).alias("draw")
    sampled = (
        points.select(sort_key, "point")
        .orderBy(F.asc_nulls_last("draw"), "point")
        .take(k)
    )
    return np.array([row.point for row in sampled], np.int64).reshape(
        len(sampled), dimensions
    )


def _assign_initial_clusters(centroids: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
        if np.square(points, dtype=float).sum(axis=1).max() > MAX_SQUARED_LENGTH:
            raise OverflowError(
                "a vector is too long for exact distances; use a smaller scale"
            )
        yield _assign_to_nearest_centroid(
            batch["vec_id"], points, points @ centroids.T, centroids
        )


def _reassign_clusters(
    before: np.ndarray, centroids: np.ndarray, batches: Batches
) -> Batches:
    """Update the dot products from the previous centroids to the new ones and reassign points."""
    deltas = centroids - before
    changed_dims = {
        cluster_id: np.flatnonzero(delta)
        for cluster_id, delta in enumerate(deltas)
        if delta.any()
    }
    for batch in batches:
        points = _unpack_matrix(batch["point"], "<i4")
        dots = _unpack_matrix(batch["dots"], "<i8")
        for cluster_id, dims in changed_dims.items():
            dots[:, cluster_id] += points.take(dims, axis=1) @ deltas[cluster_id, dims]
        yield _assign_to_nearest_centroid(
            batch["vec_id"], points, dots, centroids, batch["cluster"].to_numpy()
        )


def _assign_to_nearest_centroid(
    ids: pa.Array, points, dots, centroids, prev_cluster=None
) -> pa.RecordBatch:
    """Build a batch of state rows with each point assigned to its nearest centroid."""
    partial_distances = (centroids * centroids).sum(axis=1) - 2 * dots
    cluster = partial_distances.argmin(axis=1)
    reassigned = np.flatnonzero(cluster != prev_cluster)
    contributions = np.insert(points[reassigned], 0, 1, axis=1)
    cluster_deltas = np.zeros((len(centroids), contributions.shape[1]), np.int64)
    np.add.at(cluster_deltas, cluster[reassigned], contributions)
    if prev_cluster is not None:
        np.subtract.at(cluster_deltas, prev_cluster[reassigned], contributions)
    delta_offsets = np.append(0, np.full(len(points), cluster_deltas.size)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "vec_id": ids,
            "point": _pack_matrix(points.astype("<i4")),
            "dots": _pack_matrix(dots.astype("<i8")),
            "cluster": cluster.astype(np.int32),
            "distance": (points * points).sum(axis=1) + partial_distances.min(axis=1),
            "arrivals": pa.ListArray.from_arrays(delta_offsets, cluster_deltas.ravel()),
        }
    )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix[0].nbytes)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def _unpack_matrix(rows: pa.Array, dtype: str) -> np.ndarray:
    return (
        np.frombuffer(b"".join(rows.to_pylist()), dtype)
        .reshape(len(rows), -1)
        .astype(np.int64)
    )


def _aggregate_cluster_deltas(state: DataFrame) -> np.ndarray:
    deltas = state.select(F.posexplode("arrivals").alias("place", "net"))
    totals = deltas.groupBy("place").agg(F.sum("net").alias("net")).toArrow()
    return totals.sort_by("place")["net"].to_numpy()


def _build_clustering_result(
    state: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    stats_df = state.groupBy("cluster").agg(F.struct(F.count("*"), F.sum("distance")))
    stats_by_cluster = dict(stats_df.collect())
    inertia = sum(cluster_inertia for _, cluster_inertia in stats_by_cluster.values())
    rows = (
        (cluster_id, centroid, *stats_by_cluster.get(cluster_id, (0, 0)), inertia)
        for cluster_id, centroid in enumerate(centroids.tolist())
    )
    members = state.select("vec_id", "cluster", "distance")
    return ClusteringResult(
        members, create_local_table(state.sparkSession, rows, _CLUSTERS_SCHEMA)
    )
