"""Exact k-means clustering that looks at few centroids per vector.

Every vector keeps its nearest and second-nearest centroid of the last search, an upper bound of its distance
to the nearest and a lower bound of the distance to all others.  When centroids move, the bounds move with
them; while they don't cross, the vector stays where it is.  Otherwise a search starts from the closer
of the two remembered centroids and walks through that one's neighbours by rising distance.  It ends where a
neighbour is too far from the start to beat the second-best found, so the ball shrinks with every better one.

Bounds are doubles with some slack and only rule centroids out.  What is left is compared by whole numbers,
so the result is exact and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.sources.writers import stored

_STATE = "vec_id long, vector binary, cluster int, second int, upper double, lower double"
_SLACK = 1e-9


class Centroids(NamedTuple):
    """Centroids, their neighbours by rising distance (the first is itself), and how far each has just moved."""

    points: np.ndarray
    order: np.ndarray
    gaps: np.ndarray
    moved: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, before: np.ndarray | None = None) -> Centroids:
        far = np.array([np.sqrt(((points - p) ** 2).sum(1).astype(float)) for p in points])
        np.fill_diagonal(far, -1)  # equal centroids come after itself
        order = np.argsort(far, axis=1, kind="stable")
        gaps = np.maximum(np.take_along_axis(far, order, 1), 0)
        moved = np.zeros(len(points)) if before is None else np.sqrt(((points - before) ** 2).sum(1).astype(float))
        return cls(points, order, gaps, moved)


def _squares(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    apart = vectors - points
    return np.einsum("ij,ij->i", apart, apart)


def search(vectors: np.ndarray, centroids: Centroids, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each vector with their squared distances, ties to the smaller
    number; ``first`` and ``second`` are two different centroids to begin with."""
    points, order, gaps, _ = centroids
    near, other = first.copy(), second.copy()
    near_square, other_square = _squares(vectors, points[near]), _squares(vectors, points[other])

    def swap(rows):
        near[rows], other[rows] = other[rows], near[rows]
        near_square[rows], other_square[rows] = other_square[rows], near_square[rows]

    closer = lambda: (other_square < near_square) | ((other_square == near_square) & (other < near))
    swap(np.flatnonzero(closer()))
    start, skipped = near.copy(), other.copy()
    away = np.sqrt(near_square.astype(float))
    rows = np.arange(len(vectors))
    for turn in range(1, len(points)):
        reach = (away[rows] + np.sqrt(other_square[rows].astype(float))) * (1 + _SLACK) + _SLACK
        rows = rows[gaps[start[rows], turn] <= reach]
        if not len(rows):
            break
        at = order[start[rows], turn]
        fresh = at != skipped[rows]
        rows_now, at = rows[fresh], at[fresh]
        square = _squares(vectors[rows_now], points[at])
        better = (square < other_square[rows_now]) | ((square == other_square[rows_now]) & (at < other[rows_now]))
        better_rows = rows_now[better]
        other[better_rows], other_square[better_rows] = at[better], square[better]
        swap(better_rows[closer()[better_rows]])
    return near, other, near_square, other_square


def reassign(vectors: np.ndarray, centroids: Centroids, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
    """Move the bounds with the centroids and search again only for vectors whose bounds cross."""
    near, second = near.copy(), second.copy()
    if len(centroids.points) == 1:
        return near, second, np.sqrt(_squares(vectors, centroids.points[near]).astype(float)), np.full(len(near), np.inf)
    moved = centroids.moved
    farthest = np.array([np.delete(moved, j).max() for j in range(len(moved))])
    upper, lower = upper + moved[near], lower - farthest[near]
    safe = lambda rows: upper[rows] * (1 + _SLACK) + _SLACK < np.maximum(lower[rows], centroids.gaps[near[rows], 1] / 2)
    rows = np.arange(len(vectors))
    rows = rows[~safe(rows)]
    upper[rows] = np.sqrt(_squares(vectors[rows], centroids.points[near[rows]]).astype(float))
    rows = rows[~safe(rows)]
    near[rows], second[rows], square, other_square = search(vectors[rows], centroids, near[rows], second[rows])
    upper[rows], lower[rows] = np.sqrt(square.astype(float)), np.sqrt(other_square.astype(float))
    return near, second, upper, lower


def whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have exactly ``size`` components, none null or non-finite, and ``floor(scale * x)`` of theirs.
    Values are held within a range in which squared distances fit 64 bits (beyond 10^8 for 64 components)."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    kept = np.flatnonzero(lengths == size)
    values = column.take(pa.array(kept)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(kept), size)
    finite = np.isfinite(values).all(1)  # a null reads as not a number
    limit = int((2.0**60 / size) ** 0.5)
    return kept[finite], np.clip(np.floor(values[finite] * scale), -limit, limit).astype(np.int64)


def _packed(vectors: np.ndarray) -> pa.Array:
    """Rows as bytes, in the narrowest whole numbers that hold all of them."""
    top = int(np.abs(vectors).max(initial=0))
    flat = vectors.astype(np.int8 if top < 128 else np.int16 if top < 1 << 15 else np.int32)
    width = flat.dtype.itemsize * flat.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer((np.arange(len(flat) + 1) * width).astype(np.int32)), pa.py_buffer(flat.tobytes())])


def _unpacked(column: pa.Array, size: int) -> np.ndarray:
    out = np.zeros((len(column), size), np.int64)
    widths = pc.binary_length(column).to_numpy(zero_copy_only=False) // size
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        out[rows] = np.frombuffer(b"".join(column.take(pa.array(rows)).to_pylist()), f"<i{width}").reshape(-1, size)
    return out


def _begin(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = whole_vectors(batch.column("embedding"), size, scale)
            full = lambda value, kind: pa.array(np.full(len(kept), value, kind))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)), _packed(whole), full(0, np.int32), full(1, np.int32),
                                              full(np.inf, float), full(0, float)], ["vec_id", "vector", "cluster", "second", "upper", "lower"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(begin, _STATE)


def _move(state: DataFrame, centroids: Centroids, size: int) -> DataFrame:
    shared = state.sparkSession.sparkContext.broadcast(centroids)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "second", "upper", "lower")]
            found = reassign(_unpacked(batch.column("vector"), size), shared.value, *kept)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), *map(pa.array, found)], batch.schema.names)

    return state.mapInArrow(move, _STATE)


def _means(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """The componentwise floor of the mean of every cluster; empty clusters keep their centroid."""
    size = points.shape[1]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(points), size + 1), np.int64)
        for batch in batches:
            vectors, cluster = _unpacked(batch.column("vector"), size), batch.column("cluster").to_numpy()
            order = np.argsort(cluster, kind="stable")
            there, first = np.unique(cluster[order], return_index=True)
            if len(there):
                sums[there, :size] += np.add.reduceat(vectors[order], first)
                sums[there, size] += np.diff(np.append(first, len(order)))
        cluster, place = np.divmod(np.arange(sums.size), size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel())], ["cluster", "place", "total"])

    rows = state.select("cluster", "vector").mapInArrow(total, "cluster long, place long, total long")
    sums = np.zeros((len(points), size + 1), object)
    for r in rows.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[r["cluster"], r["place"]] = int(r["total"])
    return np.array([[x // s[size] for x in s[:size]] if s[size] else p for s, p in zip(sums, points.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster ``vec_id, embedding`` by ``rounds`` of k-means on ``floor(scale * x)`` of every component:
    ``vec_id, cluster, distance`` (squared, to the final centroid) and the ``centroid`` itself.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``.  Vectors that are null,
    have another number of components than ``size``, or hold a null or non-finite one take no part.  Of fewer
    vectors than ``clusters``, each is a centroid; of none, the result is empty.  Repeated rows count each.
    The driver holds ``clusters`` centroids and their distances to each other.
    """
    spark = vectors.sparkSession
    state = stored(_begin(vectors, size, scale), "clusters-start")
    chosen = state.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters).select("vector").toArrow()
    if not len(chosen):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, centroid array<long>")
    points, before = _unpacked(chosen.column("vector").combine_chunks(), size), None
    for k in range(rounds + 1):
        state = _move(state, Centroids.of(points, before), size)
        if k < rounds:
            state = stored(state, "clusters-round")
            points, before = _means(state, points), points

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            square = _squares(_unpacked(batch.column("vector"), size), points[batch.column("cluster").to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(square)], ["vec_id", "cluster", "distance"])

    found = stored(state.select("vec_id", "vector", "cluster").mapInArrow(measure, "vec_id long, cluster int, distance long"), "clusters")
    centroids = spark.createDataFrame([(k, p) for k, p in enumerate(points.tolist())], "cluster int, centroid array<long>")
    return found.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "centroid")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters: ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``.  An inertia is the sum of squared distances, over a cluster or over all vectors."""
    found = cluster_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    own = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("centroid"))
    total = own.agg(F.sum("cluster_inertia").alias("inertia"))
    facts = own.crossJoin(F.broadcast(total)).select("cluster", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.drop("centroid").join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
