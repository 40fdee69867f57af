"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more coordinate that brings all of them to the same length; then a larger inner
product with a query means a smaller distance to it, and the triangle inequality holds.  The index
keys every vector by its nearest pivot and the distance to it, and stores runs of this order as rings.
A query expands the rings of a task from its own distance to each pivot outwards, and stops when the
bound of the next ring cannot reach its k-th best score.  Queries are sent out in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfunnel.sources.writers import stored

PIVOTS = 64
RING = 2048
QUERY_BLOCK = 2048
#: Vectors looked at to choose pivots and to give every query a first bound.
SAMPLE = 2048
_RING_ROW = "cell int, low double, high double, ids binary, vectors binary"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class _Space:
    """Pivots in the space with the extra coordinate, where every vector has the length ``radius``."""

    def __init__(self, pivots: np.ndarray, square: float):
        self.square = square
        self.pivots = np.hstack([pivots, self._extra(pivots)])

    def _extra(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (vectors**2).sum(1, keepdims=True), 0))

    def distances(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Distance of each vector to each pivot; a query's extra coordinate is 0."""
        full = np.hstack([vectors, np.zeros((len(vectors), 1)) if query else self._extra(vectors)])
        square = (full**2).sum(1)[:, None] + (self.pivots**2).sum(1) - 2 * full @ self.pivots.T
        return np.sqrt(np.maximum(square, 0))


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], ids[place < k], scores[place < k]


def _search(ring_rows: list[dict], space: _Space, own: np.ndarray, queries: np.ndarray, bound: np.ndarray, pool: tuple, k: int) -> tuple:
    """Expand the rings for all queries; ``bound`` (k-th best score so far) is raised in place."""
    cells = np.array([r["cell"] for r in ring_rows])
    low, high = (np.array([r[c] for r in ring_rows]) for c in ("low", "high"))
    at = space.distances(queries, query=True)[:, cells]
    gap = np.maximum(np.maximum(low - at, at - high), 0)
    reach = ((queries**2).sum(1)[:, None] + space.square - gap**2) / 2  # no vector of the ring scores higher
    reach += 0.5 + 1e-9 * space.square
    order = np.argsort(gap, axis=1, kind="stable")
    rings = [(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["vectors"], np.float64).reshape(-1, queries.shape[1])) for r in ring_rows]
    for step in range(len(rings)):
        turn = order[:, step]
        live = reach[np.arange(len(queries)), turn] >= bound
        if not live.any():
            break  # gaps only grow from here on
        for ring in np.unique(turn[live]):
            ids, vectors = rings[ring]
            which = np.flatnonzero(live & (turn == ring))
            for part in np.array_split(which, 1 + len(which) // 256):
                scores = queries[part] @ vectors.T
                q, v = np.nonzero((scores >= bound[part][:, None]) & (own[part][:, None] != ids))
                pool = _best(np.append(pool[0], part[q]), np.append(pool[1], ids[v]), np.append(pool[2], scores[q, v]), k)
                full = np.flatnonzero(np.bincount(pool[0], minlength=len(queries)) >= k)
                last = np.searchsorted(pool[0], full, "right") - 1
                bound[full] = np.maximum(bound[full], pool[2][last])
    return pool


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` picks the queries.
    Null vectors and ids take no part, shorter vectors are filled up with zeros, and of rows with the
    same id the one with the smallest vector counts.  Scores are exact below 2^53.
    """
    vectors = (vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), is_query.alias("is_query"))
               .where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")))
    vectors = stored(vectors, "nearest-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    facts = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(square).alias("square"), F.count_if("is_query").alias("queries")).first()
    width, spark = facts["width"] or 0, vectors.sparkSession
    if not facts["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow()
    sample_ids, sample_vectors = sample.column("vec_id").to_numpy(), _matrix(sample.column("vector"), width)
    space = _Space(np.unique(sample_vectors, axis=0)[:: max(1, len(sample_vectors) // PIVOTS)][:PIVOTS], facts["square"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector"), width)
            far = space.distances(matrix)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(far.argmin(1).astype(np.int32)), pa.array(far.min(1)),
                                              pa.array([v.tobytes() for v in matrix], pa.binary())], ["vec_id", "cell", "distance", "vector"])

    def rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, distance, ids = (batch.column(c).to_numpy() for c in ("cell", "distance", "vec_id"))
            raw = batch.column("vector").to_pylist()
            edges = np.flatnonzero(np.append(True, np.diff(cell) != 0))
            for a, end in zip(edges, np.append(edges[1:], len(cell))):
                for b in range(a, end, RING):
                    c = min(b + RING, end)
                    yield pa.RecordBatch.from_pylist([{"cell": int(cell[b]), "low": distance[b], "high": distance[c - 1], "ids": ids[b:c].tobytes(),
                                                       "vectors": b"".join(raw[b:c])}], schema=ring_schema)

    ring_schema = pa.schema([("cell", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
    keyed = vectors.select("vec_id", "vector").mapInArrow(assign, "vec_id long, cell int, distance double, vector binary")
    order = ["cell", "distance", "vec_id"]
    index = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(rings, _RING_ROW), "nearest-index")
    blocks = -(-facts["queries"] // QUERY_BLOCK)
    found = None
    for block in range(blocks):
        part = vectors.where(F.col("is_query") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).select("vec_id", "vector").toArrow()
        own, queries = part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width)
        scores = np.where(own[:, None] == sample_ids, -np.inf, queries @ sample_vectors.T)
        first = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(own), -np.inf)
        result = index.mapInArrow(_searcher(spark.sparkContext.broadcast((space, own, queries, first)), k), "query_id long, vec_id long, score long")
        found = result if found is None else found.union(result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, own, queries, first = shared.value
        bound, pool = first.copy(), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            pool = _search(batch.to_pylist(), space, own, queries, bound, pool, k)
        yield pa.RecordBatch.from_arrays([pa.array(own[pool[0]]), pa.array(pool[1]), pa.array(pool[2].astype(np.int64))], ["query_id", "vec_id", "score"])

    return run


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every 50th embedding, its components in steps of 1/256:
    ``query_id, rank, vec_id, score``.  Embeddings with null or non-finite components take no part."""
    rows = spark.read.parquet(f"{base}/embeddings.parquet")
    value = F.col("embedding").cast("array<double>")
    finite = ~F.exists(value, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    steps = F.transform(value, lambda x: F.floor(x * 256))
    return top_k(rows.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0)
