"""Nearest neighbours by a block matrix join of 8-bit vectors.

A block of queries meets each batch of vectors as one matrix product of 8-bit
integers.  Rounding a vector moves it by a known length, so a distance between
rounded vectors is off by at most the two lengths.  Pairs whose least possible
distance is beyond the k-th greatest possible one are out; the others are
computed again from the original vectors in double precision.  Each task keeps
a heap of the k nearest for every query, and the tasks' heaps are merged.

The result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.llm.text import prepare, settle

TILE = 2048


class Rounded:
    """Vectors as 8-bit integers times a scale each, and how far rounding moved them."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        back = self.codes * self.scale[:, None]
        self.moved = np.linalg.norm(vectors - back, axis=1)
        self.square = np.einsum("ij,ij->i", back, back)

    def part(self, rows: slice) -> tuple[np.ndarray, ...]:
        return self.codes[rows], self.scale[rows], self.moved[rows], self.square[rows]


def bounds(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest possible distance of each pair."""
    # Products of 8-bit integers add up exactly in float32 for up to 1040 dimensions.
    exact = np.float32 if a[0].shape[1] <= 1040 else np.float64
    products = (a[0].astype(exact) @ b[0].astype(exact).T).astype(np.float64)
    squares = a[3][:, None] + b[3][None, :] - 2 * a[1][:, None] * b[1][None, :] * products
    rough = np.sqrt(np.maximum(squares, 0))
    # The subtraction may cancel; its error is far below this share of the vectors' lengths.
    slack = a[2][:, None] + b[2][None, :] + 1e-6 * np.sqrt(a[3][:, None] + b[3][None, :])
    return rough - slack, rough + slack


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Vectors that are not null or zero and hold only finite numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists(vector_col, lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).astype(np.float64).reshape(rows, -1 if rows else 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", block_queries: int = 10_000) -> DataFrame:
    """(query_id, rank, id, score): the k vectors of smallest Euclidean distance to each query.

    A vector with the query's own id isn't its neighbour.  Ties go to the smaller
    id.  Vectors that are null, zero or not finite take no part.  Vectors
    with different numbers of dimensions are never neighbours.  Repeated ids
    keep one vector for queries; as neighbours they count once, at their nearest.
    """
    prepare(vectors)
    spark = vectors.sparkSession
    vectors = usable(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
                     .where("id IS NOT NULL"), "v")
    queries = settle(usable(queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
                            .where("id IS NOT NULL"), "v").groupBy("id").agg(F.min("v").alias("v")))
    heaps = None
    for size, n in queries.groupBy(F.size("v")).count().collect() or [(0, 1)]:
        same_size, blocks = F.size("v") == size, -(-n // block_queries)
        for block in range(blocks):
            part = queries.where(same_size & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toArrow()
            shared = spark.sparkContext.broadcast((np.asarray(part["id"]), _matrix(part["v"], part.num_rows)))
            own = vectors.where(same_size).mapInArrow(_search(shared, k), "query_id long, id long, score double")
            heaps = own if heaps is None else heaps.unionByName(own)
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (heaps.groupBy("query_id", "id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search(shared, k: int):
    def search(batches):
        ids, queries = shared.value
        if not len(ids):
            return
        rounded = Rounded(queries)
        heaps: list[dict[int, float]] = [{} for _ in ids]
        reach = np.full(len(ids), np.inf)  # the k-th smallest distance so far
        for batch in batches:
            own_ids, own = np.asarray(batch.column(0)), _matrix(batch.column(1), batch.num_rows)
            if not len(own_ids):
                continue
            own_rounded = Rounded(own)
            for i in range(0, len(ids), TILE):
                for j in range(0, len(own), TILE):
                    rows, columns = slice(i, i + TILE), slice(j, j + TILE)
                    least, most = bounds(rounded.part(rows), own_rounded.part(columns))
                    itself = ids[rows, None] == own_ids[None, columns]
                    most[itself] = np.inf
                    limit = reach[rows]
                    # With repeated ids the k-th greatest distance may count one id twice.
                    if most.shape[1] > k and len(np.unique(own_ids[columns])) == most.shape[1]:
                        limit = np.minimum(limit, np.partition(most, k - 1, axis=1)[:, k - 1])
                    q, c = np.nonzero((least <= limit[:, None]) & ~itself)
                    for some in range(0, len(q), 1 << 16):
                        _merge(heaps, reach, q[some:some + (1 << 16)] + i, c[some:some + (1 << 16)] + j,
                               queries, own, own_ids, k)
        found = [(q, i, d) for q, heap in zip(ids, heaps) for i, d in heap.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[n] for f in found], kind) for n, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
            names=["query_id", "id", "score"])
    return search


def _merge(heaps, reach, q, c, queries, own, own_ids, k) -> None:
    """Add pairs, given as sorted query rows and vector rows, with their exact distances."""
    distances = np.sqrt(((queries[q] - own[c]) ** 2).sum(axis=1))
    starts = np.flatnonzero(np.append(True, q[1:] != q[:-1])) if len(q) else []
    for a, b in zip(starts, np.append(starts[1:], len(q))):
        heap = heaps[q[a]]
        for i, d in zip(own_ids[c[a:b]].tolist(), distances[a:b].tolist()):
            if d <= reach[q[a]]:
                heap[i] = min(d, heap.get(i, d))
        if len(heap) >= k:
            best = heapq.nsmallest(k, heap.items(), key=lambda item: (item[1], item[0]))
            heaps[q[a]] = dict(best)
            reach[q[a]] = best[-1][1]
