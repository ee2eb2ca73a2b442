"""Exact nearest neighbours of a query set by a block matrix join.

Queries and candidates are cut into blocks of bounded size, and every query
block meets every candidate block in a task of its own. There, products of
int8 codes give approximate distances. The exact distance can't differ from them
by more than the two vectors' quantisation errors, so candidates whose lowest
possible distance exceeds the k-th lowest upper bound are out. The rest are
recomputed from the original vectors, and a heap keeps the k nearest.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.storage import stored

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
STEP = 512

c = F.col


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of each row, the row's scale, and the length of what the codes miss."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query its ``k`` nearest rows of ``x`` but itself, as sorted (distance, id)."""
    found: list[list[tuple[float, int]]] = [[] for _ in queries]
    q_codes, q_scale, q_error = quantised(queries)
    q_length = (q_codes.astype(np.float64) ** 2).sum(axis=1) * q_scale**2
    for start in range(0, len(x), STEP * 8):
        part, part_ids = x[start:start + STEP * 8], ids[start:start + STEP * 8]
        codes, scale, error = quantised(part)
        length = (codes.astype(np.float64) ** 2).sum(axis=1) * scale**2
        for at in range(0, len(queries), STEP):
            some = slice(at, at + STEP)
            # Products of int8 codes are whole numbers, exact in float32 for each run of 1024 dimensions.
            product = sum((q_codes[some, d:d + 1024].astype(np.float32) @ codes[:, d:d + 1024].astype(np.float32).T).astype(np.float64)
                          for d in range(0, codes.shape[1], 1024))
            rough = np.sqrt(np.maximum(0, q_length[some, None] + length - 2 * product * q_scale[some, None] * scale))
            slack = q_error[some, None] + error + 1e-6 * (rough + np.sqrt(length) + np.sqrt(q_length[some, None]))
            itself = query_ids[some, None] == part_ids
            upper = np.where(itself, np.inf, rough + slack)
            worst = np.partition(upper, k - 1, axis=1)[:, k - 1] if upper.shape[1] >= k else np.full(len(upper), np.inf)
            for i in range(len(rough)):
                heap = found[at + i]
                limit = min(worst[i], -heap[0][0]) if len(heap) == k else worst[i]
                near = np.flatnonzero((rough[i] - slack[i] <= limit) & ~itself[i])
                exact = np.sqrt(((part[near] - queries[at + i]) ** 2).sum(axis=1))
                for distance, other in zip(exact.tolist(), part_ids[near].tolist(), strict=True):
                    item = (-distance, -other)
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)
    return [sorted((-d, -i) for d, i in heap) for heap in found]


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    ids = table.column("id").to_numpy()
    return ids, np.concatenate([v.flatten().to_numpy() for v in table.column("vector").chunks]).reshape(len(ids), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows of each query row, by Euclidean distance in double precision.

    Rank 1 is the nearest; ties go to the smaller id. With fewer candidates, all
    are returned. Vectors that are null, empty or zero, or hold null or
    non-finite components, and rows with a null id take no part. Vectors of
    different lengths are not compared. Of rows that repeat an id, each is a candidate.
    """
    rows = stored(vectors.where(usable(c(vector)) & c(id).isNotNull())
                  .select(c(id).cast("long").alias("id"), c(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    rows = rows.withColumn("dims", F.size("vector"))
    queries = rows.where("query")
    across, down = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, CANDIDATE_BLOCK), (queries, QUERY_BLOCK)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("down", part(down)).withColumn("across", every(across)).select("dims", "down", "across", "id", "vector")
    right = rows.withColumn("across", part(across)).withColumn("down", every(down)).select("dims", "down", "across", "id", "vector")

    def tile(a: pa.Table, b: pa.Table) -> pa.Table:
        if not len(a) or not len(b):
            return pa.table({"query_id": pa.array([], pa.int64()), "near_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        (query_ids, q), (ids, x) = _matrix(a), _matrix(b)
        found = nearest(q, query_ids, x, ids, k)
        flat = [(name, other, distance) for name, heap in zip(query_ids.tolist(), found, strict=True) for distance, other in heap]
        names, others, distances = zip(*flat, strict=True) if flat else ((), (), ())
        return pa.table({"query_id": pa.array(names, pa.int64()), "near_id": pa.array(others, pa.int64()), "score": pa.array(distances, pa.float64())})

    keys = ("dims", "down", "across")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, "query_id long, near_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "near_id")
    return found.withColumn("rank", F.row_number().over(order)).where(c("rank") <= k).select("query_id", "rank", c("near_id").alias(id), "score")
