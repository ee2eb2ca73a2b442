"""Compress vectors to short codes: integer k-means per part of the vector, in exact arithmetic.

Components become integers. Every round, each task finds the nearest codebook
entries of its vectors and returns one row of sums per entry, so only the
codebooks reach the driver.

Squared distances come from dot products. Integers are split into limbs small
enough for float64 matrix products to be exact (sums below 2**53), and the limbs'
products are put together in int64. So results don't depend on how rows are
spread over tasks or on the order of sums.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.grouped import join_groups
from tallybook.storage import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6

c = F.col


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float arrays with sum(limb[i] * 2**(bits * i)) == values and no limb over 2**(bits - 1); none for zeros."""
    out, half = [], 1 << (bits - 1)
    while values.any():
        low = ((values + half) & ((1 << bits) - 1)) - half
        out.append(low.astype(np.float64))
        values = (values - low) >> bits
    return out


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, exact in int64 wherever the result fits."""
    bits = (53 - (a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of ``book`` for each row, and the squared distance."""
    distance = (x * x).sum(axis=1)[:, None] - 2 * dots(x, book) + (book * book).sum(axis=1)
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(x)), entry]


def integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """(parts, vectors, length of a part): floor(SCALE * x), held within what keeps squared distances below 2**63."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), parts, -1)
    most = 1 << ((63 - (x[0].size - 1).bit_length()) // 2 - 1) if len(x) else 1
    return np.clip(np.floor(x * SCALE), 1 - most, most - 1).astype(np.int64).transpose(1, 0, 2)


def usable(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """Rows whose vector is whole and finite, and can be cut into equal parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than infinity
    return vectors.where(finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0))


def train(vectors: DataFrame, start: pa.Array, parts: int, rounds: int) -> np.ndarray:
    """Codebooks (parts, entries, length of a part) after ``rounds`` of k-means from the vectors ``start``."""
    books = integers(start, parts)
    size = books.shape[2]

    def sums(batches):
        total = np.zeros((parts, books.shape[1], size + 1), np.int64)
        for batch in batches:
            for part, x in enumerate(integers(batch.column(0), parts)):
                entry, _ = nearest(x, books[part])
                for e in range(books.shape[1]):
                    here = x[entry == e]
                    total[part, e] += np.append(here.sum(axis=0), len(here))
        flat = total.reshape(-1, size + 1)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), size + 1).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), lists], ["cell", "sums"])

    for _ in range(rounds):
        exact = [F.sum(c("sums")[i].cast("decimal(38,0)")) for i in range(size + 1)]
        cells = vectors.mapInArrow(sums, "cell long, sums array<long>").groupBy("cell").agg(F.array(*exact).alias("sums")).collect()
        for row in cells:  # one per codebook entry
            *total, count = map(int, row.sums)
            if count:
                books[divmod(row.cell, books.shape[1])] = [s // count for s in total]
    return books


def vector_codes(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Returns (codes, codebooks). ``codes`` has id, label, code (a byte per part), error and label_error.

    ``error`` is the squared distance to the coded vector, in squared units of
    1/SCALE; ``label_error`` is its sum over equal labels, nulls together. Each codebook starts from the
    vectors with the smallest ids, ties by vector. Vectors that are null or
    empty, hold null or non-finite components, or can't be cut into ``parts``
    take no part, nor do those of another length than the first. Components so
    large that squared distances could pass 2**63 are held at that limit (2**15
    for 64 numbers); a label_error that passes it is null. Without usable vectors the codes are empty and the codebooks have no entries.
    """
    rows = usable(vectors.select(c(id).alias("id"), c(label).alias("label"), c(vector).alias("vector")), "vector", parts)
    first = rows.orderBy("id", "vector").select(F.size("vector").alias("size")).first()
    size = first["size"] if first else parts
    rows = stored(rows.where(F.size("vector") == size), "vectors")
    start = rows.orderBy("id", "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    only = rows.select("vector")
    books = train(only, start, parts, rounds) if first else np.zeros((parts, 0, 1), np.int64)

    def encode(batches):
        for batch in batches:
            found = [nearest(x, books[part]) for part, x in enumerate(integers(batch.column(2), parts))] if len(batch) else []
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes() if found else b""
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([codes[i:i + parts] for i in range(0, len(codes), parts)], pa.binary()),
                                              pa.array(sum(error for _, error in found) if found else [], pa.int64())], ["id", "label", "code", "error"])

    kind = rows.schema
    coded = stored(rows.mapInArrow(encode, f"id {kind['id'].dataType.simpleString()}, label {kind['label'].dataType.simpleString()}, code binary, error long"), "codes")
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    return join_groups(coded, totals, ["label"], "n").select(c("id").alias(id), c("label").alias(label), "code", "error", "label_error"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook components as decimal numbers, by part, entry and position, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
