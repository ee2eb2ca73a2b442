"""Pack tokenised documents into fixed-length sequences by best fit.

Best fit works in bulk: documents of one length are alike, and so are open
sequences with the same gap. Starting with the longest, each length class goes
to the smallest gaps that hold it (their successors in size order), ranks decide
which document takes which gap, the gaps shrink, and the next class follows.
The state is counts by size, at most ``capacity`` of them however many documents
there are. Spark ranks the documents within their length and looks up each
one's place in the resulting plan.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.tokens import encoding
from tallybook.storage import stored

LANE_ROWS = 1000

c = F.col


def token_pieces(docs: DataFrame, ranks: str, end_id: int, capacity: int = 1024, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids and ``end_id``, cut where longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Only the first piece of
    a cut document is shorter than ``capacity``. Null texts are empty: one
    piece with the end id. ``ranks`` is a vocabulary file that every executor can read.
    """
    def cut(batches):
        encoder = encoding(ranks)
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            rows, pieces, starts, lengths, ids, held = [], [], [], [], [], 0

            def out():
                return pa.RecordBatch.from_arrays(
                    [names.take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

            for row in range(len(texts)):
                found = np.append(encoder.encode_to_numpy(texts[row].as_py() or "", allowed_special="all"), end_id).astype("<u4")
                start, piece = 0, 0
                while start < len(found):
                    end = start + ((len(found) - start) % capacity or capacity)
                    for column, value in ((rows, row), (pieces, piece), (starts, start), (lengths, end - start), (ids, found[start:end].tobytes())):
                        column.append(value)
                    start, piece = end, piece + 1
                held += 4 * len(found)
                if held > 8 << 20:
                    yield out()
                    rows, pieces, starts, lengths, ids, held = [], [], [], [], [], 0
            yield out()

    return docs.select(c(id).cast("long"), text).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit of ``counts`` pieces by length, longest first.

    Returns moves (length, rank, pieces, sequence, per_sequence, offset): the
    pieces of this length from ``rank`` on fill consecutive sequences from
    ``sequence`` on, ``per_sequence`` in each, from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    opened, moves = 0, []

    def free(gap: int, run: tuple[int, int]) -> None:
        if gap and run[1]:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                more = math.ceil(left / (capacity // length))
                free(capacity, (opened, more))
                opened += more
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // length
            taken = min(left, count * each)
            full, rest = divmod(taken, each)
            moves.append((length, rank, taken, first, each, capacity - gap))
            free(gap - each * length, (first, full))
            free(gap - rest * length, (first + full, bool(rest)))
            free(gap, (first + full + bool(rest), count - full - bool(rest)))
            rank, left = rank + taken, left - taken
    return moves


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (doc_id, piece, length, any more) with ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    Lengths lie between 1 and ``capacity``. Rows equal in doc_id, piece and
    length are interchangeable. ``sequence_id`` and ``offset`` replace columns of those names. An empty table gives an empty result.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    lanes = max(1, math.ceil(pieces.count() / LANE_ROWS))
    laned = pieces.withColumn("__lane", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes)))
    counts = stored(laned.groupBy("length", "__lane").agg(F.count(F.lit(1)).alias("n")), "lengths")
    before = counts.withColumn("__before", F.sum("n").over(Window.partitionBy("length").orderBy("__lane")) - c("n")).drop("n")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        best_fit(totals, capacity), "length long, from_rank long, pieces long, first_sequence long, each long, base long")
    ranked = (laned.withColumn("__place", F.row_number().over(Window.partitionBy("length", "__lane").orderBy("doc_id", "piece")) - 1)
              .join(before, ["length", "__lane"]).withColumn("__rank", c("__before") + c("__place")).alias("p"))
    within = (c("p.length") == c("m.length")) & (c("__rank") >= c("from_rank")) & (c("__rank") < c("from_rank") + c("pieces"))
    step = c("__rank") - c("from_rank")
    return ranked.join(F.broadcast(plan.alias("m")), within).select(
        *[c("p." + x) for x in pieces.columns], (c("first_sequence") + F.floor(step / c("each"))).alias("sequence_id"),
        (c("base") + step % c("each") * c("p.length")).alias("offset"))
