"""Audit of document filters: what each removes, alone and after others, in every order.

Texts that an earlier document already has are one of the filters. They are found
in two steps, so that unique texts never leave their partition:

1. Every task counts its text hashes in a counting Bloom filter whose counters
   stop at 2. The filter is cut into segments of a fixed size, as many as the
   number of rows asks for, and each segment is merged by one task. A text with
   any counter under 2 is certainly unique.
2. Only the possible repeats are shuffled, and grouped on their full text.

Each document then has a string of the filters that it fails. Documents are
counted by these strings, and all orders follow from the counts.
"""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.textbytes import mix64
from tallybook.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
SEGMENT_TEXTS = 1 << 14
CELLS = 1 << 18
PROBES = 4

c = F.col


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text by letter, each true where the text fails.

    A: under 50 words. B: under 65% distinct words. C: over 5% capitals A-Z. D: one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _cells(hashes: np.ndarray) -> np.ndarray:
    """The counters (PROBES, hashes) of each text hash within its segment."""
    probe = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None]
    return (mix64(hashes.view(np.uint64) + probe * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(CELLS)).astype(np.int64)


def _by_segment(segments: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """One row per segment with its values; ``segments`` is sorted."""
    found, first = np.unique(segments, return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(values)), pa.int32()), pa.array(values))
    return pa.RecordBatch.from_arrays([pa.array(found), lists], ["segment", name])


def possible_repeats(hashes: DataFrame, rows: int) -> DataFrame:
    """(hash): all that occur more than once in the one column of ``hashes``, and a few that don't."""
    segments = max(1, math.ceil(rows / SEGMENT_TEXTS))

    def sketch(batches):
        for batch in batches:
            found = batch.column(0).to_numpy()
            if len(found):
                cells, count = np.unique((found % segments * CELLS + _cells(found)).ravel(), return_counts=True)
                cells = np.repeat(cells, np.minimum(count, 2))
                yield _by_segment(cells // CELLS, cells % CELLS, "cells")

    def keys(batches):
        for batch in batches:
            found = np.unique(batch.column(0).to_numpy())
            if len(found):
                found = found[np.argsort(found % segments, kind="stable")]
                yield _by_segment(found % segments, found, "hashes")

    def merge(sketches: pa.Table, looked_up: pa.Table) -> pa.Table:
        counters = np.zeros(CELLS, np.uint8)
        for part in sketches.column("cells").chunks:
            counters = np.minimum(counters + np.minimum(np.bincount(part.flatten().to_numpy(), minlength=CELLS), 2), 2)
        found = np.unique(np.concatenate([part.flatten().to_numpy() for part in looked_up.column("hashes").chunks]))
        return pa.table({"hash": found[(counters[_cells(found)] > 1).all(axis=0)]})

    sketches = hashes.mapInArrow(sketch, "segment long, cells array<long>")
    looked_up = hashes.mapInArrow(keys, "segment long, hashes array<long>")
    return sketches.groupBy("segment").cogroup(looked_up.groupBy("segment")).applyInArrow(merge, "hash long")


def repeated_texts(docs: DataFrame, marks: DataFrame, id: str, text: str) -> DataFrame:
    """(id, hash) of the rows whose text a smaller id has. ``marks`` holds (id, hash) of every row of ``docs``."""
    possible = stored(possible_repeats(marks.select("hash"), marks.count()), "possible-repeats")
    full = docs.select(c(id).alias("id"), F.coalesce(c(text), F.lit("")).alias("text")).where("id IS NOT NULL")
    first = (full.withColumn("hash", F.xxhash64("text")).join(possible, "hash", "left_semi")
             .groupBy("text", "hash").agg(F.min("id").alias("id")).select("id", "hash", F.lit(False).alias("repeats")))
    rows = marks.where("id IS NOT NULL").join(possible, "hash", "left_semi").select("id", "hash", F.lit(True).alias("repeats"))
    return rows.unionByName(first).groupBy("id", "hash").agg(F.min("repeats").alias("repeats")).where("repeats").drop("repeats")


def failures(docs: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(id, part, fails) per row of ``docs``: the letters of the filters it fails, in order; E is a text that a smaller id has.

    Null texts and parts count as empty. Rows with a null id never fail E, nor
    make others fail it. Rows that share both id and text don't repeat each
    other. An empty table gives an empty result.
    """
    plain = docs.select(c(id).alias("id"), F.coalesce(c(part), F.lit("")).alias("part"), F.coalesce(c(text), F.lit("")).alias("text"))
    letters = F.concat(*[F.when(fails, F.lit(letter)).otherwise(F.lit("")) for letter, fails in text_failures(c("text")).items()])
    marks = stored(plain.select("id", "part", letters.alias("fails"), F.xxhash64("text").alias("hash")), "marks")
    repeats = repeated_texts(docs, marks, id, text).withColumn("e", F.lit("E"))
    return marks.join(repeats, ["id", "hash"], "left").select("id", "part", F.concat("fails", F.coalesce("e", F.lit(""))).alias("fails"))


def filter_orders(counts: DataFrame, filters: str, lost: list[str]) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, from additive counts.

    ``counts`` has (part, fails, n) and the columns ``lost``. Returns part, filter_order,
    step, kept, removed, redundant, unique_fails, a ``{name}_lost`` for each name in
    ``lost``, and shapley: what the filter removes summed over all orders.
    """
    orders = ["".join(p) for p in permutations(filters)]
    steps = (counts.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("before", F.expr("left(filter_order, step - 1)")).withColumn("filter", F.expr("substring(filter_order, step, 1)")))
    gone = F.expr("translate(before, fails, '') != before")
    fails = F.contains("fails", "filter")
    total = lambda which, n="n": F.coalesce(F.sum(F.when(which, c(n))), F.lit(0)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(c("fails") == c("filter")).alias("unique_fails"), *[total(~gone & fails, name).alias(f"{name}_lost") for name in lost],
        F.coalesce(F.sum(F.when(fails, c("n") * F.expr(f"{len(orders)} div length(fails)"))), F.lit(0)).cast("long").alias("shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """The effect of filters A to E on every part of ``docs``, in all 120 orders; see ``failures`` and ``filter_orders``.

    ``labels`` tells good (quality 1) and toxic (toxic 1) documents. An id that it repeats counts if any row does.
    """
    known = labels.groupBy(c(id).alias("id")).agg(F.max((c("quality") == 1).cast("int")).alias("good"), F.max((c("toxic") == 1).cast("int")).alias("toxic"))
    counts = failures(docs, id, text, part).join(known, "id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("good", "toxic")])
    return filter_orders(stored(counts, "failures"), "ABCDE", ["good", "toxic"])
