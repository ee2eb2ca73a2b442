"""Bounded samples of labelled documents, and the fold that is held out of training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5

c = F.col


def held_out(id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(id.cast("string")) % FOLDS == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, max_chars: int,
                   id: str = "doc_id", text: str = "text") -> pa.Table:
    """(text, label, weight) of at most ``rows_per_class`` documents for each of the labels 0 and 1, in lower id-hash order.

    Held-out documents, null labels and texts over ``max_chars`` characters take
    no part, and an id that stands on many rows gives one of them. The chosen ids are few, so they are broadcast and documents are scanned once.
    Weights average 1 and give each label the share that it has among all
    labels that aren't held out, however few of its documents are chosen.
    """
    known = labels.where(~held_out(c(id))).groupBy(c(id).alias("__id")).agg(F.max(c(label).cast("int")).alias("label"))
    chosen = [known.where(c("label") == k).orderBy(F.xxhash64("__id"), "__id").limit(rows_per_class) for k in (0, 1)]
    rows = docs.select(c(id).alias("id"), c(text).alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), c("id") == c("__id"))
    sample = rows.where(F.length("text") <= max_chars).groupBy("id", "label").agg(F.min("text").alias("text")).orderBy("id").select("text", "label").toArrow()
    total = {r.label: r.n for r in known.where(c("label").isin(0, 1)).groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = sample.column("label").to_numpy()
    stands_for = np.array([total.get(k, 0) / max(1, np.count_nonzero(drawn == k)) for k in (0, 1)])[drawn]
    return sample.append_column("weight", pa.array(stands_for / stands_for.mean() if len(drawn) else stands_for, pa.float64()))
