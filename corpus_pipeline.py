"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
each result to a shared folder and hands it to the next stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import exact, mixing, ngram_join, packing, toxicity
from tallybook.llm.queries import END_OF_DOCUMENT, RANKS, table
from tallybook.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores under 0.5."""
    return toxicity.toxicity(docs.select(*COLUMNS), table(spark, folder, "labels")).where("toxicity < 0.5").select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact.without_exact_copies(docs.select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class that shares four fifths of its five-word sequences."""
    return ngram_join.without_near_copies(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as a weighted mix of their sources takes them: repeated, whole or in part."""
    return mixing.mixed_documents(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document piece with its sequence of 1024 tokens and its offset there."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return packing.pack(packing.token_pieces(docs, ranks, END_OF_DOCUMENT))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
