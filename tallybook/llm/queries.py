"""Runs of the text-corpus operators over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import exact, filteraudit, licenses, mixing, neighbours, ngram_join, packing, quality, toxicity, urlfilter, vectorcodes, warc

END_OF_DOCUMENT = 2
RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

c = F.col


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and list what was read back: one row per page with its payload's digest, record type and reference."""
    return warc.archived(table(spark, folder, "pages"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every vector whose id is divisible by 100."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), c("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens, with a check sum of its ids."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    pieces = packing.token_pieces(table(spark, folder, "documents"), ranks, END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page, by host rules or else by language models."""
    return urlfilter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and its number of links."""
    return ngram_join.ngram_join(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with sources weighted 3, 1, 2 in turn."""
    documents, spans = mixing.mix(table(spark, folder, "documents"))
    return mixing.words_taken(documents, spans).select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled documents that aren't held out."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document from its text and its site; a source is a host and its languages are the paths."""
    return quality.quality(table(spark, folder, "documents"), table(spark, folder, "labels"), c("source"), c("lang"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text up to white space."""
    return exact.exact_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source at every step of all their orders."""
    return filteraudit.filter_audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """An 8-byte code of every vector with its squared error, the error summed over its label, and a digest of the codebooks."""
    codes, books = vectorcodes.vector_codes(table(spark, folder, "embeddings"))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vectorcodes.digest(books)).alias("codebooks_sha256"), "label")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license labels of every document: those of three base phrases, and those of all notices found."""
    found = licenses.licenses(table(spark, folder, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.word").alias("first_word"),
                        F.array_max("phrases.word").alias("last_word"), joined(c("phrases.label")).alias("base_labels"),
                        joined(F.concat("phrases.label", "notices.label")).alias("labels"), "score", "notices")
