"""Exact deduplication of documents whose texts are equal up to white space.

Rows are combined in three steps, each grouping on the full normalised text
beside its SHA-256 digest, so that unequal texts never merge:

1. inside every input partition (Spark's partial aggregation);
2. per digest, text and salt after the shuffle;
3. per digest and text across the salts.

Only digests that hold a thousandth of all rows or more are salted. There can
be at most a thousand of them, so the list is broadcast. All other groups are
final after step 2, and their texts are shuffled once and then dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.storage import stored

HOT_SHARE = 1000
SALTS = 64

c = F.col


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, digest.

    Of equal texts the row with the smallest id stays. Null and blank-free empty
    texts are equal. Rows with a null id never win over others; a group of only
    such rows has a null keep_id and ``kept`` false. Repeated rows with the
    winning id are all marked kept. An empty table gives an empty result, and
    other columns are not read.
    """
    rows = docs.select(c(id).alias("id"), normalised(c(text)).alias("text")).withColumn("digest", digest(c("text")))
    keyed = stored(rows.select("id", "digest"), "digests")
    hot = (keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
           .where(c("n") * HOT_SHARE >= F.lit(keyed.count())).select("digest", F.lit(True).alias("hot")))
    salted = (rows.join(F.broadcast(hot), "digest", "left")
              .withColumn("salt", F.when(c("hot"), F.pmod(F.xxhash64("id"), F.lit(SALTS)))))
    merged = salted.groupBy("digest", "text", "salt").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    is_hot = c("salt").isNotNull()
    classes = stored(
        merged.select("digest", "keep_id", "n", F.when(is_hot, c("text")).alias("text"), F.when(~is_hot, c("keep_id")).alias("final"))
        .groupBy("digest", "text", "final").agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("digest", "keep_id", "group_size"), "classes")
    clashes = classes.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
    if clashes.isEmpty():
        out = keyed.join(classes, "digest")
    else:
        out = _by_text(rows, keyed, classes, clashes)
    return out.select(c("id").alias(id), "keep_id", "group_size", F.coalesce(c("id") == c("keep_id"), F.lit(False)).alias("kept"), "digest")


def _by_text(rows: DataFrame, keyed: DataFrame, classes: DataFrame, clashes: DataFrame) -> DataFrame:
    """Membership where several texts share a digest: those rows are matched on the text itself."""
    clear = keyed.join(clashes, "digest", "left_anti").join(classes, "digest")
    shared = rows.join(clashes, "digest", "left_semi")
    groups = shared.groupBy("digest", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return clear.unionByName(shared.join(groups, ["digest", "text"]).drop("text"))


def without_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns kept: one per distinct text, rows with a null id only if no other has it."""
    found = stored(exact_duplicates(docs, id, text), "exact")
    named = docs.where(c(id).isNotNull())
    if found.where(c(id).isNotNull()).groupBy(id).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        # Stored first, so that Spark knows its size and need not shuffle the texts where it is small.
        dropped = stored(found.where(c(id).isNotNull() & ~c("kept")).select(id), "dropped")
        rows = named.join(dropped, id, "left_anti").select(*docs.columns)
    else:
        kept = found.where("kept").select(c(id).alias("__keep"), c("digest").alias("__kept")).distinct()
        rows = named.withColumn("__digest", sha256(normalised(c(text)))).join(kept, (c(id) == c("__keep")) & (c("__digest") == c("__kept")), "left_semi")
        rows = rows.dropDuplicates([id, "__digest"]).drop("__digest")
    nameless = found.where("keep_id IS NULL").select(c("digest").alias("__nameless")).distinct()
    if not nameless.isEmpty():
        alone = (docs.where(c(id).isNull()).withColumn("__digest", sha256(normalised(c(text))))
                 .join(nameless, c("__digest") == c("__nameless"), "left_semi").dropDuplicates(["__digest"]).drop("__digest"))
        rows = rows.unionByName(alone)
    return rows
