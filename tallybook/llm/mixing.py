"""Mix sources to target weights in fixed-length blocks.

The words of each source are laid end to end and cut into blocks; the last one
may be short. A source's target gives its number of output slots. Every slot
falls to a pseudorandomly drawn output shard, so the counts of sources in a
shard are a multinomial draw with the target weights, while each source's total
is met. Slots are dealt in passes over the source. In each pass, slot ``k`` reads
the block that the pass's own pseudorandom index permutation gives for ``k``.
Slots and blocks meet in a join on (source, block).

A target of one and a half times a source's size means one full pass over it
and half of a second pass. No block is used more than once in a pass, so no
document is repeated more often than its source has passes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
LANE_ROWS = 1000
SLOT_RUN = 4096
ROUNDS = 16

c = F.col


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, target): ``share`` of all words dealt by weight, never above ``max_repeats`` times a source.

    Weights repeat over the sources in code-point order, null last. What a full
    source can't take goes to the others by weight. With sources in order of
    size per weight, the common words-per-weight level is the largest level
    reached while filling them one after the other.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(c("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    w = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", c("source_size") * F.lit(float(max_repeats)))
    filling = Window.orderBy(c("cap") / c("weight"), c("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / open_weight
    return (w.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(c("cap"), c("level") * c("weight")).alias("target")))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """``index`` sent through a keyed pseudorandom permutation of 0..size-1.

    Each round pairs every index with its mirror around a keyed point, and a
    keyed coin per pair decides whether the two swap places.
    """
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), r, *key) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
        block_words: int = BLOCK_WORDS, shards: int = 64, seed: int = 1, id: str = "doc_id",
        text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs``. Returns (documents, spans).

    ``documents``: one row per row of ``docs`` with doc_id, source, size,
    source_size, target and ``start``, its place in the source's words.
    ``spans``: what the mix takes, block by block: doc_id, source, start, size, pass,
    slot, shard, from_word, words.

    The last slot of a source takes only as many words as its target still
    needs, so a source misses its target by less than a block, and only where its short last block is
    drawn. Null texts have no words. Rows may repeat ids; each counts alone. An empty table gives two empty tables.
    """
    sized = stored(docs.select(c(id).alias("doc_id"), c(source).alias("source"), word_count(c(text)).alias("size")), "sizes")
    lanes = max(1, math.ceil(sized.count() / LANE_ROWS))
    words = F.round("target").cast("long")
    rest = words % c("source_size")
    targets = stored(source_targets(sized, weights, share, max_repeats)
                     .withColumn("blocks", F.ceil(c("source_size") / block_words))
                     .withColumn("rest", F.when(c("source_size") > 0, rest).otherwise(0).cast("long"))
                     .withColumn("slots", F.when(c("source_size") > 0, F.round((words - rest) / c("source_size")) * c("blocks") + F.ceil(c("rest") / block_words)).otherwise(0).cast("long")), "targets")

    laned = sized.withColumn("lane", F.pmod(F.xxhash64("doc_id", "size"), F.lit(lanes)))
    lane_starts = (laned.groupBy("source", "lane").agg(F.sum("size").alias("n"))
                   .withColumn("lane_start", F.sum("n").over(Window.partitionBy("source").orderBy("lane")) - c("n")).drop("n"))
    running = Window.partitionBy("source", "lane").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = laned.withColumn("upto", F.sum("size").over(running)).alias("d")
    placed = placed.join(lane_starts.alias("l"), c("d.source").eqNullSafe(c("l.source")) & (c("d.lane") == c("l.lane")))
    placed = placed.select("doc_id", c("d.source"), "size", (c("lane_start") + c("upto") - c("size")).alias("start")).alias("d")
    documents = stored(placed.join(targets.alias("t"), c("d.source").eqNullSafe(c("t.source")))
                       .select("doc_id", c("d.source"), "size", "start", "source_size", "target"), "placed")

    covered = F.sequence(F.floor(c("start") / block_words), F.floor((c("start") + c("size") - 1) / block_words))
    pieces = (documents.where("size > 0").select("doc_id", "source", "start", "size", F.explode(covered).alias("block"))
              .withColumn("from_word", F.greatest(F.lit(0).cast("long"), c("block") * block_words - c("start")))
              .withColumn("words", F.least(c("size"), (c("block") + 1) * block_words - c("start")) - c("from_word"))).alias("p")
    runs = (targets.where("slots > 0").select("source", "blocks", "slots", "rest", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c("slots") - 1) / SLOT_RUN))).alias("run"))
            .repartition(max(1, math.ceil((targets.agg(F.sum("slots")).first()[0] or 0) / (16 * SLOT_RUN))), "source", "run"))
    slots = runs.select("source", "blocks", "slots", "rest", F.explode(F.sequence(c("run") * SLOT_RUN, F.least(c("slots"), (c("run") + 1) * SLOT_RUN) - 1)).alias("slot"))
    turn = F.floor(c("slot") / c("blocks"))
    last = (c("slot") == c("slots") - 1) & (c("rest") % block_words > 0)
    slots = slots.select("source", "slot", turn.alias("pass"), F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shards)).alias("shard"),
                         F.when(last, c("rest") % block_words).otherwise(block_words).alias("most"),
                         permuted(c("slot") % c("blocks"), c("blocks"), F.lit(seed), c("source"), turn).alias("block")).alias("s")
    # Spark can't foresee how many slots a source has, and would broadcast them all.
    met = pieces.join(slots.hint("merge"), c("p.source").eqNullSafe(c("s.source")) & (c("p.block") == c("s.block")))
    room = c("most") - (c("start") + c("from_word") - c("p.block") * block_words)
    spans = met.withColumn("taken", F.least(c("words"), room)).where("taken > 0").select(
        "doc_id", c("p.source"), "start", "size", "pass", "slot", "shard", "from_word", c("taken").alias("words"))
    return documents, spans


def _same_document() -> Column:
    """Whether rows ``d`` and ``s`` are the same document: its place in its source tells rows with one id apart."""
    return (c("d.source").eqNullSafe(c("s.source")) & (c("d.start") == c("s.start")) & (c("d.size") == c("s.size")) & c("d.doc_id").eqNullSafe(c("s.doc_id")))


def words_taken(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` of a mix with ``taken``: the words that the mix takes from each, repeats counted."""
    part = spans.groupBy("source", "start", "size", "doc_id").agg(F.sum("words").alias("part")).alias("s")
    return documents.alias("d").join(part, _same_document(), "left").select("d.*", F.coalesce("part", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """``docs`` as the mix takes them, with the same columns: one row for each unbroken passage that a pass takes.

    A full pass takes every document whole. Passages from different places of a
    document are rows of their own, with the white space inside them kept. Rows that repeat an id, source
    and size are told apart no further; each gets the passages drawn for one of them. Documents without words are left out.
    """
    _, spans = mix(docs, id=id, text=text, source=source, **settings)
    document = ["source", "start", "size", "doc_id"]
    in_order = Window.partitionBy(*document, "pass").orderBy("from_word")
    starts = c("from_word") != F.coalesce(F.lag(c("from_word") + c("words")).over(in_order), F.lit(-1))
    plan = (spans.withColumn("starts", starts.cast("int")).withColumn("passage", F.sum("starts").over(in_order))
            .groupBy(*document, "pass", "passage").agg(F.min("from_word").alias("from_word"), F.sum("words").alias("words"))
            .groupBy(*document).agg(F.sort_array(F.collect_list(F.struct("from_word", "words"))).alias("passages"))
            .groupBy(c("doc_id").alias("__id"), c("source").alias("__source"), c("size").alias("__size")).agg(F.max("passages").alias("__passages")))
    rows = docs.withColumn("__words", word_count(c(text)))
    rows = rows.join(plan, rows[id].eqNullSafe(plan["__id"]) & rows[source].eqNullSafe(plan["__source"]) & (c("__words") == c("__size")))
    whole = lambda p: (p["from_word"] == 0) & (p["words"] == c("__size"))
    words = F.split(c(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    first = F.when(F.substring(c(text), 1, 1).rlike(r"[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.exists("__passages", lambda p: ~whole(p))
    rows = rows.withColumn("__first", first).withColumn("__split", F.when(cut, words)).withColumn("__p", F.explode("__passages"))
    p = c("__p")
    passage = F.concat_ws("", F.slice(c("__split"), p["from_word"].cast("int") + 1 + c("__first"), p["words"].cast("int")))
    return rows.select(*[F.when(whole(p), c(text)).otherwise(passage).alias(x) if x == text else c(x) for x in docs.columns])
