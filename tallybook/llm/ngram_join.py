"""Near-duplicate join on word n-grams: MinHash banding, then exact Jaccard similarity.

1. Each text becomes the set of its word n-grams, with a MinHash signature cut
   into bands. Texts with equal sets are copies: one of them stands for all.
2. Texts meet on equal band hashes. What hangs together through such meetings
   forms a candidate group; no pairs are written out.
3. The full n-gram sets of candidate groups are compared in square tiles of
   bounded rows and bytes. A task counts the partners of each text, and returns
   one row per text and tile, never one per pair.

A group of any size is spread over as many tiles as it needs. Sets are known by
their hash, not by an id, so ids may repeat.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.textbytes import chunks, mix64, span_hash
from tallybook.operators.components import connected_components
from tallybook.operators.grouped import join_groups
from tallybook.storage import stored

THRESHOLD = 0.8
RECALL = 0.9995
MAX_HASHES = 128
TILE = 512
TILE_GRAMS = 1 << 20
COLUMNS = 4096

c = F.col


def bands_and_rows(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The most selective (bands, rows per band) that finds a pair at ``threshold`` with probability ``recall``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(f"no banding within {max_hashes} hashes reaches recall {recall} at {threshold}")


def ngram_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk: its first row, sorted distinct 64-bit n-gram hashes of all its texts, and their bounds by text.

    A text of fewer than ``n`` words has one n-gram of all its words; one
    without words has none.
    """
    for texts in chunks(column):
        starts, ends = texts.words()
        words = span_hash(texts.prefix(), starts, ends)
        text = texts.text_of(starts)
        count = np.bincount(text, minlength=len(texts))
        upto = np.concatenate(([0], np.cumsum(count)))
        grams = np.zeros(len(words), np.uint64)
        place = np.arange(len(words)) - upto[text]
        for k in range(n):
            here = place + k < count[text]
            at = np.flatnonzero(here)
            grams[at] += mix64(words[at + k] + np.uint64(k + 1))
        whole = (place + n <= count[text]) | ((place == 0) & (count[text] < n))
        grams, text = mix64(grams[whole]), text[whole]
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        grams, text = grams[new], text[new]
        yield texts.first, grams, np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts)))))


def band_hashes(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """(texts, bands) hashes of MinHash bands; only for texts with n-grams."""
    rng = np.random.default_rng(7)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        for _ in range(rows):
            a, b = rng.integers(1, 2**32, 2, dtype=np.uint32)
            lowest = np.minimum.reduceat((short ^ b) * (a | np.uint32(1)), bounds[:-1])
            out[:, band] = mix64(out[:, band] * np.uint64(31) + lowest + np.uint64(band + 1))
    return out.view(np.int64)


def digests(grams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 64-bit hash of the n-gram set of each text."""
    raw = memoryview(grams.tobytes())
    found = b"".join(hashlib.blake2b(raw[8 * s:8 * e], digest_size=8).digest() for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
    return pa.array(np.frombuffer(found, np.int64))


def sketches(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(id, grams, size, bands): a hash of the n-gram set, its size and its band hashes."""
    def sketch(batches):
        for batch in batches:
            for first, grams, bounds in ngram_sets(batch.column(1), n):
                count = len(bounds) - 1
                full = np.flatnonzero(np.diff(bounds))
                hashes = band_hashes(grams, np.append(bounds[:-1][full], bounds[-1]), bands, rows) if len(full) else np.zeros((0, bands), np.int64)
                sizes = np.zeros(count, np.int32)
                sizes[full] = bands
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(hashes.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), digests(grams, bounds), pa.array(np.diff(bounds)), lists], ["id", "grams", "size", "bands"])

    return docs.mapInArrow(sketch, "id long, grams long, size long, bands array<long>")


def matches(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """(texts, texts) truth of Jaccard similarity >= ``threshold``, from products of 0/1 columns of shared n-grams."""
    sizes = np.array([len(s) for s in sets])
    grams, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    number = np.cumsum(counts > 1) - 1
    shared = counts[columns] > 1
    row, columns = row[shared], number[columns[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    row, columns = row[order], columns[order]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        a, b = np.searchsorted(columns, [start, start + COLUMNS])
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[row[a:b], columns[a:b] - start] = 1
        common += block @ block.T
    np.fill_diagonal(common, sizes)
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def lowest_reached(linked: np.ndarray) -> np.ndarray:
    """For each text the first one that it reaches over links."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label[None, :], len(linked)).min(axis=1)
        if (near == label).all():
            return label
        label = near


def _tile(threshold: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.combine_chunks()
        grams, lanes, copies = (rows.column(x).to_numpy() for x in ("grams", "lane", "copies"))
        linked = matches([np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("set")], threshold)
        a, b = key[1].as_py(), key[2].as_py()
        counted = linked & ((lanes[:, None] != lanes[None, :]) if a != b else True)
        links = counted.astype(np.float64) @ copies - (copies if a == b else 0)
        return pa.table({"grams": grams, "links": links.astype(np.int64), "reached": grams[lowest_reached(linked)]})

    return compare


def near_classes(docs: DataFrame, id: str, text: str, n: int, threshold: float, recall: float, tile: int) -> DataFrame:
    """(id, grams, class, links) per row of ``docs``: the hash of its n-gram set, and (id, grams) of the smallest id in its class."""
    bands, rows = bands_and_rows(threshold, recall)
    texts = docs.select(c(id).cast("long").alias("id"), c(text).alias("text")).where("id IS NOT NULL")
    marks = stored(sketches(texts, n, bands, rows), "sketches")
    kinds = stored(marks.groupBy("grams").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies")), "sets")

    met = kinds.select("grams", F.posexplode("bands").alias("band", "hash"))
    busy = met.groupBy("band", "hash").agg(F.min("grams").alias("low"), F.max("grams").alias("high")).where("low < high").select("band", "hash", "low")
    edges = met.join(busy, ["band", "hash"]).select("grams", c("low").alias("hub")).distinct()
    groups = connected_components(edges, "grams", "hub").join(kinds.select("grams", "id", "size", "copies"), "grams")
    most = F.greatest(F.count(F.lit(1)) / tile, F.sum("size") / TILE_GRAMS)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("texts"), F.ceil(most).cast("int").alias("lanes"))
    members = join_groups(groups, sizes, ["component"], "texts").select(
        "id", "component", F.pmod(F.xxhash64("grams"), c("lanes")).cast("int").alias("lane"), "lanes", "copies", c("grams").alias("wanted"))

    def sets(batches):
        for batch in batches:
            for first, found, bounds in ngram_sets(batch.column(1), n):
                rest = [x.slice(first, len(bounds) - 1) for i, x in enumerate(batch.columns) if i != 1]
                whole = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int64)), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays([*rest, digests(found, bounds), whole.cast(pa.binary())], ["id", "component", "lane", "lanes", "copies", "wanted", "grams", "set"])

    whole = (texts.join(members, "id").select("id", "text", "component", "lane", "lanes", "copies", "wanted")
             .mapInArrow(sets, "id long, component long, lane int, lanes int, copies long, wanted long, grams long, set binary").where("grams = wanted").drop("wanted", "id"))
    if _repeats(marks):  # an id may then stand on several rows with one set
        whole = whole.dropDuplicates(["grams"])
    other = F.explode(F.sequence(F.lit(0), c("lanes") - 1))
    tiles = (whole.withColumn("other", other).withColumn("a", F.least("lane", "other")).withColumn("b", F.greatest("lane", "other"))
             .select("component", "a", "b", "grams", "lane", "copies", "set"))
    found = stored(tiles.groupBy("component", "a", "b").applyInArrow(_tile(threshold), "grams long, links long, reached long"), "tiles")
    links = found.groupBy("grams").agg(F.sum("links").alias("links"))
    classes = connected_components(found, "grams", "reached")
    result = stored(kinds.select("grams", "id", "copies").join(links, "grams", "left").join(classes, "grams", "left")
                    .select("grams", "id", "copies", F.coalesce("component", "grams").alias("component"), (c("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")), "links")
    first = result.groupBy("component").agg(F.min(F.struct("id", "grams")).alias("class"), F.count(F.lit(1)).alias("sets"))
    result = join_groups(result.drop("id"), first, ["component"], "sets").select("grams", "copies", "class", "links")
    return join_groups(marks.select("id", "grams"), result, ["grams"], "copies").drop("copies")


def ngram_join(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5, threshold: float = THRESHOLD,
               recall: float = RECALL, tile: int = TILE) -> DataFrame:
    """One row per row of ``docs``: id, class_id, links.

    ``links``: how many other rows have a Jaccard similarity of word n-gram sets
    of ``threshold`` or more to this one. ``class_id``: the smallest id reached
    over such links. Texts without words, null included, are copies of each other.
    Shorter texts than ``n`` words have one n-gram. Null ids take no part; a
    repeated id counts as a copy per row with an equal set. An empty table gives an empty result.
    """
    found = near_classes(docs, id, text, n, threshold, recall, tile)
    return found.select(c("id").alias(id), c("class.id").alias("class_id"), "links")


def _repeats(marks: DataFrame) -> bool:
    return not marks.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()


def without_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5, threshold: float = THRESHOLD,
                        recall: float = RECALL, tile: int = TILE) -> DataFrame:
    """The rows of ``docs`` that stay: of each class the one with the smallest id. Rows with a null id all stay.

    Where an id stands on several texts, each text is judged by itself.
    """
    found = stored(near_classes(docs, id, text, n, threshold, recall, tile), "near")
    # Stored first, so that Spark knows its size and need not shuffle the texts where it is small.
    dropped = stored(found.where(F.struct("id", "grams") != c("class")).select(c("id").alias("__id"), c("grams").alias("__grams")).distinct(), "dropped")
    if not _repeats(found):
        return docs.join(dropped, c(id) == c("__id"), "left_anti")

    def mark(batches):
        for batch in batches:
            for first, grams, bounds in ngram_sets(batch.column(batch.schema.get_field_index(text)), n):
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(bounds) - 1).columns, digests(grams, bounds)], [*batch.schema.names, "__of"])

    marked = docs.mapInArrow(mark, docs.withColumn("__of", F.lit(0).cast("long")).schema)
    return marked.join(dropped, (c(id) == c("__id")) & (c("__of") == c("__grams")), "left_anti").drop("__of")
