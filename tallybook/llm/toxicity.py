"""Toxicity scores from a bidirectional recurrent network over overlapping word windows.

Every word enters the network as a word input and two character inputs: how much
more often the word itself, and the most telling of its 5-byte and 6-byte
n-grams, occur in toxic than in clean training documents. Character inputs let
the network judge words that it has never seen whole. All overlapping windows of
a whole text are scored, and the highest logit decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm import recurrent
from tallybook.llm.labelled import held_out, training_texts
from tallybook.llm.textbytes import LETTERS, Texts, chunks, mix64, powers, span_hash, INVERSE

BUCKET_BITS = 20
GRAMS = (5, 6)
WINDOW = 32
STRIDE = 16
HIDDEN = 8
ROWS_PER_CLASS = 6000
MAX_CHARS = 50_000
PSEUDO_DOCS = 12.0
PIECE = 500

c = F.col


@dataclass
class ToxicityModel:
    """``evidence``: a weight per hash bucket of words and n-grams. ``network``: trained parameters. ``scale``: turns the highest logit into a probability."""

    evidence: np.ndarray
    network: dict[str, np.ndarray] | None
    scale: tuple[float, float]


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Word starts, word buckets, buckets of the n-grams at each letter (-1: none), and each word's first letter among all letters."""
    starts, ends = texts.words(LETTERS)
    prefix = texts.prefix()
    shift = np.uint64(64 - BUCKET_BITS)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    letters = np.arange(sizes.sum()) - np.repeat(first - starts, sizes)
    until = np.repeat(ends, sizes)
    grams = []
    for n in GRAMS:
        fits = np.flatnonzero(letters + n <= until)
        at = letters[fits]
        found = np.full(len(letters), -1, np.int64)
        found[fits] = mix64((prefix[at + n] - prefix[at]) * powers(INVERSE, len(prefix))[at] + np.uint64(n)) >> shift
        grams.append(found)
    return starts, (span_hash(prefix, starts, ends) >> shift).astype(np.int64), grams, first


def word_inputs(texts: Texts, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (words + 1, 4), the last row being padding, and each text's bounds among the words."""
    starts, words, grams, first = _buckets(texts)
    out = np.zeros((len(starts) + 1, 2 + len(GRAMS)), np.float32)
    if len(starts):
        out[:-1, 0] = 1
        out[:-1, 1] = evidence[words]
        with_none = np.append(evidence, np.float32(0))
        for k, found in enumerate(grams):
            out[:-1, 2 + k] = np.maximum.reduceat(with_none[found], first)
    return out, np.searchsorted(starts, texts.bounds)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers (WINDOW, windows) of all overlapping windows, padded with the last row, and each text's first window."""
    sizes = np.diff(bounds)
    count = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(sizes)), count)
    begin = bounds[text] + (np.arange(count.sum()) - first[text]) * STRIDE
    at = begin + np.arange(WINDOW)[:, None]
    return np.where(at < bounds[text + 1], at, bounds[-1]), first


def train(sample: pa.Table) -> ToxicityModel:
    """Fit on (text, label, weight) rows. Without both labels every text scores the share of toxic labels, or 0 without any.

    Evidence and network compare the two classes, whatever their sizes. The
    offset then moves from the sample's odds of a toxic label to the weighted ones.
    """
    column, labels, weight = sample.column("text"), sample.column("label").to_numpy(), sample.column("weight").to_numpy()
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), None, (0.0, share))
    seen, counts = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros((2, 1 << BUCKET_BITS))
    for texts in _training_chunks(column):
        starts, words, grams, first = _buckets(texts)
        bounds = np.searchsorted(starts, texts.bounds)
        letters = np.append(first, len(grams[0]))[bounds]
        for i in range(len(texts)):
            own = np.concatenate([words[bounds[i]:bounds[i + 1]], *(g[letters[i]:letters[i + 1]] for g in grams)])
            own = own[own >= 0]
            place = np.arange(len(own))
            seen[own] = place
            counts[labels[texts.first + i]][own[seen[own] == place]] += 1
    share = labels.mean()

    def weights(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        odds = (np.maximum(toxic, 0) + PSEUDO_DOCS * share) / (np.maximum(clean, 0) + PSEUDO_DOCS * (1 - share))
        return (np.log(odds) - np.log(share / (1 - share))).astype(np.float32)

    evidence = weights(counts[1], counts[0])
    without_own = weights(counts[1], counts[0] - 1), weights(counts[1] - 1, counts[0])  # a document is no evidence about itself
    kept, targets, owners = [], [], []
    for texts in _training_chunks(column):
        for i in range(len(texts)):
            one = Texts(0, texts.data[texts.bounds[i]:texts.bounds[i + 1]], texts.bounds[i:i + 2] - texts.bounds[i])
            label = labels[texts.first + i]
            inputs, bounds = word_inputs(one, without_own[label])
            at, _ = windows(bounds)
            x = inputs[at]
            strongest = np.argsort(-x[:, :, 1:].max(axis=2).max(axis=0), kind="stable")[:1 if label else 3]
            kept.append(x[:, strongest])
            targets += [label] * len(strongest)
            owners += [texts.first + i] * len(strongest)
    x, y, owners = np.concatenate(kept, axis=1), np.array(targets, np.float32), np.array(owners)
    network = recurrent.fit(x, y, np.ones(len(y), np.float32), HIDDEN)
    highest = np.full(len(labels), -np.inf)
    np.maximum.at(highest, owners, _logits(x.shape[1], lambda some: x[:, some], network))
    slope, offset = _calibrated(highest, labels)
    return ToxicityModel(evidence, network, (slope, offset + float(np.log(weight[labels == 1][0] / weight[labels == 0][0]))))


def _training_chunks(column: pa.ChunkedArray) -> Iterator[Texts]:
    """The texts in small chunks, to spare the memory of the Spark driver; ``first`` counts over the whole column."""
    row = 0
    for part in column.chunks:
        for texts in chunks(pc.utf8_lower(part)):
            yield Texts(row + texts.first, texts.data, texts.bounds)
        row += len(part)


def _logits(count: int, inputs: Callable[[slice], np.ndarray], network: dict[str, np.ndarray]) -> np.ndarray:
    """Logits of ``count`` windows, some thousands at a time."""
    return np.concatenate([recurrent.logits(inputs(slice(k, k + 4096)), network) for k in range(0, count, 4096)])


def _calibrated(logit: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-input logistic regression, by damped Newton steps."""
    x = np.stack((np.clip(logit, -20, 20), np.ones(len(logit))))
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        curve = (x * (p * (1 - p))) @ x.T / len(label) + 1e-3 * np.eye(2)
        w -= np.linalg.solve(curve, x @ (p - label) / len(label) + 1e-3 * (w - [1.0, 0.0]))
    return float(max(w[0], 1e-3)), float(w[1])


def scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """A probability per text of the column. Null and empty texts have one window of padding."""
    slope, offset = model.scale
    if model.network is None:
        return np.full(len(column), offset)
    out = [np.zeros(0)]
    for texts in chunks(column):
        inputs, bounds = word_inputs(texts, model.evidence)
        at, first = windows(bounds)
        found = _logits(at.shape[1], lambda some, inputs=inputs, at=at: inputs[at[:, some]], model.network)
        out.append(np.maximum.reduceat(found, first))
    return 1 / (1 + np.exp(-np.clip(slope * np.concatenate(out) + offset, -30, 30)))


def toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
             rows_per_class: int = ROWS_PER_CLASS, max_chars: int = MAX_CHARS) -> DataFrame:
    """``docs`` with ``toxicity``, a probability from 0 to 1 for every row. It replaces a column of that name.

    The model learns from at most ``rows_per_class`` labelled documents of each
    class, each of at most ``max_chars`` characters, none of them held out. Null
    texts score as empty ones. Only the text enters a score.
    """
    rows = docs.drop("toxicity")
    model = train(training_texts(rows, labels, label, rows_per_class, max_chars, id, text))
    pa.default_memory_pool().release_unused()
    at = rows.columns.index(text)

    def judge(batches):
        for batch in batches:
            found = [scores(pc.utf8_lower(batch.column(at).slice(k, PIECE)), model) for k in range(0, len(batch), PIECE)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], [*batch.schema.names, "toxicity"])

    return rows.mapInArrow(judge, rows.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """(id, held_out, score, predicted) of every document."""
    scored = toxicity(docs.select(id, text), labels, id, text, **settings)
    return scored.select(id, F.coalesce(held_out(c(id)), F.lit(False)).alias("held_out"), c("toxicity").alias("score"),
                         (c("toxicity") >= 0.5).cast("int").alias("predicted"))
