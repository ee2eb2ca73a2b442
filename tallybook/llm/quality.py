"""Document quality from a text classifier and hierarchical empirical-Bayes site priors.

A logistic classifier over text measures gives each document's own evidence.
Sites add what their other documents say. Grouped sums of labels, or of the
classifier's probabilities where there is no label, give a posterior per host,
shrunk toward the global rate, and one per path, shrunk toward its host. The
shrinkage strength comes from how much sites differ beyond chance, so sparse
sites and sites that all look alike stay close to the level above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.labelled import held_out, training_texts
from tallybook.llm.textbytes import chunks, span_hash
from tallybook.operators.grouped import join_groups
from tallybook.storage import stored

ROWS_PER_CLASS = 5000
MAX_CHARS = 50_000
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 10_000.0

c = F.col


def _members(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for a, b in ranges:
        out[a:b + 1] = True
    return out


UPPER, DIGIT = _members((65, 90)), _members((48, 57))
MARKS = _members((33, 33), (35, 38), (42, 43), (60, 64), (91, 96), (123, 126))
STOPS = _members((44, 44), (46, 46), (63, 63))


def measures(column: pa.Array) -> np.ndarray:
    """(texts, measures): length, word shape, kinds of characters, and repetition of words and word pairs."""
    out = [np.zeros((0, 10))]
    for texts in chunks(column):
        starts, ends = texts.words()
        words, text = span_hash(texts.prefix(), starts, ends), texts.text_of(starts)
        n = np.maximum(1, np.bincount(text, minlength=len(texts)))
        size = np.maximum(1, np.diff(texts.bounds))
        share = lambda kind: np.diff(np.concatenate(([0], np.cumsum(kind[texts.data])))[texts.bounds]) / size

        def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
            order = np.lexsort((values, of))
            v, o = values[order], of[order]
            new = np.ones(len(v), bool)
            new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
            return np.bincount(o[new], minlength=len(texts)) / n

        same = text[1:] == text[:-1]
        repeat = np.bincount(text[1:][same & (words[1:] == words[:-1])], minlength=len(texts)) / n
        pairs = (words[1:] * np.uint64(31) + words[:-1])[same]
        lengths = ends - starts
        out.append(np.stack((
            np.log1p(n), np.bincount(text, lengths, len(texts)) / n, np.bincount(text, lengths == 1, len(texts)) / n,
            share(UPPER), share(DIGIT), share(MARKS), share(STOPS), distinct(words, text), distinct(pairs, text[1:][same]), repeat), axis=1))
    return np.concatenate(out)


def _shaped(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standard scores with their squares and products, so that both ends of a measure can count."""
    z = np.clip((x - centre) / spread, -6, 6)
    a, b = np.triu_indices(z.shape[1])
    return np.concatenate((np.ones((len(z), 1)), z, z[:, a] * z[:, b]), axis=1)


def train(sample: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(centre, spread, weights) of a ridge logistic regression on (text, label, weight); without both labels it gives their smoothed share."""
    texts, y, weight = sample.column("text"), sample.column("label").to_numpy().astype(float), sample.column("weight").to_numpy()
    x = np.concatenate([measures(part) for part in texts.chunks] or [np.zeros((0, 10))])
    centre, spread = np.zeros(10), np.ones(10)
    if len(x):
        centre = np.average(x, axis=0, weights=weight)
        spread = np.sqrt(np.average((x - centre) ** 2, axis=0, weights=weight)) + 1e-6
    z = _shaped(x, centre, spread)
    w = np.zeros(z.shape[1])
    rate = (weight @ y + 1) / (len(y) + 2)
    w[0] = np.log(rate / (1 - rate))
    if len(set(y.tolist())) == 2:
        ridge = np.full(len(w), 1.0)
        ridge[0] = 1e-6
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            w -= np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (weight * (p - y)) + ridge * w)
    return centre, spread, w


def strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a prior counts for, given (good, n) per group: as many as the groups' spread around
    it suggests (method of moments for beta-binomial rates)."""
    g = groups.withColumn("prior", prior)
    chance, beyond = c("prior") * (1 - c("prior")), c("good") / c("n") - c("prior")
    seen = g.where("n > 0").agg(F.sum(c("n") * beyond * beyond).alias("spread"), F.sum(chance).alias("chance"), F.sum(c("n") * chance).alias("most"))
    between = F.greatest((c("spread") - c("chance")) / c("most"), F.lit(1e-9))
    found = F.least(F.greatest(1 / between - 1, F.lit(LEAST_STRENGTH)), F.lit(MOST_STRENGTH))
    return seen.select(F.coalesce(found, F.lit(MOST_STRENGTH))).first()[0]


def quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """(id, held_out, text_score, host_rate, path_rate, score, kept) for every row of ``docs``.

    ``score`` is the probability of label 1: the classifier's odds times the odds
    by which the other documents of its path differ from the global rate. A document's own label and
    text never enter its site's rates. ``kept`` is score >= 0.5. ``host`` and ``path`` are columns of ``docs``; null is a
    site like any other. Null texts count as empty. No held-out label is used.
    """
    model = train(training_texts(docs, labels, label, ROWS_PER_CLASS, MAX_CHARS, id, text))

    def judge(batches):
        centre, spread, w = model
        for batch in batches:
            found = 1 / (1 + np.exp(-np.clip(_shaped(measures(batch.column(3)), centre, spread) @ w, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)], ["id", "host", "path", "text_score"])

    rows = docs.select(c(id).cast("long").alias("id"), host.cast("string").alias("host"), path.cast("string").alias("path"), c(text).alias("text"))
    known = labels.where(~held_out(c(id)) & c(label).isNotNull()).groupBy(c(id).cast("long").alias("id")).agg(F.max(label).cast("double").alias("label"))
    judged = (rows.mapInArrow(judge, "id long, host string, path string, text_score double").join(known, "id", "left")
              .select("id", "host", "path", "text_score", F.coalesce("label", "text_score").alias("evidence")))
    judged = stored(judged, "quality")
    paths = stored(judged.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count(F.lit(1)).alias("n")), "paths")
    overall = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 1e-6), 1 - 1e-6)
    hosts = stored(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), "hosts")
    host_strength = strength(hosts, F.lit(overall))
    shrunk = lambda good, n, prior, weight: (good + F.lit(weight) * prior) / (n + F.lit(weight))
    sites = join_groups(paths, hosts.select("host", c("good").alias("host_good"), c("n").alias("host_n")), ["host"], "host_n")
    path_strength = strength(sites, shrunk(c("host_good"), c("host_n"), F.lit(overall), host_strength))

    own = c("evidence")
    here = (join_groups(judged, sites, ["host", "path"], "n")
            .withColumn("host_rate", shrunk(c("host_good") - own, c("host_n") - 1, F.lit(overall), host_strength))
            .withColumn("path_rate", shrunk(c("good") - own, c("n") - 1, c("host_rate"), path_strength)))
    odds = lambda p: F.log(p / (1 - p))
    safe = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    score = 1 / (1 + F.exp(-(odds(safe(c("text_score"))) + odds(safe(c("path_rate"))) - F.lit(float(np.log(overall / (1 - overall)))))))
    return here.select(c("id").alias(id), F.coalesce(held_out(c("id")), F.lit(False)).alias("held_out"), "text_score", "host_rate", "path_rate",
                       score.alias("score"), (score >= 0.5).alias("kept"))
