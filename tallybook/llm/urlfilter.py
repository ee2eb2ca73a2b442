"""Accept or reject URLs by host rules, and by character language models where no rule fits.

URLs that rules accept or reject train two variable-order Markov models over
bytes. Each byte's probability mixes contexts of rising length, from none to
``ORDER`` bytes. A URL's score is the difference of its log-likelihoods under
the two models per byte. The threshold is where held-out ruled URLs are told
apart best. Counts are kept in a Spark table by the 64-bit hash of each context,
which grows with the input. URLs are scored in blocks, and each block joins only
the hashes that occur in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.textbytes import INVERSE, Texts, chunks, mix64, powers

ORDER = 5
BLOCK_URLS = 1000
STRENGTH = 2.0
HELD_OUT = 5
STEPS = 100

c = F.col


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and the path up to ``?`` or ``#``; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    part = lambda k: F.regexp_extract(rest, r"\A([^/?#]*)([^?#]*)", k)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. A rule ``host/path`` fits its host, subdomains and paths that start alike."""
    fits = []
    for rule, verdict in rules.items():
        name, slash, start = rule.partition("/")
        fit = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        fits.append(F.when(fit, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*fits, F.lit(None).cast("struct<length:int,rule:string,verdict:string>"))


def _contexts(texts: Texts):
    """For each order: positions with that much text before them, and hashes of their context and of the context with its next byte."""
    prefix = texts.prefix()
    inverse = powers(INVERSE, len(prefix))
    position = np.arange(len(texts.data))
    into = position - np.repeat(texts.bounds[:-1], np.diff(texts.bounds))
    for order in range(ORDER + 1):
        at = np.flatnonzero(into >= order)
        start = at - order
        hashed = lambda end, salt: mix64((prefix[end] - prefix[start]) * inverse[start] + np.uint64(salt)).view(np.int64)
        yield at, hashed(at, 1000 + order), hashed(at + 1, order)


def counts(urls: DataFrame) -> DataFrame:
    """(gram, rejected, accepted): how often each hash occurs in rejected and in accepted URLs, from (url, accepted)."""
    def count(batches):
        for batch in batches:
            accepted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for texts in chunks(batch.column(0), 1 << 18):
                of_byte = np.repeat(accepted[texts.first:texts.first + len(texts)], np.diff(texts.bounds))
                for at, *hashes in _contexts(texts):
                    for found in hashes:
                        grams, place = np.unique(found, return_inverse=True)
                        both = [np.bincount(place[of_byte[at] == k], minlength=len(grams)) for k in (False, True)]
                        yield pa.RecordBatch.from_arrays([pa.array(grams), *map(pa.array, both)], ["gram", "rejected", "accepted"])

    return (urls.mapInArrow(count, "gram long, rejected long, accepted long").groupBy("gram")
            .agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")))


def log_ratios(column: pa.Array, grams: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Per URL the log-likelihood under the accepted model less that under the rejected one, per byte; 0 for empty and null.

    ``grams`` are sorted hashes and ``seen`` (2, hashes) their counts. The last hash has none and stands for all that are missing.
    """
    def count(hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(grams, hashes)
        return seen[:, np.where(grams[place] == hashes, place, -1)]

    out = [np.zeros(0)]
    for texts in chunks(column):
        chance = np.full((2, len(texts.data)), 1 / 256)
        for at, context, gram in _contexts(texts):
            chance[:, at] = (count(gram) + STRENGTH * chance[:, at]) / (count(context) + STRENGTH)
        ratio = np.concatenate(([0.0], np.cumsum(np.log(chance[1]) - np.log(chance[0]))))
        out.append((ratio[texts.bounds[1:]] - ratio[texts.bounds[:-1]]) / np.maximum(1, np.diff(texts.bounds)))
    return np.concatenate(out)


def scored(urls: DataFrame, seen: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``score``, the log ratio of each URL under the counts ``seen``."""
    blocks = urls.count() // BLOCK_URLS + 1
    dealt = urls.withColumn("__block", F.pmod(F.xxhash64(*urls.columns), F.lit(blocks)))

    def wanted(block: pa.Table) -> pa.Table:
        found = [np.unique(hashes) for part in block.column(url).chunks for texts in chunks(part) for _, *both in _contexts(texts) for hashes in both]
        grams = np.unique(np.concatenate([np.zeros(0, np.int64), *found]))
        return pa.table({"__block": np.full(len(grams), block.column("__block")[0].as_py()), "gram": grams})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("gram")
        grams = np.append(known.column("gram").to_numpy(), np.iinfo(np.int64).max)
        seen = np.stack([np.append(known.column(k).to_numpy(), 0) for k in ("rejected", "accepted")])
        ratios = np.concatenate([log_ratios(part, grams, seen) for part in block.column(url).chunks])
        return block.drop_columns("__block").append_column("score", pa.array(ratios, pa.float64()))

    known = dealt.groupBy("__block").applyInArrow(wanted, "__block long, gram long").join(seen, "gram")
    return dealt.groupBy("__block").cogroup(known.groupBy("__block")).applyInArrow(score, urls.select("*", F.lit(0.0).alias("score")).schema)


def threshold(labelled: DataFrame) -> float:
    """The score from which to accept, so that the mean error of both classes among (score, accepted) is smallest; 0 if a class is missing."""
    rows = labelled.groupBy(F.round(c("score") * STEPS).alias("step"), "accepted").agg(F.count(F.lit(1)).alias("n")).collect()
    accepted, rejected = ({r.step: r.n for r in rows if r.accepted == k} for k in (True, False))
    if not accepted or not rejected:
        return 0.0
    steps = sorted({*accepted, *rejected})
    lost, kept = 0, sum(rejected.values())
    best, at = (1.0, 0), steps[0]
    for step in steps:
        error = lost / sum(accepted.values()) + kept / sum(rejected.values())
        if (error, abs(step)) < best:
            best, at = (error, abs(step)), step
        lost, kept = lost + accepted.get(step, 0), kept - rejected.get(step, 0)
    return (at - 0.5) / STEPS


def filter_urls(pages: DataFrame, rules: dict[str, str], id: str = "page_id", url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides. Other URLs are allowed from the calibrated score on. A fifth of the
    ruled URLs is spared to calibrate it; scores then count all of them. Null and empty
    URLs score 0. Without ruled URLs of both kinds, all others score near 0 and
    the threshold is 0.
    """
    rows = pages.select(c(id), c(url).alias("url"))
    host, path = host_and_path(c("url"))
    with_rule = lambda some: some.withColumns({"host": host, "path": path}).withColumn("found", rule_for(c("host"), c("path"), rules))
    ruled = with_rule(rows).where("found IS NOT NULL").select("url", (c("found.verdict") == "allow").alias("accepted"), id)
    spared = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    least = threshold(scored(ruled.where(spared), counts(ruled.where(~spared))))
    by_score = F.when(c("score") >= least, "allow").otherwise("block")
    return with_rule(scored(rows, counts(ruled))).select(id, "host", "path", c("found.rule").alias("rule"), F.coalesce(c("found.verdict"), by_score).alias("verdict"), "score")
