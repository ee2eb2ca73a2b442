"""Learnt filters: held-out accuracy on made-up texts, and defined results for odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.llm import quality as quality_module
from tallybook.llm import recurrent
from tallybook.llm.labelled import held_out, training_texts
from tallybook.llm.quality import quality
from tallybook.llm.toxicity import toxicity, toxicity_scores
from tallybook.llm.urlfilter import ORDER, STRENGTH, counts, filter_urls, host_and_path, scored

ODD = [(90_001, None), (90_002, ""), (90_003, " \n"), (90_004, "!!! 123"), (90_005, "word " * 60_000), (None, "some text")]


def texts(bad, count=700, seed=0):
    """Made-up documents of invented words; ``bad(rng, words)`` spoils a quarter of them."""
    rng = np.random.default_rng(seed)
    vocabulary = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(count):
        words, label = rng.choice(vocabulary, rng.integers(20, 150)).tolist(), int(i % 4 == 0)
        if label:
            words = bad(rng, words)
        rows.append((i, " ".join(words), f"host{i % 5}", "en", 1))
        labels.append((i, label))
    return rows, labels


def insult(rng, words):
    for _ in range(3):
        words[rng.integers(len(words))] = "zugwort" + "".join(rng.choice(list("aeiou"), 2))  # an invented insult with varied endings
    return words


SCHEMA = "doc_id long, text string, source string, lang string, label int"


def test_toxicity_finds_unseen_endings(spark):
    rows, labels = texts(insult)
    docs = spark.createDataFrame([*rows, *((i, t, None, None, None) for i, t in ODD)], SCHEMA)
    known = spark.createDataFrame([*labels, (90_001, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, known).collect()}
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    judged = [(got[i].predicted, label) for i, label in labels if got[i].held_out]
    assert len(judged) > 80 and np.mean([a == b for a, b in judged]) > 0.95
    assert all(got[i].predicted == 0 for i, _ in ODD)


def test_toxicity_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", 0.5), (2, None, 0.5)], "doc_id long, text string, toxicity double")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    out = toxicity(docs, none)
    assert out.columns == docs.columns and [r.toxicity for r in out.collect()] == [0.0, 0.0]
    assert toxicity(docs.limit(0), none).count() == 0


def test_network_gradients():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 4, 3)).astype(np.float32)
    x[:, :, 0] = [[1, 1, 1, 1]] * 3 + [[1, 0, 1, 0]] * 2
    y, weight, p = np.array([0, 1, 1, 0], np.float32), np.ones(4, np.float32), recurrent.start(3, 4)

    def loss(q):
        z = recurrent.logits(x, q)
        return float(np.mean(np.logaddexp(0, z) - y * z))

    for name, g in recurrent.gradients(x, y, weight, p).items():
        at = tuple(rng.integers(0, n) for n in p[name].shape)
        up, down = ({k: v.astype(np.float64) for k, v in p.items()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        assert g[at] == pytest.approx((loss(up) - loss(down)) / 2e-2, abs=2e-3)


def test_quality_uses_text_and_site(spark):
    rows, labels = texts(lambda rng, words: [w for w in words[:8] for _ in range(12)])
    docs = spark.createDataFrame([*rows, *((i, t, None, None, None) for i, t in ODD)], SCHEMA)
    known = spark.createDataFrame([(i, 1 - label) for i, label in labels], "doc_id long, quality int")
    found = quality(docs, known, F.col("source"), F.col("lang"))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows) + len(ODD)
    judged = [(got[i].kept, label == 0) for i, label in labels if got[i].held_out]
    assert np.mean([a == b for a, b in judged]) > 0.95
    # One text on two sites: the site with good documents gives the better score.
    sites = spark.createDataFrame([(i, "plain text", "good" if i % 2 else "bad", "en", 0) for i in range(400)], SCHEMA)
    marks = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    by = {r.source: r.s for r in quality(sites, marks, F.col("source"), F.col("lang")).join(sites, "doc_id").groupBy("source").agg(F.avg("score").alias("s")).collect()}
    assert by["good"] > 0.8 and by["bad"] < 0.2
    assert quality(docs.limit(0), known, F.col("source"), F.col("lang")).count() == 0


def test_quality_keeps_a_documents_label_out_of_its_own_score(spark):
    """Rates equal those of plain Python over the other documents; equal texts on hosts of their own score alike."""
    rows = [(i, "plain text", f"alone{i}" if i % 3 else f"host{i % 4}", ["en", "de", None][i % 5 % 3]) for i in range(300)]
    marks = {i: int(i % 7 < 4) for i in range(300) if i % 4}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = {r.doc_id: r for r in quality(docs, spark.createDataFrame(list(marks.items()), "doc_id long, quality int"), F.col("source"), F.col("lang")).collect()}
    outside = {r.doc_id for r in docs.where(held_out(F.col("doc_id"))).collect()}
    evidence = {i: got[i].text_score if i in outside or i not in marks else marks[i] for i in got}
    assert len({round(got[i].score, 9) for i, _, source, _ in rows if source.startswith("alone")}) == 1
    overall = np.mean(list(evidence.values()))

    def posterior(group, prior, weight):
        return (sum(evidence[j] for j in group) + weight * prior) / (len(group) + weight)

    def fitted(groups, priors):
        n, p = np.array([len(g) for g in groups]), np.array(priors)
        rate, chance = np.array([np.mean([evidence[j] for j in g]) for g in groups]), p * (1 - p)
        between = max((np.sum(n * (rate - p) ** 2) - chance.sum()) / np.sum(n * chance), 1e-9)
        return min(max(1 / between - 1, 2.0), 10_000.0)

    by_host, by_path = {}, {}
    for i, _, host, path in rows:
        by_host.setdefault(host, []).append(i)
        by_path.setdefault((host, path), []).append(i)
    host_weight = fitted(list(by_host.values()), [overall] * len(by_host))
    path_weight = fitted(list(by_path.values()), [posterior(by_host[h], overall, host_weight) for h, _ in by_path])
    for i, _, host, path in rows:
        prior = posterior([j for j in by_host[host] if j != i], overall, host_weight)
        assert got[i].path_rate == pytest.approx(posterior([j for j in by_path[host, path] if j != i], prior, path_weight), abs=1e-6)


def test_training_sample_stays_bounded_where_ids_repeat(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(500)] + [(3, "other")], "doc_id long, text string")
    sample = training_texts(docs, spark.createDataFrame([(1, 1), (1, 1), (3, 0)], "doc_id long, toxic int"), "toxic", 1, 100)
    assert sample.num_rows <= 2


def test_urls_by_rule_and_by_model(spark):
    rng = np.random.default_rng(1)
    rows = [(i, f"https://{'shop' if i % 2 else 'news'}{rng.integers(99)}.{'org' if i % 10 > 7 else 'com'}/{'buy-now' if i % 2 else 'story'}/{i}") for i in range(600)]
    odd = [(1000, None), (1001, ""), (1002, "no scheme/com/"), (1003, "HTTP://A.COM?x=/b#c"), (1004, "http://com/buy-now/"), (1005, "http://a.com://x/y"), (1006, "http://h.com/" + "z" * 100_000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows + odd], "page_id long, url string, host string")
    rules = {"com/": "allow", "com/buy": "block"}
    got = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert len(got) == len(rows) + len(odd)
    for i, _ in rows:
        ruled = i % 10 <= 7
        assert got[i].rule == ((("com/buy" if i % 2 else "com/")) if ruled else None)
        assert got[i].verdict == ("block" if i % 2 else "allow")
    assert (got[1003].host, got[1003].path, got[1003].rule) == ("a.com", "", None) and got[1004].rule == "com/buy"
    assert (got[1000].host, got[1000].path, got[1000].score) == ("", "", 0) and (got[1002].host, got[1005].host) == ("", "a.com:")
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_scores_keep_class_shares_of_capped_samples(spark, monkeypatch):
    """Scores average the share of their label, also where few rows of each class are learnt from."""
    rows, _ = texts(insult, 2000)
    rng = np.random.default_rng(3)
    toxic = rng.random(2000) < 0.1
    hint = rng.random(2000) < np.where(toxic, 0.7, 0.2)  # made up: a word that is only more common in toxic texts
    docs = spark.createDataFrame([(i, t.replace("zugwort", "") + " perhaps" * int(h), "host", "en", 0) for (i, t, *_), h in zip(rows, hint)], SCHEMA)
    known = spark.createDataFrame([(i, int(k), int(not k)) for i, k in enumerate(toxic)], "doc_id long, toxic int, quality int")
    assert toxicity(docs, known, rows_per_class=100).agg(F.avg("toxicity")).first()[0] == pytest.approx(0.1, abs=0.06)
    same = docs.withColumn("text", F.lit("some plain words"))
    monkeypatch.setattr(quality_module, "ROWS_PER_CLASS", 100)
    assert quality(same, known, F.col("source"), F.col("lang")).first().text_score == pytest.approx(0.9, abs=0.03)


def test_url_scores_keep_unrelated_contexts_apart(spark):
    """Scores equal those of plain counting, also where URLs have hundreds of thousands of different contexts."""
    rng = np.random.default_rng(2)
    rows = [("http://" + "".join(map(chr, rng.integers(97, 123, 40))), bool(i % 2)) for i in range(4000)]  # made-up URLs of random letters
    new = [url[:30] + other[30:] for (url, _), (other, _) in zip(rows[:50], rows[50:100])]
    grams, contexts = Counter(), Counter()
    for url, accepted in rows:
        for at in range(len(url)):
            for order in range(min(at, ORDER) + 1):
                grams[accepted, url[at - order:at + 1]] += 1
                contexts[accepted, url[at - order:at]] += 1

    def chance(accepted, url, at):
        p = 1 / 256
        for order in range(min(at, ORDER) + 1):
            p = (grams[accepted, url[at - order:at + 1]] + STRENGTH * p) / (contexts[accepted, url[at - order:at]] + STRENGTH)
        return p

    seen = counts(spark.createDataFrame(rows, "url string, accepted boolean"))
    got = {r.url: r.score for r in scored(spark.createDataFrame([(u,) for u in new], "url string"), seen).collect()}
    assert got == {u: pytest.approx(np.mean([np.log(chance(True, u, at) / chance(False, u, at)) for at in range(len(u))]), abs=1e-6) for u in new}


def test_url_scores_count_every_ruled_url(spark):
    rows = [(i, f"http://{i * 7919 % 1000}.{'com' if i % 2 else 'net'}/{i}", bool(i % 2)) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, accepted boolean")
    got = {r.page_id: r.score for r in filter_urls(pages, {"com/": "allow", "net/": "block"}).collect()}
    assert got == {r.page_id: pytest.approx(r.score) for r in scored(pages, counts(pages.select("url", "accepted"))).collect()}


def test_held_out_share(spark):
    assert 150 < spark.range(1000).where(held_out(F.col("id"))).count() < 250
    assert spark.range(1).select(*host_and_path(F.lit("a://B/c?d"))).first()[:] == ("b", "/c")
