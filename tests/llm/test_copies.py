"""Exact and near duplicates against brute force, on small tables with odd rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.llm.exact import exact_duplicates, normalised, without_exact_copies
from tallybook.llm.ngram_join import bands_and_rows, ngram_join, without_near_copies

SCHEMA = "doc_id long, text string, lang string, n long, digest string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs(spark, texts, first=0):
    return spark.createDataFrame([(i + first, t, None, i, "x") for i, t in enumerate(texts)], SCHEMA)


def near_texts(seed=3):
    """Made-up texts: copies of a few originals with some words changed, among odd ones."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    out = [None, "", " \n", "one", "one", "one two three", "Ünï çödé " * 40, "a b c d e"]
    for _ in range(6):
        original = [word() for _ in range(rng.integers(30, 120))]
        for _ in range(9):
            copy = list(original)
            for at in rng.integers(0, len(copy), rng.integers(0, 4)):
                copy[at] = word()
            out.append((" " if rng.random() < 0.7 else "\n").join(copy))
    return [*out, "long " + " ".join(str(i) for i in range(60_000))]


def expected_links(texts, threshold=0.8):
    sets = []
    for t in texts:
        w = WORD.findall(t or "")
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a == b or (a or b) and len(a & b) >= threshold * len(a | b):
                links[i].add(j)
                links[j].add(i)
    return links


def classes(count, links):
    low = list(range(count))
    while True:
        new = [min([low[i], *(low[j] for j in links[i])]) for i in range(count)]
        if new == low:
            return low
        low = new


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(spark, weak):
    texts = ["a b", "a  b", "a\n\tb", None, "", " ", "b a", "a b ", "x" * 300_000, "x" * 300_000, *["hot"] * 40, "ab"]
    digest = {"digest": lambda t: F.substring(F.sha2(t, 256), 1, 1)} if weak else {}  # texts then share digests
    got = {r.doc_id: r for r in exact_duplicates(docs(spark, texts), **digest).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    assert len(got) == len(texts)
    for i, t in enumerate(plain):
        same = [j for j, u in enumerate(plain) if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (same[0], len(same), i == same[0])


def test_exact_copies_leave_one_row_per_text(spark):
    rows = docs(spark, ["a", "a ", "b", "b", None, ""])
    rows = rows.unionByName(rows).unionByName(spark.createDataFrame([(None, "c", "en", 1, "y"), (None, "c", "de", 2, "y"), (None, "a", "de", 2, "y")], SCHEMA))
    left = without_exact_copies(rows)
    assert left.columns == rows.columns
    found = left.select(normalised(F.col("text")).alias("t")).collect()
    assert sorted(r.t for r in found) == ["", "a", "a ", "b", "c"]


def test_near_copies_match_brute_force(spark):
    texts = near_texts()
    links = expected_links(texts)
    low = classes(len(texts), links)
    for tile in (512, 4):  # tiles of 4 cut every group into many
        got = {r.doc_id: r for r in ngram_join(docs(spark, texts), tile=tile).collect()}
        assert [got[i].links for i in range(len(texts))] == [len(links[i]) for i in range(len(texts))]
        assert [got[i].class_id for i in range(len(texts))] == low
    assert sorted(r.doc_id for r in without_near_copies(docs(spark, texts)).collect()) == sorted(set(low))


def test_near_copies_of_odd_tables(spark):
    assert ngram_join(docs(spark, [])).count() == 0 == exact_duplicates(docs(spark, [])).count()
    one = docs(spark, ["a b c d e f g", "a b c d e f g", "z"])
    twice = one.unionByName(one).unionByName(spark.createDataFrame([(None, "a b c d e f g", None, 0, "")], SCHEMA))
    assert sorted((r.doc_id, r.class_id, r.links) for r in ngram_join(twice).collect()) == [(0, 0, 3), (0, 0, 3), (1, 0, 3), (1, 0, 3), (2, 2, 1), (2, 2, 1)]
    assert sorted(str(r.doc_id) for r in without_near_copies(twice).collect()) == ["0", "0", "2", "2", "None"]


def test_an_id_on_several_texts(spark):
    """Each text of a repeated id keeps its own links."""
    words = [f"w{i}" for i in range(80)]
    one, two, other = " ".join(words), " ".join(words[::-1]), " ".join(words[:-1])
    rows = spark.createDataFrame([(1, one), (1, two), (2, other), (3, " ".join(words[:0:-1])), (1, "alone")], "doc_id long, text string")
    for tile in (512, 1):
        assert sorted(map(tuple, ngram_join(rows, tile=tile).collect())) == [(1, 1, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert sorted(r.text for r in without_near_copies(rows).collect()) == sorted([one, two, "alone"])


def test_tiles_are_bounded_by_their_grams(spark, monkeypatch):
    texts = near_texts()
    want = sorted(map(tuple, ngram_join(docs(spark, texts)).collect()))
    monkeypatch.setattr("tallybook.llm.ngram_join.TILE_GRAMS", 300)
    assert sorted(map(tuple, ngram_join(docs(spark, texts)).collect())) == want


def test_banding_reaches_its_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = bands_and_rows(threshold, 0.999)
        assert 1 - (1 - threshold**rows) ** bands >= 0.999 and bands * rows <= 128
    with pytest.raises(ValueError):
        bands_and_rows(0.01, 0.9999)
