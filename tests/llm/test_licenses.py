"""License notices: known wordings, suppression, and phrase counts against a word-by-word search."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tallybook.llm.licenses import PHRASES, licenses, outermost, rules

SCHEMA = "doc_id long, text string, notices string"


def found(spark, texts):
    return [r for r in licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()]


def test_known_wordings(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "This is free software under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "licensed under the\n# GNU General Public License; either version 3": ["GPL"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Released under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "See the GPLv2, or BSD 3-Clause License": ["GPL-2.0", "BSD-3-Clause"],
        "GPL v3 and Eclipse Public Licence 2.0": ["GPL-3.0", "EPL-2.0"],
        "wir fahren mit der general store license": [],
    }
    got = found(spark, cases)
    assert [[n.label for n in r.notices] for r in got] == list(cases.values())
    assert got[0].score == 0.95 and got[5].score == 1.0 and got[-1].score == 0.0
    assert (got[0].notices[0].word, got[0].notices[0].words) == (0, 8)


def test_phrases_match_a_search_word_by_word(spark):
    rng = np.random.default_rng(4)
    pieces = ["cc", "by", "CC-BY", "all", "Rights.Reserved", "general", "public", "license", "é", "cc by", "ALL RIGHTS"]
    texts = [None, "", "...", "all rights reserved " * 30_000] + [" ".join(rng.choice(pieces, 40)) for _ in range(60)]
    for text, r in zip(texts, found(spark, texts), strict=True):
        plain = (text or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
        places = sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i:i + p.count(" ") + 1] == p.split())
        assert r.n_words == len(words) and [(p.word, p.label) for p in r.phrases] == places
        assert 0 <= r.score <= 1 and (r.score > 0) >= bool(places)


def test_only_outermost_finds_count():
    finds = [(0, 9, 2, "a"), (1, 5, 2, "b"), (1, 5, 1, "c"), (0, 9, 2, "d"), (8, 12, 2, "e"), (20, 22, 0, "f")]
    assert [f[3] for f in outermost(finds)] == ["a", "c", "e", "f"]


def test_rules_need_their_keyword():
    assert len(rules()) > 300
    assert all(rule.keyword in rule.pattern.pattern for rule in rules())


def test_no_rows(spark):
    assert licenses(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(Exception, match="missing"):
        licenses(spark.createDataFrame([], SCHEMA), text="missing")
