"""The filter audit against a plain run of every order, on small tables with odd rows."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest

from tallybook.llm import filteraudit
from tallybook.llm.filteraudit import filter_audit, possible_repeats

SCHEMA = "doc_id long, text string, source string, fails string"


def made_up(count=120):
    """Invented texts that fail every mix of filters; many repeat."""
    rng = np.random.default_rng(1)
    rows = [(1000, None, None, "x"), (1001, "", "", "x"), (1002, "", "a", "x"), (1003, " \n ", "a", "x"), (None, "", "a", "x"), (1004, "Ünï " * 60_000, "b", "x")]
    for i in range(count):
        words = [f"w{k}" for k in rng.integers(0, 500 if rng.random() < 0.6 else 20, rng.integers(40, 80))]
        text = " ".join(w.upper() if rng.random() < 0.05 else w for w in words) + ("" if rng.random() < 0.7 else " $")
        rows.append((i, text if rng.random() < 0.7 or i < 9 else rows[6 + int(rng.integers(i))][1], ["a", "b", None][i % 3], "x"))
    return rows


def letters(rows):
    """The filters that each row fails, in plain Python."""
    out = []
    for id, text, _, _ in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        earlier = id is not None and any(i is not None and i < id and (u or "") == t for i, u, _, _ in rows)
        out.append({x for x, fails in zip("ABCDE", (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                    100 * len(re.findall("[A-Z]", t)) > 5 * len(t), re.search("[#$%&*|]", t), earlier), strict=True) if fails})
    return out


def expected(rows, labels):
    good, toxic = ({i for i, *x in labels if x[k] == 1} for k in (0, 1))
    parts, fails, out = [r[2] or "" for r in rows], letters(rows), {}
    removed_in_all = dict.fromkeys([(p, f) for p in set(parts) for f in "ABCDE"], 0)
    for order in map("".join, permutations("ABCDE")):
        for part in set(parts):
            left = [i for i in range(len(rows)) if parts[i] == part]
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                out[part, order, step] = [len(left) - len(gone), len(gone),
                                          sum(f in fails[i] and i not in left for i in range(len(rows)) if parts[i] == part),
                                          sum(fails[i] == {f} for i in range(len(rows)) if parts[i] == part),
                                          sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone)]
                removed_in_all[part, f] += len(gone)
                left = [i for i in left if i not in gone]
    return {(p, o, s): (*v, removed_in_all[p, o[s - 1]]) for (p, o, s), v in out.items()}


def test_audit_matches_plain_runs(spark):
    rows = made_up()
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 120, 3)] + [(3, 0, 0), (5000, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = filter_audit(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == expected(rows, labels) and len(got) == 3 * 600


def test_audit_of_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert filter_audit(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@pytest.mark.parametrize("segment", [1 << 14, 500])
def test_prepass_keeps_every_repeat(spark, monkeypatch, segment):
    monkeypatch.setattr(filteraudit, "SEGMENT_TEXTS", segment)
    hashes = spark.range(20_000).selectExpr("xxhash64(if(id % 10 = 0, id % 700, id + 1000)) AS hash").repartition(4)
    repeats = {r.hash for r in hashes.groupBy("hash").count().where("count > 1").collect()}
    found = [r.hash for r in possible_repeats(hashes, 20_000).collect()]
    assert len(found) == len(set(found)) and repeats <= set(found) and len(found) < len(repeats) + 400
