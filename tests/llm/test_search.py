"""Archives and neighbours against brute force."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from tallybook.llm.neighbours import nearest_neighbours
from tallybook.llm.warc import archived, merge_runs


def test_archives_read_back(spark):
    pages = [
        (3, "http://a.example.com/x", "same"), (1, "http://B.example.com/y?q=1", "same"), (2, None, None), (4, "not a url\r\nWARC-Type: forged", ""),
        (5, "http://[bad", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (6, "http://a.example.com/%20", "Größe 🙂" * 50_000), (7, "http://a.example.com/x", "other"),
    ]
    table = spark.createDataFrame([(*p, "n") for p in pages], "page_id long, url string, html string, digest string")
    got = archived(table).collect()
    by = {r.page_id: r for r in got}
    assert len(got) == len(pages) and [r.url_key for r in got] == sorted(r.url_key for r in got)
    for i, url, html in pages:
        body, r = (html or "").encode(), by[i]
        first = min(j for j, _, other in pages if (other or "") == (html or ""))
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", first)) and r.url == (url or "")
    assert {r.record_type for r in archived(table, least_bytes=10**9).collect()} == {"response"}
    assert archived(table.limit(0)).count() == 0


def test_archives_judge_repeated_ids_by_payload(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (2, "u", "b"), (None, "u", "a")], "page_id long, url string, html string")
    got = sorted(((r.page_id or 0), r.payload_digest, r.record_type, r.refers_to) for r in archived(pages).collect())
    a, b = (base64.b32encode(hashlib.sha1(x).digest()).decode() for x in (b"a", b"b"))
    assert got == sorted([(0, a, "response", None), (1, a, "response", None), (2, a, "revisit", 1), (2, b, "response", None)])


def test_runs_merge_in_order():
    rng = np.random.default_rng(2)
    for count in (0, 1, 2, 3, 7, 8):
        runs = [[{"url_key": str(k), "captured_at": "", "page_id": i} for k in sorted(rng.integers(0, 9, rng.integers(0, 12)).tolist())] for i in range(count)]
        for run in runs:
            run.sort(key=lambda r: r["url_key"])
        merged = [(r["url_key"], r["page_id"]) for r in merge_runs(runs)]
        assert merged == sorted((r["url_key"], r["page_id"]) for run in runs for r in run)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 24)).astype(np.float32)
    x[50:80] = x[50]  # ties
    x[90] = 1e6 * x[91]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, []), (1005, [float("inf")] + [1.0] * 23), (1010, [1.0, 2.0]), (None, [1.0] * 24)]
    rows = spark.createDataFrame([*((i, v.tolist(), 0) for i, v in enumerate(x)), *((i, v, 0) for i, v in odd)], "vec_id long, embedding array<float>, rank int")
    got: dict[int, list] = {}
    for r in nearest_neighbours(rows, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 400, 10))
    wide = x.astype(float)
    for q, found in got.items():
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(400), distance)) if i != q][:7]
        assert [i for i, _ in found] == want and np.allclose([d for _, d in found], distance[want], rtol=1e-12)
    few = nearest_neighbours(rows.where("vec_id < 3"), F.col("vec_id") == 0, k=7).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0
