"""Vector codes against exact arithmetic in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from tallybook.llm.vectorcodes import digest, dots, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
                  if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v))
    size = 8 // parts
    cut = lambda v, p: v[p * size:(p + 1) * size]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[near(cut(v, p), books[p])[1]].append(cut(v, p))
            for k, xs in members.items():
                books[p][k] = [sum(column) // len(xs) for column in zip(*xs, strict=True)]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v, _ in kept}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = defaultdict(int)
    for i, _, label in kept:
        by_label[label] += errors[i]
    return {i: (bytes(k for _, k in found[i]), errors[i], by_label[label]) for i, _, label in kept}, books


def test_codes_match_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), [None, 1, 2][i % 3], "x") for i in range(3, 150)]
    rows += [(i, rows[5][1], 1, "x") for i in range(200, 230)] + [(0, [0.0] * 8, 7, "x"), (1, [30_000.0, -30_000.0] * 4, 7, "x")]
    odd = [None, [], [1.0] * 7, [1.0] * 16, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] + [1.0] * 7]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    for parts, entries in ((4, 5), (2, 16)):
        codes, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(4), parts=parts, entries=entries, rounds=3)
        want, want_books = plain_codes(rows, parts, entries, 3)
        assert books.tolist() == want_books
        assert {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in codes.collect()} == want


def test_codes_of_few_and_of_huge_vectors(spark):
    none, books = vector_codes(spark.createDataFrame([(1, None, 1, "x")], SCHEMA))
    assert none.count() == 0 and books.size == 0 and len(digest(books)) == 64
    codes, _ = vector_codes(spark.createDataFrame([(1, [1e300] * 8, None, "x"), (2, [-1e300] * 8, None, "x"), (3, [1.0] * 8, None, "x")], SCHEMA))
    assert [(r.vec_id, r.error) for r in codes.orderBy("vec_id").collect()] == [(1, 0), (2, 0), (3, 0)]


def test_dot_products_are_exact():
    rng = np.random.default_rng(0)
    for size, most in ((1, 2**30), (8, 2**29), (96, 2**27), (8, 3)):
        a, b = (rng.integers(-most, most, (7, size)) for _ in range(2))
        assert dots(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
