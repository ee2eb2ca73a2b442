"""Feed profiles, duplicate customers, card features, suspicion scores and de-identified marts, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal as D

import pytest

from tallybook import jobs
from tallybook.plans import cardfeatures, duplicates, marts, profile, suspicion
from tallybook.sources.feeds import read_feeds
from tallybook.storage import WAREHOUSE_CONF

T = dt.datetime(2026, 4, 3, 13)


def test_profile_counts_every_column(spark, feeds_dirs):
    feeds = read_feeds(spark, feeds_dirs["odd"])
    feeds["empty"] = feeds["branch_reference"].limit(0)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in profile.feed_profile(spark, feeds).collect()}
    want = {}
    for name, df in feeds.items():
        rows = df.collect()
        for x in df.columns:
            known = [r[x] for r in rows if r[x] is not None]
            alike = {v.strip(" ").upper() if isinstance(v, str) else v for v in known}
            want[name, x] = (len(rows), len(rows) - len(known), sum(isinstance(v, str) and not v.strip(" ") for v in known), len(set(known)), len(alike))
    assert got == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_duplicate_customers_equal_a_comparison_of_all(spark):
    draw = random.Random(5)  # short names from few letters, made up so that many are close
    word = lambda: draw.choice([None, "", " ", *["".join(draw.choice("abÉ ") for _ in range(draw.randrange(1, 9))) for _ in range(12)]])
    rows = [(f"C{i:03}", word(), word(), word(), draw.choice([None, dt.date(1980, 1, 1), dt.date(1990, 1, draw.randrange(1, 9))]),
             draw.choice([None, "", " A@x ", "a@X", f"{draw.randrange(20)}@x"]), draw.choice([None, " ", "04 ", "04", str(draw.randrange(20))])) for i in range(250)]

    def facts(r):
        letters = lambda *xs: "".join("".join(x or "" for x in xs).lower().split())
        return letters(r[1], r[2]) or letters(r[3]), r[4], (r[5] or "").strip(" ").lower() or None, (r[6] or "").strip(" ") or None

    want, known = set(), [(r[0], *facts(r)) for r in rows if facts(r)[0]]
    for i, a in enumerate(known):
        for b in known[i + 1:]:
            same = tuple(x is not None and x == y for x, y in zip(a[2:], b[2:]))
            if any(same) and edits(a[1], b[1]) <= 2:
                want.add((a[0], b[0], edits(a[1], b[1]), *same))
    columns = "customer_id string, given_name string, family_name string, business_name string, date_of_birth date, email_address string, mobile_number string"
    got = [tuple(r) for r in duplicates.probable_duplicate_customers(spark.createDataFrame(rows, columns)).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len({r[2] for r in want}) == 3


def test_duplicate_customers_broadcast_no_name_parts(spark, no_broadcasts):
    # made-up customers
    rows = [(f"C{i}", "Ann", "Lee" + "x" * i, None, dt.date(1980, 1, 1), None, None) for i in range(4)]
    columns = "customer_id string, given_name string, family_name string, business_name string, date_of_birth date, email_address string, mobile_number string"
    assert duplicates.probable_duplicate_customers(spark.createDataFrame(rows, columns)).count() == 5


def test_features_know_only_the_past(spark):
    draw = random.Random(6)
    rows, day = [], dt.timedelta(days=1)
    for i in range(400):
        at = T + draw.choice([draw.randrange(40) * day / 2, dt.timedelta(seconds=draw.randrange(30 * 86400))])
        for k in range(draw.choice([1, 1, 2, 3])):
            rows.append((f"{i:03}", draw.choice(["h1", "h1", "h2", None]), draw.choice(["m1", "m2", "m3", None]), at + draw.choice([0, 0, 1]) * day, D(draw.randrange(0, 5)),
                         draw.choice(["AUD", "NZD"]), draw.choice(["Y", "N", "N", None]), at + k * day + dt.timedelta(seconds=draw.randrange(-9000, 9000))))
    columns = ("card_transaction_id string, card_id_hash string, merchant_name_clean string, authorization_at_utc timestamp_ntz, authorization_amount decimal(18,2), "
               "authorization_currency_code string, fraud_indicator string, ingested_at_utc timestamp_ntz")
    first, last, suspected = {}, {}, {}
    for r in sorted(rows, key=lambda r: r[7]):
        first.setdefault(r[0], r)
        last[r[0]] = r
        if r[6] == "Y":
            suspected.setdefault((r[0], r[2]), r[7])
    want = {}
    for i, r in first.items():
        earlier = [x for x in first.values() if r[1] is not None and x[1] == r[1] and x[3] < r[3]]
        week = [x for x in earlier if r[3] - x[3] <= 7 * day]
        alike = [x[4] for x in week if x[5] == r[5]]
        want[i] = (sum(r[3] - x[3] <= day for x in earlier), len(week), pytest.approx(float(r[4] * len(alike) / sum(alike))) if sum(alike) else None,
                   (r[3] - max(x[3] for x in earlier)) // dt.timedelta(seconds=1) if earlier else None, None if r[2] is None else all(x[2] != r[2] for x in earlier),
                   sum(r[2] is not None and m == r[2] and other != i and at <= r[3] for (other, m), at in suspected.items()), {"Y": True, "N": False}.get(last[i][6]))
    got = cardfeatures.card_risk_features(spark.createDataFrame(rows + rows[:50], columns)).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    assert cardfeatures.card_risk_features(spark.createDataFrame([], columns)).count() == 0


def test_tasks_of_features_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(cardfeatures, "TASK_ROWS", 10)
    # made-up card uses
    rows = [(f"{i:03}", f"h{i % 50}", f"m{i % 70}", T + dt.timedelta(hours=i), D(1), "AUD", None, T + dt.timedelta(hours=i)) for i in range(300)]
    columns = ("card_transaction_id string, card_id_hash string, merchant_name_clean string, authorization_at_utc timestamp_ntz, authorization_amount decimal(18,2), "
               "authorization_currency_code string, fraud_indicator string, ingested_at_utc timestamp_ntz")
    got = cardfeatures.card_risk_features(spark.createDataFrame(rows, columns))
    assert got.rdd.getNumPartitions() == 30 and got.count() == 300


CARDS = "card_id_hash string, merchant_name_clean string, fraud_indicator string"


def test_suspicion_solves_its_equation(spark):
    draw = random.Random(7)
    rows = [(f"h{draw.randrange(25)}", f"m{draw.randrange(12)}", "Y" if draw.random() < 0.03 else "N") for _ in range(120)]
    rows += [(f"c{k + s}", f"n{k}", "N") for k in range(6) for s in (0, 1)] + [("c0", "m1", None)]  # a chain that leads away
    rows += [("far", "away", None), (None, "m1", None), (None, "unknown card", "Y"), ("h1", None, "Y")]
    weight, start = defaultdict(lambda: defaultdict(int)), set()
    for card, merchant, mark in rows:
        if card and merchant:
            weight["c", card]["m", merchant] += 1
            weight["m", merchant]["c", card] += 1
            if mark == "Y":
                start.add(("c", card))
    score = dict.fromkeys(weight, 0.0)
    for _ in range(300):
        score = {v: 0.3 * (v in start) / len(start) + 0.7 * sum(score[u] * n / sum(weight[u].values()) for u, n in weight[v].items()) for v in weight}
    assert sum(score.values()) == pytest.approx(1)
    got = {r.merchant_name_clean: tuple(r)[1:] for r in suspicion.suspicion_spread(spark.createDataFrame(rows, CARDS)).collect()}
    named = [r[1] for r in rows if r[1]]
    assert set(got) == set(named)
    for m, (found, lift, cards) in got.items():
        exact = score.get(("m", m), 0.0)
        assert found == pytest.approx(exact, rel=1e-3, abs=0) and lift == pytest.approx(found * len(named) / named.count(m))
        assert cards == len(start & set(weight["m", m]))
    assert got["away"] == (0, 0, 0) and got["n5"][0] > 0


def test_no_suspected_cards_no_scores(spark):
    calm = spark.createDataFrame([("h1", "m1", "N"), ("h1", "m2", None)], CARDS)
    assert {tuple(r) for r in suspicion.suspicion_spread(calm).collect()} == {("m1", 0, 0, 0), ("m2", 0, 0, 0)}
    assert suspicion.suspicion_spread(calm.limit(0)).count() == 0


def test_copies_carry_keys_only(spark, feeds_dirs):
    folder, root = feeds_dirs["odd"], tempfile.mkdtemp(prefix="copies-")
    salt = "made up for this test"
    got = {r.mart_name: tuple(r)[1:] for r in jobs.deidentified_marts(spark, folder, salt, root=root).collect()}
    m = jobs.models(spark, folder)
    keys = {r.customer_id: r.customer_key for r in jobs.customer_surrogate_keys(spark, folder, salt).collect()}
    restricted = {keys[r.customer_id]: r.privacy_restricted for r in m.dim_customers.collect()}
    for name, counts in got.items():
        copy = spark.read.parquet(os.path.join(root, name))
        full, own = getattr(m, name), marts.CUSTOMER_COLUMN.get(name, "customer_id")
        assert own not in copy.columns and len(copy.columns) == len(marts.MART_LAYOUT[name][1])
        found = [r.customer_key for r in copy.select("customer_key").collect()]
        assert counts == (full.count(), len(set(found) - {None}), sum(k not in restricted for k in found), sum(restricted.get(k, False) for k in found))
        assert {keys[r[0]] for r in full.select(own).distinct().collect() if r[0] in keys} <= set(found)
    hidden = spark.read.parquet(os.path.join(root, "dim_customers")).where("privacy_restricted")
    assert hidden.where("age_band IS NOT NULL OR tax_residency_country IS NOT NULL OR residency_status IS NOT NULL").isEmpty()


def test_left_over_ids_are_found(spark):
    table = spark.createDataFrame([("C1", "x", 1), ("C9", "C2", 2), (None, "y", 3)], "a string, b string, n int")
    ids = spark.createDataFrame([("C0",), ("C2",), ("C5",), (None,)], "id string")
    assert marts.columns_with_ids({"t": table}, ids) == ["t.b"]
    assert marts.columns_with_ids({"t": table}, ids.limit(0)) == []


def test_copies_are_checked_and_counted_in_one_scan(spark):
    # made-up keys and ids for the test
    customers = spark.createDataFrame([("K1", True), ("K2", False)], "customer_key string, privacy_restricted boolean")
    facts = spark.createDataFrame([("K1", "x"), ("K1", "C2"), ("K2", None), ("K9", "x"), (None, "x"), (None, "C2")], "customer_key string, note string")
    ids = spark.createDataFrame([("C1",), ("C2",), ("C2",), (None,)], "id string")
    copies = {"dim_customers": customers, "fact_transactions": facts, "dim_accounts": facts.limit(0)}
    for some, left in ((ids, ["fact_transactions.note"]), (ids.limit(0), [])):
        contents = marts.text_contents(copies, some, customers)
        assert marts.columns_with_ids(copies, some, contents) == left
        got = {r.mart_name: tuple(r)[1:] for r in marts.deidentified_counts(spark, contents).collect()}
        assert got == {name: (0, 0, 0, 0) for name in marts.MART_NAMES} | {"dim_customers": (2, 2, 0, 1), "fact_transactions": (6, 3, 3, 2)}


def test_deidentified_marts_store_only_marts(spark, feeds_dirs, tmp_path):
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path))
    assert jobs.deidentified_marts(spark, feeds_dirs["sf0.001"], salt="made up").count() == 5
    spark.conf.unset(WAREHOUSE_CONF)
    assert {x.rpartition("-")[0] for x in os.listdir(tmp_path)} == {"marts", "deidentified_marts"}
