"""Bucketed and windowed operators against brute-force versions on random rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tallybook.plans import reports

T0 = dt.datetime(2026, 4, 1)


def test_velocity_alerts_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        card = "HOT" if i < 300 else f"C{i % 7}"
        spread = 6 * 3600 if card == "HOT" else 3 * 86400
        t = T0 + dt.timedelta(seconds=rng.randrange(spread))
        if i % 50 == 0:
            t = T0 + dt.timedelta(hours=2)
        rows.append((f"CT{i:04d}", card, "A1", t))
    df = spark.createDataFrame(rows, "card_transaction_id string, card_id_hash string, account_id string, authorization_at timestamp_ntz")
    got = {r.card_transaction_id: r.auths_in_window for r in reports.card_velocity_alerts(df, 60, 5).collect()}
    want = {}
    for cid, card, _, t in rows:
        n = sum(1 for _, c2, _, t2 in rows if c2 == card and t - dt.timedelta(minutes=60) <= t2 <= t)
        if n >= 5:
            want[cid] = n
    assert got == want and len(want) > 250


def test_overlapping_flags_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        cust = "HOT" if i < 60 else f"C{i % 9}"
        start = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(500))
        end = None if i % 6 == 0 else start + dt.timedelta(days=rng.randrange(0, 120))
        status = "ACTIVE" if i % 5 else "CLEARED"
        rows.append((f"F{i:03d}", cust, "AML_REVIEW" if i % 3 else "KYC_EXPIRED", status, start, end))
    df = spark.createDataFrame(rows, "risk_flag_id string, customer_id string, flag_type string, flag_status string, "
                                     "flag_start_date date, flag_end_date date")
    got = sorted(tuple(r) for r in reports.overlapping_risk_flags(df).collect())
    far = dt.date(9999, 12, 31)
    want = []
    act = [r for r in rows if r[3] == "ACTIVE"]
    for a in act:
        for b in act:
            if a[1] == b[1] and a[2] == b[2] and a[0] < b[0]:
                s = max(a[4], b[4])
                e = min(a[5] or far, b[5] or far)
                if s <= e:
                    want.append((a[1], a[2], a[0], b[0], s, None if e == far else e))
    assert got == sorted(want) and len(want) > 20


def test_structuring_windows_match_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for i in range(200):
        acct = "HOT" if i < 120 else f"A{i % 5}"
        day = dt.date(2026, 3, 1) + dt.timedelta(days=rng.randrange(40))
        amt = Decimal(rng.choice(["9000.00", "9500.50", "9999.99", "10000.00", "8999.99", "9250.00"]))
        ccy = "AUD" if i % 17 else "NZD"
        rows.append((f"ACCT-T{i}", f"T{i}", acct, day, "DEP", amt, ccy, "POSTED" if i % 13 else "PENDING"))
    df = spark.createDataFrame(rows, "transaction_id string, source_transaction_id string, account_id string, posted_date date, "
                                     "source_transaction_type string, signed_amount decimal(18,2), currency_code string, "
                                     "transaction_status string")
    got = sorted(tuple(r) for r in reports.structuring_patterns(df).collect())
    q = [r for r in rows if r[6] == "AUD" and r[7] == "POSTED" and Decimal("9000.00") <= r[5] < Decimal("10000.00")]
    want = []
    for acct, end in sorted({(r[2], r[3]) for r in q}):
        inside = [r[5] for r in q if r[2] == acct and end - dt.timedelta(days=6) <= r[3] <= end]
        if len(inside) >= 3:
            want.append((acct, end, len(inside), sum(inside)))
    assert got == sorted(want) and len(want) > 10


def test_rolling_average_and_reconciliation_with_gaps(spark):
    rng = random.Random(21)
    rows = []
    for acct in ("A1", "A2", "A3"):
        for d in range(30):
            if rng.random() < 0.25:
                continue
            day = dt.date(2026, 4, 1) + dt.timedelta(days=d)
            rows.append((acct, day, Decimal(rng.randrange(-50000, 50000)) / 100, Decimal(rng.randrange(-50000, 50000)) / 100,
                         Decimal(rng.randrange(-3000, 3000)) / 100))
    bal = spark.createDataFrame([(a, d, av) for a, d, _, av, _ in rows], "account_id string, balance_date date, available_balance decimal(18,2)")
    got = {(r.account_id, r.balance_date): (r.rows_in_window, r.avg_available_balance) for r in reports.balance_rolling_average(bal).collect()}
    for a, d, _, _, _ in rows:
        inside = [float(av) for a2, d2, _, av, _ in rows if a2 == a and d - dt.timedelta(days=6) <= d2 <= d]
        n, avg = got[(a, d)]
        assert n == len(inside) and abs(avg - sum(inside) / len(inside)) < 1e-9
    daily = spark.createDataFrame([(a, d, lb, nt) for a, d, lb, _, nt in rows],
                                  "account_id string, snapshot_date date, ledger_balance decimal(18,2), net_transaction_amount decimal(18,2)")
    rec = {(r.account_id, r.snapshot_date): r for r in reports.balance_reconciliation(daily).collect()}
    by_key = {(a, d): (lb, nt) for a, d, lb, _, nt in rows}
    want = {}
    for (a, d), (lb, nt) in by_key.items():
        prev = by_key.get((a, d - dt.timedelta(days=1)))
        if prev is not None:
            want[(a, d)] = (lb - prev[0], nt, lb - prev[0] - nt)
    assert set(rec) == set(want)
    for k, (chg, nt, diff) in want.items():
        r = rec[k]
        assert (r.ledger_change, r.net_transaction_amount, r.difference, r.is_break) == (chg, nt, diff, diff != 0)


def test_latest_version_of_a_hot_key_with_many_versions(spark):
    from tallybook.operators.latest import latest_per_key

    rng = random.Random(4)
    rows = [("HOT", T0 + dt.timedelta(minutes=rng.randrange(100000)), f"v{i}") for i in range(3000)]
    rows += [(f"K{i}", T0, "only") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v timestamp_ntz, x string").repartition(16)
    got = {r.k: (r.v, r.x) for r in latest_per_key(df, ["k"], "v").collect()}
    best = max(r for r in rows if r[0] == "HOT")
    assert got["HOT"] == (best[1], best[2]) and len(got) == 501
