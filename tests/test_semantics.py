"""Business semantics on rows built here: what reaches the fact, the snapshot and the dimensions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallybook.plans import balances, cleaning, transactions
from tallybook.sources.schemas import FEED_SCHEMAS

D = Decimal
T = dt.datetime(2026, 4, 8, 1, 0)


def _ledger(spark, rows):
    # made-up ledger rows for the test
    full = [(tid, acct, posted, posted.date(), typ, None, D(amt), "AUD", dc, status, rev, None, ingested)
            for tid, acct, posted, typ, amt, dc, status, rev, ingested in rows]
    return cleaning.clean_ledger_transactions(spark.createDataFrame(full, FEED_SCHEMAS["core_transactions"]))


def _cards(spark, rows):
    # made-up card records for the test
    full = [(cid, acct, "h", auth, cleared, typ, " Shop ", "0001", "au", D(amt), "AUD", None if settled is None else D(settled),
             None if settled is None else "AUD", status, None, None, ingested)
            for cid, acct, auth, cleared, typ, amt, settled, status, ingested in rows]
    return cleaning.clean_card_transactions(spark.createDataFrame(full, FEED_SCHEMAS["card_transactions"]))


def _dim(spark, accounts):
    return spark.createDataFrame([(a, "C1", "P1", "SAVINGS") for a in accounts],
                                 "account_id string, primary_customer_id string, product_code string, account_type string")


def test_fact_keeps_posted_and_pending_and_drops_the_rest(spark):
    ledger = _ledger(spark, [
        ("T1", "A1", T, "DEP", "10.00", "C", "POSTED", False, T),
        ("T2", "A1", T, "WDR", "5.00", "D", "PENDING", False, T),
        ("T3", "A1", T, "FEE", "1.00", "D", "FAILED", False, T),
        ("T4", "A9", T, "DEP", "7.00", "C", "POSTED", False, T),
        ("T5", "A1", T, "DEP", "3.00", "C", "PENDING", False, T),
        ("T5", "A1", T, "DEP", "3.00", "C", "REVERSED", True, T + dt.timedelta(days=3)),
    ])
    cards = _cards(spark, [
        ("CT1", "A1", T, None, "PURCHASE", "50.00", None, "AUTHORIZED", T),
        ("CT2", "A1", T, T + dt.timedelta(days=1), "PURCHASE", "50.00", "76.00", "AUTHORIZED", T),
        ("CT3", "A1", T, None, "PURCHASE", "9.00", None, "DECLINED", T),
        ("CT4", "A1", T, None, "REFUND", "4.00", None, "CLEARED", T),
    ])
    fact = transactions.fact_transactions(transactions.transactions_normalized(ledger, cards), _dim(spark, ["A1"]))
    got = sorted((r.transaction_id, r.transaction_status, r.is_pending, r.signed_amount) for r in fact.collect())
    assert got == [("ACCT-T1", "POSTED", False, D("10.00")), ("ACCT-T2", "PENDING", True, D("-5.00")),
                   ("CARD-CT1", "PENDING", True, D("-50.00")), ("CARD-CT4", "POSTED", False, D("4.00"))]


def test_activity_on_a_day_without_balance_never_reaches_the_snapshot(spark):
    ledger = _ledger(spark, [
        ("T1", "A1", dt.datetime(2026, 4, 7, 1), "DEP", "10.00", "C", "POSTED", False, T),
        ("T2", "A1", dt.datetime(2026, 4, 8, 1), "WDR", "4.00", "D", "POSTED", False, T),
        ("T3", "A1", dt.datetime(2026, 4, 8, 2), "DEP", "1.00", "C", "PENDING", False, T),
    ])
    activity = transactions.daily_activity(transactions.transactions_normalized(ledger, _cards(spark, [])))
    bal_rows = [("A1", dt.date(2026, 4, 8), D("100.00"), D("-20.00"), D("20.00"), None, " aud ", T),
                ("A1", dt.date(2026, 4, 8), D("90.00"), D("-30.00"), D("20.00"), None, "AUD", T + dt.timedelta(hours=2))]
    bal = cleaning.clean_balances(spark.createDataFrame(bal_rows, FEED_SCHEMAS["daily_account_balances"]))
    acc = spark.createDataFrame([("A1", "OPEN", "SAVINGS")], "account_id string, account_status string, account_type string")
    rows = balances.account_daily_balances(bal, acc, activity).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.snapshot_date, r.ledger_balance, r.transaction_count, r.net_transaction_amount) == (dt.date(2026, 4, 8), D("90.00"), 1, D("-4.00"))
    assert r.is_overdrawn and r.is_over_limit and r.arrears_days == 0 and r.currency_code == "AUD"
