"""As-of attributes, lowest balances, matched refunds, waiting times and revised markers, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.plans import followups, history, intraday, revisions, transactions
from tallybook.sources.schemas import FEED_SCHEMAS
from tallybook.streaming import cards

T = dt.datetime(2026, 4, 3, 13)  # midnight in Sydney
DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)
CURRENT = ("card_transaction_id string, card_id_hash string, merchant_name_clean string, settlement_currency_code string, card_transaction_type string, "
           "card_transaction_status string, settlement_amount decimal(18,2), authorization_at_utc timestamp_ntz, cleared_at_utc timestamp_ntz, ingested_at_utc timestamp_ntz")


def test_transactions_take_the_version_in_force(spark):
    d = lambda day: dt.date(2026, 4, day)
    versions = [("C1", d(3), d(5), "CHANGED", "PERSON", "ACTIVE", None, "AU", False), ("C1", d(6), d(7), "DELETED", "PERSON", "DORMANT", None, "AU", True),
                ("C1", d(9), None, "CURRENT", "PERSON", "ACTIVE", None, "NZ", False)]
    hist = spark.createDataFrame(versions, "customer_id string, valid_from date, valid_to date, record_status string, customer_type string, customer_status string, "
                                           "residency_status string, tax_residency_country string, privacy_opt_out boolean")
    posted = [("C1", d(x)) for x in range(1, 11)] + [("C2", d(5)), (None, d(5)), ("C1", None)]
    fact = spark.createDataFrame([(str(i), cust, day, D(i), "AUD") for i, (cust, day) in enumerate(posted)],
                                 "transaction_id string, customer_id string, posted_date date, signed_amount decimal(18,2), currency_code string")
    got = {int(r.transaction_id): (r.version_valid_from, r.customer_status, r.was_deleted) for r in history.transactions_as_known(fact, hist).collect()}
    assert len(got) == len(posted)
    for i, (cust, day) in enumerate(posted):
        started = [v for v in versions if v[0] == cust and day and v[1] <= day]
        v = max(started, key=lambda v: v[1]) if started else None
        assert got[i] == ((v[1], v[5], bool(v[2] and v[2] < day)) if v else (None, None, None))


def test_transactions_as_known_keep_the_fact(spark, feeds_dirs):
    folder = feeds_dirs["odd"]
    got, fact = jobs.transactions_as_known(spark, folder), jobs.models(spark, folder).fact_transactions
    assert got.selectExpr("count(*)", "sum(signed_amount)").first() == fact.selectExpr("count(*)", "sum(signed_amount)").first()


def test_refunds_match_one_by_one(spark):
    draw = random.Random(3)
    rows = []
    for i in range(300):
        kind = draw.choice(["PURCHASE", "PURCHASE", "REFUND", "CHARGEBACK"])
        rows.append((f"{i:03}", draw.choice(["h1", "h2", None]), draw.choice(["m1", "m2", None]), draw.choice(["AUD", "AUD", None]), kind, draw.choice(["CLEARED"] * 5 + ["REVERSED"]),
                     D(draw.randrange(1, 12)), T + draw.randrange(40) * HOUR, None, T))
    cleared = [r for r in rows if r[5] == "CLEARED"]
    pairs = sorted((p[6] - r[6], r[7] - p[7], r[0], p[0]) for r in cleared if r[4] != "PURCHASE" for p in cleared
                   if p[4] == "PURCHASE" and None not in r[1:4] and r[1:4] == p[1:4] and p[7] < r[7] and p[6] >= r[6])
    want, used = {r[0]: (None, None) for r in cleared if r[4] != "PURCHASE"}, set()
    for excess, _, refund, purchase in pairs:
        if want[refund] == (None, None) and purchase not in used:
            want[refund] = purchase, excess
            used.add(purchase)
    got = followups.refund_matching(spark.createDataFrame(rows, CURRENT))
    assert {r.refund_id: (r.purchase_id, r.excess) for r in got.collect()} == want and len(used) > 10
    assert followups.refund_matching(spark.createDataFrame([], CURRENT)).count() == 0


def test_refunds_are_matched_from_the_columns_they_need(spark, feeds_dirs):
    m = jobs.models(spark, feeds_dirs["odd"])
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    assert rows(jobs.refund_matching(spark, feeds_dirs["odd"])) == rows(followups.refund_matching(m.current_cards))
    made = [("A", "PURCHASE", "CLEARED", 1), ("A", "PURCHASE", "REVERSED", 2), ("B", "REFUND", "CLEARED", 2), ("B", "REFUND", "AUTHORIZED", 1), (None, None, None, None)]  # made up for the test
    records = spark.createDataFrame(made, "card_transaction_id string, card_transaction_type string, card_transaction_status string, n int")
    records = records.select("*", (F.lit(T).cast("timestamp_ntz") + F.make_dt_interval("n")).alias("ingested_at_utc"), *[F.lit(None).cast(kind).alias(x) for x, kind in m.clean_card_transactions.dtypes if x not in (*records.columns, "ingested_at_utc")])
    current = transactions.current_cards(followups.matched_columns(records))
    assert [tuple(r) for r in followups.refund_matching(current).collect()] == [("B", "REFUND", None, None)]
    read = followups.matched_columns(m.clean_card_transactions)
    assert "merchant_category_code" not in transactions.current_cards(read)._jdf.queryExecution().sparkPlan().toString()


def test_open_shares(spark):
    draw = random.Random(4)
    rows, newest = [], T + 5 * DAY
    for i in range(200):
        status, start = draw.choice(["CLEARED", "CLEARED", "REVERSED", "AUTHORIZED", "DECLINED"]), T + dt.timedelta(minutes=draw.randrange(3000))
        end = start + dt.timedelta(minutes=draw.randrange(-50, 900))
        rows.append((str(i), "h", "m", "AUD", draw.choice(["PURCHASE", "REFUND"]), status, D(1), start, end if status == "CLEARED" else None, end))
    got = {(r.card_transaction_type, r.hours_after): (r.at_risk, r.cleared, r.open_share) for r in followups.clearing_survival(spark.createDataFrame(rows, CURRENT), newest).collect()}
    want = {}
    for kind in ("PURCHASE", "REFUND"):
        seen = [(((newest if r[5] == "AUTHORIZED" else r[9]) - r[7]) // HOUR, r[5] == "CLEARED") for r in rows if r[4] == kind and r[5] != "DECLINED" and (r[5] == "AUTHORIZED" or r[9] >= r[7])]
        share = 1.0
        for hour in sorted({h for h, cleared in seen if cleared}):
            at_risk, cleared = sum(h >= hour for h, _ in seen), seen.count((hour, True))
            share *= 1 - cleared / at_risk
            want[kind, hour] = (at_risk, cleared, pytest.approx(share))
    assert got == want


def test_lowest_balance_of_a_day(spark, feeds_dirs):
    m = jobs.models(spark, feeds_dirs["sf0.001"])
    got = {(r.account_id, r.business_date): tuple(r)[2:] for r in jobs.intraday_balance_low(spark, feeds_dirs["sf0.001"]).collect()}
    balances = {(r.account_id, r.balance_date): r for r in intraday.current_balances(m.clean_balances).collect()}
    moves = defaultdict(lambda: defaultdict(D))
    utc = {f"ACCT-{r.transaction_id}": r.posted_at_utc for r in m.current_ledger.collect()} | {f"CARD-{r.card_transaction_id}": r.cleared_at_utc or r.authorization_at_utc for r in m.current_cards.collect()}
    for r in m.transactions_normalized.where("transaction_status = 'POSTED' AND NOT is_pending").collect():
        before = balances.get((r.account_id, r.posted_date - DAY))
        if before and before.currency_code == r.currency_code:
            moves[r.account_id, r.posted_date][utc[r.transaction_id]] += r.signed_amount
    want = {}
    for (account, day), by_time in moves.items():
        opening, closing = balances[account, day - DAY].ledger_balance, balances.get((account, day))
        balance = lowest = opening
        at = None
        for instant in sorted(by_time):
            balance += by_time[instant]
            if balance < lowest:
                lowest, at = balance, instant
        closing = closing and closing.ledger_balance
        want[account, day] = (opening, lowest, at, closing, lowest < 0 <= opening and closing is not None and closing >= 0)
    assert got == want and len(want) > 50


def record(i, status, at, loaded):
    # made-up card record for the tests
    return (i, "A1", "h", at, None, "PURCHASE", "shop", "0123", "au", D(5), " aud", None, None, status, None, None, loaded)


def test_alerts_for_authorizations_that_nothing_followed(spark):
    root = tempfile.mkdtemp(prefix="follow-")
    landing = os.path.join(root, "landing")
    batches = [[record("late", "authorized ", T, T), record("done", "AUTHORIZED", T, T), record("edge", "AUTHORIZED", T, T), record("never", "AUTHORIZED", T, T), record("never", "AUTHORIZED", T, T)],
               [record("done", "CLEARED", T, T + DAY), record("edge", "REVERSED", T, T + 5 * DAY), record("open", "AUTHORIZED", T + DAY, T + DAY), record("declined", "DECLINED", T, T)],
               [record("late", "CLEARED", T, T + 5 * DAY + HOUR)], [record("open", "CLEARED", T + DAY, T + 6 * DAY), record("other", "CLEARED", T, T + 9 * DAY)]]
    found = []
    for k, rows in enumerate(batches):  # the job stops after each batch and goes on with the next
        spark.createDataFrame(rows, FEED_SCHEMAS["card_transactions"]).coalesce(1).write.parquet(os.path.join(landing, str(k)))
        found.append(sorted(r.card_transaction_id for r in cards.unmatched_authorizations_stream(spark, landing, root, 1).collect()))
    assert found == [[], [], ["late", "never"], ["late", "never"]]
    assert tuple(cards.unmatched_authorizations_stream(spark, landing, root, 1).where("card_transaction_id = 'never'").first()) == ("never", "A1", T, D(5), "AUD")


def test_revised_markers_equal_rebuilt_profiles(spark, feeds_dirs):

    from tallybook.plans import customers, risk

    m = jobs.models(spark, feeds_dirs["sf0.01"])
    got = {(r.customer_id, r.snapshot_date, r.marker): (r.reported_value, r.current_value) for r in jobs.risk_profile_revisions(spark, feeds_dirs["sf0.01"]).collect()}
    marks = lambda flags, day: {(r.customer_id, day, x) for r in risk.customer_risk_profile(m.dim_customers, None, customers.current_flags(flags), [day]).where("has_any_active_risk_flag").collect()
                                for x in risk.RISK_MARKERS.values() if r[x]}
    want = {}
    for day in m.snapshot_dates[::4]:
        then, now = marks(m.clean_risk_flags.where(F.to_date("risk_flag_updated_at") <= F.lit(day)), day), marks(m.clean_risk_flags, day)
        want |= {k: (k in then, k in now) for k in then ^ now}
    assert {k: v for k, v in got.items() if k[1] in m.snapshot_dates[::4]} == want and want
    assert revisions.risk_profile_revisions(m.clean_risk_flags.limit(0), m.clean_customers, []).count() == 0
