"""Revised activity, refreshed marts, likely points of card compromise and account risk, against full rebuilds and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.plans import compromise, refresh, revisions, risk, transactions
from tallybook.plans.marts import MART_LAYOUT
from tallybook.plans.models import Models
from tallybook.sources.feeds import read_feeds
from tallybook.sources.sinks import publish, read_stored

DAY = dt.timedelta(days=1)
T = dt.datetime(2026, 4, 1)


def test_common_purchase_points(spark):
    # made-up card records for the tests
    draw = random.Random(5)
    rows = [(draw.choice("ABCD"), f"card {draw.randrange(12)}", T + draw.randrange(90) * DAY / 2, draw.choice(["Y", "N", "N", "N", None])) for _ in range(150)]
    rows += [("A", "edge", T, None), ("B", "edge", T + 14 * DAY, "Y"), ("C", "edge", T + 14 * DAY, None), ("D", "past", T, None), ("A", "past", T + 14 * DAY + dt.timedelta(microseconds=1), "Y"), (None, "edge", T, "Y")]
    df = spark.createDataFrame(rows, "merchant_name_clean string, card_id_hash string, authorization_at_utc timestamp_ntz, fraud_indicator string")
    used, hit = defaultdict(set), defaultdict(set)
    for m, card, at, _ in rows:
        if m:
            used[m].add(card)
            if any(m2 and m2 != m and card2 == card and f == "Y" and dt.timedelta(0) < at2 - at <= 14 * DAY for m2, card2, at2, f in rows):
                hit[m].add(card)
    got = {r.merchant_name_clean: (r.cards_used, r.cards_later_suspected, r.suspected_share) for r in compromise.common_purchase_points(df.unionAll(df)).collect()}
    assert got == {m: (len(used[m]), len(hit[m]), len(hit[m]) / len(used[m])) for m in used}
    assert "edge" in hit["A"] and "past" not in hit["D"]
    assert compromise.common_purchase_points(df.limit(0)).isEmpty()


def test_activity_revisions_equal_rebuilds(spark, feeds_dirs):
    m = Models(read_feeds(spark, feeds_dirs["sf0.001"]))
    got = revisions.activity_revisions(m.clean_ledger_transactions, m.clean_card_transactions).cache()
    assert got.where("count_change = 0 AND net_change = 0").isEmpty()
    assert got.groupBy("posted_date", "currency_code", "load_date").count().where("count > 1").isEmpty()
    loads = sorted(r[0] for r in got.select("load_date").distinct().collect())
    for last in (loads[0], loads[len(loads) // 2], loads[-1]):
        known = [df.where(F.to_date("ingested_at") <= F.lit(last)) for df in (m.clean_ledger_transactions, m.clean_card_transactions)]
        rebuilt = transactions.is_settled(transactions.transactions_normalized(*known)).groupBy("posted_date", "currency_code").agg(F.count("*"), F.sum("signed_amount"))
        summed = got.where(F.col("load_date") <= F.lit(last)).groupBy("posted_date", "currency_code").agg(F.sum("count_change"), F.sum("net_change"))
        nonzero = lambda df: Counter(tuple(r) for r in df.collect() if r[2] or r[3])
        assert nonzero(rebuilt) == nonzero(summed)


def test_account_risk_profile(spark):
    # made-up customers and flags for the tests
    days = [dt.date(2026, 4, d) for d in (7, 8, 9)]
    snapshot = spark.createDataFrame([(a, d, o) for a, o in (("A1", "C1"), ("A2", None), ("A3", "gone")) for d in days], "account_id string, snapshot_date date, customer_id string")
    relationships = spark.createDataFrame([("A1", "C1", days[0]), ("A1", "C2", days[1]), ("A1", "C2", days[0]), ("A3", "C3", None)], "account_id string, customer_id string, relationship_end_date date")
    flags = spark.createDataFrame([("C2", "KYC_EXPIRED", "ACTIVE", days[0], None, T), ("gone", "AML_REVIEW", "ACTIVE", days[0], None, T), ("C3", "SANCTIONS_HIT", "CLEARED", days[0], None, T)],
                                  "customer_id string, flag_type string, flag_status string, flag_start_date date, flag_end_date date, risk_flag_updated_at timestamp_ntz")
    known = spark.createDataFrame([("C1",), ("C2",), ("C3",)], "customer_id string")
    got = {(r.account_id, r.snapshot_date.day): r for r in risk.account_risk_profile(snapshot, relationships, known, flags, days).collect()}
    shape = {k: (r.kyc_expired, r.aml_review_required, r.has_any_active_risk_flag, r.connected_customer_count, r.flagged_customer_count) for k, r in got.items()}
    assert shape == {("A1", 7): (True, False, True, 2, 1), ("A1", 8): (True, False, True, 2, 1), ("A1", 9): (False, False, False, 1, 0),
                     **{("A2", d): (False, False, False, 0, 0) for d in (7, 8, 9)}, **{("A3", d): (False, False, False, 2, 0) for d in (7, 8, 9)}}


def test_refreshed_marts_equal_a_full_build(spark, feeds_dirs, tmp_path):
    root, raw = str(tmp_path), read_feeds(spark, feeds_dirs["sf0.001"])
    cutoff = dt.datetime(2026, 4, 10)
    refresh.store_as_of(spark, raw, cutoff, root)
    names = {"fact_transactions": "posted_date", "fact_account_daily_snapshot": "snapshot_date", "customer_risk_profile": "snapshot_date"}
    rows = lambda name: Counter(tuple(r) for r in refresh.dated_mart(spark, root, name).collect())
    before = {name: rows(name) for name in names}
    got = {(r.mart_name, r.business_date): tuple(r)[2:] for r in refresh.refresh_marts(spark, raw, cutoff, root).collect()}
    full, want = Models(raw), {}
    for name, date in names.items():
        columns = MART_LAYOUT[name][1]
        after, at = Counter(tuple(r) for r in getattr(full, name).select(*columns).collect()), columns.index(date)
        assert rows(name) == after
        per_day = [Counter(r[at] for r in side.elements()) for side in (before[name], after, after - before[name], before[name] - after)]
        want |= {(name, d): tuple(n[d] for n in per_day) for d in per_day[2] | per_day[3]}
    assert got == want and {name for name, _ in got} == set(names)


def test_a_refresh_reads_only_touched_dates_of_a_stored_mart(spark, tmp_path):
    rows = spark.createDataFrame([(1, T.date()), (2, T.date() + DAY), (3, None)], "id int, posted_date date")
    fact = read_stored(spark, publish(rows, str(tmp_path / "fact"), "posted_date"), rows.schema)
    days = refresh._days(spark.createDataFrame([(T.date() + DAY,), (None,), (None,)], "d date"))
    read = refresh._on(fact, "posted_date", days)
    assert sorted(r.id for r in read.collect()) == [2, 3]
    assert "PartitionFilters: [((unix_date(posted_date" in read._jdf.queryExecution().toString()
    assert refresh._on(fact, "posted_date", []).isEmpty()


def test_changed_transactions_are_the_current_versions(spark, feeds_dirs):
    raw = read_feeds(spark, feeds_dirs["sf0.001"])
    row = raw["core_transactions"].first().asDict()
    loads = {"old": [T], "late": [T, T + DAY], "undated": [T, None], "only undated": [None], "both": [T, T + DAY, None], None: [T + DAY]}  # made up for the test
    made = [row | {"transaction_id": key, "ingested_at": at, "amount": row["amount"] + k} for key, times in loads.items() for k, at in enumerate(times)]
    for rows in (made, [r for r in made if r["ingested_at"]]):
        ledger = spark.createDataFrame([tuple(r.values()) for r in rows], raw["core_transactions"].schema)
        feeds = {"core_transactions": ledger, "card_transactions": raw["card_transactions"].where("false")}
        later = feeds | {"core_transactions": ledger.where(F.col("ingested_at").isNull() | (F.col("ingested_at") > F.lit(T).cast("timestamp_ntz")))}
        m = Models(feeds)
        ids = {r["transaction_id"] for r in rows if r["transaction_id"] and r["ingested_at"] != T}
        want = {tuple(r) for r in transactions.transactions_normalized(m.clean_ledger_transactions, m.clean_card_transactions).collect() if r.source_transaction_id in ids}
        assert {tuple(r) for r in refresh._changed_transactions(feeds, later, m.tz).collect()} == want and len(want) == len(ids)


def test_jobs_run_on_odd_feeds(spark, feeds_dirs):
    for job in (jobs.account_risk_profile, jobs.common_purchase_points, jobs.activity_revisions, jobs.refresh_marts):
        assert job(spark, feeds_dirs["odd"]).count() > 0
