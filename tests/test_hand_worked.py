"""Models, checks and stores on a few rows each, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.functions.timezones import to_local
from tallybook.plans import balances, cleaning, customers, marts, quality, reports, transactions
from tallybook.plans.incremental import ledger_incremental_merge
from tallybook.sources.feeds import format_round_trip, land_raw_zone
from tallybook.storage import WAREHOUSE_CONF
from tallybook.sources.schemas import FEED_SCHEMAS

T = dt.datetime(2026, 4, 8, 1, 0)
H = dt.timedelta(hours=1)


def card(i, kind="PURCHASE", auth="10.00", settled=None, cleared=None, status="AUTHORIZED", fraud=None, currency="usd", settled_in=None, at=T):
    # made-up card record for the tests
    return (i, "A1", "h" + i, T, cleared, kind, " Big   shop ", "0123", "au", D(auth), currency, None if settled is None else D(settled), settled_in, status, fraud, None, at)


def cards(spark, rows):
    return cleaning.clean_card_transactions(spark.createDataFrame(rows, FEED_SCHEMAS["card_transactions"]))


def ledger(spark, ids, at=T):
    # made-up ledger rows for the tests
    return spark.createDataFrame([(i, "A1", T, T.date(), "DEP", "a \"b\"\nc, d", D("1.00"), "AUD", "C", "POSTED", False, None, at) for i in ids], FEED_SCHEMAS["core_transactions"])


def test_card_shape(spark):
    rows = [card("1"), card("1", at=T + H, status="cleared ", settled="15.50", settled_in="aud", cleared=T + H, fraud=" y"),
            card("2", kind="refund"), card("3", kind="CHARGEBACK", settled_in="AUD", status="DECLINED", fraud="N"), card("4", kind="ODD", cleared=T, fraud="?"), card("5", kind=None)]
    got = {r.source_transaction_id: r for r in transactions.card_normalized(cards(spark, rows)).collect()}
    shape = lambda r: (r.transaction_category, r.signed_amount, r.currency_code, r.transaction_status, r.is_pending, r.is_fraud_suspected)
    assert {k: shape(r) for k, r in got.items()} == {
        "1": ("CARD_PURCHASE", D("-15.50"), "AUD", "POSTED", False, True), "2": ("CARD_REFUND", D("10.00"), "USD", "PENDING", True, None),
        "3": ("CHARGEBACK", D("10.00"), "AUD", "DECLINED", False, False), "4": ("UNMAPPED", D("-10.00"), "USD", "AUTHORIZED", False, None),
        "5": ("UNMAPPED", D("-10.00"), "USD", "PENDING", True, None)}
    one = got["1"]
    assert (one.transaction_id, one.posted_at, one.posted_date) == ("CARD-1", dt.datetime(2026, 4, 8, 12), dt.date(2026, 4, 8))
    assert (one.source_system, one.reversal_indicator, one.original_transaction_id) == ("CARD_PROCESSOR", False, None)


def test_customer_age_bands(spark):
    births = {"18 tomorrow": dt.date(2008, 4, 13), "18 today": dt.date(2008, 4, 12), "unborn": dt.date(2030, 1, 1), "65": dt.date(1961, 4, 12), "64": dt.date(1961, 4, 13), "firm": None}
    raw = spark.createDataFrame([(k, "person", None, None, None, d, None, None, "au", " ", "active", False, T, T, None) for k, d in births.items()], FEED_SCHEMAS["core_customers"])
    flags = spark.createDataFrame([("65", True, False)], "customer_id string, privacy_restricted boolean, kyc_expired boolean").withColumn("has_active_risk_flag", F.lit(True))
    got = {r.customer_id: r for r in customers.dim_customers(cleaning.clean_customers(raw), flags, dt.date(2026, 4, 12)).collect()}
    assert {k: r.age_band for k, r in got.items()} == {"18 tomorrow": "UNDER_18", "18 today": "18_24", "unborn": "UNDER_18", "65": "65_PLUS", "64": "55_64", "firm": "NOT_APPLICABLE"}
    assert got["65"].privacy_restricted and not got["64"].privacy_restricted and got["64"].has_active_risk_flag is False
    assert not {"date_of_birth", "given_name", "email_address"} & set(got["65"].asDict())


def test_balance_limits_and_arrears(spark):
    day = dt.date(2026, 4, 8)
    rows = [("at limit", "-20.00", "20.00"), ("over", "-20.01", "20.00"), ("no limit", "-0.01", None), ("zero limit", "-0.01", "0.00"), ("fine", "0.00", "0.00")]
    raw = spark.createDataFrame([(a, day, D("1.00"), D(b), None if o is None else D(o), None, "aud", T) for a, b, o in rows], FEED_SCHEMAS["daily_account_balances"])
    accounts = spark.createDataFrame([(a, "OPEN" if a != "fine" else "CLOSED", "SAVINGS") for a, _, _ in rows[1:]], "account_id string, account_status string, account_type string")
    activity = spark.createDataFrame([("over", day, 2, D("-3.00"))], "account_id string, posted_date date, transaction_count long, net_transaction_amount decimal(18,2)")
    got = {r.account_id: r for r in balances.account_daily_balances(cleaning.clean_balances(raw), accounts, activity).collect()}
    assert [got[a].is_over_limit for a, _, _ in rows] == [False, True, True, True, False]
    assert [got[a].is_overdrawn for a, _, _ in rows] == [True, True, True, True, False]
    assert [got[a].arrears_days for a, _, _ in rows] == [None, 0, 0, 0, None]
    assert (got["over"].transaction_count, got["fine"].transaction_count, got["fine"].net_transaction_amount) == (2, 0, D("0.00"))


def test_history_carries_balances_over_gaps(spark):
    day = lambda n: dt.date(2026, 4, n)
    rows = [("A", day(1), "1.00", None, T), ("A", day(1), "2.00", "5.00", T + H), ("A", day(4), "3.00", None, T), ("B", day(6), "9.00", None, T)]
    raw = spark.createDataFrame([(a, d, D(b), D(b), None if o is None else D(o), None, "AUD", t) for a, d, b, o, t in rows], FEED_SCHEMAS["daily_account_balances"])
    got = sorted((r.account_id, r.snapshot_date.day, r.source_date.day, str(r.ledger_balance), r.days_carried, r.is_carried_forward)
                 for r in balances.account_balance_history(cleaning.clean_balances(raw)).collect())
    assert got == [("A", 1, 1, "2.00", 0, False), ("A", 2, 1, "2.00", 1, True), ("A", 3, 1, "2.00", 2, True), ("A", 4, 4, "3.00", 0, False),
                   ("A", 5, 4, "3.00", 1, True), ("A", 6, 4, "3.00", 2, True), ("B", 6, 6, "9.00", 0, False)]
    assert balances.account_balance_history(cleaning.clean_balances(raw.limit(0))).count() == 0


def test_zone_rule_around_both_changes(spark, feeds_dirs):
    times = {"2026-04-04 15:59": "2026-04-05 02:59", "2026-04-04 16:00": "2026-04-05 02:00", "2025-10-04 15:59": "2025-10-05 01:59", "2025-10-04 16:00": "2025-10-05 03:00"}
    rows = spark.createDataFrame([(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in times.items()], "utc timestamp_ntz, local timestamp_ntz")
    assert rows.where(to_local("utc") == F.col("local")).count() == 4
    found = jobs.local_business_dates(spark, feeds_dirs["sf0.001"])
    assert found.count() == found.select("utc_at").distinct().count() and {r.offset_minutes for r in found.select("offset_minutes").distinct().collect()} == {600, 660}


def test_specification_checks(spark, feeds_dirs):
    feeds = {n: spark.createDataFrame([], s) for n, s in FEED_SCHEMAS.items()}
    raw = spark.createDataFrame([card("1"), (*card("2")[:7], "123", *card("2")[8:]), (*card("3")[:7], None, *card("3")[8:-1], None)], FEED_SCHEMAS["card_transactions"])
    shape = "source_transaction_type string, transaction_category string"
    led = spark.createDataFrame([("DEP", "DEPOSIT"), ("DEP", None), ("FEE", "UNMAPPED"), ("ODD", "UNMAPPED"), (None, None)], shape)
    got = {(r.table_name, r.check_name): (r.rows_checked, r.failures) for r in quality.check_specifications(feeds | {"card_transactions": raw}, led, led.limit(0)).collect()}
    assert len(got) == 12 and got["core_customers", "load_time_present"] == (0, 0) and got["card_transactions", "load_time_present"] == (3, 1)
    assert got["ledger_normalized", "category_mapped"] == (3, 2) and got["card_transactions", "text_code"] == (2, 1)


def test_checks_find_what_must_not_be(spark):
    fact = spark.createDataFrame([("1", "POSTED", False), ("2", "PENDING", True), ("3", "FAILED", False), ("4", None, False)], "transaction_id string, transaction_status string, is_pending boolean")
    assert {r.transaction_id for r in quality.check_status(fact).collect()} >= {"3"}
    leaky = spark.createDataFrame([], "customer_id string, Email_Address string")
    assert [tuple(r) for r in marts.mart_privacy_audit(spark, {"dim_customers": leaky}).collect()] == [("dim_customers", "Email_Address")]


def test_small_merchants_are_counted_exactly(spark):
    rows = spark.range(3000).select(F.concat(F.lit("m"), "id").alias("merchant_name_clean"), F.explode(F.sequence(F.lit(0), F.pmod("id", F.lit(18)) + 1)).alias("k"))
    rows = rows.withColumn("card_id_hash", F.sha1(F.concat_ws("-", "merchant_name_clean", "k")))
    out = reports.approx_distinct_cards_per_merchant(rows.unionByName(rows))
    assert out.where("distinct_cards * 2 != txn_count").count() == 0 and out.count() == 3000


def test_rows_that_arrive_later_for_a_stored_date_are_merged(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="late-"), "ledger")
    first, both = ledger(spark, ["T1"]), ledger(spark, ["T1", "T2"])
    assert ledger_incremental_merge(first, path).count() == 1
    assert ledger_incremental_merge(both, path).count() == 2
    files = sorted(os.listdir(os.path.join(path, "load=2026-04-08")))
    next_day = ledger(spark, ["T1", "T3"], at=T + 24 * H)
    assert ledger_incremental_merge(both.unionByName(next_day), path).count() == 3
    assert sorted(os.listdir(os.path.join(path, "load=2026-04-08"))) == files  # unchanged loads aren't written again


def test_jobs_replace_tables_in_a_named_folder(spark, feeds_dirs):
    root = tempfile.mkdtemp(prefix="named-")
    first = jobs.load_raw_zone(spark, feeds_dirs["sf0.001"], root=root).collect()
    files = sorted(os.listdir(root))
    assert jobs.load_raw_zone(spark, feeds_dirs["sf0.001"], root=root).collect() == first and sorted(os.listdir(root)) == files
    assert jobs.fact_transactions(spark, feeds_dirs["sf0.001"], root=root).count() == jobs.fact_transactions(spark, feeds_dirs["sf0.001"], root=root).count()


def test_line_breaks_and_quotes_survive_text_formats(spark):
    rows = format_round_trip(spark, {"core_transactions": ledger(spark, ["T1", "T2"])}, tempfile.mkdtemp(prefix="text-")).collect()
    assert [(r.rows_written, r.rows_read, r.rows_differing) for r in rows] == [(2, 2, 0)] * 3
    assert list(land_raw_zone({}, "")) == []


def test_text_copies_are_compressed_and_kept_only_in_a_named_folder(spark, tmp_path):
    feed = {"core_transactions": ledger(spark, ["T1", "T2"])}
    kept = format_round_trip(spark, feed, str(tmp_path)).collect()
    for fmt in ("csv", "json"):
        assert {x.suffix for x in (tmp_path / fmt / "core_transactions").glob("part-*")} == {".gz"}
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "own"))
    assert format_round_trip(spark, feed).collect() == kept
    spark.conf.unset(WAREHOUSE_CONF)
    assert os.listdir(tmp_path / "own") == []


def test_empty_feed_has_no_redeliveries(spark):
    assert tuple(reports.redelivery_profile("x", ledger(spark, []), ["transaction_id"]).first()) == ("x", 0, 0, 0, 0, 0)
