"""Truth tables for the business rules, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallybook.functions import codes, rules
from tallybook.functions.timezones import business_date, to_local

D = Decimal


def test_codes(spark):
    df = spark.createDataFrame([("  ",), (None,), (" nzd ",), ("\taud",)], "x string")
    got = [r[0] for r in df.select(codes.code_or(F.col("x"), "AUD")).collect()]
    assert got == ["AUD", "AUD", "NZD", "\tAUD"]


def test_merchant_name(spark):
    df = spark.createDataFrame([(" corner   cafe ",), ("a\t\tb\nc",), (None,)], "x string")
    assert [r[0] for r in df.select(codes.merchant_name("x")).collect()] == ["CORNER CAFE", "A B C", None]
    assert df.select(codes.merchant_name("x", collapse=False)).first()[0] == "CORNER   CAFE"


def test_local_time_across_daylight_saving(spark):
    rows = [(dt.datetime(2024, 4, 6, 15, 30),), (dt.datetime(2024, 4, 6, 16, 30),),
            (dt.datetime(2024, 10, 5, 15, 59, 59),), (dt.datetime(2024, 10, 5, 16, 0, 0),),
            (dt.datetime(2024, 1, 10, 12, 59, 59),), (dt.datetime(2024, 1, 10, 13, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = df.select(to_local("ts").alias("l"), business_date("ts").alias("d")).collect()
    assert [r.l for r in got[:4]] == [dt.datetime(2024, 4, 7, 2, 30), dt.datetime(2024, 4, 7, 2, 30),
                                       dt.datetime(2024, 10, 6, 1, 59, 59), dt.datetime(2024, 10, 6, 3, 0, 0)]
    assert [r.d for r in got[4:]] == [dt.date(2024, 1, 10), dt.date(2024, 1, 11)]


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 4, 4, 15, 30),)], "ts timestamp_ntz")
    before = df.select(to_local("ts")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(to_local("ts")).first()[0] == before == dt.datetime(2026, 4, 5, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_time_equals_convert_timezone_without_its_cost(spark):
    times = spark.sql("SELECT explode(sequence(TIMESTAMP_NTZ'1890-01-01 00:00:00.123456', TIMESTAMP_NTZ'2090-01-01 00:00:00', INTERVAL 59 MINUTES)) AS t")
    for zone in ("Australia/Sydney", "America/New_York"):
        assert "convert_timezone" not in str(to_local("t", zone))
        assert times.where(~to_local("t", zone).eqNullSafe(F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("t")))).count() == 0
    assert times.limit(1).select(to_local(F.lit(None).cast("timestamp_ntz"))).first()[0] is None


def test_ledger_signing(spark):
    rows = [("DEP", "D", False), ("FEE", "C", True), ("BPAY", "C", False), ("BPAY", "C", True),
            ("REV", "D", False), ("XYZ", None, None), (None, "C", None), ("REV", "C", None)]
    df = spark.createDataFrame(rows, "t string, dc string, rev boolean").withColumn("amt", F.lit(D("10.00")).cast("decimal(18,2)"))
    got = [r[0] for r in df.select(rules.ledger_signed_amount(F.col("t"), F.col("amt"), F.col("dc"), F.col("rev"))).collect()]
    assert got == [D("10.00"), D("-10.00"), D("-10.00"), D("10.00"), D("-10.00"), D("10.00"), D("10.00"), D("10.00")]
    assert dict(df.select("t", rules.ledger_signed_amount(F.col("t"), F.col("amt"), F.col("dc"), F.col("rev")).alias("s")).dtypes)["s"] == "decimal(18,2)"


def test_card_rules(spark):
    rows = [("PURCHASE", D("76.00"), D("50.00"), "AUD", "USD", "CLEARED", dt.datetime(2026, 1, 2)),
            ("CHARGEBACK", None, D("20.00"), None, "AUD", "AUTHORIZED", None),
            ("PURCHASE", None, D("5.00"), None, "AUD", "AUTHORIZED", dt.datetime(2026, 1, 2)),
            ("PURCHASE", None, D("5.00"), None, "AUD", "DECLINED", None)]
    df = spark.createDataFrame(rows, "t string, s decimal(18,2), a decimal(18,2), sc string, ac string, st string, cl timestamp_ntz")
    got = df.select(
        rules.card_signed_amount(F.col("t"), F.col("s"), F.col("a")).alias("amt"),
        rules.card_currency(F.col("sc"), F.col("ac")).alias("ccy"),
        rules.card_status(F.col("st"), F.col("cl")).alias("status"),
        rules.card_is_pending(F.col("st"), F.col("cl")).alias("pending"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (D("-76.00"), "AUD", "POSTED", False), (D("20.00"), "AUD", "PENDING", True),
        (D("-5.00"), "AUD", "AUTHORIZED", False), (D("-5.00"), "AUD", "DECLINED", False)]


def test_fraud_suspected(spark):
    df = spark.createDataFrame([("Y",), ("N",), (None,), ("X",)], "x string")
    assert [r[0] for r in df.select(rules.fraud_suspected(F.col("x"))).collect()] == [True, False, None, None]


def test_arrears_and_over_limit(spark):
    df = spark.createDataFrame([(None, "OPEN"), (None, "FROZEN"), (None, None), (4, "OPEN")], "d int, s string")
    assert [r[0] for r in df.select(rules.defaulted_arrears(F.col("d"), F.col("s"))).collect()] == [0, None, None, 4]
    cases = [(D("0"), None), (D("-1"), None), (D("-100"), D("100")), (D("-100.01"), D("100")), (None, D("0")), (None, D("100"))]
    lim = spark.createDataFrame(cases, "a decimal(18,2), l decimal(18,2)")
    assert [r[0] for r in lim.select(rules.is_over_limit(F.col("a"), F.col("l"))).collect()] == [False, True, False, True, True, None]


def test_age_band_and_leap_day(spark):
    rows = [(dt.date(2004, 2, 29), dt.date(2022, 2, 28)), (dt.date(2004, 2, 29), dt.date(2022, 3, 1)),
            (None, dt.date(2022, 3, 1)), (dt.date(2030, 1, 1), dt.date(2026, 4, 12)), (dt.date(1950, 6, 1), dt.date(2026, 4, 12))]
    df = spark.createDataFrame(rows, "b date, d date")
    got = [r[0] for r in df.select(rules.age_band(rules.age_years(F.col("b"), F.col("d")))).collect()]
    assert got == ["UNDER_18", "18_24", "NOT_APPLICABLE", "UNDER_18", "65_PLUS"]


def test_prefixed_id_keeps_prefix_for_null(spark):
    df = spark.createDataFrame([("T1",), (None,)], "x string")
    assert [r[0] for r in df.select(rules.prefixed_id("ACCT-", F.col("x"))).collect()] == ["ACCT-T1", "ACCT-"]
