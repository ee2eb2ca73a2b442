"""Streaming intake on batches built here: restarts neither lose nor double count records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from tallybook.sources.schemas import FEED_SCHEMAS
from tallybook.streaming import cards, intake

T = dt.datetime(2026, 4, 1, 9, 0)
H = dt.timedelta(hours=1)


def _card(cid, ingested, status, fraud=None, ccy=" aud ", amount="10.00", auth_at=T, cleared=None):
    # made-up card records for the test
    return (cid, "A1", "ffffffffffffffff", auth_at, cleared, "PURCHASE", "shop", "0123", "au", Decimal(amount), ccy,
            None, None, status, fraud, None, ingested)


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, FEED_SCHEMAS["card_transactions"]).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def test_card_upsert_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    _land(spark, landing, "b1", [_card("CT1", T, "AUTHORIZED"), _card("CT2", T, "AUTHORIZED"), _card("CT2", T, "AUTHORIZED")])
    first = {r.card_transaction_id: r.card_transaction_status for r in intake.card_stream_ingest(spark, landing, root, 1).collect()}
    assert first == {"CT1": "AUTHORIZED", "CT2": "AUTHORIZED"}
    _land(spark, landing, "b2", [_card("CT1", T + 30 * H, "CLEARED", cleared=T + 29 * H), _card("CT3", T + 30 * H, "DECLINED")])
    _land(spark, landing, "b3", [_card("CT2", T + 50 * H, "REVERSED")])
    final = intake.card_stream_ingest(spark, landing, root, 1).collect()
    assert sorted((r.card_transaction_id, r.card_transaction_status) for r in final) == [
        ("CT1", "CLEARED"), ("CT2", "REVERSED"), ("CT3", "DECLINED")]
    again = intake.card_stream_ingest(spark, landing, root, 1).count()
    assert again == 3


def test_hourly_counts_each_id_once_and_keeps_late_records(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    late_auth = T - dt.timedelta(days=6)
    _land(spark, landing, "b1", [_card("CT1", T, "AUTHORIZED", amount="5.00"), _card("CT1", T, "AUTHORIZED", amount="5.00")])
    cards.first_authorizations(spark, landing, root, 1)
    _land(spark, landing, "b2", [_card("CT1", T + H, "CLEARED", amount="5.00", cleared=T + H),
                                 _card("CT2", T + H, "AUTHORIZED", amount="7.50", ccy="usd"),
                                 _card("CT9", T + 2 * H, "AUTHORIZED", amount="1.25", auth_at=late_auth)])
    got = sorted(tuple(r) for r in cards.streaming_card_hourly_authorizations(spark, landing, root, 1).collect())
    assert got == [(late_auth.replace(minute=0), "AUD", 1, Decimal("1.25")),
                   (T, "AUD", 1, Decimal("5.00")), (T, "USD", 1, Decimal("7.50"))]


def test_fraud_alert_once_from_earliest_suspect_record(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(root, "landing")
    dim = spark.createDataFrame([("A1", "C1", "CARD_GOLD")], "account_id string, primary_customer_id string, product_code string")
    _land(spark, landing, "b1", [_card("CT1", T, "AUTHORIZED", fraud=" y "), _card("CT2", T, "AUTHORIZED", fraud="N")])
    cards.streaming_fraud_alerts(spark, landing, dim, root, 1)
    _land(spark, landing, "b2", [_card("CT1", T + H, "CLEARED", fraud="Y", cleared=T + H), _card("CT2", T + 2 * H, "CLEARED", fraud="y")])
    got = sorted((r.card_transaction_id, r.first_flagged_at, r.primary_customer_id, r.authorization_currency_code)
                 for r in cards.streaming_fraud_alerts(spark, landing, dim, root, 1).collect())
    assert got == [("CT1", T, "C1", "AUD"), ("CT2", T + 2 * H, "C1", "AUD")]
