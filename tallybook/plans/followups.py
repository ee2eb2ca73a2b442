"""What follows a card authorization: clearings, refunds, or nothing at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.config import MONEY
from tallybook.functions.codes import code
from tallybook.functions.timezones import ntz_literal
from tallybook.storage import stored

c = F.col


def clearing_survival(current_cards: DataFrame, observed_until: dt.datetime) -> DataFrame:
    """Share of authorizations still open after each number of hours, per type (Kaplan-Meier estimate).

    Open authorizations count as observed until ``observed_until`` and reversed ones until their
    reversal was loaded. Ids are counted per hour first, so windows hold one row per hour.
    """
    status = c("card_transaction_status")
    end = (F.when(status == "CLEARED", c("cleared_at_utc")).when(status == "REVERSED", c("ingested_at_utc"))
           .when((status == "AUTHORIZED") & c("cleared_at_utc").isNull(), ntz_literal(observed_until)))
    rows = current_cards.select("card_transaction_type", "authorization_at_utc", end.alias("end"), (status == "CLEARED").cast("long").alias("cleared")).where("end >= authorization_at_utc")
    hours = rows.groupBy("card_transaction_type", F.timestamp_diff("HOUR", c("authorization_at_utc"), c("end")).alias("hours_after")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cleared").alias("cleared"))
    by_type = Window.partitionBy("card_transaction_type")
    at_risk = F.sum("n").over(by_type.orderBy(c("hours_after").desc()))
    steps = hours.withColumn("at_risk", at_risk).where("cleared > 0")
    share = F.product(1 - c("cleared") / c("at_risk")).over(by_type.orderBy("hours_after"))
    return steps.select("card_transaction_type", "hours_after", "at_risk", "cleared", share.alias("open_share"))


MATCHED_TYPES = {"refund": ["REFUND", "CHARGEBACK"], "purchase": ["PURCHASE"]}
MATCHED_COLUMNS = ["card_id_hash", "authorization_at_utc", "card_transaction_type", "merchant_name_clean", "settlement_amount", "settlement_currency_code", "card_transaction_status"]


def matched_columns(clean_cards: DataFrame) -> DataFrame:
    """What refund matching reads of each card record, so that finding the current records moves nothing else.

    Records that can't be matched stay, as they replace earlier ones of their id, but without values.
    """
    can_match = (c("card_transaction_status") == "CLEARED") & c("card_transaction_type").isin(*MATCHED_TYPES["refund"], *MATCHED_TYPES["purchase"])
    return clean_cards.select("card_transaction_id", *[F.when(can_match, c(x)).alias(x) for x in MATCHED_COLUMNS], "ingested_at_utc")


def refund_matching(current_cards: DataFrame) -> DataFrame:
    """Each cleared refund or chargeback with the one purchase it most likely reverses.

    Possible pairs share a card, merchant and currency. They are ranked by what the
    purchase exceeds the refund by, then by the time between them, then by ids.
    In every round a pair is matched if it ranks first for both its refund and its
    purchase, which gives the same pairs as going through the whole ranking one by one.
    """
    cleared = stored(current_cards.where("card_transaction_status = 'CLEARED'").select("card_transaction_id", *MATCHED_COLUMNS), "cleared-cards")
    side = lambda name: cleared.where(c("card_transaction_type").isin(*MATCHED_TYPES[name])).select(
        "card_id_hash", "merchant_name_clean", "settlement_currency_code", c("card_transaction_id").alias(f"{name}_id"),
        c("card_transaction_type").alias(f"{name}_type"), c("settlement_amount").alias(f"{name}_amount"), c("authorization_at_utc").alias(f"{name}_at"))
    refunds, purchases = side("refund"), side("purchase")
    possible = refunds.join(purchases, ["card_id_hash", "merchant_name_clean", "settlement_currency_code"]).where("purchase_at < refund_at AND purchase_amount >= refund_amount")
    rank = F.struct((c("purchase_amount") - c("refund_amount")).cast(MONEY).alias("excess"), F.timestamp_diff("MICROSECOND", c("purchase_at"), c("refund_at")).alias("gap"), "refund_id", "purchase_id")
    left = stored(possible.select("refund_id", "purchase_id", rank.alias("rank")), "refund-pairs")
    matches = []
    while not left.isEmpty():
        best = left.groupBy("refund_id").agg(F.min("rank").alias("rank")).join(left.groupBy("purchase_id").agg(F.min("rank").alias("rank")), "rank")
        found = stored(best.select("refund_id", "purchase_id", "rank.excess"), "refund-matches")
        matches.append(found)
        left = stored(left.join(found.select("refund_id"), "refund_id", "left_anti").join(found.select("purchase_id"), "purchase_id", "left_anti"), "refund-pairs")
    out = refunds.select("refund_id", "refund_type")
    if not matches:
        return out.withColumns({"purchase_id": F.lit(None).cast("string"), "excess": F.lit(None).cast(MONEY)})
    every = matches[0]
    for more in matches[1:]:
        every = every.unionByName(more)
    return out.join(every, "refund_id", "left").select("refund_id", "refund_type", "purchase_id", "excess")


def unmatched_authorizations(records: DataFrame, wait_days: int = 5) -> DataFrame:
    """Authorizations that no other record followed within ``wait_days``, once later records show that the wait is over.

    ``records`` are raw card records. Each id counts once, by its earliest-loaded authorization. A record loaded after the
    deadline doesn't withdraw the alert.
    """
    newest = records.agg(F.max("ingested_at")).first()[0]
    if newest is None:
        return records.limit(0).select(*ALERT_COLUMNS)
    authorized = code("card_transaction_status") == "AUTHORIZED"
    first = F.struct("ingested_at", *ALERT_COLUMNS[1:])
    ids = records.groupBy("card_transaction_id").agg(
        F.min(F.when(authorized, first)).alias("first"), F.min(F.when(~authorized, c("ingested_at"))).alias("followed_at"))
    deadline = c("first.authorization_at") + F.make_dt_interval(days=F.lit(wait_days))
    open_still = F.coalesce(c("followed_at") > deadline, F.lit(True))
    return ids.where(c("first").isNotNull() & (deadline < ntz_literal(newest)) & open_still).select("card_transaction_id", *[
        (code(f"first.{x}") if x == "authorization_currency_code" else c(f"first.{x}")).alias(x) for x in ALERT_COLUMNS[1:]])


ALERT_COLUMNS = ["card_transaction_id", "account_id", "authorization_at", "authorization_amount", "authorization_currency_code"]
