"""Streaming card analytics: hourly authorization totals and fraud alerts, each card
transaction counted or alerted once across micro-batches and restarts.

Both keep what they need of every record in a table with a load per micro-batch,
and read the earliest-loaded record per id from it. A record is never dropped for
lateness: one authorized days before the newest one seen still lands in its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.config import MONEY
from tallybook.functions.codes import code
from tallybook.functions.timezones import epoch_micros
from tallybook.operators.latest import earliest_per_key
from tallybook.plans.followups import ALERT_COLUMNS, unmatched_authorizations
from tallybook.streaming.intake import feed_stream, run_load_stream

c = F.col


def hour_start(ts: F.Column) -> F.Column:
    """Start of the hour holding a zone-less timestamp, computed without any time zone."""
    hours = F.floor(epoch_micros(ts) / F.lit(3_600_000_000)).cast("int")
    return F.timestamp_add("HOUR", hours, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def first_authorizations(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The earliest-loaded record of every card transaction seen on the stream."""
    stream = feed_stream(spark, "card_transactions", landing, max_files_per_trigger).select(
        "card_transaction_id", "authorization_at", "authorization_currency_code", "authorization_amount", "ingested_at")
    return earliest_per_key(run_load_stream(stream, root, "card_records"), ["card_transaction_id"], "ingested_at")


def hourly_authorizations(first: DataFrame) -> DataFrame:
    """Authorizations per UTC hour of authorization time and currency, one per card transaction."""
    return (
        first.groupBy(hour_start(c("authorization_at")).alias("window_start"),
                      code("authorization_currency_code").alias("authorization_currency_code"))
        .agg(F.count(F.lit(1)).alias("authorization_count"), F.sum("authorization_amount").cast(MONEY).alias("authorized_amount"))
    )


def streaming_card_hourly_authorizations(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return hourly_authorizations(first_authorizations(spark, landing, root, max_files_per_trigger))


def streaming_fraud_alerts(spark: SparkSession, landing: str, dim_accounts: DataFrame, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert per card transaction with a suspect record, from its earliest-loaded suspect record,
    enriched in each micro-batch with the account's owner and product from the stored dimension."""
    dim = dim_accounts.select("account_id", "primary_customer_id", "product_code")

    def enrich(batch: DataFrame) -> DataFrame:
        suspect = batch.where(code("fraud_indicator") == F.lit("Y"))
        return suspect.join(dim, "account_id", "left").select(
            "card_transaction_id", "account_id", "primary_customer_id", "product_code",
            c("ingested_at").alias("first_flagged_at"), "authorization_amount",
            code("authorization_currency_code").alias("authorization_currency_code"),
            code("merchant_country_code").alias("merchant_country_code"),
        )

    stream = feed_stream(spark, "card_transactions", landing, max_files_per_trigger)
    return earliest_per_key(run_load_stream(stream, root, "fraud_alerts", enrich), ["card_transaction_id"], "first_flagged_at")


def unmatched_authorizations_stream(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None, wait_days: int = 5) -> DataFrame:
    """One alert per authorization that nothing followed within ``wait_days``, over all batches landed so far.

    Open authorizations stay in the table under ``root`` until a later run finds their deadline passed.
    """
    stream = feed_stream(spark, "card_transactions", landing, max_files_per_trigger).select(*ALERT_COLUMNS, "card_transaction_status", "ingested_at")
    return unmatched_authorizations(run_load_stream(stream, root, "card_follow_ups"), wait_days)
