"""Signed transactions: current ledger and card rows in one shape, daily activity and the fact.

The ledger and the card processor deliver restatements of the same id; the
current version of each id is the one loaded last. Both systems are then mapped
onto nineteen shared columns with a signed amount, and the union is a bag union
(``unionByName``), which costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from tallybook.config import MONEY
from tallybook.functions import rules
from tallybook.operators.latest import latest_per_key

c = F.col

NORMALIZED_COLUMNS = [
    "transaction_id", "source_transaction_id", "source_system", "account_id", "posted_at",
    "posted_date", "source_transaction_type", "transaction_category", "merchant_category_code",
    "merchant_name_clean", "merchant_country_code", "signed_amount", "currency_code",
    "transaction_status", "is_pending", "is_fraud_suspected", "reversal_indicator",
    "original_transaction_id", "ingested_at",
]

LEDGER_SYSTEM = "CORE_BANKING"
CARD_SYSTEM = "CARD_PROCESSOR"


def current_ledger(clean_ledger: DataFrame) -> DataFrame:
    """Cleaned ledger rows reduced to the last-loaded version of each transaction id.

    Versions are ordered on the UTC load time: local times repeat an hour when
    daylight saving ends.
    """
    return latest_per_key(clean_ledger, ["transaction_id"], "ingested_at_utc")


def current_cards(clean_cards: DataFrame) -> DataFrame:
    """Cleaned card records reduced to the last-loaded record of each card transaction id."""
    return latest_per_key(clean_cards, ["card_transaction_id"], "ingested_at_utc")


def ledger_normalized(clean_ledger: DataFrame) -> DataFrame:
    """Current ledger transactions in the shared signed shape."""
    return ledger_shape(current_ledger(clean_ledger.drop("transaction_description", "effective_date")))


def ledger_shape(rows: DataFrame) -> DataFrame:
    """Cleaned ledger rows, one for one, in the shared signed shape."""
    t = c("transaction_type")
    return rows.select(
        rules.prefixed_id("ACCT-", c("transaction_id")).alias("transaction_id"),
        c("transaction_id").alias("source_transaction_id"),
        F.lit(LEDGER_SYSTEM).alias("source_system"),
        "account_id",
        "posted_at",
        "posted_date",
        t.alias("source_transaction_type"),
        rules.ledger_category(t).alias("transaction_category"),
        F.lit(None).cast(StringType()).alias("merchant_category_code"),
        F.lit(None).cast(StringType()).alias("merchant_name_clean"),
        F.lit(None).cast(StringType()).alias("merchant_country_code"),
        rules.ledger_signed_amount(t, c("amount"), c("debit_credit_indicator"), c("reversal_indicator")).alias("signed_amount"),
        "currency_code",
        "transaction_status",
        rules.is_pending_ledger(c("transaction_status")).alias("is_pending"),
        F.lit(None).cast(BooleanType()).alias("is_fraud_suspected"),
        "reversal_indicator",
        "original_transaction_id",
        "ingested_at",
    )


def card_normalized(clean_cards: DataFrame) -> DataFrame:
    """Current card records in the shared signed shape."""
    return card_shape(current_cards(clean_cards.drop("card_id_hash", "decline_reason_code")))


def card_shape(rows: DataFrame) -> DataFrame:
    """Cleaned card records, one for one, in the shared signed shape."""
    t = c("card_transaction_type")
    posted_at = rules.card_posted_at(c("cleared_at"), c("authorization_at"))
    return rows.select(
        rules.prefixed_id("CARD-", c("card_transaction_id")).alias("transaction_id"),
        c("card_transaction_id").alias("source_transaction_id"),
        F.lit(CARD_SYSTEM).alias("source_system"),
        "account_id",
        posted_at.alias("posted_at"),
        posted_at.cast("date").alias("posted_date"),
        t.alias("source_transaction_type"),
        rules.card_category(t).alias("transaction_category"),
        "merchant_category_code",
        "merchant_name_clean",
        "merchant_country_code",
        rules.card_signed_amount(t, c("settlement_amount"), c("authorization_amount")).alias("signed_amount"),
        rules.card_currency(c("settlement_currency_code"), c("authorization_currency_code")).alias("currency_code"),
        rules.card_status(c("card_transaction_status"), c("cleared_at")).alias("transaction_status"),
        rules.card_is_pending(c("card_transaction_status"), c("cleared_at")).alias("is_pending"),
        rules.fraud_suspected(c("fraud_indicator")).alias("is_fraud_suspected"),
        F.lit(False).alias("reversal_indicator"),
        F.lit(None).cast(StringType()).alias("original_transaction_id"),
        "ingested_at",
    )


def transactions_normalized(clean_ledger: DataFrame, clean_cards: DataFrame) -> DataFrame:
    """Every current ledger and card transaction, all statuses, in nineteen common columns."""
    return ledger_normalized(clean_ledger).unionByName(card_normalized(clean_cards))


def is_settled(df: DataFrame) -> DataFrame:
    """Posted and not pending: the rows that move a balance."""
    return df.where((c("transaction_status") == F.lit("POSTED")) & ~c("is_pending"))


def is_reportable(df: DataFrame) -> DataFrame:
    """Posted, or pending: the rows the transaction fact keeps."""
    return df.where((c("transaction_status") == F.lit("POSTED")) | c("is_pending"))


def daily_activity(normalized: DataFrame) -> DataFrame:
    """Settled transaction count and net signed movement per account and local posting date.

    Amounts of different currencies are added without conversion. The aggregate is
    combined map-side, so a busy account is reduced before the shuffle.
    """
    return (
        is_settled(normalized)
        .groupBy("account_id", "posted_date")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("signed_amount").cast(MONEY).alias("net_transaction_amount"),
        )
    )


FACT_COLUMNS = [
    "transaction_id", "source_transaction_id", "source_system", "account_id", "customer_id",
    "product_code", "account_type", "posted_at", "posted_date", "transaction_category",
    "merchant_category_code", "merchant_name_clean", "merchant_country_code", "signed_amount",
    "currency_code", "transaction_status", "is_pending", "is_fraud_suspected",
    "reversal_indicator", "original_transaction_id", "ingested_at",
]


def fact_transactions(normalized: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Posted and pending transactions of known accounts, attributed to the primary owner.

    The inner join drops unknown accounts. Spark broadcasts the dimension only when
    its measured size is under the broadcast threshold; otherwise it sort-merges and
    adaptive execution splits a hot account's partition.
    """
    dim = dim_accounts.select(
        "account_id", c("primary_customer_id").alias("customer_id"), "product_code", "account_type"
    )
    return is_reportable(normalized).join(dim, "account_id", "inner").select(*FACT_COLUMNS)
