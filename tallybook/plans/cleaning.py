"""Feed cleaning: one ``select`` per feed, every row kept, nothing de-duplicated.

Codes are trimmed and upper-cased, labels trimmed, personal columns dropped and
each raw timestamp ``x`` yields ``x_utc`` (unchanged) plus a local wall-clock
column. Everything is a single projection, so it fuses into the scan's
whole-stage codegen and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.config import DEFAULT_CURRENCY, DEFAULT_TZ, UNKNOWN_RESIDENCY
from tallybook.functions.codes import code, code_or, label, merchant_name
from tallybook.functions.timezones import business_date, to_local

c = F.col


def _times(raw: str, local_name: str, tz: str):
    return [c(raw).alias(f"{raw}_utc"), to_local(c(raw), tz).alias(local_name)]


def clean_customers(raw: DataFrame, tz: str = DEFAULT_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customers without names and contacts; ``keep`` names further columns to pass on unchanged."""
    return raw.select(
        *keep,
        "customer_id",
        code("customer_type").alias("customer_type"),
        "date_of_birth",
        code("tax_residency_country").alias("tax_residency_country"),
        code_or("residency_status", UNKNOWN_RESIDENCY).alias("residency_status"),
        code("customer_status").alias("customer_status"),
        "privacy_opt_out",
        *_times("created_at", "customer_created_at", tz),
        *_times("updated_at", "customer_updated_at", tz),
        *_times("closed_at", "customer_closed_at", tz),
    )


def clean_accounts(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        "account_id",
        "customer_id",
        code("product_code").alias("product_code"),
        code("account_type").alias("account_type"),
        "masked_account_number",
        code_or("currency_code", DEFAULT_CURRENCY).alias("currency_code"),
        code("account_status").alias("account_status"),
        "branch_id",
        *_times("opened_at", "opened_at", tz),
        *_times("closed_at", "closed_at", tz),
        *_times("updated_at", "account_updated_at", tz),
    )


def clean_relationships(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        "relationship_id",
        "account_id",
        "customer_id",
        code("relationship_type").alias("relationship_type"),
        "relationship_start_date",
        "relationship_end_date",
        "is_authorized_to_transact",
        *_times("updated_at", "relationship_updated_at", tz),
    )


def clean_ledger_transactions(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        "transaction_id",
        "account_id",
        c("posted_at").alias("posted_at_utc"),
        to_local("posted_at", tz).alias("posted_at"),
        business_date("posted_at", tz).alias("posted_date"),
        "effective_date",
        code("transaction_type").alias("transaction_type"),
        "transaction_description",
        "amount",
        code("currency_code").alias("currency_code"),
        code("debit_credit_indicator").alias("debit_credit_indicator"),
        code("transaction_status").alias("transaction_status"),
        "reversal_indicator",
        "original_transaction_id",
        *_times("ingested_at", "ingested_at", tz),
    )


def clean_card_transactions(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        "card_transaction_id",
        "account_id",
        "card_id_hash",
        *_times("authorization_at", "authorization_at", tz),
        *_times("cleared_at", "cleared_at", tz),
        code("card_transaction_type").alias("card_transaction_type"),
        merchant_name("merchant_name").alias("merchant_name_clean"),
        "merchant_category_code",
        code("merchant_country_code").alias("merchant_country_code"),
        "authorization_amount",
        code("authorization_currency_code").alias("authorization_currency_code"),
        "settlement_amount",
        code("settlement_currency_code").alias("settlement_currency_code"),
        code("card_transaction_status").alias("card_transaction_status"),
        code("fraud_indicator").alias("fraud_indicator"),
        "decline_reason_code",
        *_times("ingested_at", "ingested_at", tz),
    )


def clean_balances(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        "account_id",
        "balance_date",
        "ledger_balance",
        "available_balance",
        "overdraft_limit",
        "arrears_days",
        code("currency_code").alias("currency_code"),
        *_times("snapshot_created_at", "snapshot_created_at", tz),
    )


def clean_risk_flags(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        "risk_flag_id",
        "customer_id",
        code("flag_type").alias("flag_type"),
        code("flag_status").alias("flag_status"),
        "flag_start_date",
        "flag_end_date",
        code("severity").alias("severity"),
        "source_case_id",
        *_times("updated_at", "risk_flag_updated_at", tz),
    )


def clean_branches(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        "branch_id",
        label("branch_name").alias("branch_name"),
        code("state_code").alias("state_code"),
        label("region_name").alias("region_name"),
        "is_active",
        *_times("updated_at", "branch_updated_at", tz),
    )


def clean_products(raw: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return raw.select(
        code("product_code").alias("product_code"),
        label("product_name").alias("product_name"),
        code("product_family").alias("product_family"),
        code("account_type").alias("account_type"),
        "is_offset_eligible",
        "is_interest_bearing",
        *_times("updated_at", "product_updated_at", tz),
    )


CLEANERS = {
    "core_customers": clean_customers,
    "core_accounts": clean_accounts,
    "account_relationships": clean_relationships,
    "core_transactions": clean_ledger_transactions,
    "card_transactions": clean_card_transactions,
    "daily_account_balances": clean_balances,
    "risk_customer_flags": clean_risk_flags,
    "branch_reference": clean_branches,
    "product_reference": clean_products,
}


def clean_all(raw: dict[str, DataFrame], tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    return {name: CLEANERS[name](df, tz) for name, df in raw.items()}
