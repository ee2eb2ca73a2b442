"""Declared schemas of the nine raw feeds, with their keys and load-time columns."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallybook.config import MONEY

S, D, TS, B, I = StringType(), DateType(), TimestampNTZType(), BooleanType(), IntegerType()


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


FEED_SCHEMAS: dict[str, StructType] = {
    "core_customers": _schema(
        ("customer_id", S), ("customer_type", S), ("given_name", S), ("family_name", S),
        ("business_name", S), ("date_of_birth", D), ("email_address", S), ("mobile_number", S),
        ("tax_residency_country", S), ("residency_status", S), ("customer_status", S),
        ("privacy_opt_out", B), ("created_at", TS), ("updated_at", TS), ("closed_at", TS),
    ),
    "core_accounts": _schema(
        ("account_id", S), ("customer_id", S), ("product_code", S), ("account_type", S), ("bsb", S),
        ("masked_account_number", S), ("currency_code", S), ("account_status", S), ("branch_id", S),
        ("opened_at", TS), ("closed_at", TS), ("updated_at", TS),
    ),
    "account_relationships": _schema(
        ("relationship_id", S), ("account_id", S), ("customer_id", S), ("relationship_type", S),
        ("relationship_start_date", D), ("relationship_end_date", D),
        ("is_authorized_to_transact", B), ("updated_at", TS),
    ),
    "core_transactions": _schema(
        ("transaction_id", S), ("account_id", S), ("posted_at", TS), ("effective_date", D),
        ("transaction_type", S), ("transaction_description", S), ("amount", MONEY),
        ("currency_code", S), ("debit_credit_indicator", S), ("transaction_status", S),
        ("reversal_indicator", B), ("original_transaction_id", S), ("ingested_at", TS),
    ),
    "card_transactions": _schema(
        ("card_transaction_id", S), ("account_id", S), ("card_id_hash", S), ("authorization_at", TS),
        ("cleared_at", TS), ("card_transaction_type", S), ("merchant_name", S),
        ("merchant_category_code", S), ("merchant_country_code", S), ("authorization_amount", MONEY),
        ("authorization_currency_code", S), ("settlement_amount", MONEY),
        ("settlement_currency_code", S), ("card_transaction_status", S), ("fraud_indicator", S),
        ("decline_reason_code", S), ("ingested_at", TS),
    ),
    "daily_account_balances": _schema(
        ("account_id", S), ("balance_date", D), ("ledger_balance", MONEY), ("available_balance", MONEY),
        ("overdraft_limit", MONEY), ("arrears_days", I), ("currency_code", S),
        ("snapshot_created_at", TS),
    ),
    "risk_customer_flags": _schema(
        ("risk_flag_id", S), ("customer_id", S), ("flag_type", S), ("flag_status", S),
        ("flag_start_date", D), ("flag_end_date", D), ("severity", S), ("source_case_id", S),
        ("updated_at", TS),
    ),
    "branch_reference": _schema(
        ("branch_id", S), ("branch_name", S), ("state_code", S), ("region_name", S),
        ("is_active", B), ("updated_at", TS),
    ),
    "product_reference": _schema(
        ("product_code", S), ("product_name", S), ("product_family", S), ("account_type", S),
        ("is_offset_eligible", B), ("is_interest_bearing", B), ("updated_at", TS),
    ),
}

FEED_NAMES = list(FEED_SCHEMAS)

# Natural key of each feed.
FEED_KEYS: dict[str, list[str]] = {
    "core_customers": ["customer_id"],
    "core_accounts": ["account_id"],
    "account_relationships": ["relationship_id"],
    "core_transactions": ["transaction_id"],
    "card_transactions": ["card_transaction_id"],
    "daily_account_balances": ["account_id", "balance_date"],
    "risk_customer_flags": ["risk_flag_id"],
    "branch_reference": ["branch_id"],
    "product_reference": ["product_code"],
}

# Version column of each incremental feed: the latest value per key is the current row.
VERSION_COLUMNS = {
    "core_transactions": "ingested_at",
    "card_transactions": "ingested_at",
    "daily_account_balances": "snapshot_created_at",
    "risk_customer_flags": "updated_at",
}
