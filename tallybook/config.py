"""Constants shared by the whole library: zone, money type, code lists and service limits."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# Business dates are local to the bank's home zone.
DEFAULT_TZ = "Australia/Sydney"

# Money is always exact: decimal(18, 2), never floating point.
MONEY = DecimalType(18, 2)

# Default currency for accounts with a null or blank currency code.
DEFAULT_CURRENCY = "AUD"

# Residency status for customers with a null or blank residency code.
UNKNOWN_RESIDENCY = "UNKNOWN"

# Documented code lists, per feed column (the accepted-values checks).
ACCEPTED_VALUES = {
    ("core_customers", "customer_type"): ["PERSON", "SOLE_TRADER", "COMPANY", "TRUST"],
    ("core_customers", "customer_status"): ["ACTIVE", "DORMANT", "DECEASED", "OFFBOARDED", "SUSPENDED"],
    ("core_accounts", "account_type"): ["TRANSACTION", "SAVINGS", "TERM_DEPOSIT", "OFFSET", "CREDIT_CARD"],
    ("core_accounts", "account_status"): ["OPEN", "CLOSED", "FROZEN", "PENDING_CLOSE", "CHARGED_OFF"],
    ("account_relationships", "relationship_type"): ["PRIMARY_OWNER", "JOINT_OWNER", "SIGNATORY", "TRUSTEE", "GUARANTOR"],
    ("core_transactions", "transaction_type"): ["DEP", "WDR", "FEE", "INT_CR", "INT_DR", "BPAY", "OSKO_IN", "OSKO_OUT", "REV"],
    ("core_transactions", "transaction_status"): ["PENDING", "POSTED", "REVERSED", "FAILED"],
    ("card_transactions", "card_transaction_type"): ["PURCHASE", "REFUND", "CASH_ADVANCE", "CHARGEBACK"],
    ("card_transactions", "card_transaction_status"): ["AUTHORIZED", "CLEARED", "DECLINED", "REVERSED"],
    ("card_transactions", "fraud_indicator"): ["Y", "N"],
    ("risk_customer_flags", "flag_type"): ["AML_REVIEW", "KYC_EXPIRED", "SANCTIONS_HIT", "FINANCIAL_HARDSHIP", "VULNERABLE_CUSTOMER", "PRIVACY_RESTRICTED"],
    ("risk_customer_flags", "flag_status"): ["ACTIVE", "CLEARED", "FALSE_POSITIVE", "EXPIRED"],
    ("product_reference", "product_family"): ["DEPOSITS", "CARDS", "MORTGAGES", "PERSONAL_LENDING"],
}

# Debit/credit indicator values on the ledger.
DIRECTIONS = ["D", "C"]

HOUR = 3600
DAY = 24 * HOUR

# Freshness service limits per feed: (load-time column, warn after seconds, error after seconds).
FRESHNESS = {
    "core_customers": ("updated_at", 30 * HOUR, 48 * HOUR),
    "core_accounts": ("updated_at", 30 * HOUR, 48 * HOUR),
    "account_relationships": ("updated_at", 30 * HOUR, 48 * HOUR),
    "core_transactions": ("ingested_at", 30 * HOUR, 48 * HOUR),
    "card_transactions": ("ingested_at", 12 * HOUR, 24 * HOUR),
    "daily_account_balances": ("snapshot_created_at", 30 * HOUR, 48 * HOUR),
    "risk_customer_flags": ("updated_at", 3 * HOUR, 6 * HOUR),
    "branch_reference": ("updated_at", 45 * DAY, 60 * DAY),
    "product_reference": ("updated_at", 45 * DAY, 60 * DAY),
}

# Columns that must never reach a mart: personal, contact, account-number, card, description and case data.
FORBIDDEN_MART_COLUMNS = [
    "given_name", "family_name", "business_name", "date_of_birth", "age_years",
    "email_address", "mobile_number", "bsb", "masked_account_number",
    "card_id_hash", "transaction_description", "source_case_id",
]

MART_NAMES = ["dim_customers", "dim_accounts", "fact_transactions", "fact_account_daily_snapshot", "customer_risk_profile"]
