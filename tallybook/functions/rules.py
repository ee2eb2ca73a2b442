"""Business rules as column expressions: categories, signing, statuses, overdraft and age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.config import MONEY

# Ledger transaction type -> reporting category.
LEDGER_CATEGORIES = {
    "DEP": "DEPOSIT",
    "WDR": "WITHDRAWAL",
    "FEE": "FEE",
    "INT_CR": "INTEREST_CREDIT",
    "INT_DR": "INTEREST_DEBIT",
    "BPAY": "BPAY_PAYMENT",
    "OSKO_IN": "FAST_PAYMENT_IN",
    "OSKO_OUT": "FAST_PAYMENT_OUT",
    "REV": "REVERSAL",
}

# Card transaction type -> reporting category.
CARD_CATEGORIES = {
    "PURCHASE": "CARD_PURCHASE",
    "REFUND": "CARD_REFUND",
    "CASH_ADVANCE": "CASH_ADVANCE",
    "CHARGEBACK": "CHARGEBACK",
}

# Ledger types that always credit or always debit the account, whatever the indicator says.
LEDGER_CREDIT_TYPES = ["DEP", "INT_CR", "OSKO_IN"]
LEDGER_DEBIT_TYPES = ["WDR", "FEE", "INT_DR", "OSKO_OUT"]

# Card types that credit the account; every other card type debits it.
CARD_CREDIT_TYPES = ["REFUND", "CHARGEBACK"]

UNMAPPED = "UNMAPPED"

# Age bands by inclusive upper bound in years; older falls in the last band.
AGE_BANDS = [(17, "UNDER_18"), (24, "18_24"), (34, "25_34"), (44, "35_44"), (54, "45_54"), (64, "55_64")]
OLDEST_BAND = "65_PLUS"
NO_AGE_BAND = "NOT_APPLICABLE"

# Open-ended validity intervals read their null end as this date.
END_OF_TIME = dt.date(9999, 12, 31)


def mapped(c: Column, mapping: dict[str, str], default: str = UNMAPPED) -> Column:
    """Map codes through ``mapping``; anything else, null included, becomes ``default``."""
    out = None
    for k, v in mapping.items():
        out = (F.when(c == F.lit(k), F.lit(v)) if out is None else out.when(c == F.lit(k), F.lit(v)))
    return out.otherwise(F.lit(default))


def ledger_category(txn_type: Column) -> Column:
    return mapped(txn_type, LEDGER_CATEGORIES)


def card_category(txn_type: Column) -> Column:
    return mapped(txn_type, CARD_CATEGORIES)


def ledger_signed_amount(txn_type: Column, amount: Column, dc: Column, reversal: Column) -> Column:
    """Sign a ledger amount: the type decides for known types; BPAY flips only when reversed;
    otherwise a 'D' indicator debits and anything else (null included) credits."""
    neg = -amount
    return (
        F.when(txn_type.isin(LEDGER_CREDIT_TYPES), amount)
        .when(txn_type.isin(LEDGER_DEBIT_TYPES), neg)
        .when((txn_type == F.lit("BPAY")) & ~F.coalesce(reversal, F.lit(False)), neg)
        .when(dc == F.lit("D"), neg)
        .otherwise(amount)
        .cast(MONEY)
    )


def is_pending_ledger(status: Column) -> Column:
    return status == F.lit("PENDING")


def card_posted_at(cleared_at: Column, authorized_at: Column) -> Column:
    """A card record posts at its clearing time, else at its authorization time."""
    return F.coalesce(cleared_at, authorized_at)


def activity_count(count: Column) -> Column:
    """Days without settled activity count zero transactions."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def activity_amount(net: Column) -> Column:
    """Days without settled activity move 0.00."""
    return F.coalesce(net, F.lit(0).cast(MONEY))


def card_amount(settled: Column, authorized: Column) -> Column:
    return F.coalesce(settled, authorized)


def card_signed_amount(txn_type: Column, settled: Column, authorized: Column) -> Column:
    """Settled amount, else authorized; positive for refunds and chargebacks, negative otherwise."""
    amt = card_amount(settled, authorized)
    return F.when(txn_type.isin(CARD_CREDIT_TYPES), amt).otherwise(-amt).cast(MONEY)


def card_currency(settled_ccy: Column, authorized_ccy: Column) -> Column:
    """Settlement currency, else authorization currency (chosen independently of the amount)."""
    return F.coalesce(settled_ccy, authorized_ccy)


def card_status(status: Column, cleared_at: Column) -> Column:
    """CLEARED posts; an authorization without a clearing time is pending; others pass through."""
    return (
        F.when(status == F.lit("CLEARED"), F.lit("POSTED"))
        .when((status == F.lit("AUTHORIZED")) & cleared_at.isNull(), F.lit("PENDING"))
        .otherwise(status)
    )


def card_is_pending(status: Column, cleared_at: Column) -> Column:
    return F.coalesce((status == F.lit("AUTHORIZED")) & cleared_at.isNull(), F.lit(False))


def fraud_suspected(indicator: Column) -> Column:
    """Y is true, N is false, anything else is null (not assessed)."""
    return F.when(indicator == F.lit("Y"), F.lit(True)).when(indicator == F.lit("N"), F.lit(False))


def prefixed_id(prefix: str, c: Column) -> Column:
    """Prefix a source id; a null id gives the bare prefix, like a null-skipping concat."""
    return F.concat_ws("", F.lit(prefix), c)


def defaulted_arrears(days: Column, account_status: Column) -> Column:
    """Null arrears become 0 only for OPEN accounts."""
    return F.when(days.isNull() & (account_status == F.lit("OPEN")), F.lit(0)).otherwise(days)


def is_overdrawn(available: Column) -> Column:
    return available < F.lit(0)


def is_over_limit(available: Column, limit: Column) -> Column:
    """False when not negative; true when there is no limit (null or 0); else beyond the limit.
    Exactly at the limit is not over it."""
    return (
        F.when(available >= F.lit(0), F.lit(False))
        .when(limit.isNull() | (limit == F.lit(0)), F.lit(True))
        .otherwise(available < -limit)
    )


def age_years(dob: Column, as_of: Column) -> Column:
    """Whole years from ``dob`` to ``as_of``: the year difference, less one before the birthday.
    A 29 February birthday is reached on 1 March in common years."""
    not_yet = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob))
    )
    return F.year(as_of) - F.year(dob) - not_yet.cast("int")


def age_band(age: Column) -> Column:
    out = F.when(age.isNull(), F.lit(NO_AGE_BAND))
    for upper, name in AGE_BANDS:
        out = out.when(age <= F.lit(upper), F.lit(name))
    return out.otherwise(F.lit(OLDEST_BAND))


def effective_on(start: Column, end: Column, day: Column) -> Column:
    """start <= day <= end, a null end meaning no end."""
    return (start <= day) & (day <= F.coalesce(end, F.lit(END_OF_TIME)))
