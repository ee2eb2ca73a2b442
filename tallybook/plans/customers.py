"""Customer dimension and current risk markers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions import rules
from tallybook.operators.latest import latest_per_key

c = F.col


def current_flags(clean_flags: DataFrame) -> DataFrame:
    """Each flag's latest event (greatest update time): late clearances replace earlier active events."""
    return latest_per_key(clean_flags, ["risk_flag_id"], "updated_at_utc")


def current_risk_flags(clean_flags: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers with a flag that is ACTIVE and in effect on ``as_of``, with privacy and KYC markers."""
    d = F.lit(as_of)
    cols = ["risk_flag_id", "customer_id", "flag_type", "flag_status", "flag_start_date", "flag_end_date", "updated_at_utc"]
    live = current_flags(clean_flags.select(*cols)).where(
        (c("flag_status") == F.lit("ACTIVE")) & rules.effective_on(c("flag_start_date"), c("flag_end_date"), d)
    )
    return live.groupBy("customer_id").agg(
        F.lit(True).alias("has_active_risk_flag"),
        F.bool_or(c("flag_type") == F.lit("PRIVACY_RESTRICTED")).alias("privacy_restricted"),
        F.bool_or(c("flag_type") == F.lit("KYC_EXPIRED")).alias("kyc_expired"),
    )


DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_type", "age_band", "tax_residency_country", "residency_status", "customer_status",
    "privacy_opt_out", "has_active_risk_flag", "privacy_restricted", "kyc_expired", "customer_created_at",
    "customer_updated_at", "customer_closed_at",
]


def dim_customers(customers: DataFrame, risk: DataFrame, as_of: dt.date) -> DataFrame:
    """One privacy-safe row per customer: age band instead of birth date, current risk markers."""
    age = rules.age_years(c("date_of_birth"), F.lit(as_of))
    return customers.join(risk, "customer_id", "left").select(
        "customer_id",
        "customer_type",
        rules.age_band(age).alias("age_band"),
        "tax_residency_country",
        "residency_status",
        "customer_status",
        "privacy_opt_out",
        F.coalesce(c("has_active_risk_flag"), F.lit(False)).alias("has_active_risk_flag"),
        F.coalesce(c("privacy_restricted"), F.lit(False)).alias("privacy_restricted"),
        F.coalesce(c("kyc_expired"), F.lit(False)).alias("kyc_expired"),
        "customer_created_at",
        "customer_updated_at",
        "customer_closed_at",
    )


def restricted_customer_suppression(dim: DataFrame) -> DataFrame:
    """Withhold age band, tax residency and residency for customers under a privacy restriction."""
    hide = c("privacy_restricted")
    out = {
        n: F.when(hide, F.lit(None).cast("string")).otherwise(c(n)).alias(n)
        for n in ("age_band", "tax_residency_country", "residency_status")
    }
    return dim.select(*[out.get(n, c(n)) for n in DIM_CUSTOMER_COLUMNS])


def surrogate_key(customer_id: Column, salt: str) -> Column:
    """A salted SHA-256 key: stable for a salt, not derivable without it. Null ids have none."""
    return F.when(customer_id.isNotNull(), F.concat(F.lit("CK"), F.sha2(F.concat_ws("\u001f", F.lit(salt), customer_id, F.lit(salt)), 256)))


def customer_surrogate_keys(customers: DataFrame, salt: str) -> DataFrame:
    """The surrogate key of every distinct customer id."""
    return customers.where(c("customer_id").isNotNull()).select("customer_id").distinct().select(
        "customer_id", surrogate_key(c("customer_id"), salt).alias("customer_key"))
