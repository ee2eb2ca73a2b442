"""Date-effective customer risk profile: every customer on every snapshot date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import rules

c = F.col

# Flag type -> profile column.
RISK_MARKERS = {
    "AML_REVIEW": "aml_review_required",
    "KYC_EXPIRED": "kyc_expired",
    "SANCTIONS_HIT": "sanctions_screening_hit",
    "FINANCIAL_HARDSHIP": "hardship_active",
    "VULNERABLE_CUSTOMER": "vulnerable_customer",
    "PRIVACY_RESTRICTED": "privacy_restricted",
}

PROFILE_COLUMNS = [
    "customer_id", "snapshot_date", "customer_type", "customer_status", "privacy_opt_out",
    *RISK_MARKERS.values(), "has_any_active_risk_flag", "latest_risk_flag_updated_at",
]


def snapshot_dates(snapshot: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates (gaps not filled), gathered as a small sorted list.

    The list is bounded by the number of calendar days covered, not by data volume;
    it is aggregated on the executors and only the distinct dates reach the driver.
    """
    return sorted(r[0] for r in snapshot.select("snapshot_date").where(c("snapshot_date").isNotNull()).distinct().collect())


def flag_days(flags: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per (customer, date), the markers of the flags covering that date, pre-aggregated.

    Each flag expands only to the spine dates inside its validity interval, so the
    interval join becomes an equi-join on (customer, date) against at most one row
    per key, whatever the number of flags a customer carries.
    """
    spine = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    covered = F.filter(spine, lambda d: rules.effective_on(c("flag_start_date"), c("flag_end_date"), d))
    active = c("flag_status") == F.lit("ACTIVE")
    return (
        flags.select("customer_id", "flag_type", "flag_status", "risk_flag_updated_at", F.explode(covered).alias("snapshot_date"))
        .groupBy("customer_id", "snapshot_date")
        .agg(
            *[F.bool_or(active & (c("flag_type") == F.lit(t))).alias(name) for t, name in RISK_MARKERS.items()],
            F.bool_or(active).alias("has_any_active_risk_flag"),
            F.max("risk_flag_updated_at").alias("latest_risk_flag_updated_at"),
        )
    )


def customer_risk_profile(dim_customers: DataFrame, snapshot: DataFrame, flags: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Risk and care markers for every customer on every distinct snapshot date.

    ``flags`` are the current flag events (one per flag id), cleaned. Customers meet
    their marked dates in one row each, and are spread over the dates last, so the
    product of customers and dates is never shuffled. History uses today's
    attributes: a flag cleared since reads false on all its past dates.
    """
    if dates is None:
        dates = snapshot_dates(snapshot)
    spine = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    bools = [*RISK_MARKERS.values(), "has_any_active_risk_flag"]
    marks = flag_days(flags, dates).groupBy("customer_id").agg(F.map_from_entries(
        F.collect_list(F.struct("snapshot_date", F.struct(*bools, "latest_risk_flag_updated_at")))).alias("marks"))
    attributes = ["customer_id", "customer_type", "customer_status", "privacy_opt_out"]
    rows = (dim_customers.select(*attributes).join(marks, "customer_id", "left").withColumn("snapshot_date", F.explode(spine))
            .withColumn("mark", F.try_element_at("marks", "snapshot_date")))
    return rows.select("customer_id", "snapshot_date", *attributes[1:], *[F.coalesce(c(f"mark.{b}"), F.lit(False)).alias(b) for b in bools],
                       c("mark.latest_risk_flag_updated_at").alias("latest_risk_flag_updated_at"))


def account_risk_profile(snapshot: DataFrame, relationships: DataFrame, customers: DataFrame, flags: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Risk and care markers of every account on every snapshot date, through its owner and all related customers.

    A relationship connects its customer up to its end date, whatever its role or
    start. Only flagged customers have rows to join on the date; flags of unknown
    customers don't count, though such customers do.
    """
    always = F.lit(dt.date(9999, 12, 31))
    owners = snapshot.select("account_id", "customer_id").distinct().withColumn("until", always)
    related = relationships.select("account_id", "customer_id", F.coalesce("relationship_end_date", always).alias("until"))
    connected = owners.unionByName(related).where("customer_id IS NOT NULL").groupBy("account_id", "customer_id").agg(F.max("until").alias("until")).alias("k")
    marks = flag_days(flags, dates).join(customers.select("customer_id"), "customer_id", "left_semi").alias("f")
    s = snapshot.select("account_id", "snapshot_date").alias("s")
    rows = (s.join(connected, (c("s.account_id") == c("k.account_id")) & (c("s.snapshot_date") <= c("k.until")), "left")
            .join(marks, (c("k.customer_id") == c("f.customer_id")) & (c("s.snapshot_date") == c("f.snapshot_date")), "left"))
    bools = [*RISK_MARKERS.values(), "has_any_active_risk_flag"]
    return rows.groupBy("s.account_id", "s.snapshot_date").agg(
        *[F.coalesce(F.bool_or(b), F.lit(False)).alias(b) for b in bools],
        F.count("k.customer_id").alias("connected_customer_count"), F.count_if("has_any_active_risk_flag").alias("flagged_customer_count"))
