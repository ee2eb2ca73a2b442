"""Daily balances with activity, overdraft status and the daily account snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions import rules
from tallybook.operators.latest import latest_per_key

c = F.col


def current_balances(clean_balances: DataFrame) -> DataFrame:
    """One row per (account, balance date): the snapshot created last (reruns replace earlier ones)."""
    return latest_per_key(clean_balances, ["account_id", "balance_date"], "snapshot_created_at_utc")


def account_daily_balances(clean_balances: DataFrame, accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Each end-of-day balance with that day's settled activity, overdraft flags and defaulted arrears.

    Balances drive the grain: activity on a date without a balance row is not shown.
    Activity is already aggregated to one row per (account, date), so the left join
    cannot multiply balance rows.
    """
    bal = current_balances(clean_balances)
    acc = accounts.select("account_id", "account_status", "account_type")
    act = activity.select(
        "account_id", c("posted_date").alias("snapshot_date"), "transaction_count", "net_transaction_amount"
    )
    return (
        bal.withColumnRenamed("balance_date", "snapshot_date")
        .join(acc, "account_id", "left")
        .join(act, ["account_id", "snapshot_date"], "left")
        .select(
            "account_id",
            "snapshot_date",
            "ledger_balance",
            "available_balance",
            "overdraft_limit",
            rules.defaulted_arrears(c("arrears_days"), c("account_status")).alias("arrears_days"),
            "currency_code",
            rules.activity_count(c("transaction_count")).alias("transaction_count"),
            rules.activity_amount(c("net_transaction_amount")).alias("net_transaction_amount"),
            rules.is_overdrawn(c("available_balance")).alias("is_overdrawn"),
            rules.is_over_limit(c("available_balance"), c("overdraft_limit")).alias("is_over_limit"),
            (rules.activity_count(c("transaction_count")) > 0).alias("has_transaction_activity"),
            "account_status",
            "account_type",
            "snapshot_created_at",
        )
    )


SNAPSHOT_COLUMNS = [
    "account_id", "customer_id", "snapshot_date", "ledger_balance", "available_balance", "overdraft_limit",
    "arrears_days", "currency_code", "transaction_count", "net_transaction_amount", "is_overdrawn",
    "is_over_limit", "has_transaction_activity", "account_status", "account_type", "product_code",
    "product_family", "snapshot_created_at",
]


def fact_account_daily_snapshot(daily: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Daily balances of known accounts with the account's current owner, status, type and product."""
    dim = dim_accounts.select(
        "account_id", c("primary_customer_id").alias("customer_id"), "account_status", "account_type",
        "product_code", "product_family",
    )
    return daily.drop("account_status", "account_type").join(dim, "account_id", "inner").select(*SNAPSHOT_COLUMNS)


def account_balance_history(balances: DataFrame) -> DataFrame:
    """Each account's balance on every calendar day, carried forward over gaps.

    Days run from an account's first balance to the last balance date of the whole
    table. A row's dates until the account's next balance come from one ``explode``,
    so windows hold one row per account and balance date.
    """
    rows = latest_per_key(balances.select("account_id", "balance_date", "ledger_balance", "available_balance", "overdraft_limit",
                                          "currency_code", "snapshot_created_at_utc"), ["account_id", "balance_date"], "snapshot_created_at_utc")
    last = F.lit(balances.agg(F.max("balance_date")).first()[0]).cast("date")
    following = F.lead("balance_date").over(Window.partitionBy("account_id").orderBy("balance_date"))
    days = rows.withColumn("until", F.coalesce(F.date_sub(following, 1), last)).withColumn("snapshot_date", F.explode(F.sequence("balance_date", "until")))
    carried = F.date_diff("snapshot_date", "balance_date")
    return days.select("account_id", "snapshot_date", F.col("balance_date").alias("source_date"), "ledger_balance", "available_balance", "overdraft_limit",
                       "currency_code", (carried > 0).alias("is_carried_forward"), carried.alias("days_carried"))
