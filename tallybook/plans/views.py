"""Expose the cleaned feeds and intermediate models to SQL users under their model names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW_NAMES = [
    "clean_customers", "clean_accounts", "clean_relationships", "clean_ledger_transactions", "clean_card_transactions",
    "clean_balances", "clean_risk_flags", "clean_branches", "clean_products",
    "account_parties", "transactions_normalized", "account_daily_balances",
]


def register_views(spark: SparkSession, m) -> list[str]:
    """Register each model of ``m`` (a ``Models``) as a temporary view named after it."""
    for name in VIEW_NAMES:
        getattr(m, name).createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of every registered view, through Spark SQL."""
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))
