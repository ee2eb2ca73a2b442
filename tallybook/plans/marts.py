"""Full rebuild of the five marts, stored as complete replacements.

Dimensions are stored first and read back, so the facts that join them read
the stored version and the dimension plans are not recomputed per fact. The two
facts and the risk profile are laid out by their business date.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallybook.config import FORBIDDEN_MART_COLUMNS, MART_NAMES
from tallybook.plans import balances, risk, transactions
from tallybook.plans.accounts import DIM_ACCOUNT_COLUMNS
from tallybook.plans.customers import DIM_CUSTOMER_COLUMNS, restricted_customer_suppression, surrogate_key
from tallybook.plans.models import Models
from tallybook.sources.sinks import publish, read_stored

MART_LAYOUT = {
    "dim_customers": (None, DIM_CUSTOMER_COLUMNS),
    "dim_accounts": (None, DIM_ACCOUNT_COLUMNS),
    "fact_transactions": ("posted_date", transactions.FACT_COLUMNS),
    "fact_account_daily_snapshot": ("snapshot_date", balances.SNAPSHOT_COLUMNS),
    "customer_risk_profile": ("snapshot_date", risk.PROFILE_COLUMNS),
}


def store_mart(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Store one mart under ``root/name`` (replacing it) and return the stored table."""
    part, cols = MART_LAYOUT[name]
    path = os.path.join(root, name)
    rows = df.select(*cols)
    publish(rows, path, part)
    return read_stored(spark, path, rows.schema)


def build_marts(spark: SparkSession, m: Models, root: str) -> dict[str, DataFrame]:
    """Build and store all five marts under ``root``; returns the stored tables by name.

    Known accounts' activity comes from the stored fact, so transactions are normalized once.
    """
    out: dict[str, DataFrame] = {}
    out["dim_customers"] = store_mart(spark, m.dim_customers, root, "dim_customers")
    out["dim_accounts"] = store_mart(spark, m.dim_accounts, root, "dim_accounts")
    fact = transactions.fact_transactions(m.transactions_normalized, out["dim_accounts"])
    out["fact_transactions"] = store_mart(spark, fact, root, "fact_transactions")
    daily = balances.account_daily_balances(m.clean_balances, m.clean_accounts, transactions.daily_activity(out["fact_transactions"]))
    snap = balances.fact_account_daily_snapshot(daily, out["dim_accounts"])
    out["fact_account_daily_snapshot"] = store_mart(spark, snap, root, "fact_account_daily_snapshot")
    profile = risk.customer_risk_profile(out["dim_customers"], out["fact_account_daily_snapshot"], m.current_flags)
    out["customer_risk_profile"] = store_mart(spark, profile, root, "customer_risk_profile")
    return out


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """One row per mart with its stored row count."""
    parts = [marts[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart_name"), "row_count")
             for n in MART_NAMES]
    return reduce(DataFrame.unionByName, parts)


def mart_privacy_audit(spark: SparkSession, marts: dict[str, DataFrame]) -> DataFrame:
    """(mart, column) pairs where a mart carries a forbidden personal or sensitive column.

    Works on the stored schemas only; no data is read.
    """
    forbidden = {c.lower() for c in FORBIDDEN_MART_COLUMNS}
    rows = [(name, col) for name, df in marts.items() for col in df.columns if col.lower() in forbidden]
    return spark.createDataFrame(rows, "mart_name string, column_name string")


CUSTOMER_COLUMN = {"dim_accounts": "primary_customer_id"}


def deidentify_marts(spark: SparkSession, marts: dict[str, DataFrame], salt: str, root: str) -> dict[str, DataFrame]:
    """Store copies of the marts under ``root`` with ``customer_key`` in place of customer ids; returns the stored copies.

    The customer dimension withholds what a privacy restriction covers. The marts'
    files already hold few dates each, so their rows are copied without a shuffle.
    """
    out = {}
    for name, mart in marts.items():
        own = CUSTOMER_COLUMN.get(name, "customer_id")
        rows = restricted_customer_suppression(mart) if name == "dim_customers" else mart
        rows = rows.select(*[surrogate_key(F.col(x), salt).alias("customer_key") if x == own else F.col(x) for x in rows.columns])
        path = os.path.join(root, name)
        date = MART_LAYOUT[name][0]
        rows.write.mode("overwrite").partitionBy(*[date] if date else []).parquet(path)
        out[name] = read_stored(spark, path, rows.schema)
    return out


def text_contents(tables: dict[str, DataFrame], ids: DataFrame, customers: DataFrame | None = None) -> dict[str, Row]:
    """What the text columns of ``tables`` hold, by ``table.column`` and from one scan of each table.

    ``ids_found`` counts the distinct values that are in ``ids``, which has one column. Only values between the smallest
    and greatest id are looked up, so most columns drop out during the scan. Given the stored ``customers``, the
    result also has the rows and distinct values of each ``customer_key``, and its rows of unknown and of restricted customers.
    """
    ids = ids.toDF("value").where("value IS NOT NULL")
    least, greatest = ids.agg(F.min("value"), F.max("value")).first()
    marks = ids.select("value", F.lit(True).alias("is_id"), F.lit(None).cast("boolean").alias("restricted"))
    if customers is not None:
        marks = marks.unionByName(customers.select(F.col("customer_key").alias("value"), F.lit(None).cast("boolean").alias("is_id"), F.col("privacy_restricted").alias("restricted")))
    marks = marks.groupBy("value").agg(F.bool_or("is_id").alias("is_id"), F.bool_or("restricted").alias("restricted"))
    found = []
    for name, df in tables.items():
        texts = F.array(*[F.struct(F.lit(f"{name}.{x}").alias("place"), F.col(x).alias("value")) for x, kind in df.dtypes if kind == "string"])
        counted = F.lit(customers is not None) & (F.col("place") == f"{name}.customer_key")
        found.append(df.select(F.inline(texts)).where(counted | F.col("value").between(F.lit(least), F.lit(greatest))))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    values = reduce(DataFrame.unionByName, found).groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    contents = values.join(marks, "value", "left").groupBy("place").agg(
        F.count("is_id").alias("ids_found"), F.sum("n").alias("row_count"), F.count("value").alias("value_count"),
        total(F.col("restricted").isNull()).alias("unlinked_row_count"), total(F.col("restricted")).alias("restricted_row_count"))
    return {r.place: r for r in contents.collect()}


def columns_with_ids(tables: dict[str, DataFrame], ids: DataFrame, contents: dict[str, Row] | None = None) -> list[str]:
    """``table.column`` of every text column that holds a value of ``ids``; ``contents`` are the tables' text contents, if known."""
    contents = text_contents(tables, ids) if contents is None else contents
    return sorted(place for place, r in contents.items() if r.ids_found)


def deidentified_counts(spark: SparkSession, contents: dict[str, Row]) -> DataFrame:
    """Per copied mart: rows, customers, rows whose customer the dimension lacks, and rows of restricted customers."""
    counts = ["row_count", "value_count", "unlinked_row_count", "restricted_row_count"]
    rows = [(name, *[contents[place][x] if (place := f"{name}.customer_key") in contents else 0 for x in counts]) for name in MART_NAMES]
    return spark.createDataFrame(rows, "mart_name string, row_count bigint, customer_count bigint, unlinked_row_count bigint, restricted_row_count bigint")
