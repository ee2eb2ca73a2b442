"""Account holders and the account dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col


def is_current_relationship(end: F.Column, as_of: dt.date) -> F.Column:
    """A relationship is current while its end date is null or on or after ``as_of``; its start is ignored."""
    return end.isNull() | (end >= F.lit(as_of))


def account_parties(relationships: DataFrame, accounts: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Every relationship row with its account's and related party's attributes (cleaned inputs)."""
    acc = accounts.select(
        "account_id", c("customer_id").alias("primary_customer_id"), "account_status", "product_code", "account_type"
    )
    cust = customers.select(
        c("customer_id").alias("related_customer_id"),
        c("customer_type").alias("related_customer_type"),
        c("customer_status").alias("related_customer_status"),
    )
    rel = relationships.select(
        "relationship_id", "account_id", c("customer_id").alias("related_customer_id"), "relationship_type",
        "relationship_start_date", "relationship_end_date", "is_authorized_to_transact", "relationship_updated_at",
    )
    return (
        rel.join(acc, "account_id", "left")
        .join(cust, "related_customer_id", "left")
        .select(
            "relationship_id", "account_id", "primary_customer_id", "related_customer_id", "relationship_type",
            "relationship_start_date", "relationship_end_date", "is_authorized_to_transact",
            is_current_relationship(c("relationship_end_date"), as_of).alias("is_current_relationship"),
            "related_customer_type", "related_customer_status", "account_status", "product_code", "account_type",
            "relationship_updated_at",
        )
    )


def current_holders(relationships: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (account, role, related customer, authority) among current relationships.

    Reads the cleaned relationships directly: the holder summary uses no account or
    customer attribute, and the left joins of ``account_parties`` never drop or add
    relationship rows, so the result is the same without them.
    """
    return (
        relationships.where(is_current_relationship(c("relationship_end_date"), as_of))
        .select("account_id", "relationship_type", c("customer_id").alias("related_customer_id"), "is_authorized_to_transact")
        .distinct()
    )


def holder_summary(holders: DataFrame) -> DataFrame:
    """Per account: sorted role list with repeats, and distinct related and authorized customers.

    Both parts are pre-aggregated so no account ever gathers its raw holders in
    one task: roles are counted per (account, role) and the list is rebuilt from
    at most one entry per distinct role; customers are reduced per (account,
    customer) before they are counted.
    """
    roles = (
        holders.groupBy("account_id", "relationship_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("account_id")
        .agg(F.sort_array(F.collect_list(F.when(c("relationship_type").isNotNull(), F.struct("relationship_type", "n")))).alias("roles"))
        .select(
            "account_id",
            F.when(
                F.size("roles") > 0,
                F.array_join(F.flatten(F.transform("roles", lambda r: F.array_repeat(r["relationship_type"], r["n"].cast("int")))), ", "),
            ).alias("account_holder_type_summary"),
        )
    )
    people = (
        holders.where(c("related_customer_id").isNotNull())
        .groupBy("account_id", "related_customer_id")
        .agg(F.max(F.coalesce(c("is_authorized_to_transact"), F.lit(False))).alias("authorized"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("related_customer_count"), F.count_if(c("authorized")).alias("authorized_customer_count"))
    )
    return roles.join(people, "account_id", "left").select(
        "account_id",
        "account_holder_type_summary",
        F.coalesce(c("related_customer_count"), F.lit(0)).cast("bigint").alias("related_customer_count"),
        F.coalesce(c("authorized_customer_count"), F.lit(0)).cast("bigint").alias("authorized_customer_count"),
    )


DIM_ACCOUNT_COLUMNS = [
    "account_id", "primary_customer_id", "account_holder_type_summary", "related_customer_count",
    "authorized_customer_count", "product_code", "product_name", "product_family", "account_type",
    "currency_code", "account_status", "branch_id", "branch_name", "state_code", "region_name",
    "is_offset_eligible", "is_interest_bearing", "opened_at", "closed_at", "account_updated_at",
]


def dim_accounts(accounts: DataFrame, products: DataFrame, branches: DataFrame, holders: DataFrame) -> DataFrame:
    """Every account with product, branch and current-holder summary; no account numbers.

    Products and branches are monthly reference snapshots; Spark broadcasts them
    when their measured size is under the broadcast threshold.
    """
    prod = products.select(
        "product_code", "product_name", "product_family", c("account_type").alias("product_account_type"),
        "is_offset_eligible", "is_interest_bearing",
    )
    br = branches.select("branch_id", "branch_name", "state_code", "region_name")
    return (
        accounts.join(prod, "product_code", "left")
        .join(br, "branch_id", "left")
        .join(holders, "account_id", "left")
        .select(
            "account_id",
            c("customer_id").alias("primary_customer_id"),
            F.coalesce(c("account_holder_type_summary"), F.lit("UNMAPPED")).alias("account_holder_type_summary"),
            F.coalesce(c("related_customer_count"), F.lit(0)).cast("bigint").alias("related_customer_count"),
            F.coalesce(c("authorized_customer_count"), F.lit(0)).cast("bigint").alias("authorized_customer_count"),
            "product_code", "product_name", "product_family",
            F.coalesce(c("account_type"), c("product_account_type")).alias("account_type"),
            "currency_code", "account_status", "branch_id", "branch_name", "state_code", "region_name",
            "is_offset_eligible", "is_interest_bearing", "opened_at", "closed_at", "account_updated_at",
        )
    )
