"""Data-quality checks as Spark jobs.

Each ``check_*`` returns its violations (an empty result passes). The quality
report evaluates every declared check into one row per check, from one pass over
each table. Code-list checks of one table share one pass by exploding (column,
value) pairs. Reference checks pre-aggregate the child keys, so a hot key is
counted map-side and travels once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.config import ACCEPTED_VALUES, DIRECTIONS, FRESHNESS
from tallybook.functions import rules
from tallybook.functions.timezones import ntz_literal

c = F.col

# Not-null checks declared on the cleaned feeds.
CLEAN_NOT_NULL = {
    "core_customers": ["customer_id", "customer_status"],
    "core_accounts": ["account_id", "customer_id", "account_status"],
    "account_relationships": ["relationship_id", "account_id", "customer_id"],
    "core_transactions": ["transaction_id", "account_id", "amount"],
    "card_transactions": ["card_transaction_id", "account_id"],
    "daily_account_balances": ["account_id", "balance_date", "ledger_balance", "available_balance"],
    "risk_customer_flags": ["risk_flag_id", "customer_id"],
    "branch_reference": ["branch_id"],
    "product_reference": ["product_code"],
}

# Unique natural keys declared on the feeds.
UNIQUE_KEYS = {
    "core_customers": "customer_id",
    "core_accounts": "account_id",
    "account_relationships": "relationship_id",
    "core_transactions": "transaction_id",
    "card_transactions": "card_transaction_id",
    "risk_customer_flags": "risk_flag_id",
    "branch_reference": "branch_id",
    "product_reference": "product_code",
}

# Declared references: (child table, child column) -> (parent table, parent key).
REFERENCES = [
    ("core_accounts", "customer_id", "core_customers", "customer_id"),
    ("account_relationships", "account_id", "core_accounts", "account_id"),
    ("account_relationships", "customer_id", "core_customers", "customer_id"),
    ("core_transactions", "account_id", "core_accounts", "account_id"),
    ("card_transactions", "account_id", "core_accounts", "account_id"),
    ("daily_account_balances", "account_id", "core_accounts", "account_id"),
    ("risk_customer_flags", "customer_id", "core_customers", "customer_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, null_rows) for each column, from one aggregation pass."""
    agg = df.agg(*[F.count_if(c(n).isNull()).alias(n) for n in columns])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), c(n).alias("null_rows")) for n in columns])
    return agg.select(F.inline(pairs))


def check_not_null(clean: dict[str, DataFrame]) -> DataFrame:
    return _union([
        null_counts(clean[t], cols).select(F.lit(t).alias("table_name"), "column_name", "null_rows")
        for t, cols in CLEAN_NOT_NULL.items()
    ])


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """(key_value, row_count) for every non-null value held by more than one row."""
    return (
        df.where(c(column).isNotNull())
        .groupBy(c(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(c("row_count") > 1)
    )


def check_unique(clean: dict[str, DataFrame]) -> DataFrame:
    return _union([
        repeated_values(clean[t], k).select(F.lit(t).alias("table_name"), F.lit(k).alias("column_name"),
                                            c("key_value").cast("string").alias("key_value"), "row_count")
        for t, k in UNIQUE_KEYS.items()
    ])


def _values_by_table() -> dict[str, dict[str, list[str]]]:
    out: dict[str, dict[str, list[str]]] = {}
    for (t, col), values in ACCEPTED_VALUES.items():
        out.setdefault(t, {})[col] = values
    return out


def bad_values(df: DataFrame, lists: dict[str, list[str]]) -> DataFrame:
    """(column_name, bad_value, row_count) for non-null values outside each column's list, in one pass."""
    pairs = F.array(*[
        F.when(c(n).isNotNull() & ~c(n).isin(vals), F.struct(F.lit(n).alias("column_name"), c(n).cast("string").alias("bad_value")))
        for n, vals in lists.items()
    ])
    return (
        df.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
        .groupBy("p.column_name", "p.bad_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_accepted_values(clean: dict[str, DataFrame]) -> DataFrame:
    return _union([
        bad_values(clean[t], lists).select(F.lit(t).alias("table_name"), "column_name", "bad_value", "row_count")
        for t, lists in _values_by_table().items()
    ])


def orphans(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """(missing_key, orphan_rows) for non-null child keys with no parent row."""
    counted = (
        child.where(c(column).isNotNull())
        .groupBy(c(column).alias("missing_key"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    keys = parent.select(c(key).alias("missing_key")).where(c("missing_key").isNotNull()).distinct()
    return counted.join(keys, "missing_key", "left_anti")


def check_references(clean: dict[str, DataFrame]) -> DataFrame:
    return _union([
        orphans(clean[ct], cc, clean[pt], pk).select(
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"), "missing_key", "orphan_rows")
        for ct, cc, pt, pk in REFERENCES
    ])


def check_grain(clean_balances: DataFrame) -> DataFrame:
    """(account, date) pairs occurring more than once, with the number of distinct snapshots among them."""
    return (
        clean_balances.groupBy("account_id", "balance_date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("snapshot_created_at_utc").alias("distinct_snapshots"))
        .where(c("row_count") > 1)
    )


def check_amounts(clean_ledger: DataFrame) -> DataFrame:
    """Ledger rows whose source amount is null or negative, before signing."""
    return clean_ledger.where(c("amount").isNull() | (c("amount") < 0)).select(
        "transaction_id", c("ingested_at_utc").alias("ingested_at"), "amount")


def check_status(fact: DataFrame) -> DataFrame:
    """Fact rows neither posted nor pending; a null test passes."""
    return fact.where((c("transaction_status") != F.lit("POSTED")) & ~c("is_pending")).select(
        "transaction_id", "transaction_status", "is_pending")


def source_freshness(spark: SparkSession, raw: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """pass / warn / error per feed from the age of its newest load time against its service limits."""
    parts = []
    for name, (col, warn, error) in FRESHNESS.items():
        newest = raw[name].agg(F.max(col).alias("max_loaded_at"))
        age = F.timestamp_diff("SECOND", c("max_loaded_at"), ntz_literal(now))
        parts.append(newest.select(
            F.lit(name).alias("table_name"),
            "max_loaded_at",
            age.alias("age_seconds"),
            F.when(c("max_loaded_at").isNull(), F.lit("error"))
            .when(age > error, F.lit("error"))
            .when(age > warn, F.lit("warn"))
            .otherwise(F.lit("pass")).alias("status"),
        ))
    return _union(parts)


# ---- the declared check set, evaluated into one report -----------------------------------------

class Check(NamedTuple):
    """One declared check. ``parent`` is the model and key that a relationship points to, ``values`` an accepted list."""

    model: str
    check: str
    columns: str
    parent: tuple[str, str] | None = None
    values: tuple[str, ...] = ()


def _not_null(model: str, columns: list[str]) -> list[Check]:
    return [Check(model, "not_null", n) for n in columns]


def _unique(model: str, key: str) -> list[Check]:
    return [Check(model, "unique", key)]


def _reference(model: str, column: str, parent: str, key: str) -> list[Check]:
    return [Check(model, "relationships", column, (parent, key))]


def _found(check: Check) -> Column:
    """The value that ``check`` is about in this row; null where the row has nothing to report."""
    first, *_ = names = check.columns.split(",")
    if check.check == "accepted_values":
        return F.when(~c(first).isin(*check.values), c(first).cast("string"))
    if check.check in ("unique", "relationships"):
        return c(first).cast("string")
    if check.check == "unique_grain":
        return F.concat_ws(",", *[F.coalesce(c(n).cast("string"), F.lit("\0")) for n in names])
    fails = {"not_null": c(first).isNull(), "non_negative": c(first).isNull() | (c(first) < 0),
             "posted_or_pending": (c("transaction_status") != F.lit("POSTED")) & ~c("is_pending")}[check.check]
    return F.when(fails, F.lit(""))


def declared_checks(m) -> list[tuple[DataFrame, list[Check]]]:
    """Every table of the report with its checks. Cleaning passes each feed's rows and keys on
    unchanged, so the checks of a raw feed are evaluated on its cleaned form."""
    clean = {
        "core_customers": ("clean_customers", m.clean_customers),
        "core_accounts": ("clean_accounts", m.clean_accounts),
        "account_relationships": ("clean_relationships", m.clean_relationships),
        "core_transactions": ("clean_ledger_transactions", m.clean_ledger_transactions),
        "card_transactions": ("clean_card_transactions", m.clean_card_transactions),
        "daily_account_balances": ("clean_balances", m.clean_balances),
        "risk_customer_flags": ("clean_risk_flags", m.clean_risk_flags),
        "branch_reference": ("clean_branches", m.clean_branches),
        "product_reference": ("clean_products", m.clean_products),
    }
    out = []
    for feed, (model, df) in clean.items():
        key = UNIQUE_KEYS.get(feed)
        checks = _not_null(feed, [key] if key else ["account_id", "balance_date"]) + _not_null(model, CLEAN_NOT_NULL[feed])
        checks += _unique(feed, key) + _unique(model, key) if key else []
        checks += [Check(model, "accepted_values", n, values=tuple(v)) for n, v in _values_by_table().get(feed, {}).items()]
        checks += [x for child, column, parent, k in REFERENCES if child == feed for x in _reference(model, column, clean[parent][0], k)]
        checks += [Check(model, "non_negative", "amount")] if feed == "core_transactions" else []
        out.append((df, checks))
    grain = lambda model, key: [*_not_null(model, [key, "snapshot_date"]), Check(model, "unique_grain", f"{key},snapshot_date")]
    return out + [
        (m.account_parties, _not_null("account_parties", ["relationship_id"]) + _unique("account_parties", "relationship_id")),
        (m.transactions_normalized, _not_null("transactions_normalized", ["transaction_id", "signed_amount"])
         + _unique("transactions_normalized", "transaction_id") + _reference("transactions_normalized", "account_id", "clean_accounts", "account_id")),
        (m.account_daily_balances, _not_null("account_daily_balances", ["account_id", "snapshot_date"])),
        (m.dim_customers, _not_null("dim_customers", ["customer_id"]) + _unique("dim_customers", "customer_id")),
        (m.dim_accounts, _not_null("dim_accounts", ["account_id"]) + _unique("dim_accounts", "account_id")
         + _reference("dim_accounts", "primary_customer_id", "dim_customers", "customer_id")),
        (m.fact_transactions, _not_null("fact_transactions", ["transaction_id", "signed_amount"]) + _unique("fact_transactions", "transaction_id")
         + _reference("fact_transactions", "account_id", "dim_accounts", "account_id")
         + [Check("fact_transactions", "posted_or_pending", "transaction_status,is_pending")]),
        (m.fact_account_daily_snapshot, grain("fact_account_daily_snapshot", "account_id")
         + _reference("fact_account_daily_snapshot", "account_id", "dim_accounts", "account_id")),
        (m.customer_risk_profile, grain("customer_risk_profile", "customer_id")
         + _reference("customer_risk_profile", "customer_id", "dim_customers", "customer_id")),
    ]


def evaluate(spark: SparkSession, tables: list[tuple[DataFrame, list[Check]]]) -> DataFrame:
    """One row per check: model, check, columns, failures and status. Each table is read once.

    A row gives a pair of key set and value for each check that it has something to
    report to. The checks that share a key set are a unique key and the relationships that
    point to it, so values without a parent show when the pairs are counted by
    value. That is one aggregate for all checks, and equal pairs are counted before they are shuffled.
    """
    sets: dict[tuple, int] = {}  # key set -> its number
    slots: dict[tuple, tuple[int, int]] = {}  # what a check looks for -> its key set and its place there; same for a raw feed and its cleaned form
    taken: dict[int, int] = {}
    pairs, declared = [], []
    owners = {(x.model, x.columns): (i, x.check, x.columns) for i, (_, some) in enumerate(tables) for x in some if x.check == "unique"}
    for i, (_, some) in enumerate(tables):
        for x in some:
            if x.check != "relationships" and (i, x.check, x.columns) not in slots:
                slots[i, x.check, x.columns] = sets.setdefault((i, x.check, x.columns), len(sets)), 0
    for i, (df, some) in enumerate(tables):
        entries = {}
        for x in some:
            this = (i, x.check, x.columns)
            if this not in slots:
                keys = sets[owners[x.parent]]
                taken[keys] = taken.get(keys, 0) + 1
                slots[this] = keys, taken[keys]
            keys, slot = slots[this]
            entries[this] = F.struct(F.lit(keys).alias("keys"), F.lit(slot).alias("slot"), _found(x).alias("value"))
            declared.append((keys, slot, x.model, x.check, x.columns))
        pairs.append(df.select(F.inline(F.array(*entries.values()))).where("value IS NOT NULL"))
    places = range(1 + max(taken.values(), default=0))
    met = _union(pairs).groupBy("keys", "value").agg(*[F.count_if(c("slot") == k).alias(f"n{k}") for k in places])
    totals = met.groupBy("keys").agg(F.array(*[F.struct(
        F.lit(k).alias("slot"), F.sum(f"n{k}").alias("rows"), F.count_if(c(f"n{k}") > 0).alias("values"), F.count_if(c(f"n{k}") > 1).alias("repeated"),
        F.sum(F.when(c("n0") == 0, c(f"n{k}")).otherwise(0)).alias("orphans")) for k in places]).alias("found")).select("keys", F.inline("found"))
    checks = spark.createDataFrame(declared, "keys int, slot int, model string, check string, columns string")
    failures = (F.when(c("check").isin("unique", "unique_grain"), c("repeated")).when(c("check") == "accepted_values", c("values"))
                .when(c("check") == "relationships", c("orphans")).otherwise(c("rows")))
    return (checks.join(totals, ["keys", "slot"], "left").select("model", "check", "columns", F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"))
            .withColumn("status", F.when(c("failures") == 0, "pass").otherwise("fail")))


def quality_report(spark: SparkSession, m) -> DataFrame:
    """Evaluate the declared checks on raw feeds, cleaned feeds and models: one row per check.

    ``m`` is a ``Models`` instance (or any object exposing the same model names);
    the marts it exposes may be stored tables.
    """
    return evaluate(spark, declared_checks(m))


# ---- quarantine ---------------------------------------------------------------------------------

LEDGER_TYPES = ACCEPTED_VALUES[("core_transactions", "transaction_type")]
LEDGER_STATUSES = ACCEPTED_VALUES[("core_transactions", "transaction_status")]


def ledger_rejection_reason(raw_ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw ledger rows with ``reason``: the first validation rule broken, or null when none.

    Account existence is looked up through a distinct set of account ids, which is
    at most one row per account, so the left join never multiplies ledger rows.
    """
    known = accounts.select(c("account_id").alias("__known")).where(c("__known").isNotNull()).distinct()
    t, d, s = (F.upper(F.trim(c(n))) for n in ("transaction_type", "debit_credit_indicator", "transaction_status"))
    reason = (
        F.when(c("__known").isNull(), F.lit("orphan_account"))
        .when(c("amount").isNull() | (c("amount") < 0), F.lit("bad_amount"))
        .when(t.isNull() | ~t.isin(LEDGER_TYPES), F.lit("unknown_type"))
        .when(d.isNull() | ~d.isin(DIRECTIONS), F.lit("unknown_direction"))
        .when(s.isNull() | ~s.isin(LEDGER_STATUSES), F.lit("unknown_status"))
    )
    joined = raw_ledger.join(known, raw_ledger["account_id"] == known["__known"], "left")
    return joined.select(*raw_ledger.columns, reason.alias("reason"))


# The column that says when a feed's row was loaded or last changed.
LOAD_TIMES = {"core_transactions": "ingested_at", "card_transactions": "ingested_at", "daily_account_balances": "snapshot_created_at"}


def check_specifications(feeds: dict[str, DataFrame], ledger_normalized: DataFrame, card_normalized: DataFrame) -> DataFrame:
    """Load times present, known codes mapped and merchant category codes kept as text: one row per check with rows checked and failures."""
    def check(df, table, column, name, failed, among=None):
        among = F.lit(True) if among is None else among
        return df.agg(F.count_if(among).alias("rows_checked"), F.count_if(among & failed).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(name).alias("check_name"), "rows_checked", "failures")

    out = [check(df, table, column, "load_time_present", F.col(column).isNull())
           for table, df in feeds.items() for column in [LOAD_TIMES.get(table, "updated_at")]]
    unmapped = F.coalesce(F.col("transaction_category"), F.lit(rules.UNMAPPED)) == rules.UNMAPPED
    for table, df, codes in (("ledger_normalized", ledger_normalized, rules.LEDGER_CATEGORIES), ("card_normalized", card_normalized, rules.CARD_CATEGORIES)):
        out.append(check(df, table, "transaction_category", "category_mapped", unmapped, F.coalesce(F.col("source_transaction_type").isin(*codes), F.lit(False))))
    code = F.col("merchant_category_code")
    out.append(check(feeds["card_transactions"], "card_transactions", "merchant_category_code", "text_code", ~code.rlike(r"\A[0-9]{4}\z"), code.isNotNull()))
    return reduce(DataFrame.unionByName, out)
