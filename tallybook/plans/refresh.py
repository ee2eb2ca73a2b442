"""Bring stored marts up to date with later loads, date by date, and report what changed.

Only business dates that a later load can touch are worked out again. Those that
then differ from the stored mart are replaced; all others stay as they are.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.config import DEFAULT_TZ
from tallybook.functions.timezones import ntz_literal
from tallybook.plans import balances, cleaning, customers, risk, transactions
from tallybook.plans.incremental import drop_partitions
from tallybook.plans.marts import MART_LAYOUT, store_mart
from tallybook.plans.models import Models
from tallybook.sources.feeds import row_digest
from tallybook.sources.schemas import FEED_SCHEMAS
from tallybook.sources.sinks import read_stored
from tallybook.storage import stored

#: The load time of each feed that arrives in increments.
LOADED_AT = {"core_transactions": "ingested_at", "card_transactions": "ingested_at",
             "daily_account_balances": "snapshot_created_at", "risk_customer_flags": "updated_at"}

c = F.col


def store_as_of(spark: SparkSession, raw: dict[str, DataFrame], cutoff: dt.datetime, root: str, tz: str = DEFAULT_TZ, as_of: dt.date | None = None) -> None:
    """Store the three dated marts under ``root`` as built from what was loaded up to ``cutoff``.

    Known accounts' activity comes from the stored fact, so transactions are reduced to their current versions once.
    """
    t = ntz_literal(cutoff)
    m = Models(raw | {feed: raw[feed].where(c(at) <= t) for feed, at in LOADED_AT.items()}, as_of or Models(raw).as_of, tz)
    fact = store_mart(spark, m.fact_transactions, root, "fact_transactions")
    daily = balances.account_daily_balances(m.clean_balances, m.clean_accounts, transactions.daily_activity(fact))
    snapshot = store_mart(spark, balances.fact_account_daily_snapshot(daily, m.dim_accounts), root, "fact_account_daily_snapshot")
    store_mart(spark, risk.customer_risk_profile(m.dim_customers, snapshot, m.current_flags), root, "customer_risk_profile")


def refresh_marts(spark: SparkSession, raw: dict[str, DataFrame], cutoff: dt.datetime, root: str, tz: str = DEFAULT_TZ, as_of: dt.date | None = None) -> DataFrame:
    """Apply all loads after ``cutoff`` to the marts under ``root``; one row per mart and business date that changed.

    Dates are replaced in place. After an interrupted refresh, run ``store_as_of`` again first.
    """
    t = ntz_literal(cutoff)
    later = {feed: raw[feed].where((c(at) > t) | c(at).isNull()) for feed, at in LOADED_AT.items()}
    m = Models(raw, as_of, tz)

    changed = _changed_transactions(raw, later, tz)
    newest = stored(transactions.fact_transactions(changed, m.dim_accounts), "changed-facts")
    reports = [_replace_transactions(spark, root, changed.select("source_system", "source_transaction_id"), newest)]

    # Known accounts' activity is in the stored fact, of which only the touched dates are read.
    touched = _days(reports[0].select("business_date").union(later["daily_account_balances"].select("balance_date")))
    activity = transactions.daily_activity(_on(dated_mart(spark, root, "fact_transactions"), "posted_date", touched))
    daily = balances.account_daily_balances(_on(m.clean_balances, "balance_date", touched), m.clean_accounts, activity)
    dates_before = set(risk.snapshot_dates(dated_mart(spark, root, "fact_account_daily_snapshot")))
    reports.append(_replace(spark, root, "fact_account_daily_snapshot", balances.fact_account_daily_snapshot(daily, m.dim_accounts), touched))

    rows_after = {r.business_date: r.rows_after for r in reports[1].where("business_date IS NOT NULL").collect()}
    dates = sorted(d for d in dates_before | set(rows_after) if rows_after.get(d, 1) > 0)
    flag_ids = later["risk_customer_flags"].select("risk_flag_id").distinct()
    versions = raw["risk_customer_flags"].join(flag_ids, "risk_flag_id", "left_semi")
    current = [customers.current_flags(cleaning.clean_risk_flags(v, tz)) for v in (versions.where(c("updated_at") <= t), versions)]
    flagged = set(risk.snapshot_dates(risk.flag_days(current[0].unionByName(current[1]), dates)))
    again = sorted(flagged | (set(dates) ^ dates_before))
    touched = _days(spark.createDataFrame([(d,) for d in again], "snapshot_date date"))
    profile = risk.customer_risk_profile(m.dim_customers, daily, m.current_flags, [d for d in again if d in set(dates)])
    reports.append(_replace(spark, root, "customer_risk_profile", profile, touched))
    return reduce(DataFrame.unionByName, reports)


def dated_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored mart, with the columns and types that the model graph gives it, also where it has no rows."""
    no_rows = {feed: spark.createDataFrame([], schema) for feed, schema in FEED_SCHEMAS.items()}
    built = getattr(Models(no_rows, dt.date(1970, 1, 1)), name).select(*MART_LAYOUT[name][1])
    return read_stored(spark, os.path.join(root, name), built.schema)


def _changed_transactions(raw: dict[str, DataFrame], later: dict[str, DataFrame], tz: str) -> DataFrame:
    """The current version of every transaction that has ``later`` rows, stored.

    It is the newest of these rows. Only a row without a load time is older than any other, so where
    one comes out as the newest, earlier loads are searched as well.
    """
    def current(ledger: DataFrame, cards: DataFrame) -> DataFrame:
        rows = transactions.transactions_normalized(cleaning.clean_ledger_transactions(ledger, tz), cleaning.clean_card_transactions(cards, tz))
        return stored(rows.where("source_transaction_id IS NOT NULL"), "changed-transactions")

    changed = current(later["core_transactions"], later["card_transactions"])
    if changed.where("ingested_at IS NULL").isEmpty():
        return changed
    return current(_of_ids(raw["core_transactions"], "transaction_id", changed, transactions.LEDGER_SYSTEM),
                   _of_ids(raw["card_transactions"], "card_transaction_id", changed, transactions.CARD_SYSTEM))


def _of_ids(raw: DataFrame, key: str, ids: DataFrame, system: str) -> DataFrame:
    return raw.join(ids.where(c("source_system") == system).select(c("source_transaction_id").alias(key)), key, "left_semi")


def _days(dates: DataFrame) -> list[int | None]:
    """The distinct days in the only column of ``dates``, counted from 1970: no more than the calendar has."""
    return [r[0] for r in dates.toDF("day").select(F.unix_date("day")).distinct().collect()]


def _on(df: DataFrame, date: str, days: list[int | None]) -> DataFrame:
    """The rows of ``df`` on ``days``. A stored mart's other dates aren't read."""
    known = F.unix_date(date).isin([d for d in days if d is not None])
    return df.where(known | c(date).isNull() if None in days else known)


def _replace_transactions(spark: SparkSession, root: str, ids: DataFrame, newest: DataFrame) -> DataFrame:
    """Replace the stored transactions ``ids`` by the ``newest``, on dates where that makes a difference; returns the report of those dates.

    All other rows stay the same, so they are only counted.
    """
    name, key = "fact_transactions", ["source_system", "source_transaction_id"]
    date, columns = MART_LAYOUT[name]
    fact = dated_mart(spark, root, name)
    touched = _days(newest.select(date).union(fact.join(ids, key, "left_semi").select(date)))
    found = _on(fact, date, touched).select(date, *key, *row_digest(columns)).join(ids.withColumn("__replaced", F.lit(True)), key, "left")
    before = found.select(date, *[F.when(c("__replaced"), c(x)).alias(x) for x in ("digest_0", "digest_1")], F.lit(1).alias("__old"), F.when(c("__replaced"), 0).otherwise(1).alias("__new"))
    after = newest.select(date, *row_digest(columns), F.lit(0).alias("__old"), F.lit(1).alias("__new"))
    return _store_changes(spark, root, name, before.unionByName(after), fact.join(ids, key, "left_anti").unionByName(newest))


def _replace(spark: SparkSession, root: str, name: str, fresh: DataFrame, touched: list[int | None]) -> DataFrame:
    """Replace the ``touched`` dates on which ``fresh`` differs from the stored mart; returns the report of those dates."""
    date, columns = MART_LAYOUT[name]
    fresh = stored(fresh.select(*columns), f"{name}-fresh")
    stored_mart = read_stored(spark, os.path.join(root, name), fresh.schema)
    sides = [df.select(date, *row_digest(columns), F.lit(old).alias("__old"), F.lit(1 - old).alias("__new")) for df, old in ((_on(stored_mart, date, touched), 1), (fresh, 0))]
    return _store_changes(spark, root, name, sides[0].unionByName(sides[1]), fresh)


def _store_changes(spark: SparkSession, root: str, name: str, sides: DataFrame, fresh: DataFrame) -> DataFrame:
    """Report the dates on which the rows before and after differ, and store their ``fresh`` rows.

    ``sides`` has each row's digest, so no whole row is shuffled to compare it. ``fresh`` may read the
    stored mart, whose files are replaced once all new ones are written.
    """
    date, columns = MART_LAYOUT[name]
    rows = sides.groupBy(date, "digest_0", "digest_1").agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    report = rows.groupBy(F.lit(name).alias("mart_name"), c(date).alias("business_date")).agg(
        F.sum("__old").alias("rows_before"), F.sum("__new").alias("rows_after"),
        F.sum(F.when(c("__old") == 0, c("__new")).otherwise(0)).alias("rows_added"), F.sum(F.when(c("__new") == 0, c("__old")).otherwise(0)).alias("rows_removed"))
    report = stored(report.where("rows_added > 0 OR rows_removed > 0"), f"{name}-changes")
    path = os.path.join(root, name)
    (_on(fresh, date, _days(report.select("business_date"))).select(*columns).hint("rebalance", date).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path))
    drop_partitions(spark, path, date, [r[0] for r in report.where("rows_after = 0 AND business_date IS NOT NULL").select("business_date").collect()])
    return report
