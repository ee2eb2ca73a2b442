"""Incremental loading: current-state tables maintained by upserts, partition reruns,
incremental daily activity and ledger validation with quarantine.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.config import DEFAULT_TZ
from tallybook.functions.timezones import business_date, local_to_utc, ntz_literal
from tallybook.operators.latest import latest_per_key
from tallybook.operators.loads import LOAD, changed_loads, read_loads, write_loads
from tallybook.plans import cleaning, transactions
from tallybook.plans.quality import ledger_rejection_reason
from tallybook.sources.schemas import FEED_KEYS, VERSION_COLUMNS
from tallybook.sources.sinks import read_stored
from tallybook.storage import remove_own_folder, stored

c = F.col


def merge_feed(raw: DataFrame, path: str, feed: str, layout: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Upsert ``raw`` into the current-state table of ``feed`` at ``path``, a load per local date of its load time; returns the table.

    Loads that the table already holds row for row are left alone, so a run after a
    stop goes on with the rest. ``raw`` must hold every load date that it touches in full.
    """
    version, spark = VERSION_COLUMNS[feed], raw.sparkSession
    day = business_date(version, tz)
    rows = raw.withColumn(LOAD, F.coalesce(day.cast("string"), F.lit("unknown")))
    known = read_loads(spark, path, raw.schema)
    if not known.isEmpty():
        changed = changed_loads(rows, known)
        rows = rows.where(c(LOAD).isin(changed))
        dates = [dt.datetime.fromisoformat(x) for x in changed if x != "unknown"]
        if dates and len(dates) == len(changed):  # bounds on the raw column, which the file reader can skip by
            start, end = (local_to_utc(ntz_literal(d), tz) for d in (min(dates), max(dates) + dt.timedelta(days=1)))
            rows = rows.where((c(version) >= start) & (c(version) < end))
    write_loads(rows, path, layout)
    return latest_per_key(read_loads(spark, path, raw.schema).drop(LOAD), FEED_KEYS[feed], version)


def ledger_incremental_merge(raw_ledger: DataFrame, path: str) -> DataFrame:
    """Current-state ledger: one row per transaction id, raw columns of its latest load."""
    return merge_feed(raw_ledger, path, "core_transactions")


def card_batch_upsert(raw_cards: DataFrame, path: str) -> DataFrame:
    """Current-state card table: each card transaction's latest record (clearing, decline or reversal)."""
    return merge_feed(raw_cards, path, "card_transactions")


def balance_partition_rerun(raw_balances: DataFrame, path: str) -> DataFrame:
    """Balances stored by balance_date; a rerun replaces only the account-days it carries."""
    return merge_feed(raw_balances, path, "daily_account_balances", "balance_date")


def risk_flag_current_state(raw_flags: DataFrame, path: str) -> DataFrame:
    """Current state of each risk flag: its event with the greatest update time."""
    return merge_feed(raw_flags, path, "risk_customer_flags")


# ---- incremental daily activity -----------------------------------------------------------------

def _normalized(raw_ledger: DataFrame, raw_cards: DataFrame, tz: str) -> DataFrame:
    return transactions.transactions_normalized(
        cleaning.clean_ledger_transactions(raw_ledger, tz), cleaning.clean_card_transactions(raw_cards, tz))


def _by_ids(raw: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    return raw.join(ids.select(c("id").alias(key)), key, "left_semi")


def incremental_daily_activity(spark: SparkSession, raw_ledger: DataFrame, raw_cards: DataFrame, cutoff: dt.datetime,
                               root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily activity stored by posted_date, first built from loads up to ``cutoff``, then kept
    current by applying differences.

    For each transaction in a later load, what its version at the cut-off added to
    its account-day is taken away, and what its newest version adds is added. Only
    the dates that this changes are read from the table and written back. The table
    lives in a new folder under ``root`` that this call creates, so the only folders
    it ever removes are emptied date partitions it wrote itself.
    """
    run = os.path.join(root, f"daily_activity-{uuid.uuid4().hex[:12]}")
    path = os.path.join(run, "table")
    t = ntz_literal(cutoff)
    old_ledger, old_cards = raw_ledger.where(c("ingested_at") <= t), raw_cards.where(c("ingested_at") <= t)
    initial = transactions.daily_activity(_normalized(old_ledger, old_cards, tz))
    initial.hint("rebalance", "posted_date").write.mode("overwrite").partitionBy("posted_date").parquet(path)

    new_ledger_ids = raw_ledger.where(c("ingested_at") > t).select(c("transaction_id").alias("id")).distinct()
    new_card_ids = raw_cards.where(c("ingested_at") > t).select(c("card_transaction_id").alias("id")).distinct()
    before = _normalized(_by_ids(old_ledger, "transaction_id", new_ledger_ids), _by_ids(old_cards, "card_transaction_id", new_card_ids), tz)
    after_new = _normalized(_by_ids(raw_ledger, "transaction_id", new_ledger_ids), _by_ids(raw_cards, "card_transaction_id", new_card_ids), tz)
    measures = ["transaction_count", "net_transaction_amount"]
    less = transactions.daily_activity(before).select("account_id", "posted_date", *[(-c(x)).alias(x) for x in measures])
    change = stored(transactions.daily_activity(after_new).unionByName(less), "activity-change")
    touched_days = change.select("posted_date").distinct()
    table = read_stored(spark, path, initial.schema)
    kept = table.join(touched_days, "posted_date", "left_semi").select(*change.columns)
    merged = kept.unionByName(change).groupBy("account_id", "posted_date").agg(
        *[F.sum(x).cast(change.schema[x].dataType).alias(x) for x in measures]).where("transaction_count > 0")
    staging = os.path.join(run, "staging")
    merged.write.mode("overwrite").parquet(staging)
    # Days that end with no settled row at all still need their old files replaced.
    replacement = read_stored(spark, staging, merged.schema)
    emptied = touched_days.join(replacement.select("posted_date").distinct(), "posted_date", "left_anti")
    emptied_days = [r[0] for r in emptied.collect()]
    (replacement.hint("rebalance", "posted_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("posted_date").parquet(path))
    drop_partitions(spark, path, "posted_date", emptied_days)
    remove_own_folder(spark, staging)
    return read_stored(spark, path, initial.schema)


def drop_partitions(spark: SparkSession, path: str, column: str, values: list) -> None:
    """Delete the partition folders of ``values`` from a table written earlier in the same call."""
    if not values:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for v in values:
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{column}={v.isoformat()}"))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)


# ---- validation with quarantine -----------------------------------------------------------------

def quarantine_ledger_rows(spark: SparkSession, raw_ledger: DataFrame, raw_accounts: DataFrame, root: str) -> dict[str, DataFrame]:
    """Split the ledger into accepted rows (unchanged) and quarantined rows with the first rule each breaks.

    Every row is written once, to the partition of one table that holds accepted or rejected rows."""
    judged = ledger_rejection_reason(raw_ledger, raw_accounts)
    path = os.path.join(root, "judged")
    outcome = F.when(c("reason").isNull(), "accepted").otherwise("rejected")
    rows = judged.withColumn("outcome", outcome)
    rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    table = read_stored(spark, path, rows.schema)
    return {"accepted": table.where("outcome = 'accepted'").drop("reason", "outcome"), "quarantine": table.where("outcome = 'rejected'").drop("outcome")}
