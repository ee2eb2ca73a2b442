"""Loads on rows built here: order and grouping independence, harmless replays, reruns, empty tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.operators.latest import earliest_per_key, latest_per_key
from tallybook.operators.loads import LOAD, changed_loads, read_loads, write_loads
from tallybook.plans import incremental
from tallybook.sources.schemas import FEED_SCHEMAS

SCHEMA = "k string, v timestamp_ntz, x string"
T = dt.datetime(2026, 4, 1)
H = dt.timedelta(hours=1)
LOADS = {
    "b1": [("A", T, "authorized"), ("B", T, "pending")],
    "b2": [("A", T + H, "cleared"), ("C", T + H, "new"), ("C", T + H, "new")],
    "b3": [("A", T, "authorized"), ("B", T + 2 * H, "posted"), (None, T, "null key")],
}


def _load(spark, name):
    return spark.createDataFrame(LOADS[name], SCHEMA).withColumn(LOAD, F.lit(name))


def _state(spark, path, reduce=latest_per_key):
    rows = read_loads(spark, path, spark.createDataFrame([], SCHEMA).schema).drop(LOAD)
    return sorted((tuple(r) for r in reduce(rows, ["k"], "v").collect()), key=repr)


def test_loads_in_any_order_and_grouping_give_one_state(spark):
    root = tempfile.mkdtemp(prefix="loads-")
    one, all_in = os.path.join(root, "one"), os.path.join(root, "all")
    assert _state(spark, one) == []
    for name in ("b3", "b1", "b2"):
        write_loads(_load(spark, name), one)
    write_loads(_load(spark, "b1").unionByName(_load(spark, "b2")).unionByName(_load(spark, "b3")), all_in)
    expected = [("A", T + H, "cleared"), ("B", T + 2 * H, "posted"), ("C", T + H, "new"), (None, T, "null key")]
    assert _state(spark, one) == _state(spark, all_in) == sorted(expected, key=repr)
    assert dict((r[0], r[2]) for r in _state(spark, one, earliest_per_key))["B"] == "pending"


def test_replays_change_nothing_and_reruns_replace(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="loads-"), "t")
    for name in ("b1", "b2", "b2"):
        write_loads(_load(spark, name), path)
    known = read_loads(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert known.count() == 5
    assert changed_loads(_load(spark, "b1").unionByName(_load(spark, "b3")), known) == ["b3"]
    rerun = spark.createDataFrame([("A", T, "corrected")], SCHEMA).withColumn(LOAD, F.lit("b1"))
    assert changed_loads(rerun, known) == ["b1"]
    write_loads(rerun, path)
    assert [r[0] for r in _state(spark, path)] == ["A", "C"]


def test_balance_rerun_touches_only_its_days(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="rerun-"), "t")
    row = lambda account, day, balance, at: (account, dt.date(2026, 4, day), balance, balance, None, None, "AUD", at)
    first = [row("A", 1, 1, T), row("A", 2, 2, T), row("B", 2, 3, T)]
    table = lambda rows: spark.createDataFrame(rows, FEED_SCHEMAS["daily_account_balances"].simpleString().removeprefix("struct<").removesuffix(">").replace("decimal(18,2)", "int")).select(
        *[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMAS["daily_account_balances"]])
    incremental.balance_partition_rerun(table(first), path)
    got = incremental.balance_partition_rerun(table([row("A", 2, 20, T + 30 * H)]), path)
    assert sorted((r.account_id, r.balance_date.day, int(r.ledger_balance)) for r in got.collect()) == [("A", 1, 1), ("A", 2, 20), ("B", 2, 3)]
    assert "PartitionFilters: [isnotnull(balance_date" in got.where("balance_date = DATE'2026-04-02'")._jdf.queryExecution().toString()


def test_tables_without_rows_are_stored_and_read_back(spark, feeds_dirs):
    from tallybook.plans.marts import MART_LAYOUT, store_mart

    m = jobs.models(spark, feeds_dirs["sf0.001"])
    for name, (_, columns) in MART_LAYOUT.items():
        stored = store_mart(spark, getattr(m, name).where("false"), tempfile.mkdtemp(prefix="empty-"), name)
        assert stored.columns == columns and stored.count() == 0
    no_ledger, no_cards = m.raw["core_transactions"].where("false"), m.raw["card_transactions"].where("false")
    assert incremental.incremental_daily_activity(spark, no_ledger, no_cards, T, tempfile.mkdtemp(prefix="empty-")).count() == 0
    both = incremental.quarantine_ledger_rows(spark, no_ledger, m.raw["core_accounts"], tempfile.mkdtemp(prefix="empty-"))
    assert {name: df.count() for name, df in both.items()} == {"accepted": 0, "quarantine": 0}
    early = dt.datetime(2000, 1, 1)
    assert jobs.refresh_marts(spark, feeds_dirs["sf0.001"], early).count() > 0


def test_incremental_daily_activity_equals_full_rebuild_for_any_cutoff(spark, feeds_dirs):
    m = jobs.models(spark, feeds_dirs["odd"])
    full = m.daily_activity
    for cutoff in (dt.datetime(2000, 1, 1), dt.datetime(2026, 3, 20), dt.datetime(2026, 4, 8, 13, 30), dt.datetime(2026, 6, 1)):
        got = incremental.incremental_daily_activity(spark, m.raw["core_transactions"], m.raw["card_transactions"], cutoff,
                                         tempfile.mkdtemp(prefix="activity-"))
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_quarantine_names_the_first_broken_rule(spark):
    """Each made-up row breaks the rule that its id names, and some a later one too."""
    good = ("A", 5, "DEP", "C", "POSTED")
    rows = {
        "fine": good, "trimmed": ("A", 0, " dep ", "c", "posted "),
        "orphan_account": ("?", None, "??", "C", "POSTED"), "orphan_account 2": (None, 5, "DEP", "C", "POSTED"),
        "bad_amount": ("A", -1, "??", "C", "POSTED"), "bad_amount 2": ("A", None, "DEP", "C", "POSTED"),
        "unknown_type": ("A", 5, "??", "??", "POSTED"), "unknown_direction": ("A", 5, "DEP", None, "??"), "unknown_status": ("A", 5, "DEP", "C", ""),
    }
    given = spark.createDataFrame([(k, *v) for k, v in rows.items()] + [("fine", *good)],
                                  "transaction_id string, account_id string, amount int, transaction_type string, debit_credit_indicator string, transaction_status string")
    schema = FEED_SCHEMAS["core_transactions"]
    ledger = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])
    accounts = spark.createDataFrame([("A",), ("A",), (None,)], "account_id string")
    parts = incremental.quarantine_ledger_rows(spark, ledger, accounts, tempfile.mkdtemp(prefix="judged-"))
    assert sorted(r.transaction_id for r in parts["accepted"].collect()) == ["fine", "fine", "trimmed"]
    found = {r.transaction_id: r.reason for r in parts["quarantine"].collect()}
    assert found == {k: k.split()[0] for k in rows if "_" in k}
    assert parts["accepted"].columns == ledger.columns
