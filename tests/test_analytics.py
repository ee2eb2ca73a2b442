"""Queries without reference SQL, checked against brute-force versions on rows built here,
exact round trips or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.operators.components import connected_components
from tallybook.plans.anomaly import transaction_anomaly_scores
from tallybook.plans.customers import customer_surrogate_keys
from tallybook.plans.history import customer_history


def _brute_components(links):
    adj = {}
    for m, g in links:
        if m is None or g is None:
            continue
        adj.setdefault(m, set())
        for m2, g2 in links:
            if g2 == g and m2 is not None:
                adj[m].add(m2)
    out = {}
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        out[start] = min(seen)
    return out


def test_components_long_chain_and_orphans(spark):
    chain = [(f"C{i:03d}", f"A{i:03d}") for i in range(40)] + [(f"C{i + 1:03d}", f"A{i:03d}") for i in range(40)]
    extra = [("X1", "B1"), ("X2", "B1"), ("X1", None), (None, "B2"), ("Z9", "B3")]
    links = chain + extra
    df = spark.createDataFrame(links, "customer_id string, account_id string")
    got = {r.customer_id: r.component for r in connected_components(df, "customer_id", "account_id").collect()}
    assert got == _brute_components(links)


def test_components_random_graph(spark):
    rng = random.Random(7)
    links = [(f"C{rng.randrange(60):02d}", f"A{rng.randrange(45):02d}") for _ in range(70)]
    df = spark.createDataFrame(links, "customer_id string, account_id string")
    got = {r.customer_id: r.component for r in connected_components(df, "customer_id", "account_id").collect()}
    assert got == _brute_components(links)


def test_components_broadcast_no_labels(spark, no_broadcasts):
    df = spark.createDataFrame([("C1", "A1"), ("C2", "A1"), ("C2", "A2"), ("C3", "A2")], "customer_id string, account_id string")
    assert {r.component for r in connected_components(df, "customer_id", "account_id").collect()} == {"C1"}


def test_history_versions_deletions_and_returns(spark):
    d1, d2, d3, d4 = (dt.date(2026, 4, i) for i in (1, 2, 3, 4))
    schema = "customer_id string, customer_status string, snapshot_date date, customer_type string, residency_status string, tax_residency_country string, privacy_opt_out boolean"
    rows = [("C1", "ACTIVE", d1), ("C1", "ACTIVE", d2), ("C1", "DORMANT", d3), ("C1", "DORMANT", d4),
            ("C2", "ACTIVE", d1), ("C2", "ACTIVE", d2),
            ("C3", "ACTIVE", d1), ("C3", "ACTIVE", d3), ("C3", "ACTIVE", d4),
            ("C4", "ACTIVE", d4)]
    hist = customer_history(spark.createDataFrame([(*r, "PERSON", None, None, False) for r in rows], schema))
    got = sorted((r.customer_id, r.customer_status, r.valid_from, r.valid_to, r.record_status) for r in hist.collect())
    assert got == [
        ("C1", "ACTIVE", d1, d2, "CHANGED"), ("C1", "DORMANT", d3, None, "CURRENT"),
        ("C2", "ACTIVE", d1, d2, "DELETED"),
        ("C3", "ACTIVE", d1, d1, "DELETED"), ("C3", "ACTIVE", d3, None, "CURRENT"),
        ("C4", "ACTIVE", d4, None, "CURRENT"),
    ]


def test_surrogate_keys(spark):
    ids = [(f"C{i:010d}",) for i in range(200)] + [("C0000000001",), (None,)]
    df = spark.createDataFrame(ids, "customer_id string")
    a = {r.customer_id: r.customer_key for r in customer_surrogate_keys(df, "salt-one").collect()}
    b = {r.customer_id: r.customer_key for r in customer_surrogate_keys(df, "salt-one").collect()}
    other = {r.customer_id: r.customer_key for r in customer_surrogate_keys(df, "salt-two").collect()}
    assert a == b and len(a) == 200 and len(set(a.values())) == 200
    assert all(cid not in key for cid, key in a.items())
    assert all(a[k] != other[k] for k in a)


def test_anomaly_scores_on_steady_short_and_foreign_histories(spark):
    day = dt.date(2026, 4, 1)
    rows = [(f"fee{i}", "steady", "AUD", -Decimal("5.00")) for i in range(9)] + [("off", "steady", "AUD", -Decimal("5.05")), ("huge", "steady", "AUD", -Decimal("5000.00"))]
    rows += [(f"yen{i}", "steady", "JPY", -Decimal("5000.00")) for i in range(3)]
    rng = random.Random(3)
    rows += [(f"w{a}-{i}", f"A{a}", "AUD", -Decimal(f"{rng.uniform(50, 150):.2f}")) for a in range(8) for i in range(20)]
    rows += [("short1", "new", "AUD", -Decimal("100.00")), ("short2", "new", "AUD", -Decimal("110.00")), ("null", None, None, None)]
    schema = ("transaction_id string, account_id string, currency_code string, signed_amount decimal(18,2), posted_date date, "
              "transaction_category string, transaction_status string, is_pending boolean")
    df = spark.createDataFrame([(*r, day, "FEE", "POSTED", False) for r in rows], schema)
    got = {r.transaction_id: r for r in transaction_anomaly_scores(df).collect()}
    assert len(got) == len(rows) and all(r.anomaly_score is not None for r in got.values())
    assert [k for k, r in got.items() if r.is_anomalous] == ["huge"]


def test_household_groups_on_feeds(spark, feeds_dirs):
    out = jobs.customer_household_groups(spark, feeds_dirs["sf0.001"])
    rows = out.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    by_group = {}
    for r in rows:
        by_group.setdefault(r.group_id, []).append(r.customer_id)
    for gid, members in by_group.items():
        assert gid == min(members) and all(r.group_size == len(members) for r in rows if r.group_id == gid)


def test_fraud_model_holdout_quality(spark, feeds_dirs):
    from tallybook.plans import fraud

    m = jobs.models(spark, feeds_dirs["sf0.01"])
    feats = fraud.fraud_features(m.current_cards, m.clean_accounts)
    scored = fraud.score(fraud.train_fraud_model(feats), feats)
    stats = scored.agg(F.min("fraud_score"), F.max("fraud_score"), F.avg(F.col("in_holdout").cast("double")), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert 0.15 < stats[2] < 0.25
    assert stats[3] == m.current_cards.count()
    positives = scored.where("in_holdout AND label = 1").count()
    auc = fraud.holdout_auc(scored)
    if positives >= 30:
        assert auc >= 0.70
    else:
        assert auc is None or auc > 0.5


def test_approx_queries_within_stated_error(spark, feeds_dirs):
    folder = feeds_dirs["sf0.01"]
    m = jobs.models(spark, folder)
    exact = {r[0]: r[1] for r in m.current_cards.where("merchant_name_clean IS NOT NULL").groupBy("merchant_name_clean")
             .agg(F.count_distinct("card_id_hash")).collect()}
    for r in jobs.approx_distinct_cards_per_merchant(spark, folder).collect():
        assert abs(r.distinct_cards - exact[r.merchant_name_clean]) <= 0.05 * exact[r.merchant_name_clean]
    settled = m.transactions_normalized.where("transaction_status = 'POSTED' AND NOT is_pending")
    sizes = {}
    for r in settled.select("transaction_category", F.abs("signed_amount").alias("s")).collect():
        sizes.setdefault(r.transaction_category, []).append(r.s)
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        vals = sorted(sizes[r.transaction_category])
        n = len(vals)
        assert r.row_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_named_views_are_queryable(spark, feeds_dirs):
    out = {r.view_name: r.row_count for r in jobs.named_model_views(spark, feeds_dirs["sf0.001"]).collect()}
    assert len(out) == 12 and out["clean_customers"] > 0
    assert spark.sql("SELECT count(*) FROM transactions_normalized WHERE source_system = 'CARD_PROCESSOR'").first()[0] > 0


def test_history_from_snapshot_folders(spark):
    import os
    import tempfile

    from tallybook.sources.schemas import FEED_SCHEMAS

    root = tempfile.mkdtemp(prefix="snapshots-")
    created = dt.datetime(2020, 1, 1)

    def customer(cid, status):
        # made-up customer rows for the test
        return (cid, "PERSON", "Ann", "Lee", None, dt.date(1990, 5, 5), None, None, "AU", "RESIDENT", status, False,
                created, created, None)

    days = {"2026-04-01": [customer("C1", "ACTIVE"), customer("C2", "ACTIVE")],
            "2026-04-02": [customer("C1", " dormant "), customer("C2", "ACTIVE")],
            "2026-04-03": [customer("C1", "DORMANT")]}
    for day, rows in days.items():
        spark.createDataFrame(rows, FEED_SCHEMAS["core_customers"]).write.parquet(os.path.join(root, day, "core_customers.parquet"))
    got = sorted((r.customer_id, r.customer_status, r.valid_from, r.valid_to, r.record_status)
                 for r in jobs.customer_history_from_snapshots(spark, root).collect())
    d1, d2, d3 = dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(2026, 4, 3)
    assert got == [("C1", "ACTIVE", d1, d1, "CHANGED"), ("C1", "DORMANT", d2, None, "CURRENT"),
                   ("C2", "ACTIVE", d1, d2, "DELETED")]


def test_surrogate_keys_need_a_salt(spark, feeds_dirs):
    with pytest.raises(ValueError):
        jobs.customer_surrogate_keys(spark, feeds_dirs["sf0.001"])
    keys = jobs.customer_surrogate_keys(spark, feeds_dirs["sf0.001"], salt="made-up-salt-for-the-test")
    assert keys.count() == keys.select("customer_key").distinct().count() > 0
