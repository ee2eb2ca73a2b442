"""The quality report agrees with the individual checks it summarizes."""

from __future__ import annotations

import re

from tallybook import jobs


def test_report_matches_individual_checks(spark, feeds_dirs):
    folder = feeds_dirs["odd"]
    report = {(r.model, r.check, r.columns): (r.failures, r.status) for r in jobs.quality_report(spark, folder).collect()}
    assert len(report) == 94
    assert all(status == ("pass" if n == 0 else "fail") for n, status in report.values())
    clean_names = {
        "core_customers": "clean_customers", "core_accounts": "clean_accounts", "account_relationships": "clean_relationships",
        "core_transactions": "clean_ledger_transactions", "card_transactions": "clean_card_transactions",
        "daily_account_balances": "clean_balances", "risk_customer_flags": "clean_risk_flags",
        "branch_reference": "clean_branches", "product_reference": "clean_products",
    }
    for r in jobs.check_not_null(spark, folder).collect():
        assert report[(clean_names[r.table_name], "not_null", r.column_name)][0] == r.null_rows
    unique = {}
    for r in jobs.check_unique(spark, folder).collect():
        unique[r.table_name] = unique.get(r.table_name, 0) + 1
    for (model, check, col), (n, _) in report.items():
        if check == "unique" and model in clean_names.values():
            table = next(t for t, m in clean_names.items() if m == model)
            assert n == unique.get(table, 0)
    bad = {}
    for r in jobs.check_accepted_values(spark, folder).collect():
        bad[(r.table_name, r.column_name)] = bad.get((r.table_name, r.column_name), 0) + 1
    for (model, check, col), (n, _) in report.items():
        if check == "accepted_values":
            table = next(t for t, m in clean_names.items() if m == model)
            assert n == bad.get((table, col), 0)
    orphans = {}
    for r in jobs.check_references(spark, folder).collect():
        orphans[(r.child_table, r.child_column)] = orphans.get((r.child_table, r.child_column), 0) + r.orphan_rows
    for (table, col), n in orphans.items():
        assert report[(clean_names[table], "relationships", col)][0] == n
    assert report[("clean_ledger_transactions", "non_negative", "amount")][0] == jobs.check_amounts(spark, folder).count()
    assert report[("fact_transactions", "posted_or_pending", "transaction_status,is_pending")][0] == 0
    assert report[("fact_account_daily_snapshot", "unique_grain", "account_id,snapshot_date")][0] == 0
    assert report[("customer_risk_profile", "unique_grain", "customer_id,snapshot_date")][0] == 0


def test_report_reads_each_feed_twice_at_most(spark, feeds_dirs):
    plan = jobs.quality_report(spark, feeds_dirs["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    for feed in ("core_transactions", "card_transactions", "daily_account_balances", "core_accounts", "core_customers"):
        assert 1 <= len(re.findall(rf"FileScan parquet [^\n]*{feed}\.parquet", plan)) <= 2
