"""Every query with reference SQL matches it on the sf0.01 feeds and on the odd feeds
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tallybook import jobs
from tallybook.plans.sql import given, statement

from .compare import assert_same
from .conftest import duck_for

QUERIES = [
    "clean_customers", "clean_accounts", "clean_relationships", "clean_ledger_transactions",
    "clean_card_transactions", "clean_balances", "clean_risk_flags", "clean_branches", "clean_products",
    "ledger_normalized", "transactions_normalized", "daily_activity", "account_parties",
    "current_risk_flags", 
    "fact_transactions", "fact_account_daily_snapshot", "build_marts",
    "mart_privacy_audit", "check_not_null", "check_unique", "check_accepted_values", "check_references",
    "check_grain", "check_amounts", "check_status", "source_freshness", "pending_card_exposure",
    "overdraft_exposure_daily", "arrears_by_product", "balance_reconciliation", "balance_rolling_average",
    "dormant_accounts", "customer_daily_net_flow", "card_spend_by_category", "top_merchants_by_state",
    "fraud_rate_by_merchant_country", "reversal_matching", "load_lag_profile", "redelivery_report",
    "stale_authorizations", "active_customer_deposits", "card_velocity_alerts", "threshold_cash_transactions",
    "structuring_patterns", "foreign_currency_card_spend", "chargeback_ratio_by_merchant",
    "declined_authorizations", "risk_flag_daily_counts", "overlapping_risk_flags", "branch_portfolio_summary",
    "hardship_customers_in_arrears", "product_mix_by_customer_type", "restricted_customer_suppression",
    "ledger_incremental_merge", "card_batch_upsert", "balance_partition_rerun", "risk_flag_current_state",
    "incremental_daily_activity", "quarantine_ledger_rows", "load_raw_zone", "customer_household_groups",
    "customer_age_bands", "feed_roundtrip",
]

_cons = {}


def _duck(spark, folder):
    """The feeds, and the models without SQL of their own as the library gives them; other tests check those."""
    if folder not in _cons:
        _cons[folder] = duck_for(folder)
        models = jobs.models(spark, folder)
        for name in sorted(set().union(*map(given, QUERIES))):
            _cons[folder].register(name, getattr(models, name).toArrow())
    return _cons[folder]


@pytest.mark.parametrize("feed_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, feeds_dirs, name, feed_set):
    folder = feeds_dirs[feed_set]
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, _duck(spark, folder), statement(name))


NON_EMPTY = ["daily_activity", "fact_transactions", "customer_risk_profile", "dim_accounts", "check_references"]


@pytest.mark.parametrize("name", NON_EMPTY)
def test_results_not_trivially_empty(spark, feeds_dirs, name):
    assert getattr(jobs, name)(spark, feeds_dirs["sf0.01"]).limit(1).count() == 1
