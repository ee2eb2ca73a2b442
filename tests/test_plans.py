"""Physical plans of the queries: no cross products, nested-loop joins or Python UDFs, and pruned scans."""

from __future__ import annotations

import pytest

from tallybook import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]

QUERIES = [
    "ledger_normalized", "card_normalized", "transactions_normalized", "daily_activity", "account_parties",
    "holder_summary", "dim_accounts", "account_daily_balances", "current_risk_flags", "dim_customers",
    "check_not_null", "check_unique", "check_accepted_values", "check_references", "check_grain", "check_status",
    "quality_report", "source_freshness", "pending_card_exposure", "overdraft_exposure_daily", "arrears_by_product",
    "balance_reconciliation", "balance_rolling_average", "dormant_accounts", "customer_daily_net_flow",
    "card_spend_by_category", "top_merchants_by_state", "fraud_rate_by_merchant_country", "reversal_matching",
    "load_lag_profile", "redelivery_report", "stale_authorizations", "active_customer_deposits",
    "card_velocity_alerts", "threshold_cash_transactions", "structuring_patterns", "foreign_currency_card_spend",
    "chargeback_ratio_by_merchant", "declined_authorizations", "risk_flag_daily_counts", "overlapping_risk_flags",
    "branch_portfolio_summary", "hardship_customers_in_arrears", "product_mix_by_customer_type",
    "restricted_customer_suppression", "approx_distinct_cards_per_merchant", "approx_amount_quantiles",
    "clearing_lag_quantiles", "transaction_anomaly_scores", "customer_age_bands",
]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_product_or_python(spark, feeds_dirs, name):
    plan = getattr(jobs, name)(spark, feeds_dirs["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in FORBIDDEN if b in plan]


def test_marts_never_read_personal_columns(spark, feeds_dirs):
    m = jobs.models(spark, feeds_dirs["sf0.001"])
    for df in (m.dim_customers, m.dim_accounts, m.fact_transactions, m.customer_risk_profile):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for col in ("given_name", "family_name", "business_name", "email_address", "mobile_number", "bsb",
                    "masked_account_number", "transaction_description", "source_case_id"):
            assert f"{col}#" not in plan, (col, plan[:300])
