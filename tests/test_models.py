"""Model behaviour on rows built here: holders, risk profile, dedup and the partition-independence of results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallybook.operators.latest import latest_per_key
from tallybook.plans import accounts, risk

AS_OF = dt.date(2026, 4, 12)


def _rels(spark, rows):
    return spark.createDataFrame(rows, "relationship_id string, account_id string, customer_id string, relationship_type string, "
                                       "relationship_start_date date, relationship_end_date date, is_authorized_to_transact boolean")


def test_holder_summary_keeps_repeated_roles(spark):
    rels = _rels(spark, [
        ("R1", "A1", "C1", "PRIMARY_OWNER", None, None, True),
        ("R2", "A1", "C2", "JOINT_OWNER", None, None, True),
        ("R3", "A1", "C3", "JOINT_OWNER", None, None, False),
        ("R4", "A2", "C4", "PRIMARY_OWNER", None, dt.date(2026, 4, 11), True),
        ("R5", "A3", "C5", "SIGNATORY", None, AS_OF, True),
        ("R6", "A3", "C5", "SIGNATORY", None, None, True),
    ])
    got = {r.account_id: tuple(r)[1:] for r in accounts.holder_summary(accounts.current_holders(rels, AS_OF)).collect()}
    assert got == {"A1": ("JOINT_OWNER, JOINT_OWNER, PRIMARY_OWNER", 3, 2), "A3": ("SIGNATORY", 1, 1)}


def test_dim_accounts_defaults_unmapped(spark):
    acc = spark.createDataFrame([("A2", "C4", "P1", None, "AUD", "OPEN", "B1", None, None, None)],
                                "account_id string, customer_id string, product_code string, account_type string, currency_code string, "
                                "account_status string, branch_id string, opened_at timestamp_ntz, closed_at timestamp_ntz, account_updated_at timestamp_ntz")
    prod = spark.createDataFrame([("P1", "Saver", "DEPOSITS", "SAVINGS", True, True)],
                                 "product_code string, product_name string, product_family string, account_type string, is_offset_eligible boolean, is_interest_bearing boolean")
    br = spark.createDataFrame([("B1", "Main", "NSW", None)], "branch_id string, branch_name string, state_code string, region_name string")
    holders = accounts.holder_summary(accounts.current_holders(_rels(spark, [("R4", "A2", "C4", "PRIMARY_OWNER", None, dt.date(2026, 4, 1), True)]), AS_OF))
    row = accounts.dim_accounts(acc, prod, br, holders).first()
    assert (row.account_holder_type_summary, row.related_customer_count, row.authorized_customer_count) == ("UNMAPPED", 0, 0)
    assert row.account_type == "SAVINGS" and row.state_code == "NSW"


def test_risk_profile_overlapping_and_cleared(spark):
    dims = spark.createDataFrame([("C1", "PERSON", "ACTIVE", False), ("C2", "PERSON", "ACTIVE", False)],
                                 "customer_id string, customer_type string, customer_status string, privacy_opt_out boolean")
    upd = dt.datetime(2026, 4, 1, 10)
    flags = spark.createDataFrame([
        ("F1", "C1", "AML_REVIEW", "ACTIVE", dt.date(2026, 4, 1), dt.date(2026, 4, 10), upd),
        ("F2", "C1", "VULNERABLE_CUSTOMER", "ACTIVE", dt.date(2026, 4, 5), None, upd),
        ("F3", "C2", "KYC_EXPIRED", "CLEARED", dt.date(2026, 4, 1), None, upd + dt.timedelta(hours=1)),
    ], "risk_flag_id string, customer_id string, flag_type string, flag_status string, flag_start_date date, flag_end_date date, risk_flag_updated_at timestamp_ntz")
    dates = [dt.date(2026, 4, 10), dt.date(2026, 4, 11)]
    got = {(r.customer_id, r.snapshot_date): r for r in risk.customer_risk_profile(dims, None, flags, dates).collect()}
    assert len(got) == 4
    r = got[("C1", dt.date(2026, 4, 10))]
    assert r.aml_review_required and r.vulnerable_customer and r.has_any_active_risk_flag
    r = got[("C1", dt.date(2026, 4, 11))]
    assert not r.aml_review_required and r.vulnerable_customer
    r = got[("C2", dt.date(2026, 4, 11))]
    assert not r.kyc_expired and not r.has_any_active_risk_flag and r.latest_risk_flag_updated_at == upd + dt.timedelta(hours=1)


def test_latest_per_key_prefers_latest_and_collapses_copies(spark):
    rows = [("K1", 1, "a"), ("K1", 3, "c"), ("K1", 3, "c"), ("K1", 2, "b"), ("K2", 5, None), ("K2", 5, None)]
    df = spark.createDataFrame(rows, "k string, v int, x string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "v").collect())
    assert got == [("K1", 3, "c"), ("K2", 5, None)]


def test_daily_activity_independent_of_partitioning(spark, feeds_dirs):
    from tallybook import jobs

    base = jobs.daily_activity(spark, feeds_dirs["sf0.01"])
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = jobs.daily_activity(spark, feeds_dirs["sf0.01"])
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_normalized_row_count_and_magnitude(spark, feeds_dirs):
    from tallybook import jobs

    m = jobs.models(spark, feeds_dirs["sf0.01"])
    n = m.transactions_normalized.count()
    ids = m.raw["core_transactions"].select("transaction_id").distinct().count() + m.raw["card_transactions"].select("card_transaction_id").distinct().count()
    assert n == ids
    led = m.ledger_normalized.join(m.current_ledger.select(F.col("transaction_id").alias("source_transaction_id"), "amount"), "source_transaction_id")
    assert led.where(F.abs("signed_amount") != F.abs("amount")).count() == 0


def test_no_python_udf_or_cartesian_in_marts(spark, feeds_dirs):
    from tallybook import jobs

    m = jobs.models(spark, feeds_dirs["sf0.001"])
    for df in (m.fact_transactions, m.fact_account_daily_snapshot, m.customer_risk_profile, m.dim_customers):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_personal_columns_never_read(spark, feeds_dirs):
    from tallybook import jobs

    m = jobs.models(spark, feeds_dirs["sf0.001"])
    plan = m.dim_customers._jdf.queryExecution().executedPlan().toString()
    for col in ("given_name", "family_name", "email_address", "mobile_number"):
        assert col not in plan


def test_results_do_not_depend_on_session_time_zone(spark, feeds_dirs):
    from tallybook import jobs

    folder = feeds_dirs["sf0.001"]
    names = ["clean_card_transactions", "daily_activity", "fact_transactions", "source_freshness", "stale_authorizations",
             "load_lag_profile", "card_velocity_alerts"]
    base = {n: getattr(jobs, n)(spark, folder).collect() for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n in names:
            assert sorted(map(repr, getattr(jobs, n)(spark, folder).collect())) == sorted(map(repr, base[n])), n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
