"""Reports over the models: exposure, arrears, reconciliation, card analytics and risk counts.

Every report is an aggregation or a bounded window over the models, expressed
with built-in functions. Aggregates combine map-side before shuffling, so a hot
account, card or merchant is reduced inside each input partition. Windows are
keyed by account (bounded by calendar days) or by (card, hour bucket), never by
an unbounded key alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.config import MONEY
from tallybook.functions.timezones import epoch_micros, ntz_literal
from tallybook.plans.transactions import is_settled

c = F.col
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def zero() -> F.Column:
    return F.lit(0).cast(MONEY)


def month(d: F.Column) -> F.Column:
    return F.trunc(d, "month")


def exact_sum(col) -> F.Column:
    return F.sum(col).cast(MONEY)


def pending_card_exposure(card_normalized: DataFrame) -> DataFrame:
    return (
        card_normalized.where(c("is_pending"))
        .groupBy("account_id", "currency_code")
        .agg(F.count(F.lit(1)).alias("pending_count"), exact_sum("signed_amount").alias("pending_net_amount"))
    )


def overdraft_exposure_daily(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("snapshot_date", "product_family", "currency_code").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(c("is_overdrawn")).alias("overdrawn_count"),
        F.count_if(c("is_over_limit")).alias("over_limit_count"),
        F.coalesce(exact_sum(F.when(c("is_overdrawn"), c("available_balance"))), zero()).alias("overdrawn_balance"),
        F.coalesce(exact_sum("overdraft_limit"), zero()).alias("limit_total"),
    )


def arrears_band(days: F.Column) -> F.Column:
    return (
        F.when(days.isNull(), F.lit("UNKNOWN"))
        .when(days <= 0, F.lit("CURRENT"))
        .when(days <= 29, F.lit("1_29"))
        .when(days <= 59, F.lit("30_59"))
        .when(days <= 89, F.lit("60_89"))
        .otherwise(F.lit("90_PLUS"))
    )


def arrears_by_product(snapshot: DataFrame) -> DataFrame:
    return (
        snapshot.withColumn("arrears_band", arrears_band(c("arrears_days")))
        .groupBy("snapshot_date", "product_code", "arrears_band")
        .agg(F.count(F.lit(1)).alias("account_count"), exact_sum("ledger_balance").alias("ledger_balance_total"))
    )


def _by_account_date() -> Window:
    return Window.partitionBy("account_id").orderBy("snapshot_date")


def balance_reconciliation(daily: DataFrame) -> DataFrame:
    """Day-on-day ledger change against that day's settled movement; gaps are not bridged.

    The window is per account and holds one row per balance date, so its size is
    bounded by the calendar, not by the account's transaction volume.
    """
    w = _by_account_date()
    prev_date = F.lag("snapshot_date").over(w)
    prev_bal = F.lag("ledger_balance").over(w)
    change = (c("ledger_balance") - c("prev_balance")).cast(MONEY)
    return (
        daily.select("account_id", "snapshot_date", "ledger_balance", "net_transaction_amount",
                     prev_date.alias("prev_date"), prev_bal.alias("prev_balance"))
        .where(c("prev_date") == F.date_sub(c("snapshot_date"), 1))
        .select(
            "account_id", "snapshot_date",
            change.alias("ledger_change"),
            "net_transaction_amount",
            (change - c("net_transaction_amount")).cast(MONEY).alias("difference"),
            ((change - c("net_transaction_amount")) != 0).alias("is_break"),
        )
    )


def balance_rolling_average(current_balances: DataFrame) -> DataFrame:
    """Seven-day trailing mean of available balance per account (rows in [d-6, d], gaps not filled)."""
    day = F.datediff(c("balance_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("account_id").orderBy(day).rangeBetween(-6, 0)
    return current_balances.select(
        "account_id", "balance_date",
        F.count(F.lit(1)).over(w).alias("rows_in_window"),
        F.avg(c("available_balance").cast("double")).over(w).alias("avg_available_balance"),
    )


def dormant_accounts(dim_accounts: DataFrame, normalized: DataFrame, as_of: dt.date, window_days: int = 30) -> DataFrame:
    start = as_of - dt.timedelta(days=window_days - 1)
    activity = (
        is_settled(normalized).where(c("posted_date") <= F.lit(as_of))
        .groupBy("account_id")
        .agg(F.max("posted_date").alias("last_activity_date"))
    )
    return (
        dim_accounts.where(c("account_status") == F.lit("OPEN"))
        .select("account_id", "primary_customer_id", "product_code")
        .join(activity, "account_id", "left")
        .where(c("last_activity_date").isNull() | (c("last_activity_date") < F.lit(start)))
        .select("account_id", "primary_customer_id", "product_code", "last_activity_date",
                F.datediff(F.lit(as_of), c("last_activity_date")).alias("days_since_activity"))
    )


def customer_daily_net_flow(fact: DataFrame) -> DataFrame:
    amt = c("signed_amount")
    inflow = F.coalesce(exact_sum(F.when(amt > 0, amt)), zero())
    outflow = F.coalesce(exact_sum(F.when(amt < 0, amt)), zero())
    return (
        is_settled(fact).groupBy("customer_id", "posted_date", "currency_code")
        .agg(F.count(F.lit(1)).alias("transaction_count"), inflow.alias("inflow"), outflow.alias("outflow"))
        .withColumn("net", (c("inflow") + c("outflow")).cast(MONEY))
    )


def card_spend_by_category(card_normalized: DataFrame) -> DataFrame:
    return (
        card_normalized.where((c("transaction_status") == "POSTED") & c("transaction_category").isin("CARD_PURCHASE", "CASH_ADVANCE"))
        .groupBy(F.date_format("posted_date", "yyyy-MM").alias("month"), "merchant_category_code", "currency_code")
        .agg(F.count(F.lit(1)).alias("txn_count"), exact_sum(-c("signed_amount")).alias("spend"),
             F.count_distinct("account_id").alias("account_count"))
    )


def top_merchants_by_state(transactions: DataFrame, dim_accounts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` merchants by posted AUD card spend per home-branch state.

    ``transactions`` may be the transaction fact or the normalized transactions:
    posted rows are all in the fact, and the single join with the account
    dimension here drops unknown accounts just as the fact does, so the
    dimension is joined once. Spend is aggregated per (state, merchant) first;
    the ranking filter lets Spark plan a partial per-group limit before the
    shuffle, so each state's candidates are cut to ``k`` per partition.
    """
    rows = transactions.where(
        (c("source_system") == "CARD_PROCESSOR") & (c("transaction_status") == "POSTED")
        & (c("transaction_category") == "CARD_PURCHASE") & (c("currency_code") == "AUD")
        & c("merchant_name_clean").isNotNull()
    ).select("account_id", "merchant_name_clean", "signed_amount")
    states = dim_accounts.where(c("state_code").isNotNull()).select("account_id", "state_code")
    per = (
        rows.join(states, "account_id", "inner")
        .groupBy("state_code", "merchant_name_clean")
        .agg(exact_sum(-c("signed_amount")).alias("spend"), F.count(F.lit(1)).alias("txn_count"))
    )
    w = Window.partitionBy("state_code").orderBy(c("spend").desc(), c("merchant_name_clean").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(c("rank") <= k)
        .select("state_code", "rank", "merchant_name_clean", "spend", "txn_count")
    )


def fraud_rate_by_merchant_country(card_normalized: DataFrame) -> DataFrame:
    return (
        card_normalized.where(c("is_fraud_suspected").isNotNull())
        .groupBy("merchant_country_code")
        .agg(F.count(F.lit(1)).alias("assessed_count"), F.count_if(c("is_fraud_suspected")).alias("suspected_count"))
        .withColumn("suspected_rate", c("suspected_count").cast("double") / c("assessed_count"))
    )


def reversal_matching(current_ledger: DataFrame) -> DataFrame:
    """Each reversal against the transaction it names; the right side has one row per id."""
    rev = current_ledger.where(c("original_transaction_id").isNotNull()).select(
        c("transaction_id").alias("reversal_id"), "original_transaction_id", "account_id", "amount", "posted_date")
    orig = current_ledger.select(
        c("transaction_id").alias("original_transaction_id"), c("account_id").alias("o_account"),
        c("amount").alias("o_amount"), c("posted_date").alias("o_date"), c("transaction_status").alias("original_status"),
        F.lit(True).alias("found"))
    found = F.coalesce(c("found"), F.lit(False))
    return rev.join(orig, "original_transaction_id", "left").select(
        "reversal_id", "original_transaction_id",
        found.alias("found"),
        (found & F.coalesce(c("account_id") == c("o_account"), F.lit(False))).alias("same_account"),
        (found & F.coalesce(c("amount") == c("o_amount"), F.lit(False))).alias("same_amount"),
        F.datediff(c("posted_date"), c("o_date")).alias("days_after"),
        "original_status",
    )


def load_lag_profile(clean_ledger: DataFrame, clean_cards: DataFrame) -> DataFrame:
    def lag(load, event):
        return F.floor((epoch_micros(load) - epoch_micros(event)) / F.lit(MICROS_PER_DAY)).cast("bigint")

    ledger = clean_ledger.select(F.lit("core_transactions").alias("table_name"),
                                 c("transaction_status").alias("record_status"),
                                 lag(c("ingested_at_utc"), c("posted_at_utc")).alias("lag_days"))
    cards = clean_cards.select(F.lit("card_transactions").alias("table_name"),
                               c("card_transaction_status").alias("record_status"),
                               lag(c("ingested_at_utc"), F.coalesce(c("cleared_at_utc"), c("authorization_at_utc"))).alias("lag_days"))
    return ledger.unionByName(cards).groupBy("table_name", "record_status", "lag_days").agg(F.count(F.lit(1)).alias("row_count"))


def redelivery_profile(name: str, raw: DataFrame, keys: list[str]) -> DataFrame:
    """Verbatim repeats and restated keys of one feed, from two pre-aggregated passes."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(*keys).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(c("versions") >= 2).alias("restated_keys"),
    ).select(
        F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
        (c("total_rows") - c("distinct_rows")).alias("repeated_rows"), "distinct_keys", "restated_keys",
    )


def stale_authorizations(current_cards: DataFrame, now: dt.datetime, threshold_days: int = 5) -> DataFrame:
    cutoff = now - dt.timedelta(days=threshold_days)
    hours = F.floor((epoch_micros(ntz_literal(now)) - epoch_micros(c("authorization_at_utc"))) / F.lit(MICROS_PER_HOUR))
    return current_cards.where(
        (c("card_transaction_status") == "AUTHORIZED") & c("cleared_at_utc").isNull()
        & (c("authorization_at_utc") < ntz_literal(cutoff))
    ).select("card_transaction_id", "account_id", "authorization_amount", "authorization_currency_code",
             hours.cast("bigint").alias("hours_outstanding"))


def active_customer_deposits(snapshot: DataFrame, dim_customers: DataFrame) -> DataFrame:
    active = dim_customers.where(c("customer_status") == "ACTIVE").select("customer_id")
    return (
        snapshot.where((c("account_status") == "OPEN") & (c("product_family") == "DEPOSITS"))
        .join(active, "customer_id", "left_semi")
        .select("snapshot_date", "customer_id", "account_id", "account_type", "currency_code", "ledger_balance", "available_balance")
    )


def card_velocity_alerts(current_cards_raw: DataFrame, window_minutes: int = 60, threshold: int = 5) -> DataFrame:
    """Authorizations completing a burst of ``threshold`` or more on one card within the window.

    Each record is placed in its own time bucket (the window's width) and copied,
    as context only, into the next bucket; a range window per (card, bucket) then
    sees every earlier record within reach. Partitions are bounded by time, so a
    card with a large share of all records never lands whole on one task.
    """
    width = window_minutes * 60_000_000
    t = epoch_micros("authorization_at")
    base = current_cards_raw.select("card_transaction_id", "card_id_hash", "account_id", "authorization_at", t.alias("t"))
    bucket = F.floor(c("t") / F.lit(width)).cast("bigint")
    own = base.select("*", bucket.alias("bucket"), F.lit(True).alias("is_target"))
    ctx = base.select("*", (bucket + 1).alias("bucket"), F.lit(False).alias("is_target"))
    w = Window.partitionBy("card_id_hash", "bucket").orderBy("t").rangeBetween(-width, 0)
    return (
        own.unionByName(ctx)
        .withColumn("auths_in_window", F.count(F.lit(1)).over(w))
        .where(c("is_target") & (c("auths_in_window") >= threshold))
        .select("card_transaction_id", "card_id_hash", "account_id", "authorization_at", "auths_in_window")
    )


def threshold_cash_transactions(ledger_normalized: DataFrame, threshold: str = "10000.00") -> DataFrame:
    return ledger_normalized.where(
        c("source_transaction_type").isin("DEP", "WDR") & (c("transaction_status") == "POSTED")
        & (c("currency_code") == "AUD") & (F.abs(c("signed_amount")) >= F.lit(threshold).cast(MONEY))
    ).select("transaction_id", "account_id", "posted_date", "source_transaction_type", "signed_amount")


def structuring_patterns(ledger_normalized: DataFrame, threshold: str = "10000.00", band: float = 0.10,
                         min_count: int = 3, window_days: int = 7) -> DataFrame:
    """Accounts with ``min_count`` or more just-under-threshold deposits within a week.

    Qualifying deposits are first counted per (account, day); the range window then
    runs over at most one row per calendar day of each account.
    """
    hi = F.lit(threshold).cast(MONEY)
    lo = F.lit(str(round(float(threshold) * (1 - band), 2))).cast(MONEY)
    q = ledger_normalized.where(
        (c("source_transaction_type") == "DEP") & (c("transaction_status") == "POSTED") & (c("currency_code") == "AUD")
        & (c("signed_amount") >= lo) & (c("signed_amount") < hi)
    )
    per_day = q.groupBy("account_id", "posted_date").agg(F.count(F.lit(1)).alias("n"), F.sum("signed_amount").alias("s"))
    day = F.datediff(c("posted_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("account_id").orderBy(day).rangeBetween(-(window_days - 1), 0)
    return (
        per_day.select(c("account_id"), c("posted_date").alias("window_end"),
                       F.sum("n").over(w).cast("bigint").alias("deposit_count"),
                       F.sum("s").over(w).cast(MONEY).alias("deposit_total"))
        .where(c("deposit_count") >= min_count)
    )


def foreign_currency_card_spend(current_cards: DataFrame) -> DataFrame:
    return (
        current_cards.where((c("card_transaction_status") == "CLEARED") & (c("authorization_currency_code") != "AUD"))
        .groupBy("merchant_country_code", "authorization_currency_code")
        .agg(F.count(F.lit(1)).alias("txn_count"), exact_sum("authorization_amount").alias("authorized_total"),
             F.coalesce(exact_sum(F.when(c("settlement_currency_code") == "AUD", c("settlement_amount"))), zero()).alias("settled_aud_total"))
    )


def chargeback_ratio_by_merchant(card_normalized: DataFrame) -> DataFrame:
    return (
        card_normalized.where((c("transaction_status") == "POSTED") & c("merchant_name_clean").isNotNull()
                              & c("transaction_category").isin("CARD_PURCHASE", "CHARGEBACK"))
        .groupBy("merchant_name_clean")
        .agg(F.count_if(c("transaction_category") == "CARD_PURCHASE").alias("purchase_count"),
             F.count_if(c("transaction_category") == "CHARGEBACK").alias("chargeback_count"))
        .withColumn("chargeback_ratio", F.when(c("purchase_count") > 0, c("chargeback_count").cast("double") / c("purchase_count")))
    )


def declined_authorizations(current_cards: DataFrame) -> DataFrame:
    return (
        current_cards.where(c("card_transaction_status") == "DECLINED")
        .groupBy(c("authorization_at").cast("date").alias("auth_date"), "decline_reason_code", "authorization_currency_code")
        .agg(F.count(F.lit(1)).alias("declined_count"), exact_sum("authorization_amount").alias("declined_amount"))
    )


def risk_flag_daily_counts(profile: DataFrame) -> DataFrame:
    marks = {
        "aml_review_count": "aml_review_required", "kyc_expired_count": "kyc_expired",
        "sanctions_hit_count": "sanctions_screening_hit", "hardship_count": "hardship_active",
        "vulnerable_count": "vulnerable_customer", "privacy_restricted_count": "privacy_restricted",
        "any_active_count": "has_any_active_risk_flag",
    }
    return profile.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customer_count"), *[F.count_if(c(src)).alias(out) for out, src in marks.items()])


def overlapping_risk_flags(current_flags: DataFrame) -> DataFrame:
    """Pairs of ACTIVE flags of one type on one customer whose periods share a day.

    One flag of each pair starts within the other. So one side is spread over the
    months it spans (open ends stop at the group's latest start, past which no
    overlap can begin), the other is placed in its start month only, and each
    pair is compared once.
    """
    act = current_flags.where(c("flag_status") == "ACTIVE").select(
        "risk_flag_id", "customer_id", "flag_type", "flag_start_date", "flag_end_date")
    last_start = act.groupBy("customer_id", "flag_type").agg(F.max("flag_start_date").alias("last_start"))
    stop = F.least(F.coalesce(c("flag_end_date"), c("last_start")), c("last_start"))
    first = (
        act.join(last_start, ["customer_id", "flag_type"])
        .where(c("flag_start_date") <= stop)
        .withColumn("month", F.explode(F.sequence(month(c("flag_start_date")), month(stop), F.expr("interval 1 month"))))
        .alias("a")
    )
    later = act.withColumn("month", month(c("flag_start_date"))).alias("b")
    starts_later = F.struct(c("a.flag_start_date"), c("a.risk_flag_id")) < F.struct(c("b.flag_start_date"), c("b.risk_flag_id"))
    ends = F.least(c("a.flag_end_date"), c("b.flag_end_date"))
    return (
        first.join(later, (c("a.customer_id") == c("b.customer_id")) & (c("a.flag_type") == c("b.flag_type")) & (c("a.month") == c("b.month")) & starts_later)
        .where(ends.isNull() | (c("b.flag_start_date") <= ends))
        .select(c("a.customer_id").alias("customer_id"), c("a.flag_type").alias("flag_type"),
                F.least("a.risk_flag_id", "b.risk_flag_id").alias("risk_flag_id_1"), F.greatest("a.risk_flag_id", "b.risk_flag_id").alias("risk_flag_id_2"),
                c("b.flag_start_date").alias("overlap_start"), ends.alias("overlap_end"))
    )


def branch_portfolio_summary(daily: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Daily counts and balances per branch, state and currency.

    ``daily`` may be the daily snapshot or the account daily balances: status is
    taken from the account dimension, exactly as the snapshot carries it, so the
    dimension is joined once.
    """
    br = dim_accounts.select("account_id", "state_code", "branch_id", c("account_status").alias("current_status"))
    return (
        daily.select("account_id", "snapshot_date", "currency_code", "ledger_balance", "available_balance")
        .join(br, "account_id", "inner")
        .groupBy("snapshot_date", "state_code", "branch_id", "currency_code")
        .agg(F.count(F.lit(1)).alias("account_count"), F.count_if(c("current_status") == "OPEN").alias("open_count"),
             exact_sum("ledger_balance").alias("ledger_balance_total"), exact_sum("available_balance").alias("available_balance_total"))
    )


def hardship_customers_in_arrears(profile: DataFrame, snapshot: DataFrame) -> DataFrame:
    care = profile.where(c("hardship_active")).select("customer_id", "snapshot_date", "vulnerable_customer")
    return (
        snapshot.where(c("arrears_days") > 0)
        .join(care, ["customer_id", "snapshot_date"], "inner")
        .select("customer_id", "snapshot_date", "account_id", "arrears_days", "ledger_balance", "vulnerable_customer")
    )


def product_mix_by_customer_type(dim_accounts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    cust = dim_customers.select(c("customer_id").alias("primary_customer_id"), "customer_type")
    return (
        dim_accounts.join(cust, "primary_customer_id", "left")
        .groupBy("customer_type", "product_family", "account_status")
        .agg(F.count(F.lit(1)).alias("account_count"), F.count_distinct("primary_customer_id").alias("customer_count"))
    )


def approx_distinct_cards_per_merchant(current_cards: DataFrame) -> DataFrame:
    """Distinct cards per merchant, counted exactly: a sketch can miss one card of a small merchant, a third of its count."""
    return (
        current_cards.where(c("merchant_name_clean").isNotNull())
        .groupBy("merchant_name_clean")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.count_distinct("card_id_hash").cast("double").alias("distinct_cards"))
    )


def approx_amount_quantiles(normalized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of settled size per category (rank error about 1/accuracy)."""
    size = F.abs(c("signed_amount"))
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (
        is_settled(normalized).groupBy("transaction_category")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select("transaction_category", "row_count", *[c("q")[i].cast(MONEY).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def clearing_lag_quantiles(current_cards: DataFrame, accuracy: int = 10_000) -> DataFrame:
    lag = (epoch_micros("cleared_at_utc") - epoch_micros("authorization_at_utc")) / F.lit(float(MICROS_PER_HOUR))
    q = F.percentile_approx(c("lag_hours"), [0.5, 0.95], accuracy)
    return (
        current_cards.where((c("card_transaction_status") == "CLEARED") & c("cleared_at_utc").isNotNull())
        .select("card_transaction_type", lag.alias("lag_hours"))
        .groupBy("card_transaction_type")
        .agg(F.count(F.lit(1)).alias("cleared_count"), F.avg("lag_hours").alias("mean_lag_hours"), q.alias("q"))
        .select("card_transaction_type", "cleared_count", "mean_lag_hours",
                c("q")[0].alias("p50_lag_hours"), c("q")[1].alias("p95_lag_hours"))
    )


def customer_age_bands(dim_customers: DataFrame) -> DataFrame:
    """Customers per customer type, age band and status, with how many carry an active risk flag."""
    return dim_customers.groupBy("customer_type", "age_band", "customer_status").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(c("has_active_risk_flag")).alias("flagged_count"),
    )
