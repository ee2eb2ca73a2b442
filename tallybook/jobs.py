"""Runnable jobs: each takes a SparkSession and the folder holding the nine feed files.

Feeds are read as ``{feeds_dir}/{feed}.parquet`` with their declared schemas.
Run parameters default to values taken from the data: the reporting date
``as_of`` is the latest balance date delivered and the clock ``now`` is midnight
UTC after it, so runs are repeatable. Every job returns a DataFrame without
collecting it; jobs that store tables write under the session's warehouse folder
(see ``tallybook.storage``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook import storage
from tallybook.functions.timezones import to_local
from tallybook.operators.latest import latest_per_key
from tallybook.plans import anomaly, balances, cardfeatures, cleaning, compromise, duplicates, followups, fraud, history, households, incremental, intraday, marts, profile, quality, refresh, reports, revisions, risk, rollups, sessions, suspicion, transactions, views
from tallybook.plans import customers as customer_plans
from tallybook.plans.models import Models, default_now
from tallybook.sources import feeds, sinks
from tallybook.sources.feeds import read_feeds
from tallybook.sources.schemas import FEED_KEYS


def _place(spark: SparkSession, root: str | None, name: str) -> str:
    """The caller's folder for stored tables, or a new one for this run."""
    return root or storage.fresh_location(spark, name)


def models(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> Models:
    """The lazily built model graph over the nine feeds in ``feeds_dir``."""
    return Models(read_feeds(spark, feeds_dir), as_of)


def _now(m: Models, now: dt.datetime | None) -> dt.datetime:
    return now if now is not None else default_now(m.as_of)


# cleaned feeds
def clean_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers with names and contacts removed, codes normalized, times in UTC and Sydney local time."""
    return models(spark, feeds_dir).clean_customers


def clean_accounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accounts without the BSB, codes normalized, currency defaulted to AUD, times in UTC and local time."""
    return models(spark, feeds_dir).clean_accounts


def clean_relationships(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Account relationships with the role code normalized and the update time in UTC and local time."""
    return models(spark, feeds_dir).clean_relationships


def clean_ledger_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every delivered ledger row, codes normalized, posting and load times in UTC and local time."""
    return models(spark, feeds_dir).clean_ledger_transactions


def clean_card_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every delivered card record, merchant names normalized, codes upper-cased, times in UTC and local time."""
    return models(spark, feeds_dir).clean_card_transactions


def clean_balances(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every delivered balance row with the currency normalized; the balance date is already local."""
    return models(spark, feeds_dir).clean_balances


def clean_risk_flags(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every risk and care flag event with type, status and severity normalized."""
    return models(spark, feeds_dir).clean_risk_flags


def clean_branches(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Branch reference with names trimmed (case kept) and the state code normalized."""
    return models(spark, feeds_dir).clean_branches


def clean_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product reference with codes normalized and names trimmed."""
    return models(spark, feeds_dir).clean_products


# intermediate models
def ledger_normalized(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current ledger transactions in the shared signed shape."""
    return models(spark, feeds_dir).ledger_normalized


def card_normalized(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current card records in the shared signed shape."""
    return models(spark, feeds_dir).card_normalized


def transactions_normalized(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every current ledger and card transaction, all statuses, in one signed shape."""
    return models(spark, feeds_dir).transactions_normalized


def daily_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Settled transaction count and net movement per account and Sydney business day."""
    return models(spark, feeds_dir).daily_activity


def account_parties(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every relationship with its account and party attributes and whether it is current on ``as_of``."""
    return models(spark, feeds_dir, as_of).account_parties


def holder_summary(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per account: sorted current holder roles and distinct related and authorized customers."""
    return models(spark, feeds_dir, as_of).holder_summary


def account_daily_balances(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """End-of-day balances with that day's settled activity, overdraft flags and defaulted arrears."""
    return models(spark, feeds_dir).account_daily_balances


def current_risk_flags(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers with an active flag in force on ``as_of``, with privacy and expired-KYC markers."""
    return models(spark, feeds_dir, as_of).current_risk_flags


def dim_customers(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Privacy-safe customer dimension with age band and current risk markers."""
    return models(spark, feeds_dir, as_of).dim_customers


def dim_accounts(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Account dimension with product, branch and current-holder summary."""
    return models(spark, feeds_dir, as_of).dim_accounts


# ---- marts (stored, laid out by business date) ------------------------------------------------

def _store_one(spark: SparkSession, df: DataFrame, name: str, root: str | None) -> DataFrame:
    return marts.store_mart(spark, df, _place(spark, root, name), name)


def fact_transactions(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Store the transaction fact laid out by posted_date and return the stored table."""
    return _store_one(spark, models(spark, feeds_dir, as_of).fact_transactions, "fact_transactions", root)


def fact_account_daily_snapshot(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Store the daily account snapshot laid out by snapshot_date and return the stored table."""
    return _store_one(spark, models(spark, feeds_dir, as_of).fact_account_daily_snapshot, "fact_account_daily_snapshot", root)


def customer_risk_profile(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Store the customer risk profile laid out by snapshot_date and return the stored table."""
    return _store_one(spark, models(spark, feeds_dir, as_of).customer_risk_profile, "customer_risk_profile", root)


def build_marts(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Full rebuild: store the five marts (dimensions first), run the declared checks, report row counts.

    The quality report of the build is stored beside the marts as ``quality_report``.
    """
    m = models(spark, feeds_dir, as_of)
    root = _place(spark, root, "marts")
    m.transactions_normalized = storage.stored(m.transactions_normalized, "transactions_normalized")  # for the fact and the checks
    stored = marts.build_marts(spark, m, root)
    sinks.publish(quality.quality_report(spark, _StoredView(m, stored)), f"{root}/quality_report")
    return marts.mart_row_counts(stored)


class _StoredView:
    """The model graph with its marts replaced by their stored tables."""

    def __init__(self, m: Models, stored: dict[str, DataFrame]):
        self._m, self._marts = m, stored

    def __getattr__(self, name):
        return self._marts[name] if name in self._marts else getattr(self._m, name)


def mart_privacy_audit(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """List any forbidden personal or sensitive column that the marts carry (none when correct), from their plans alone."""
    m = models(spark, feeds_dir, as_of)
    return marts.mart_privacy_audit(spark, {name: getattr(m, name) for name in marts.MART_LAYOUT})


# ---- checks -----------------------------------------------------------------------------------

def _clean(m: Models) -> dict[str, DataFrame]:
    return {
        "core_customers": m.clean_customers, "core_accounts": m.clean_accounts,
        "account_relationships": m.clean_relationships, "core_transactions": m.clean_ledger_transactions,
        "card_transactions": m.clean_card_transactions, "daily_account_balances": m.clean_balances,
        "risk_customer_flags": m.clean_risk_flags, "branch_reference": m.clean_branches,
        "product_reference": m.clean_products,
    }


def check_not_null(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Null counts of every declared not-null column of the cleaned feeds."""
    return quality.check_not_null(_clean(models(spark, feeds_dir)))


def check_unique(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every repeated value of the declared unique keys of the feeds."""
    return quality.check_unique(_clean(models(spark, feeds_dir)))


def check_accepted_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Code values outside the documented lists, with their counts."""
    return quality.check_accepted_values(_clean(models(spark, feeds_dir)))


def check_references(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Child keys with no parent row, per declared reference, with their row counts."""
    return quality.check_references(_clean(models(spark, feeds_dir)))


def check_grain(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Account-days that occur more than once in the balances, with their snapshot counts."""
    return quality.check_grain(models(spark, feeds_dir).clean_balances)


def check_amounts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Ledger rows whose source amount is null or negative."""
    return quality.check_amounts(models(spark, feeds_dir).clean_ledger_transactions)


def check_status(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Fact rows that are neither posted nor pending (empty when the fact is correct)."""
    return quality.check_status(models(spark, feeds_dir, as_of).fact_transactions)


def quality_report(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every declared check evaluated into one row with its failure count and pass or fail."""
    m = models(spark, feeds_dir, as_of)
    for name in ("transactions_normalized", "account_daily_balances", "dim_customers", "dim_accounts"):  # each feeds several checks
        setattr(m, name, storage.stored(getattr(m, name), name))
    return quality.quality_report(spark, m)


def source_freshness(spark: SparkSession, feeds_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """pass, warn or error per feed from the age of its newest load time at ``now``."""
    m = models(spark, feeds_dir)
    return quality.source_freshness(spark, m.raw, _now(m, now))


# ---- reports ----------------------------------------------------------------------------------

def pending_card_exposure(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Funds held by uncleared card authorizations per account and currency."""
    return reports.pending_card_exposure(models(spark, feeds_dir).card_normalized)


def overdraft_exposure_daily(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily overdraft exposure per product family and currency."""
    return reports.overdraft_exposure_daily(models(spark, feeds_dir, as_of).fact_account_daily_snapshot)


def arrears_by_product(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily arrears ageing bands per product with account counts and ledger balances."""
    return reports.arrears_by_product(models(spark, feeds_dir, as_of).fact_account_daily_snapshot)


def balance_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Day-on-day ledger change against that day's settled movement, flagging breaks."""
    return reports.balance_reconciliation(models(spark, feeds_dir).account_daily_balances)


def balance_rolling_average(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Seven-day trailing average of each account's available balance."""
    return reports.balance_rolling_average(balances.current_balances(models(spark, feeds_dir).clean_balances))


def dormant_accounts(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None, window_days: int = 30) -> DataFrame:
    """Open accounts with no settled transaction in the last ``window_days`` before ``as_of``."""
    m = models(spark, feeds_dir, as_of)
    return reports.dormant_accounts(m.dim_accounts, m.transactions_normalized, m.as_of, window_days)


def customer_daily_net_flow(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Settled inflow, outflow and net per customer, Sydney day and currency."""
    return reports.customer_daily_net_flow(models(spark, feeds_dir, as_of).fact_transactions)


def card_spend_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly card spend per merchant category and currency."""
    return reports.card_spend_by_category(models(spark, feeds_dir).card_normalized)


def top_merchants_by_state(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The ten merchants with the most posted AUD card spend per home-branch state."""
    m = models(spark, feeds_dir, as_of)
    return reports.top_merchants_by_state(m.transactions_normalized, m.dim_accounts)


def fraud_rate_by_merchant_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of assessed card records marked as suspected fraud, per merchant country."""
    return reports.fraud_rate_by_merchant_country(models(spark, feeds_dir).card_normalized)


def reversal_matching(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each ledger reversal against the transaction it names: found, same account, same amount, how late."""
    return reports.reversal_matching(models(spark, feeds_dir).current_ledger)


def load_lag_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows per whole days between business event and load, per feed and status."""
    m = models(spark, feeds_dir)
    return reports.load_lag_profile(m.clean_ledger_transactions, m.clean_card_transactions)


def redelivery_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Verbatim re-deliveries and restated keys per incremental feed."""
    m = models(spark, feeds_dir)
    names = ["core_transactions", "card_transactions", "daily_account_balances", "risk_customer_flags"]
    return reduce(DataFrame.unionByName, [reports.redelivery_profile(f, m.raw[f], FEED_KEYS[f]) for f in names])


def stale_authorizations(spark: SparkSession, feeds_dir: str, now: dt.datetime | None = None, threshold_days: int = 5) -> DataFrame:
    """Card authorizations still uncleared ``threshold_days`` after they were made."""
    m = models(spark, feeds_dir)
    return reports.stale_authorizations(m.current_cards, _now(m, now), threshold_days)


def active_customer_deposits(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily open deposit accounts of active customers with their balances."""
    m = models(spark, feeds_dir, as_of)
    return reports.active_customer_deposits(m.fact_account_daily_snapshot, m.dim_customers)


def card_velocity_alerts(spark: SparkSession, feeds_dir: str, window_minutes: int = 60, threshold: int = 5) -> DataFrame:
    """Authorizations completing a burst of ``threshold`` or more on one card within the window."""
    raw = models(spark, feeds_dir).raw["card_transactions"]
    cur = latest_per_key(raw.select("card_transaction_id", "card_id_hash", "account_id", "authorization_at", "ingested_at"),
                         ["card_transaction_id"], "ingested_at")
    return reports.card_velocity_alerts(cur, window_minutes, threshold)


def threshold_cash_transactions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Posted AUD deposits and withdrawals at or above the reporting threshold."""
    return reports.threshold_cash_transactions(models(spark, feeds_dir).ledger_normalized)


def structuring_patterns(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Accounts with three or more just-under-threshold deposits within a week."""
    return reports.structuring_patterns(models(spark, feeds_dir).ledger_normalized)


def foreign_currency_card_spend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cleared foreign-currency card spend by merchant country and currency, with settled AUD."""
    return reports.foreign_currency_card_spend(models(spark, feeds_dir).current_cards)


def chargeback_ratio_by_merchant(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Posted purchases against chargebacks and their ratio per merchant."""
    return reports.chargeback_ratio_by_merchant(models(spark, feeds_dir).card_normalized)


def declined_authorizations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Declined authorizations per Sydney day, reason and currency."""
    return reports.declined_authorizations(models(spark, feeds_dir).current_cards)


def risk_flag_daily_counts(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers carrying each risk and care marker per snapshot date."""
    return reports.risk_flag_daily_counts(models(spark, feeds_dir, as_of).customer_risk_profile)


def overlapping_risk_flags(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of active same-type flags on one customer whose periods overlap."""
    return reports.overlapping_risk_flags(models(spark, feeds_dir).current_flags)


def branch_portfolio_summary(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily account counts and balances per branch, state and currency."""
    m = models(spark, feeds_dir, as_of)
    return reports.branch_portfolio_summary(m.account_daily_balances, m.dim_accounts)


def hardship_customers_in_arrears(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Accounts in arrears held by customers under hardship support that day."""
    m = models(spark, feeds_dir, as_of)
    return reports.hardship_customers_in_arrears(m.customer_risk_profile, m.fact_account_daily_snapshot)


def product_mix_by_customer_type(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Account and customer counts per customer type, product family and status."""
    m = models(spark, feeds_dir, as_of)
    return reports.product_mix_by_customer_type(m.dim_accounts, m.dim_customers)


def approx_distinct_cards_per_merchant(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct cards per merchant (HyperLogLog++, about 1% error)."""
    return reports.approx_distinct_cards_per_merchant(models(spark, feeds_dir).current_cards)


def approx_amount_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of settled size per category."""
    return reports.approx_amount_quantiles(models(spark, feeds_dir).transactions_normalized)


def clearing_lag_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clearing lag per card type: exact count and mean, approximate median and 95th percentile."""
    return reports.clearing_lag_quantiles(models(spark, feeds_dir).current_cards)


def restricted_customer_suppression(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customer dimension with optional sensitive attributes withheld under a privacy restriction."""
    return customer_plans.restricted_customer_suppression(models(spark, feeds_dir, as_of).dim_customers)


# ---- incremental loading ----------------------------------------------------------------------

def ledger_incremental_merge(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Merge the ledger's loads (one per Sydney load date) into a current-state table."""
    return incremental.ledger_incremental_merge(models(spark, feeds_dir).raw["core_transactions"], _place(spark, root, "ledger_current"))


def card_batch_upsert(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Apply card processor batches in load order to a current-state card table."""
    return incremental.card_batch_upsert(models(spark, feeds_dir).raw["card_transactions"], _place(spark, root, "cards_current"))


def balance_partition_rerun(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Store balances by balance date, each load replacing only the account-days it carries."""
    return incremental.balance_partition_rerun(models(spark, feeds_dir).raw["daily_account_balances"], _place(spark, root, "balances_by_date"))


def risk_flag_current_state(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Upsert risk-flag events into a table holding each flag's current state."""
    return incremental.risk_flag_current_state(models(spark, feeds_dir).raw["risk_customer_flags"], _place(spark, root, "risk_flags_current"))


def incremental_daily_activity(spark: SparkSession, feeds_dir: str, cutoff: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Daily activity built from loads up to ``cutoff`` (default: a week before ``now``), then
    brought current by rebuilding only the account-days touched by later loads."""
    m = models(spark, feeds_dir)
    if cutoff is None:
        cutoff = _now(m, None) - dt.timedelta(days=7)
    return incremental.incremental_daily_activity(spark, m.raw["core_transactions"], m.raw["card_transactions"],
                                                  cutoff, _place(spark, root, "daily_activity"), m.tz)


def quarantine_ledger_rows(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Write accepted ledger rows and quarantined rows (with the first rule broken); return the quarantine."""
    m = models(spark, feeds_dir)
    out = incremental.quarantine_ledger_rows(spark, m.raw["core_transactions"], m.raw["core_accounts"], _place(spark, root, "ledger_validation"))
    return out["quarantine"].select("transaction_id", "ingested_at", "reason")


def load_raw_zone(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Land the nine delivered feeds as typed raw tables (replacing any previous load) and count rows per feed."""
    root = _place(spark, root, "raw_zone")
    feeds.land_raw_zone(read_feeds(spark, feeds_dir), root)
    return feeds.feed_row_counts(feeds.read_raw_zone(spark, root))


# ---- relationships, privacy and models --------------------------------------------------------

def customer_household_groups(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers linked through shared accounts, with the smallest id of their group and its size."""
    m = models(spark, feeds_dir, as_of)
    return households.customer_household_groups(m.clean_relationships, m.clean_accounts, m.as_of)


def fraud_suspicion_model(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Train the fraud-suspicion model on labelled non-holdout records, store it, and score every current record."""
    m = models(spark, feeds_dir)
    return fraud.fraud_suspicion_model(spark, m.current_cards, m.clean_accounts, _place(spark, root, "fraud_model"))


def transaction_anomaly_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Robust z-scores of each settled transaction against its account's own history."""
    return anomaly.transaction_anomaly_scores(models(spark, feeds_dir).transactions_normalized)


SALT_CONF = "spark.tallybook.customer_key_salt"


def _salt(spark: SparkSession, salt: str | None) -> str:
    salt = salt or spark.conf.get(SALT_CONF, None)
    if not salt:
        raise ValueError(f"pass a salt or set {SALT_CONF}")
    return salt


def customer_surrogate_keys(spark: SparkSession, feeds_dir: str, salt: str | None = None) -> DataFrame:
    """Surrogate customer keys salted with ``salt`` or the session setting ``spark.tallybook.customer_key_salt``."""
    return customer_plans.customer_surrogate_keys(models(spark, feeds_dir).clean_customers, _salt(spark, salt))


def named_model_views(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Register the cleaned feeds and intermediate models as SQL views; return each view's row count via SQL."""
    return views.view_row_counts(spark, views.register_views(spark, models(spark, feeds_dir)))


def customer_age_bands(spark: SparkSession, feeds_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customer counts per type, age band (on ``as_of``) and status, with active-flag counts."""
    return reports.customer_age_bands(models(spark, feeds_dir, as_of).dim_customers)


def feed_roundtrip(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Write each typed feed as CSV, JSON and ORC, read it back with the declared schema and count differences.

    The files stay under ``root`` if it is given.
    """
    return feeds.format_round_trip(spark, read_feeds(spark, feeds_dir), root)


def customer_history_from_snapshots(spark: SparkSession, snapshots_root: str) -> DataFrame:
    """Type-2 customer history from daily full snapshots stored as
    ``{snapshots_root}/{YYYY-MM-DD}/core_customers.parquet`` (one folder per snapshot date).

    All snapshots are read in one scan; each row's snapshot date comes from its file's folder.
    """
    raw = spark.read.parquet(f"{snapshots_root}/*/core_customers.parquet")
    folder_date = F.regexp_extract(F.input_file_name(), r"/(\d{4}-\d{2}-\d{2})/core_customers\.parquet", 1)
    dated = feeds.typed(raw, "core_customers")
    clean = cleaning.clean_customers(dated).withColumn("snapshot_date", F.to_date(folder_date))
    return history.customer_history(clean)


def customer_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type-2 customer history from the successive daily extracts in ``customer_snapshots``, repeated deliveries counted once."""
    raw = spark.read.parquet(feeds.feed_path(feeds_dir, "customer_snapshots")).dropDuplicates(["customer_id", "snapshot_date"])
    return history.customer_history(cleaning.clean_customers(raw, keep=("snapshot_date",)))


def transactions_as_known(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every reported transaction with its customer's attributes in force on the posting date."""
    return history.transactions_as_known(models(spark, feeds_dir).fact_transactions, customer_history(spark, feeds_dir))


def intraday_balance_low(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The lowest balance of each account within each business day, with overdrafts that end-of-day balances hide."""
    m = models(spark, feeds_dir)
    return intraday.intraday_balance_low(m.clean_balances, m.clean_ledger_transactions, m.clean_card_transactions, m.tz)


def refund_matching(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each card refund and chargeback with the one purchase that it most likely reverses."""
    cards = followups.matched_columns(models(spark, feeds_dir).clean_card_transactions)
    return followups.refund_matching(transactions.current_cards(cards))


def clearing_survival(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of card authorizations still uncleared after each number of hours, per type."""
    m = models(spark, feeds_dir)
    newest = m.raw["card_transactions"].agg(F.max("ingested_at")).first()[0]
    return followups.clearing_survival(m.current_cards, newest or dt.datetime.min)


def risk_profile_revisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Risk and care markers that read differently today than at the end of the reported day."""
    m = models(spark, feeds_dir)
    return revisions.risk_profile_revisions(m.clean_risk_flags, m.clean_customers, m.snapshot_dates)


def local_business_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every distinct UTC time in the feeds with its Sydney wall clock, business date and offset."""
    times = []
    for df in read_feeds(spark, feeds_dir).values():
        columns = [f.name for f in df.schema if f.dataType.typeName() == "timestamp_ntz"]
        times.append(df.select(F.explode(F.array(*columns)).alias("utc_at")))
    found = reduce(DataFrame.unionByName, times).where("utc_at IS NOT NULL").distinct().withColumn("local_at", to_local("utc_at"))
    return found.select("utc_at", "local_at", F.col("local_at").cast("date").alias("business_date"),
                        F.timestamp_diff("MINUTE", F.col("utc_at"), F.col("local_at")).cast("int").alias("offset_minutes"))


def account_balance_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each account's balance on every calendar day since its first, with carried-forward days marked."""
    return balances.account_balance_history(models(spark, feeds_dir).clean_balances)


def check_specifications(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Twelve checks of load times, category mapping and merchant category codes, each with its rows checked and failures."""
    m = models(spark, feeds_dir)
    return quality.check_specifications(m.raw, m.ledger_normalized, m.card_normalized)


def account_risk_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each account's risk and care markers per snapshot date, through every connected customer, with counts of those customers."""
    m = models(spark, feeds_dir)
    return risk.account_risk_profile(m.fact_account_daily_snapshot, m.clean_relationships, m.clean_customers, m.current_flags, m.snapshot_dates)


def common_purchase_points(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per merchant, the cards used there and how many were marked suspicious elsewhere within 14 days after."""
    return compromise.common_purchase_points(models(spark, feeds_dir).current_cards)


def activity_revisions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How each load changed the settled activity already reported per posting date and currency."""
    m = models(spark, feeds_dir)
    return revisions.activity_revisions(m.clean_ledger_transactions, m.clean_card_transactions)


def refresh_marts(spark: SparkSession, feeds_dir: str, cutoff: dt.datetime = dt.datetime(2026, 4, 10), root: str | None = None) -> DataFrame:
    """Store the dated marts as of ``cutoff`` (UTC), apply all later loads to them, and list the business dates that changed."""
    raw, root = read_feeds(spark, feeds_dir), _place(spark, root, "refreshed_marts")
    as_of = Models(raw).as_of
    refresh.store_as_of(spark, raw, cutoff, root, as_of=as_of)
    return refresh.refresh_marts(spark, raw, cutoff, root, as_of=as_of)


def feed_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Missing, blank and distinct values of every feed column, and how many differ by more than case and outer spaces."""
    return profile.feed_profile(spark, read_feeds(spark, feeds_dir))


def probable_duplicate_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Pairs of customer ids with nearly the same name and a shared birth date, e-mail address or mobile number."""
    return duplicates.probable_duplicate_customers(models(spark, feeds_dir).raw["core_customers"])


def suspicion_spread(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Merchants scored by their closeness to suspected cards through chains of shared cards."""
    return suspicion.suspicion_spread(models(spark, feeds_dir).current_cards)


def card_risk_features(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Store and return the training table for fraud models: what was known at each card authorization, and the later marker."""
    rows = cardfeatures.card_risk_features(models(spark, feeds_dir).clean_card_transactions)
    return sinks.read_stored(spark, sinks.publish(rows, _place(spark, root, "card_risk_features")), rows.schema)


def deidentified_marts(spark: SparkSession, feeds_dir: str, salt: str | None = None, as_of: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Store copies of the five marts without customer ids under ``root`` and return counts per copy. Fails if an id is left.

    Keys are those of ``customer_surrogate_keys`` with the same salt.
    """
    m = models(spark, feeds_dir, as_of)
    full = marts.build_marts(spark, m, _place(spark, None, "marts"))
    copies = marts.deidentify_marts(spark, full, _salt(spark, salt), _place(spark, root, "deidentified_marts"))
    ids = [m.raw[x].select("customer_id") for x in ("core_customers", "core_accounts", "account_relationships", "risk_customer_flags")]
    ids = reduce(DataFrame.unionByName, ids)
    contents = marts.text_contents(copies, ids, copies["dim_customers"])
    left = marts.columns_with_ids(copies, ids, contents)
    if left:
        raise ValueError(f"customer ids are left in {', '.join(left)}")
    return marts.deidentified_counts(spark, contents)


def liquidity_rollup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily balances by branch, state and product family, with totals at each level."""
    m = models(spark, feeds_dir)
    return rollups.liquidity_rollup(m.account_daily_balances, m.dim_accounts)


def rolling_merchant_reach(spark: SparkSession, feeds_dir: str, root: str | None = None) -> DataFrame:
    """Distinct cards per merchant over any 30 days, from stored daily sketches."""
    sketches = rollups.daily_card_sketches(models(spark, feeds_dir).current_cards)
    return rollups.rolling_merchant_reach(sinks.read_stored(spark, sinks.publish(sketches, _place(spark, root, "card_sketches")), sketches.schema))


def card_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs of card use without a gap of over 30 minutes, with their declined and suspected authorizations and countries."""
    return sessions.card_sessions(models(spark, feeds_dir).current_cards)
