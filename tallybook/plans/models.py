"""The model graph: cleaned feeds, intermediate models and marts, built lazily from raw feeds.

``Models`` holds nine raw DataFrames and a reporting date and exposes every
model as a lazily built DataFrame, so a caller asks for what it needs and Spark
plans only that. Nothing here triggers an action except resolving the default
reporting date and the snapshot dates of the risk profile, each a single small
aggregate.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.config import DEFAULT_TZ
from tallybook.operators.latest import latest_per_key
from tallybook.plans import accounts, balances, cleaning, customers, risk, transactions
from tallybook.sources.schemas import FEED_KEYS

c = F.col


def reporting_date(raw_balances: DataFrame) -> dt.date:
    """Default reporting date: the latest balance date delivered (a repeatable stand-in for today)."""
    d = raw_balances.agg(F.max("balance_date")).first()[0]
    if d is None:
        raise ValueError("no balance dates to derive a reporting date from; pass as_of")
    return d


def default_now(as_of: dt.date) -> dt.datetime:
    """Default UTC clock: midnight UTC at the start of the day after the reporting date."""
    return dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())


class Models:
    def __init__(self, raw: dict[str, DataFrame], as_of: dt.date | None = None, tz: str = DEFAULT_TZ):
        self.raw = raw
        self.tz = tz
        self._as_of = as_of

    @property
    def as_of(self) -> dt.date:
        if self._as_of is None:
            self._as_of = reporting_date(self.raw["daily_account_balances"])
        return self._as_of

    # cleaned feeds
    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw["core_customers"], self.tz)

    @cached_property
    def clean_accounts(self) -> DataFrame:
        return cleaning.clean_accounts(self.raw["core_accounts"], self.tz)

    @cached_property
    def clean_relationships(self) -> DataFrame:
        return cleaning.clean_relationships(self.raw["account_relationships"], self.tz)

    @cached_property
    def clean_ledger_transactions(self) -> DataFrame:
        return cleaning.clean_ledger_transactions(self.raw["core_transactions"], self.tz)

    @cached_property
    def clean_card_transactions(self) -> DataFrame:
        return cleaning.clean_card_transactions(self.raw["card_transactions"], self.tz)

    @cached_property
    def clean_balances(self) -> DataFrame:
        return cleaning.clean_balances(self.raw["daily_account_balances"], self.tz)

    @cached_property
    def clean_risk_flags(self) -> DataFrame:
        return cleaning.clean_risk_flags(self.raw["risk_customer_flags"], self.tz)

    @cached_property
    def clean_branches(self) -> DataFrame:
        return cleaning.clean_branches(self.raw["branch_reference"], self.tz)

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw["product_reference"], self.tz)

    # transactions
    def _current_only(self, feed: str, unread: tuple[str, ...]) -> DataFrame:
        """The current version of each raw row, so that replaced versions needn't be cleaned. Columns ``unread`` are null."""
        raw = self.raw[feed]
        return latest_per_key(raw.withColumns({x: F.lit(None).cast(raw.schema[x].dataType) for x in unread}), FEED_KEYS[feed], "ingested_at")

    @cached_property
    def current_ledger(self) -> DataFrame:
        """Current ledger versions without the free-text description, which no model reads."""
        return transactions.current_ledger(self.clean_ledger_transactions.drop("transaction_description"))

    @cached_property
    def current_cards(self) -> DataFrame:
        return transactions.current_cards(self.clean_card_transactions)

    @cached_property
    def ledger_normalized(self) -> DataFrame:
        current = self._current_only("core_transactions", ("transaction_description", "effective_date"))
        return transactions.ledger_shape(cleaning.clean_ledger_transactions(current, self.tz))

    @cached_property
    def card_normalized(self) -> DataFrame:
        current = self._current_only("card_transactions", ("card_id_hash", "decline_reason_code"))
        return transactions.card_shape(cleaning.clean_card_transactions(current, self.tz))

    @cached_property
    def transactions_normalized(self) -> DataFrame:
        return self.ledger_normalized.unionByName(self.card_normalized)

    @cached_property
    def daily_activity(self) -> DataFrame:
        return transactions.daily_activity(self.transactions_normalized)

    # accounts
    @cached_property
    def account_parties(self) -> DataFrame:
        return accounts.account_parties(self.clean_relationships, self.clean_accounts, self.clean_customers, self.as_of)

    @cached_property
    def holder_summary(self) -> DataFrame:
        return accounts.holder_summary(accounts.current_holders(self.clean_relationships, self.as_of))

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return accounts.dim_accounts(self.clean_accounts, self.clean_products, self.clean_branches, self.holder_summary)

    # balances
    @cached_property
    def account_daily_balances(self) -> DataFrame:
        return balances.account_daily_balances(self.clean_balances, self.clean_accounts, self.daily_activity)

    # customers and risk
    @cached_property
    def current_flags(self) -> DataFrame:
        """Current flag events; severity and case id are left out, as no model reads them."""
        return customers.current_flags(self.clean_risk_flags.drop("severity", "source_case_id"))

    @cached_property
    def current_risk_flags(self) -> DataFrame:
        return customers.current_risk_flags(self.clean_risk_flags, self.as_of)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.clean_customers, self.current_risk_flags, self.as_of)

    # marts built straight from the graph (``plans.marts`` stores them and reads them back)
    @cached_property
    def fact_transactions(self) -> DataFrame:
        return transactions.fact_transactions(self.transactions_normalized, self.dim_accounts)

    @cached_property
    def fact_account_daily_snapshot(self) -> DataFrame:
        return balances.fact_account_daily_snapshot(self.account_daily_balances, self.dim_accounts)

    @cached_property
    def snapshot_dates(self) -> list:
        """Distinct dates of the daily snapshot: balance dates of accounts the dimension knows.

        Same dates as the snapshot itself, found with a semi-join instead of building it.
        """
        known = self.clean_accounts.select("account_id")
        dated = self.clean_balances.select("account_id", c("balance_date").alias("snapshot_date")).join(known, "account_id", "left_semi")
        return risk.snapshot_dates(dated)

    @cached_property
    def customer_risk_profile(self) -> DataFrame:
        return risk.customer_risk_profile(self.dim_customers, self.fact_account_daily_snapshot, self.current_flags,
                                          self.snapshot_dates)
