"""Figures that add up over levels or time: balances by branch and product, and merchants' reach over any 30 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.config import MONEY

c = F.col

LEVELS = {
    "BRANCH_PRODUCT": ["state_code", "branch_id", "product_family"],
    "BRANCH": ["state_code", "branch_id"],
    "STATE": ["state_code"],
    "PRODUCT": ["product_family"],
    "TOTAL": [],
}
SKETCH_BITS = 12


def liquidity_rollup(daily: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Balances per date and currency by branch and product family, branch, state, product family, and in total.

    ``level`` tells a column that is rolled up from one that is unknown: both are null.
    Accounts are summed at the finest level first, so only those sums are copied per level.
    """
    places = dim_accounts.select("account_id", *LEVELS["BRANCH_PRODUCT"])
    by_date, sums = ["snapshot_date", "currency_code"], ["ledger_balance", "available_balance"]
    finest = daily.select("account_id", *by_date, *sums).join(places, "account_id").groupBy(*by_date, *LEVELS["BRANCH_PRODUCT"]).agg(
        F.count(F.lit(1)).alias("account_count"), *[F.sum(x).alias(x) for x in sums], F.sum(F.least("ledger_balance", F.lit(0).cast(MONEY))).alias("overdrawn_balance"))
    rolled = [F.grouping(x) for x in LEVELS["BRANCH_PRODUCT"]]
    level = F.lit(None).cast("string")
    for name, kept in LEVELS.items():
        marks = [mark == int(x not in kept) for mark, x in zip(rolled, LEVELS["BRANCH_PRODUCT"], strict=True)]
        level = F.when(marks[0] & marks[1] & marks[2], F.lit(name)).otherwise(level)
    sets = [[c(x) for x in (*by_date, *kept)] for kept in LEVELS.values()]
    return finest.groupingSets(sets, *by_date, *LEVELS["BRANCH_PRODUCT"]).agg(
        level.alias("level"), F.sum("account_count").alias("account_count"), *[F.sum(x).cast(MONEY).alias(x) for x in (*sums, "overdrawn_balance")])


def daily_card_sketches(current_cards: DataFrame) -> DataFrame:
    """One sketch of the cards used per merchant and local day. Sketches of days can be merged, which counts of distinct cards cannot."""
    known = current_cards.where("merchant_name_clean IS NOT NULL AND card_id_hash IS NOT NULL")
    return known.groupBy("merchant_name_clean", c("authorization_at").cast("date").alias("use_date")).agg(F.hll_sketch_agg("card_id_hash", SKETCH_BITS).alias("cards"))


def rolling_merchant_reach(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Distinct cards per merchant in the ``days`` up to each day on which it was used.

    The standard error is under 2 percent; counts of a few dozen cards are practically exact.
    Windows hold one row per merchant and day, however many cards there are.
    """
    recent = Window.partitionBy("merchant_name_clean").orderBy(F.unix_date("use_date")).rangeBetween(1 - days, 0)
    return sketches.select("merchant_name_clean", "use_date", F.hll_sketch_estimate(F.hll_union_agg("cards").over(recent)).alias("distinct_cards"))
