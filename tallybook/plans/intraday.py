"""The lowest balance of each account within a business day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.config import MONEY
from tallybook.functions.timezones import business_date
from tallybook.plans import transactions
from tallybook.plans.balances import current_balances

c = F.col


def settled_instants(clean_ledger: DataFrame, clean_cards: DataFrame, tz: str) -> DataFrame:
    """(account_id, business_date, currency_code, at, amount): settled movement per UTC instant.

    Local times repeat an hour when daylight saving ends, so the order within a day is that of UTC.
    """
    ledger = transactions.current_ledger(clean_ledger.drop("transaction_description")).withColumn("posted_at", c("posted_at_utc"))
    cards = transactions.current_cards(clean_cards).withColumn("cleared_at", c("cleared_at_utc")).withColumn("authorization_at", c("authorization_at_utc"))
    columns = ["account_id", "posted_at", "currency_code", "signed_amount", "transaction_status", "is_pending"]
    rows = transactions.ledger_shape(ledger).select(*columns).unionByName(transactions.card_shape(cards).select(*columns))
    return (transactions.is_settled(rows).groupBy("account_id", business_date("posted_at", tz).alias("business_date"), "currency_code", c("posted_at").alias("at"))
            .agg(F.sum("signed_amount").alias("amount")))


def intraday_balance_low(clean_balances: DataFrame, clean_ledger: DataFrame, clean_cards: DataFrame, tz: str) -> DataFrame:
    """Lowest running balance per account and day with settled transactions, from the balance of the day before.

    Running sums have two levels: within each quarter of an hour, and over the
    quarters of a day. So the day of a very busy account is spread over up to a hundred tasks.
    """
    day = ["account_id", "business_date", "currency_code"]
    moves = settled_instants(clean_ledger, clean_cards, tz).withColumn("quarter", F.date_trunc("HOUR", "at") + F.make_dt_interval(mins=F.floor(F.minute("at") / 15).cast("int") * 15))
    running = F.sum("amount").over(Window.partitionBy(*day, "quarter").orderBy("at"))
    quarters = moves.withColumn("reached", running).groupBy(*day, "quarter").agg(F.sum("amount").alias("amount"), F.min(F.struct("reached", "at")).alias("low"))
    before = F.coalesce(F.sum("amount").over(Window.partitionBy(*day).orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lows = quarters.withColumn("before", before).groupBy(*day).agg(F.min(F.struct((c("before") + c("low.reached")).alias("change"), c("low.at").alias("at"))).alias("low"))

    balances = current_balances(clean_balances).where("balance_date IS NOT NULL")
    opening = balances.select("account_id", F.date_add("balance_date", 1).alias("business_date"), "currency_code", c("ledger_balance").alias("opening_balance"))
    closing = balances.select("account_id", c("balance_date").alias("business_date"), c("ledger_balance").alias("closing_balance"))
    fell = c("low.change") < 0
    lowest = (c("opening_balance") + F.when(fell, c("low.change")).otherwise(0)).cast(MONEY)
    hidden = (c("lowest_balance") < 0) & (c("opening_balance") >= 0) & (c("closing_balance") >= 0)
    return (lows.join(opening, day).join(closing, ["account_id", "business_date"], "left")
            .select("account_id", "business_date", "opening_balance", lowest.alias("lowest_balance"), F.when(fell, c("low.at")).alias("lowest_at"), "closing_balance")
            .withColumn("is_hidden_overdraft", F.coalesce(hidden, F.lit(False))))
