"""How reported activity was revised after its first report, as later loads arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.config import MONEY
from tallybook.functions import rules
from tallybook.operators.latest import latest_per_key
from tallybook.plans.risk import RISK_MARKERS
from tallybook.plans.transactions import card_shape, ledger_shape

c = F.col


def versions_by_load_date(clean: DataFrame, key: str) -> DataFrame:
    """The last version of each ``key`` on every local date that loaded one. Rows without a load time are left out."""
    dated = clean.where(c("ingested_at").isNotNull()).withColumn("load_date", c("ingested_at").cast("date"))
    return latest_per_key(dated, [key, "load_date"], "ingested_at_utc")


def activity_revisions(clean_ledger: DataFrame, clean_cards: DataFrame) -> DataFrame:
    """Per posting date, currency and load date, the change in settled count and net amount that the load brought.

    A version that replaces another takes the old one out of its day and puts
    the new one into its own, so each load costs its own rows and no earlier
    state is rebuilt. Loads that change neither figure of a day have no row.
    """
    columns = ["transaction_id", "ingested_at", "posted_date", "currency_code", "signed_amount", "transaction_status", "is_pending"]
    ledger = versions_by_load_date(clean_ledger.drop("transaction_description", "effective_date"), "transaction_id")
    cards = versions_by_load_date(clean_cards.drop("card_id_hash", "decline_reason_code"), "card_transaction_id")
    versions = ledger_shape(ledger).select(*columns).unionByName(card_shape(cards).select(*columns))

    settled = (c("transaction_status") == F.lit("POSTED")) & ~c("is_pending")
    state = F.when(settled, F.struct("posted_date", "currency_code", "signed_amount"))
    rows = versions.select("transaction_id", c("ingested_at").cast("date").alias("load_date"), state.alias("now"))
    rows = rows.withColumn("before", F.lag("now").over(Window.partitionBy("transaction_id").orderBy("load_date"))).where(~c("now").eqNullSafe(c("before")))
    moves = F.array(F.struct(c("now").alias("at"), F.lit(1).alias("sign")), F.struct(c("before").alias("at"), F.lit(-1).alias("sign")))
    return (
        rows.select("load_date", F.explode(moves).alias("move")).where("move.at IS NOT NULL")
        .groupBy("move.at.posted_date", "move.at.currency_code", "load_date")
        .agg(F.sum("move.sign").alias("count_change"), F.coalesce(F.sum(c("move.sign") * c("move.at.signed_amount")), F.lit(0)).cast(MONEY).alias("net_change"))
        .where("count_change <> 0 OR net_change <> 0")
        .withColumn("days_after", F.date_diff("load_date", "posted_date"))
    )


def risk_profile_revisions(clean_flags: DataFrame, customers: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(customer_id, snapshot_date, marker, reported_value, current_value) where a marker reads differently now than it did at the end of that day.

    Each version of a flag was known from its load date until the next version's.
    It marks the ``dates`` that it covers and on which it was known, so no past profile is rebuilt.
    """
    known = clean_flags.where(c("risk_flag_updated_at").isNotNull()).withColumn("known_from", c("risk_flag_updated_at").cast("date"))
    versions = latest_per_key(known, ["risk_flag_id", "known_from"], "updated_at_utc")
    next_version = F.lead("known_from").over(Window.partitionBy("risk_flag_id").orderBy("known_from"))
    spine = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    covered = F.filter(spine, lambda d: rules.effective_on(c("flag_start_date"), c("flag_end_date"), d))
    marker = F.create_map(*[F.lit(x) for pair in RISK_MARKERS.items() for x in pair])[c("flag_type")]
    marked = (versions.withColumn("known_until", next_version).where("flag_status = 'ACTIVE'")
              .select("customer_id", marker.alias("marker"), "known_from", "known_until", F.explode(covered).alias("snapshot_date")))
    then = (c("snapshot_date") >= c("known_from")) & F.coalesce(c("snapshot_date") < c("known_until"), F.lit(True))
    found = marked.where(c("marker").isNotNull()).groupBy("customer_id", "snapshot_date", "marker").agg(
        F.bool_or(then).alias("reported_value"), F.bool_or(c("known_until").isNull()).alias("current_value"))
    return found.where("reported_value <> current_value").join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
