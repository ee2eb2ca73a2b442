"""Sessions of card use: runs of authorizations without a long gap, for fraud reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.timezones import epoch_micros

c = F.col


def card_sessions(current_cards: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per card and session. A session ends when the card isn't used for more than ``gap_minutes``.

    ``countries`` lists the merchants' countries: several in one session are a
    sign of a copied card. Records without a card or an authorization time belong
    to no session.

    Uses within one period as long as the gap always share a session, so they are
    combined before any shuffle. A card then has one row per period in use,
    however many records it has.
    """
    width = gap_minutes * 60_000_000
    at = epoch_micros("authorization_at_utc")
    periods = (
        current_cards.where("card_id_hash IS NOT NULL AND authorization_at_utc IS NOT NULL")
        .groupBy("card_id_hash", F.floor(at / F.lit(width)).alias("period"))
        .agg(F.min("authorization_at_utc").alias("first"), F.max("authorization_at_utc").alias("last"), F.count(F.lit(1)).alias("uses"),
             F.count_if(c("card_transaction_status") == "DECLINED").alias("declined"), F.count_if(c("fraud_indicator") == "Y").alias("suspected"),
             F.collect_set("merchant_country_code").alias("countries"))
    )
    in_time = Window.partitionBy("card_id_hash").orderBy("period")
    begins = epoch_micros("first") - F.lag(epoch_micros("last")).over(in_time) > width
    return (
        periods.withColumn("begins", begins).withColumn("session", F.count_if("begins").over(in_time))
        .groupBy("card_id_hash", "session")
        .agg(F.min("first").alias("started_at_utc"), F.max("last").alias("ended_at_utc"), F.sum("uses").alias("authorizations"),
             F.sum("declined").alias("declined"), F.sum("suspected").alias("suspected"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("countries")))).alias("countries"))
        .drop("session")
    )
