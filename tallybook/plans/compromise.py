"""Merchants where cards were used shortly before they were marked suspicious elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.timezones import epoch_micros

c = F.col


def common_purchase_points(current_cards: DataFrame, window_days: int = 14) -> DataFrame:
    """Per merchant: cards used there, and how many of them were suspected at another merchant within ``window_days`` after.

    Time is cut into periods as long as the window. What follows a use lies later
    in its own period, or early in the next one, where a copy of the use stands at
    the end of its window. There, the first and last name among the suspected
    merchants tell whether one is another merchant, so no pairs of records are
    made, and a card's records are spread over its periods.
    """
    width = F.lit(window_days * 86_400_000_000)
    known = current_cards.where("merchant_name_clean IS NOT NULL").select(
        c("merchant_name_clean").alias("merchant"), c("card_id_hash").alias("card"), epoch_micros("authorization_at_utc").alias("at"), (c("fraud_indicator") == "Y").alias("suspected"))
    uses = known.groupBy("merchant", "card", "at").agg(F.coalesce(F.bool_or("suspected"), F.lit(False)).alias("suspected"))
    places = F.array(F.struct(F.floor(c("at") / width).alias("period"), c("at").alias("place"), c("suspected"), F.lit(False).alias("copied")),
                     F.struct((F.floor(c("at") / width) + 1).alias("period"), (c("at") + width).alias("place"), F.lit(False).alias("suspected"), F.lit(True).alias("copied")))
    placed = uses.select("merchant", "card", F.inline(places))

    def elsewhere(frame):
        name = F.when(c("suspected"), c("merchant"))
        return F.coalesce((F.min(name).over(frame) != c("merchant")) | (F.max(name).over(frame) != c("merchant")), F.lit(False))

    period = Window.partitionBy("card", "period")
    later = period.orderBy((-c("place")).asc()).rangeBetween(Window.unboundedPreceding, -1)
    early = period.orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = placed.select("merchant", "card", F.when(c("copied"), elsewhere(early)).otherwise(elsewhere(later)).alias("hit"))
    return (
        found.groupBy("merchant", "card").agg(F.bool_or("hit").alias("hit"))
        .groupBy(c("merchant").alias("merchant_name_clean"))
        .agg(F.count("card").alias("cards_used"), F.count_if(c("hit") & c("card").isNotNull()).alias("cards_later_suspected"))
        .withColumn("suspected_share", F.try_divide(c("cards_later_suspected").cast("double"), c("cards_used")))
    )
