"""What was known about a card and a merchant when a card was used, for fraud models.

Counts over a card's past are running sums: a use adds one when it happens and
takes it away once it is too old. Each use is shuffled once by card and once by
merchant. Cards and merchants with a large share of all uses are cut into spans of
time, each of which starts with what is left from the spans before it. The number of
tasks grows with the rows, so that each task can sort its rows in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.rules import fraud_suspected
from tallybook.functions.timezones import epoch_micros
from tallybook.operators.grouped import hot_keys
from tallybook.storage import stored

c = F.col

DAY = 86_400_000_000
WEEK = 7 * DAY
TASK_ROWS = 200_000
FEATURES = ["card_transaction_id", "prior_count_24h", "prior_count_7d", "amount_ratio", "seconds_since_previous", "is_new_merchant", "merchant_suspected_before", "is_fraud_suspected"]


def _spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` to one task per ``TASK_ROWS`` of ``count``. Fewer, larger tasks would sort on disk."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_ROWS)), *keys)


def _suspicions(clean_cards: DataFrame) -> DataFrame:
    """When each id was first known as suspected at each merchant."""
    known = clean_cards.where("fraud_indicator = 'Y' AND merchant_name_clean IS NOT NULL")
    return known.groupBy(c("card_transaction_id").alias("id"), c("merchant_name_clean").alias("merchant")).agg(F.min(epoch_micros("ingested_at_utc")).alias("at"))


def _first_records(clean_cards: DataFrame, suspicions: DataFrame) -> DataFrame:
    """One row per id from its earliest-loaded record, with the time from which the id itself was suspected at its merchant."""
    loaded = epoch_micros("ingested_at_utc")
    first = F.struct(loaded.alias("loaded"), c("card_id_hash").alias("card"), epoch_micros("authorization_at_utc").alias("at"),
                     c("authorization_amount").alias("amount"), c("authorization_currency_code").alias("currency"), c("merchant_name_clean").alias("merchant"))
    records = _spread(clean_cards.select(c("card_transaction_id").alias("id"), first.alias("r"), "fraud_indicator"), clean_cards.count(), "id")
    ids = records.groupBy("id").agg(F.min("r").alias("r"), F.max(F.struct("r.loaded", "fraud_indicator")).alias("last"))
    own = suspicions.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("merchant", "at"))).alias("suspected"))
    return ids.join(own, "id", "left").select("id", "r.card", "r.at", "r.amount", "r.currency", "r.merchant", F.try_element_at("suspected", c("r.merchant")).alias("own_suspected_at"),
                                              fraud_suspected(c("last.fraud_indicator")).alias("is_fraud_suspected"))


def _in_spans(rows: DataFrame, busy: DataFrame, length: int) -> DataFrame:
    """``rows`` with ``span``: the number of the span of time for the keys that ``busy`` lists, null for all others."""
    key = busy.columns[0]
    marked = rows.join(F.broadcast(busy.withColumn("is_busy", F.lit(True))), key, "left")
    return marked.withColumn("span", F.when(c("is_busy"), F.floor(c("at") / length))).drop("is_busy")


def _last_before(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest use in earlier spans, for each of ``keys`` and span."""
    spans = rows.groupBy(*keys, "span").agg(F.max("at").alias("at"))
    return spans.withColumn("at", F.lag("at").over(Window.partitionBy(*keys).orderBy("span"))).where("at IS NOT NULL")


def _since(start: Column, last: Column) -> Column:
    return F.floor((start - last) / 1_000_000)


def _card_past(ids: DataFrame, count: int) -> DataFrame:
    """``ids`` with the counts, amounts, merchants and time since the last use over each card's earlier ids."""
    rows = _in_spans(ids, hot_keys(ids, "card"), WEEK)
    busy = rows.where("span IS NOT NULL")
    week_before = busy.select("card", (c("span") + 1).alias("span"), "at", "amount", "currency", F.lit(1).alias("n"))
    carried = [week_before, *[_last_before(busy, keys).withColumn("n", F.lit(0)) for keys in (["card"], ["card", "merchant"])]]
    every = rows.withColumns({"n": F.lit(1), "unknown": F.when(c("card").isNull(), c("id"))})  # unknown cards have no past in common
    for more in carried:
        every = every.unionByName(more, allowMissingColumns=True)

    card = ["card", "unknown", "span"]
    is_new = F.when(c("merchant").isNotNull(), c("at") <= F.min("at").over(Window.partitionBy(*card, "merchant")))
    kept = F.when(c("id").isNotNull(), F.struct("id", "merchant", "own_suspected_at", "is_fraud_suspected", is_new.alias("is_new_merchant")))
    event = lambda at, day, week, is_use: F.struct(at.alias("moment"), day.alias("day"), week.alias("week"), F.lit(is_use).alias("is_use"), (c("kept") if is_use else F.lit(None)).alias("use"))
    none = F.lit(0)
    events = F.array(event(c("at"), c("n"), c("n"), True), event(c("at") + DAY + 1, -c("n"), none, False), event(c("at") + WEEK + 1, none, -c("n"), False))
    moves = _spread(every, count, *card).withColumn("kept", kept).select(*card, "amount", "currency", F.inline(events))

    before = Window.partitionBy(*card).orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    counted = moves.withColumns({
        "prior_count_24h": F.coalesce(F.sum("day").over(before), F.lit(0)), "prior_count_7d": F.coalesce(F.sum("week").over(before), F.lit(0)),
        "seconds_since_previous": _since(c("moment"), F.max(F.when(c("is_use"), c("moment"))).over(before))}).where("use IS NOT NULL OR week != 0")
    same_currency = Window.partitionBy(*card, "currency").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    known = c("amount").isNotNull() & c("currency").isNotNull()
    count = F.sum(F.when(known, c("week"))).over(same_currency)
    amounts = F.sum(F.when(known, c("amount") * c("week"))).over(same_currency)
    ratio = F.when(c("currency").isNotNull() & (count > 0), F.try_divide((c("amount") * count).cast("double"), amounts.cast("double")))
    return counted.withColumn("amount_ratio", ratio).where("use IS NOT NULL").select(
        "use.*", c("moment").alias("at"), "prior_count_24h", "prior_count_7d", "amount_ratio", "seconds_since_previous")


def _merchant_past(rows: DataFrame, ids: DataFrame, suspicions: DataFrame, count: int) -> DataFrame:
    """``rows`` with the number of other ids known as suspected at the merchant by then. ``ids`` has the merchants and times of ``rows``."""
    busy = hot_keys(ids, "merchant")
    found = _in_spans(suspicions.groupBy("merchant", "at").agg(F.count(F.lit(1)).alias("n")), busy, DAY)
    days = _in_spans(ids.select("merchant", "at", F.lit(0).alias("n")), busy, DAY).unionByName(found).where("span IS NOT NULL")
    earlier = Window.partitionBy("merchant").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.groupBy("merchant", "span").agg(F.sum("n").alias("n")).select("merchant", "span", (c("span") * DAY).alias("at"), F.sum("n").over(earlier).alias("n")).where("n > 0")
    spread = F.when(c("merchant").isNull(), F.xxhash64("id")).otherwise(c("span"))  # nothing is counted for unknown merchants
    every = _in_spans(rows, busy, DAY).withColumns({"span": spread, "n": F.lit(0)}).unionByName(found, allowMissingColumns=True).unionByName(totals, allowMissingColumns=True)
    until = Window.partitionBy("merchant", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.coalesce((c("own_suspected_at") <= c("at")).cast("int"), F.lit(0))
    others = F.when(c("merchant").isNull(), 0).otherwise(F.sum("n").over(until) - own)
    return _spread(every, count, "merchant", "span").withColumn("merchant_suspected_before", others.cast("long")).where("id IS NOT NULL")


def card_risk_features(clean_cards: DataFrame) -> DataFrame:
    """One row per card transaction id with features as of its authorization and the suspicion marker as label.

    Features read only what was authorized before that moment and markers loaded
    by then. The label is the marker of the latest-loaded record.
    """
    suspicions = stored(_suspicions(clean_cards), "suspicions")
    ids = stored(_first_records(clean_cards, suspicions), "card-uses")
    count = ids.count()
    return _merchant_past(_card_past(ids, count), ids, suspicions, count).withColumnRenamed("id", "card_transaction_id").select(*FEATURES)
