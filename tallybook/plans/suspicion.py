"""Closeness of merchants to suspected cards, along chains of shared cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.grouped import join_groups
from tallybook.storage import stored

c = F.col

RESTART = 0.3
TOLERANCE = 0.0005
HOT_SHARE = 1000
SALTS = 16


def _nodes(links: DataFrame, node: str, all_links: int, *more: Column) -> DataFrame:
    """One row per card or merchant. Those with over a thousand links and a thousandth of all get several copies, each of which serves a part of its links."""
    hot = (c("links") > HOT_SHARE) & (c("links") * HOT_SHARE >= F.lit(all_links))
    return links.groupBy(node).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("links"), *more).withColumn("copies", F.when(hot, SALTS).otherwise(1))


def _salt(other_end: str, copies: str) -> Column:
    return F.pmod(F.hash(other_end), c(copies))


def _flow(ways: DataFrame, nodes: DataFrame, start: str, end: str) -> DataFrame:
    """What the nodes on one side pass on to each node of the other, and whether any of them was reached."""
    copies = nodes.select(start, "level", "reached", F.explode(F.sequence(F.lit(0), c("copies") - 1)).alias(f"{start}_salt"))
    return ways.join(copies, [start, f"{start}_salt"]).groupBy(end).agg(F.sum(c("n") * c("level")).alias("flow"), F.bool_or("reached").alias("reached"))


def suspicion_spread(current_cards: DataFrame) -> DataFrame:
    """Per merchant, the share of time that a random walk from suspected cards spends there, and how that compares with its share of records.

    A walk goes from card to merchant and back along shared records, and starts
    anew at a suspected card with a chance of 0.3 per step. Nodes keep their
    score per record. A step to a neighbour averages that value, so two steps
    shrink any error to half at least. That bounds what is left to gain, and
    rounds end once it is under a thousandth of the smallest score.
    """
    records = current_cards.where("merchant_name_clean IS NOT NULL").select(c("merchant_name_clean").alias("merchant"), c("card_id_hash").alias("card"), (c("fraud_indicator") == "Y").alias("suspected"))
    links = stored(records.groupBy("merchant", "card").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.bool_or("suspected"), F.lit(False)).alias("suspected")), "card-merchant-links")
    walked = links.where("card IS NOT NULL")
    sizes = walked.agg(F.count(F.lit(1)).alias("links"), F.sum("n").alias("records")).first()
    cards = stored(_nodes(walked, "card", sizes.links, F.bool_or("suspected").alias("suspected")), "cards")
    suspects = cards.where("suspected").count()
    known = join_groups(walked.select("merchant", "card", "n"), cards, ["card"], "links").select("merchant", "card", "n", "suspected", _salt("merchant", "copies").alias("card_salt"))
    known = stored(known, "known-links")
    merchants = stored(_nodes(known, "merchant", sizes.links, F.count_if("suspected").alias("suspected_cards"), F.bool_or("suspected").alias("reached")).withColumns(
        {"level": F.lit(0.5 / (sizes.records or 1)), "change": F.lit(None).cast("double")}), "merchants")
    ways = join_groups(known.drop("suspected"), merchants.select("merchant", "links", "copies"), ["merchant"], "links")
    ways = stored(ways.select("merchant", "card", "n", "card_salt", _salt("card", "copies").alias("merchant_salt")), "ways")
    restart = F.when(c("suspected"), F.lit(RESTART / (suspects or 1))).otherwise(0.0)
    reached = merchants.where("reached").count()
    while reached:
        at_cards = cards.join(_flow(ways, merchants, "merchant", "card"), "card").select("card", "copies", "reached", ((restart + (1 - RESTART) * c("flow")) / c("total")).alias("level"))
        level = (1 - RESTART) * c("flow") / c("total")
        before = merchants.select("merchant", "total", "links", "copies", "suspected_cards", c("level").alias("before"))
        merchants = stored(before.join(_flow(ways, at_cards, "card", "merchant"), "merchant").select(
            "merchant", "total", "links", "copies", "suspected_cards", level.alias("level"), "reached", F.abs(level - c("before")).alias("change")), "merchants")
        now = merchants.where("reached").agg(F.count(F.lit(1)).alias("n"), F.max("change").alias("change"), F.min("level").alias("least")).first()
        if now.n == reached and now.change <= TOLERANCE * now.least:
            break
        reached = now.n
    every = links.groupBy("merchant").agg(F.sum("n").alias("records"))
    total = links.agg(F.sum("n")).first()[0]
    score = F.when(c("reached"), c("level") * c("total")).otherwise(0.0)
    return every.join(merchants, "merchant", "left").select(
        c("merchant").alias("merchant_name_clean"), score.alias("suspicion_score"), (score * F.lit(total) / c("records")).alias("lift"),
        F.coalesce("suspected_cards", F.lit(0)).alias("suspected_cards"))
