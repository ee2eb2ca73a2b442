"""Unsupervised anomaly scores: how unusual each transaction is against its own account's history.

Per account, currency and direction (money in or out), the median and the
median absolute deviation of the transaction size are estimated with
``percentile_approx``, a bounded-memory sketch that Spark merges map-side. A
score is the distance from the median in robust standard deviations. Short
histories say little about an account's own spread, so theirs is mixed with the
usual relative spread of all transactions in the same currency and direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col

# 1.4826 x MAD estimates the standard deviation for normally distributed sizes.
MAD_SCALE = 1.4826
# The usual spread counts as so many transactions beside an account's own.
PEER_WEIGHT = 5
# The spread is at least this share of an account's usual size, so that a fee a little off the usual one is not unusual.
LEAST_SPREAD = 0.05
# Scores at or above this mark a transaction as anomalous.
ANOMALY_Z = 3.5


def transaction_anomaly_scores(normalized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row per settled transaction with its account's history and its score, which is never null."""
    settled = normalized.where((c("transaction_status") == "POSTED") & ~c("is_pending")).select(
        "transaction_id", "account_id", "currency_code", "posted_date", "transaction_category", "signed_amount",
        F.abs(F.coalesce("signed_amount", F.lit(0))).cast("double").alias("size"),
        F.when(c("signed_amount") < 0, F.lit("OUT")).otherwise(F.lit("IN")).alias("direction"),
    )
    keys, peers = ["account_id", "currency_code", "direction"], ["currency_code", "direction"]
    same = lambda a, b, names: [c(f"{a}.{k}").eqNullSafe(c(f"{b}.{k}")) for k in names]
    usual = settled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("history_count"), F.percentile_approx("size", 0.5, accuracy).alias("median_size"))
    off = settled.alias("t").join(usual.alias("u"), same("t", "u", keys)).select(
        "t.*", "history_count", "median_size", F.abs(c("size") - c("median_size")).alias("off"))
    own = off.groupBy(*keys).agg(F.percentile_approx("off", 0.5, accuracy).alias("mad_size"))
    relative = c("off") / F.greatest(c("median_size"), F.lit(0.01))
    peer = off.groupBy(*peers).agg(F.percentile_approx(relative, 0.5, accuracy).alias("peer_spread"))
    rows = (off.alias("o").join(own.alias("m"), same("o", "m", keys)).select("o.*", "mad_size").alias("s")
            .join(peer.alias("p"), same("s", "p", peers)).select("s.*", "peer_spread"))
    mixed = (c("history_count") * c("mad_size") + PEER_WEIGHT * c("peer_spread") * c("median_size")) / (c("history_count") + PEER_WEIGHT)
    spread = F.greatest(mixed * MAD_SCALE, c("median_size") * LEAST_SPREAD, F.lit(0.01))
    z = (c("size") - c("median_size")) / spread
    return rows.select(
        "transaction_id", "account_id", "currency_code", "posted_date", "transaction_category", "signed_amount", "direction",
        "history_count", "median_size", "mad_size", z.alias("anomaly_score"), (F.abs(z) >= ANOMALY_Z).alias("is_anomalous"))
