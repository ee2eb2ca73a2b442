"""Date-effective customer history from successive daily full snapshots, and transactions as they were known.

Input rows are customer snapshots stamped with ``snapshot_date``. A customer's
version changes when any tracked attribute changes; a customer missing from a
snapshot is deleted from that date (and may return later as a new version). The
window per customer is ordered by snapshot date, so it holds at most one row per
snapshot: its size is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col

TRACKED = ["customer_type", "customer_status", "residency_status", "tax_residency_country", "privacy_opt_out"]


def customer_history(snapshots: DataFrame) -> DataFrame:
    """One row per customer version: valid_from, valid_to (inclusive; null while current), record_status and the tracked attributes.

    ``record_status`` is CURRENT, CHANGED (another version follows at the next
    snapshot) or DELETED (the customer is missing from it). Days without any snapshot delete nobody.
    """
    dates = snapshots.select("snapshot_date").distinct()
    next_date = dates.select("snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("next_snapshot"))
    rows = snapshots.select("customer_id", "snapshot_date", F.struct(*TRACKED).alias("attributes")).join(next_date, "snapshot_date")
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    goes_on = F.lag("attributes").over(w).eqNullSafe(c("attributes")) & F.lag("next_snapshot").over(w).eqNullSafe(c("snapshot_date"))
    versioned = rows.withColumn("starts", (~goes_on).cast("int")).withColumn("version", F.sum("starts").over(w))
    versions = versioned.groupBy("customer_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.first("attributes").alias("attributes"), F.max(F.struct("snapshot_date", "next_snapshot"))["next_snapshot"].alias("after"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("version"))
    status = F.when(c("after").isNull(), "CURRENT").when(following == c("after"), "CHANGED").otherwise("DELETED")
    return versions.select("customer_id", "valid_from", F.date_sub("after", 1).alias("valid_to"), status.alias("record_status"), *[c(f"attributes.{t}").alias(t) for t in TRACKED])


def transactions_as_known(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Every row of the transaction fact with its customer's version in force on the posting date.

    A customer's versions travel as one short list, so the join is on the customer
    alone and never multiplies transactions. Spark splits the transactions of a busy customer over
    several tasks. Transactions before the first version stay, with null attributes.
    """
    fields = ["valid_from", "valid_to", *TRACKED]
    versions = history.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("versions"))
    started = F.filter("versions", lambda v: v["valid_from"] <= c("posted_date"))
    rows = fact.select("transaction_id", "customer_id", "posted_date", "signed_amount", "currency_code").join(versions, "customer_id", "left")
    known = rows.withColumn("v", F.try_element_at(started, F.lit(-1)))
    deleted = F.when(c("v").isNotNull(), F.coalesce(c("v.valid_to") < c("posted_date"), F.lit(False)))
    return known.select("transaction_id", "customer_id", "posted_date", "signed_amount", "currency_code",
                        c("v.valid_from").alias("version_valid_from"), *[c(f"v.{t}").alias(t) for t in TRACKED], deleted.alias("was_deleted"))
