"""Customer ids that probably stand for one person or organisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

EDITS = 2
MARKS = {"same_birth_date": "birth_date", "same_email": "email", "same_mobile": "mobile"}


def _letters(*names: str) -> Column:
    joined = F.concat(*[F.coalesce(c(x), F.lit("")) for x in names])
    return F.nullif(F.regexp_replace(F.lower(joined), r"\s+", ""), F.lit(""))


def _part(size: Column, k: int) -> Column:
    """Where part ``k`` begins in a name of ``size`` letters that is cut into EDITS + 1 parts."""
    return F.floor(size * k / (EDITS + 1)).cast("int")


def _own_parts() -> list[Column]:
    size = F.length("name")
    return [F.struct(size.alias("size"), F.lit(k).alias("part"), F.substr("name", _part(size, k) + 1, _part(size, k + 1) - _part(size, k)).alias("letters"))
            for k in range(EDITS + 1)]


def _parts_to_find() -> list[Column]:
    """What to look for in names up to EDITS letters shorter.

    EDITS changes leave one of EDITS + 1 parts whole. At most k changes lie before
    part k and at most EDITS - k after it, which bounds how far it can have moved.
    """
    out = []
    for shorter in range(EDITS + 1):
        size = F.length("name") - shorter
        for k in range(EDITS + 1):
            for shift in range(max(-k, shorter - (EDITS - k)), min(k, shorter + EDITS - k) + 1):
                begin, width = _part(size, k) + shift, _part(size, k + 1) - _part(size, k)
                fits = (size >= 0) & (begin >= 0) & (begin + width <= F.length("name"))
                out.append(F.when(fits, F.struct(size.alias("size"), F.lit(k).alias("part"), F.substr("name", begin + 1, width).alias("letters"))))
    return out


def probable_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of ids whose names are at most two letters apart and that share a birth date, e-mail address or mobile number.

    Only customers that share such a detail and a part of the name are compared,
    which loses no pair. So a placeholder birth date on many customers doesn't
    lead to a comparison of all of them. The parts are joined by sorting: they
    repeat each customer, so they compress well and Spark would take them for small
    enough to broadcast.
    """
    known = customers.select(
        "customer_id", F.coalesce(_letters("given_name", "family_name"), _letters("business_name")).alias("name"), c("date_of_birth").alias("birth_date"),
        F.nullif(F.lower(F.trim("email_address")), F.lit("")).alias("email"), F.nullif(F.trim("mobile_number"), F.lit("")).alias("mobile")).where("name IS NOT NULL")
    details = F.array(*[F.when(c(x).isNotNull(), F.struct(F.lit(x).alias("kind"), c(x).cast("string").alias("detail"))) for x in MARKS.values()])

    def keyed(parts: list[Column]) -> DataFrame:
        shared = known.select("*", F.explode(F.array_compact(details)).alias("shared"))
        return shared.select(*known.columns, "shared", F.explode(F.array_compact(F.array(*parts))).alias("part")).select(
            F.struct(*known.columns).alias("who"), F.xxhash64("shared", "part").alias("key")).distinct()

    same = {mark: F.coalesce(c(f"a.who.{x}") == c(f"b.who.{x}"), F.lit(False)).alias(mark) for mark, x in MARKS.items()}
    ids = c("a.who.customer_id"), c("b.who.customer_id")
    near = F.levenshtein(c("a.who.name"), c("b.who.name"), EDITS)
    pairs = keyed(_own_parts()).alias("a").join(keyed(_parts_to_find()).alias("b").hint("merge"), "key").where(ids[0] != ids[1]).select(
        F.least(*ids).alias("customer_id_1"), F.greatest(*ids).alias("customer_id_2"), near.alias("name_distance"), *same.values())
    return pairs.where("name_distance >= 0 AND (same_birth_date OR same_email OR same_mobile)").distinct()
