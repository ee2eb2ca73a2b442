"""Join rows to the one row of their group where single groups may hold a large share of all rows.

A plain join sends all rows of a group to one task. Here, groups that hold a
thousandth of all rows or more are spread over several salts. There can be at
most a thousand of them, so the list that marks their rows is safe to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.storage import stored

HOT_SHARE = 1000
SALTS = 64

c = F.col


def _same(keys: list[str], a: str, b: str) -> Column:
    return reduce(Column.__and__, [c(f"{a}.{k}").eqNullSafe(c(f"{b}.{k}")) for k in keys])


def hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """The values of column ``key`` that hold a thousandth of all rows or more, without null. ``rows`` is read twice."""
    least = rows.count() / HOT_SHARE
    return stored(rows.where(c(key).isNotNull()).groupBy(key).count().where(c("count") >= least).select(key), f"hot-{key}")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per ``keys`` and its number of rows in column ``size``.

    Null keys match null keys. Rows without a group are left out. ``groups`` is evaluated once; ``rows`` is read once.
    """
    groups = stored(groups, "groups")
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = c(size) * HOT_SHARE >= F.lit(total)
    hot = groups.where(is_hot).select(*keys, F.lit(True).alias("__hot"))
    salted = (rows.alias("r").join(F.broadcast(hot.alias("h")), _same(keys, "r", "h"), "left")
              .select("r.*", F.when(c("__hot"), F.pmod(F.xxhash64(*[c(f"r.{x}") for x in rows.columns]), F.lit(SALTS))).otherwise(0).cast("int").alias("__salt")))
    copies = groups.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.when(is_hot, SALTS - 1).otherwise(0))))
    found = salted.alias("r").join(copies.alias("g"), _same([*keys, "__salt"], "r", "g"))
    return found.select(*[c(f"r.{x}") for x in rows.columns], *[c(f"g.{x}") for x in groups.columns if x not in keys])
