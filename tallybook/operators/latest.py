"""Keep the current version of each key.

``max(struct(version, ...))`` is an ordinary aggregate, so Spark combines it
map-side before the shuffle: a key that carries a large share of all rows is
reduced inside each input partition instead of landing whole on one task, as a
``row_number`` window would. Rows equal in key and version must be identical,
which makes the choice among ties irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` (nulls lose), all columns kept."""
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version).alias("__v"), *[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__latest"))
        .select(*keys, F.col(f"__latest.__v").alias(version), *[F.col(f"__latest.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


def earliest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest non-null ``version``."""
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version).alias("__v"), *[F.col(c) for c in rest])
    return (
        df.where(F.col(version).isNotNull())
        .groupBy(*keys)
        .agg(F.min(packed).alias("__first"))
        .select(*keys, F.col("__first.__v").alias(version), *[F.col(f"__first.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )
