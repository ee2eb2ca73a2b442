"""Writing stored tables: full replacement, optionally laid out by a date column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Store ``df`` as Parquet at ``path``, replacing any previous version.

    With ``partition_by`` the table is laid out by that (date) column. The
    ``rebalance`` hint lets adaptive execution gather each date into few files
    while splitting a heavy date across tasks, so neither small-file sprawl nor
    a single oversized task appears at scale.
    """
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", partition_by)
        writer_df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        writer_df.write.mode("overwrite").parquet(path)
    return path


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table back with the columns of ``schema`` in their order, also where it has no rows and so no files."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
