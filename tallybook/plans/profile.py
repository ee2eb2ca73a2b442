"""Counts of missing, blank and distinct values for every column of a set of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallybook.functions.codes import code

c = F.col

COUNTS = ["row_count", "null_count", "blank_count", "distinct_count", "normalized_count"]


def table_profile(df: DataFrame) -> DataFrame:
    """(column_name and the counts) per column of ``df`` that has any rows.

    Each row becomes one (column, value) pair per column. Pairs are counted
    before the shuffle, so that a common value costs a row per task. Values that
    are equal apart from case and outer spaces then meet in a second, smaller step.
    """
    values = [F.struct(F.lit(f.name).alias("column_name"), c(f.name).cast("string").alias("value"), F.lit(isinstance(f.dataType, StringType)).alias("is_text")) for f in df.schema]
    exact = df.select(F.inline(F.array(*values))).groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    alike = exact.groupBy("column_name", "is_text", F.when(c("is_text"), code("value")).otherwise(c("value")).alias("value")).agg(F.sum("n").alias("n"), F.count("value").alias("spellings"))
    return alike.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(c("value").isNull(), c("n"))).alias("null_count"),
        F.sum(F.when(c("is_text") & (c("value") == ""), c("n"))).alias("blank_count"),
        F.sum("spellings").alias("distinct_count"), F.count("value").alias("normalized_count"))


def feed_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, also for tables without rows. No value of the tables is returned."""
    names = spark.createDataFrame([(t, x) for t, df in tables.items() for x in df.columns], "table_name string, column_name string")
    found = reduce(DataFrame.unionByName, [table_profile(df).withColumn("table_name", F.lit(t)) for t, df in tables.items()])
    return names.join(found, ["table_name", "column_name"], "left").select("table_name", "column_name", *[F.coalesce(c(x), F.lit(0)).alias(x) for x in COUNTS])
