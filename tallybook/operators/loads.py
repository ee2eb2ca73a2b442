"""Current-state tables kept as one partition per load.

Every load is written to its own ``load=...`` partition with dynamic overwrite:
running a load again replaces it and leaves all others alone. Readers take the
current version of each key over all loads (see ``latest``), so the outcome does
not depend on how rows are grouped into loads or in what order these arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOAD = "load"

c = F.col


def write_loads(rows: DataFrame, path: str, layout: str | None = None) -> None:
    """Replace the loads that column ``load`` names with ``rows``; inside each, files are laid out by ``layout``."""
    parts = [LOAD, *([layout] if layout else [])]
    rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def read_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of all loads with column ``load``. Starts an empty table where there is none."""
    columns = StructType([*schema.fields, StructField(LOAD, StringType())])
    write_loads(spark.createDataFrame([], columns), path)
    return spark.read.schema(columns).parquet(path).select(*columns.names)


def changed_loads(rows: DataFrame, known: DataFrame) -> list[str]:
    """Loads of ``rows`` that ``known`` lacks or holds with other rows, by row count and an order-free sum of row hashes."""
    sums = lambda df: df.groupBy(LOAD).agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")))
    return [r[0] for r in sums(rows).exceptAll(sums(known)).select(LOAD).collect()]
