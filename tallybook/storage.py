"""Where stored tables live: a shared folder named by the session.

Stored tables (raw zone, marts, incremental state, stream checkpoints) go under
``spark.tallybook.warehouse`` when set, else under the session's checkpoint
folder (``spark.checkpoint.dir``). A session without a checkpoint folder gets
one inside its SQL warehouse, which executors share wherever Spark can write
managed tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tallybook.warehouse"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set inside the SQL warehouse where the session names none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "warehouse")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the warehouse for one run of a job."""
    return os.path.join(warehouse_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it reread: evaluated once, with its lineage cut."""
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)

