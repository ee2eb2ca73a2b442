"""Session settings suited to running the warehouse on a large cluster.

Adaptive execution sizes shuffles at run time: it coalesces small partitions,
splits skewed join partitions (a hot account or card) and splits heavy dates in
rebalanced writes, so one fixed partition count serves very different volumes.
ANSI mode makes malformed casts fail instead of turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_settings(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores in all."""
    return {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
        "spark.sql.shuffle.partitions": str(max(total_cores * 4, 8)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    }


def apply_settings(spark: SparkSession, total_cores: int) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for k, v in recommended_settings(total_cores).items():
        spark.conf.set(k, v)
