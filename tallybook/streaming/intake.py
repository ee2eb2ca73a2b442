"""Streaming intake of landed feed batches into keyed current-state tables.

Batches land as Parquet files in a folder. A file-source stream with the feed's
fixed schema picks up new files. Each micro-batch becomes the load of that
number in a table that keeps loads apart (see ``operators.loads``). Progress
lives in the stream's checkpoint, and a replayed micro-batch replaces itself, so
a job stopped at any point and restarted neither loses nor double counts a
record. ``availableNow`` processes everything landed, then stops.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.latest import latest_per_key
from tallybook.operators.loads import LOAD, read_loads, write_loads
from tallybook.sources.schemas import FEED_KEYS, FEED_SCHEMAS, VERSION_COLUMNS


def feed_stream(spark: SparkSession, feed: str, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def run_load_stream(stream: DataFrame, root: str, name: str, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run ``stream`` until all available input is processed; returns what ``prepare`` made of all its micro-batches so far.

    The table lives under ``root/name`` and its progress under ``root/_checkpoints/name``.
    """
    path = os.path.join(root, name)

    def apply(batch: DataFrame, number: int) -> None:
        write_loads(prepare(batch).withColumn(LOAD, F.lit(f"{number:010d}")), path)

    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", os.path.join(root, "_checkpoints", name))
     .trigger(availableNow=True).start().awaitTermination())
    return read_loads(stream.sparkSession, path, prepare(stream).schema).drop(LOAD)


def current_feed(spark: SparkSession, feed: str, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest landed version of each key of ``feed``."""
    rows = run_load_stream(feed_stream(spark, feed, landing, max_files_per_trigger), root, f"{feed}_current")
    return latest_per_key(rows, FEED_KEYS[feed], VERSION_COLUMNS[feed])


def card_stream_ingest(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert landed card batches into the current-state card table under ``root``; returns the table."""
    return current_feed(spark, "card_transactions", landing, root, max_files_per_trigger)


def risk_flag_stream_state(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert landed risk-flag extracts into the current-state flag table under ``root``; returns the table."""
    return current_feed(spark, "risk_customer_flags", landing, root, max_files_per_trigger)
