"""Reading, typing and landing the nine raw feeds."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.sources.schemas import FEED_NAMES, FEED_SCHEMAS
from tallybook.storage import fresh_location, remove_own_folder


class FeedSchemaError(ValueError):
    """A delivered feed lacks a declared column."""


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project a delivered feed onto its declared schema.

    Extra columns are ignored, a missing declared column raises, and every column
    is cast to its declared type. Casts run under ANSI mode, so a value that cannot
    take its type fails the job instead of turning into null.
    """
    schema = FEED_SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise FeedSchemaError(f"{name}: missing declared columns {missing}")
    cols = []
    for f in schema.fields:
        src = df.schema[present[f.name.lower()]]
        c = F.col(present[f.name.lower()])
        cols.append((c if src.dataType == f.dataType else F.expr(f"cast(`{src.name}` as {f.dataType.simpleString()})")).alias(f.name))
    return df.select(*cols)


def read_feed(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one feed stored at ``location`` (a file or folder) in ``fmt``.

    Parquet and ORC carry their own types; CSV and JSON are read as text and cast,
    so the declared schema is the only source of types.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", "true").option("inferSchema", "false").option("multiLine", "true").option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    elif fmt == "json":
        reader = reader.option("primitivesAsString", "true")
    return typed(reader.load(location), name)


def read_feeds(spark: SparkSession, root: str, fmt: str = "parquet", names=None) -> dict[str, DataFrame]:
    """All (or the named) feeds under ``root``, laid out as ``{root}/{name}.{fmt}``."""
    return {n: read_feed(spark, n, feed_path(root, n, fmt), fmt) for n in (names or FEED_NAMES)}


def land_raw_zone(feeds: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Store each typed feed as a Parquet table under ``root``, replacing any previous load.

    Nothing is filtered, trimmed or de-duplicated. Returns the stored location per feed.
    """
    out = {}
    for name, df in feeds.items():
        path = os.path.join(root, name)
        typed(df, name).write.mode("overwrite").parquet(path)
        out[name] = path
    return out


def read_raw_zone(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_feed(spark, n, os.path.join(root, n), "parquet") for n in (names or FEED_NAMES)}


def feed_row_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Load audit: one row per feed with its row count, ordered by feed name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in sorted(feeds.items())]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


# Text formats mark nulls with this character so that empty strings survive a round trip.
CSV_NULL = "\u0000"

# Zone-less timestamps are written to text with all six fractional digits (the default keeps three).
MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


# Text is stored compressed. Such files can't be split, so many files of bounded size are best.
TEXT_FILES = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}


def _csv_options(io):
    """Values may hold line breaks and quotes."""
    return (io.option("header", "true").option("multiLine", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").option("nullValue", CSV_NULL))


# Rows are first compared in so many parts. Only parts that differ are compared row by row.
PARTS = 4096


def row_digest(names: list[str]) -> list[Column]:
    """``digest_0`` and ``digest_1``, 128 bits in all. Hashes skip nulls, so they also cover which values are null."""
    cells = [x for name in names for x in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(F.lit(seed), *cells).alias(f"digest_{seed}") for seed in (0, 1)]


def rows_compared(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row (rows_written, rows_read, rows_differing) for two tables with the same columns, repeats counted.

    Rows are known by their digest. Equal parts of the two tables have equal sums of
    digests, so only digests from parts with other sums are shuffled.
    """
    digests, digest = ["digest_0", "digest_1"], row_digest(written.columns)
    sides = written.select(*digest, F.lit(1).alias("side")).unionByName(read.select(*digest, F.lit(-1).alias("side")))
    sides = sides.withColumn("part", F.pmod("digest_0", F.lit(PARTS)))
    sizes = [F.count_if(F.col("side") == 1).alias("w"), F.count_if(F.col("side") == -1).alias("r")]
    halves = [half for x in digests for half in (F.shiftright(x, 32), F.col(x).bitwiseAND(F.lit(0xFFFFFFFF)))]  # their sums can't overflow
    parts = sides.groupBy("part").agg(*sizes, F.array(*[F.sum(half * F.col("side")) for half in halves]).alias("sums"))
    unequal = parts.where((F.col("w") != F.col("r")) | F.exists("sums", lambda x: x != 0)).select("part")
    per_row = sides.join(F.broadcast(unequal), "part", "left_semi").groupBy(*digests).agg(*sizes)
    total = lambda x, name: F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(name)
    found = parts.select("w", "r", F.lit(0).alias("d")).unionByName(per_row.select(F.lit(0).alias("w"), F.lit(0).alias("r"), F.abs(F.col("w") - F.col("r")).alias("d")))
    return found.agg(total("w", "rows_written"), total("r", "rows_read"), total("d", "rows_differing"))


def format_round_trip(spark: SparkSession, feeds: dict[str, DataFrame], root: str | None = None, formats=("csv", "json", "orc")) -> DataFrame:
    """Write every typed feed in each format, read it back with the declared schema, and report
    per (feed, format) the rows written, the rows read back and the rows that differ.

    Files stay under ``root``. Without it, each goes to a new folder that is removed once its rows are compared.
    """
    found = []
    for name, df in sorted(feeds.items()):
        src = typed(df, name)
        for fmt in formats:
            path = os.path.join(root, fmt, name) if root else fresh_location(spark, f"{name}-{fmt}")
            writer = src.write.mode("overwrite").format(fmt).option("timestampNTZFormat", MICROS_FORMAT).option("ignoreNullFields", "false")
            writer = writer if fmt == "orc" else writer.options(**TEXT_FILES)
            (_csv_options(writer) if fmt == "csv" else writer).save(path)
            reader = spark.read.format(fmt)
            back = typed((_csv_options(reader) if fmt == "csv" else reader).load(path), name)
            found.append((name, fmt, *rows_compared(src, back).first()))
            if not root:
                remove_own_folder(spark, path)
    return spark.createDataFrame(found, "table_name string, format string, rows_written bigint, rows_read bigint, rows_differing bigint")
