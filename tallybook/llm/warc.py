"""Write pages to WARC archives, read them back, and merge their capture index.

Spark's text writer makes the archives: each value is one record, and the line
separator is the blank lines that end a record. So archives are committed like
any other Spark output, on any file system Spark can write.

The index is an external merge. Each archive gives a run of captures sorted by
URL key and time. Runs are dealt out by ranges of that order, and each range
merges its parts of the runs with a loser tree, which gives one global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.storage import fresh_location, stored

ARCHIVE_BYTES = 16 << 20
INDEX_ROWS = 200_000
LINE = "\r\n"
INDEX = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_digest string, "
         "payload_bytes long, refers_to long, archive string, offset long, length long")
ORDER = ["url_key", "captured_at", "page_id"]

c = F.col


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes: 10 hex digits make 8 base32 digits."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header_value(value: Column) -> Column:
    """``value`` fit for a header line: percent, control characters and spaces are percent-encoded."""
    out = F.replace(value, F.lit("%"), F.lit("%25"))
    for code in (*range(33), 127):
        out = F.replace(out, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return out


def write_archives(pages: DataFrame, path: str, crawled_at: str = "2024-01-01T00:00:00Z", least_bytes: int = 0,
                   id: str = "page_id", url: str = "url", html: str = "html", captured_at: str | None = None) -> None:
    """Write one record per row of ``pages`` to gzipped WARC files in the new folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes the one with the smallest
    id is a response record. The others are revisit records that refer to it and
    hold no payload. A null html is an empty payload, a null url an empty one.
    Rows that repeat an id are judged by their own payloads.
    ``captured_at`` names a column of UTC times as text; without it all rows
    have the time ``crawled_at``.
    """
    when = F.coalesce(c(captured_at), F.lit(crawled_at)) if captured_at else F.lit(crawled_at)
    body = F.coalesce(c(html), F.lit(""))
    rows = pages.select(c(id).alias("page_id"), c(url).alias("url"), when.alias("time"), body.alias("body"),
                        F.octet_length(body).cast("long").alias("bytes"), base32_sha1(body).alias("digest"))
    marks = stored(rows.select("page_id", "digest", "bytes"), "payloads")
    firsts = marks.where(c("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = marks.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    total = marks.agg(F.sum("bytes") + 1024 * F.count(F.lit(1))).first()[0] or 0
    archives = max(1, math.ceil(total / ARCHIVE_BYTES))
    # Both sides are dealt alike, so the join needs no other shuffle of the payloads.
    same = ["page_id", "digest"]
    records = rows.repartition(archives, *same).join(repeats.repartition(archives, *same), same, "left")

    again = c("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), c("bytes"), F.lit(LINE + LINE))
    block = F.concat(http, F.when(again, "").otherwise(c("body")))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    lines = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "), name(c("page_id")), F.lit(f"{LINE}WARC-Date: "), c("time"),
        F.lit(f"{LINE}WARC-Target-URI: "), _header_value(F.coalesce(c("url"), F.lit(""))),
        F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), c("digest"),
        F.when(again, F.concat(F.lit(f"{LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{LINE}WARC-Refers-To: "), name(c("first")))).otherwise(""),
        F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "), F.octet_length("block"), F.lit(LINE + LINE), c("block"))
    records.withColumn("block", block).select(lines.alias("record")).write.option("lineSep", LINE + LINE).text(path, compression="gzip")


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """(headers, block, offset, length) of each record of an unzipped archive."""
    at, gap = 0, (LINE + LINE).encode()
    while at < len(data):
        end = data.index(gap, at)
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in data[at:end].decode().split(LINE)[1:])
        stop = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:stop], at, stop + 4 - at
        at = stop + 4


def url_key(url: str) -> str:
    """Sort key that keeps a host with its subdomains: ``com,example)/path?query``, lower case."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + parts.path + (f"?{parts.query}" if parts.query else "")


def _number(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def _captures(archive: str, data: bytes) -> list[dict]:
    """The archive's run of captures in index order. A response's digest and size are those of the payload read."""
    run = []
    for headers, block, offset, length in read_records(data):
        http, _, payload = block.partition((LINE + LINE).encode())
        kind, url = headers["WARC-Type"], unquote(headers["WARC-Target-URI"])
        full = kind == "response"
        run.append({
            "url_key": url_key(url), "captured_at": headers["WARC-Date"], "page_id": _number(headers["WARC-Record-ID"]), "url": url, "record_type": kind,
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if full else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if full else int(http.rpartition(b"Content-Length: ")[2]),
            "refers_to": None if full else _number(headers["WARC-Refers-To"]), "archive": archive, "offset": offset, "length": length})
    return sorted(run, key=_order)


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["page_id"] is not None, capture["page_id"] or 0


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each node holds the run that lost there, so an output costs one path to the root."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    places = [0] * size
    heads = [(0, _order(run[0]), i) if run else (1, (), i) for i, run in enumerate(runs)] + [(1, (), i) for i in range(len(runs), size)]
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]), key=heads.__getitem__)
    best = winners[1]
    while not heads[best][0]:
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = (0, _order(runs[best][places[best]]), best) if places[best] < len(runs[best]) else (1, (), best)
        node = (best + size) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in ``path``, in order of URL key, time and page id over partitions and rows.

    Each row names the archive, and the offset and length of its record once unzipped. A revisit's
    digest and size are those of the payload that it refers to.
    """
    schema = spark.createDataFrame([], INDEX).schema
    arrow = pa.schema([(f.name, pa.int64() if f.dataType.typeName() == "long" else pa.string()) for f in schema])

    def index(batches):
        for batch in batches:
            for archive, data in zip(batch.column(0), batch.column(1), strict=True):
                yield pa.RecordBatch.from_pylist(_captures(archive.as_py(), gzip.decompress(data.as_py())), arrow)

    def merge(batches):
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for capture in batch.to_pylist():
                runs.setdefault(capture["archive"], []).append(capture)
        merged, some = merge_runs([sorted(run, key=_order) for run in runs.values()]), []
        for capture in merged:
            some.append(capture)
            if len(some) == 10_000:
                yield pa.RecordBatch.from_pylist(some, arrow)
                some = []
        yield pa.RecordBatch.from_pylist(some, arrow)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = stored(archives.mapInArrow(index, schema), "runs")
    return runs.repartitionByRange(max(1, math.ceil(runs.count() / INDEX_ROWS)), *ORDER, "archive").mapInArrow(merge, schema)


def archived(pages: DataFrame, **settings) -> DataFrame:
    """Write ``pages`` to archives in a fresh shared folder and return their capture index."""
    path = fresh_location(pages.sparkSession, "warc")
    write_archives(pages, path, **settings)
    return capture_index(pages.sparkSession, path)
