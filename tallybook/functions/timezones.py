"""Zone handling: feeds carry UTC wall clock, marts carry local wall clock."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.config import DEFAULT_TZ


def to_local(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """UTC wall clock (timestamp_ntz) to local wall clock in ``tz``, honouring daylight saving.

    The zone's offset is looked up for the second since 1970 that the wall clock shows
    in UTC, so the session time zone plays no part. ``convert_timezone`` would give the
    same but parses the zone's name again for each row, which takes several times as long.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    second = F.unix_date(c.cast("date")).cast("bigint") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60 + F.second(c)
    offset = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(second), tz)) - second
    return c + F.make_dt_interval(secs=offset.cast("decimal(18,6)"))


def business_date(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of a UTC wall-clock timestamp."""
    return to_local(ts, tz).cast("date")


def local_to_utc(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local wall clock in ``tz`` back to UTC wall clock."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), c)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal, independent of the session and Python time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, without any zone arithmetic."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
