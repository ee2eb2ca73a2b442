"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def assert_same(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame equals the DuckDB statement as a bag of rows; returns the row count."""
    got_cols = df.columns
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert got_cols == want_cols, f"columns differ:\n spark {got_cols}\n duck  {want_cols}"
    if columns is not None:
        assert got_cols == columns
    got = rows_of(df.collect())
    exp = rows_of(want)
    if got != exp:
        extra = list((got - exp).items())[:5]
        missing = list((exp - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - exp).values())} extra, {sum((exp - got).values())} missing\n extra {extra}\n missing {missing}")
    return sum(got.values())
