"""Text normalization for codes, labels and merchant names (all JVM-side column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: Column | str) -> Column:
    """A code: leading and trailing spaces removed, upper-cased. Null stays null."""
    return F.upper(F.trim(_col(c)))


def label(c: Column | str) -> Column:
    """A display label: leading and trailing spaces removed, case kept."""
    return F.trim(_col(c))


def code_or(c: Column | str, default: str) -> Column:
    """A code that takes ``default`` when null or empty after trimming."""
    v = code(c)
    return F.when(v.isNull() | (v == F.lit("")), F.lit(default)).otherwise(v)


def merchant_name(c: Column | str, collapse: bool = True) -> Column:
    """Merchant name: trimmed, upper-cased and, by default, every whitespace run made one space."""
    v = code(c)
    if collapse:
        v = F.regexp_replace(v, r"\s+", " ")
    return v
