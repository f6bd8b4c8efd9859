"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

UTC = dt.timezone.utc


def as_utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ISO time (``'2025-03-15 12:00:00'``) or date as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    parsed = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(as_utc(value)).cast(T.TimestampType())


def nonempty(col: Column) -> Column:
    """NULL when the string is NULL or ''; the value otherwise."""
    return F.when(col != F.lit(""), col)


def amount_or_zero(col: Column, dtype: T.DecimalType = T.DecimalType(18, 8)) -> Column:
    """Parsed amount; 0 when empty or missing; NULL when present but unparsable."""
    return F.when(col.isNull() | (col == F.lit("")), F.lit(0).cast(dtype)).otherwise(col.try_cast(dtype))


def positive_amount(col: Column, dtype: T.DecimalType = T.DecimalType(18, 8)) -> Column:
    """True when the amount parses to a value above 0 (empty or bad amounts count as 0)."""
    return F.coalesce(col.try_cast(dtype) > F.lit(0), F.lit(False))


def newest_first(ts: str, key: str = "id") -> list[Column]:
    """Sort order newest first: NULL time first, ties by ``key`` descending."""
    return [F.col(ts).desc_nulls_first(), F.col(key).desc()]


def length_over(col: Column, limit: int = 255) -> Column:
    return F.coalesce(F.char_length(col) > F.lit(limit), F.lit(False))
