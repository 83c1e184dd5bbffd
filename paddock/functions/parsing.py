"""Text parsers for the landing files' number, lap-time and date formats.

All of them are built-in column expressions (regular expressions plus ``try_`` casts), so
they never raise under ANSI mode and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.columns import NULL_TOKEN

# Whole text of an optionally signed integer.
INT_PATTERN = r"^-?[0-9]+\z"
# Whole text of an optionally signed decimal number with an optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# Lap time as m:ss.SSS: minutes, two-digit seconds below 60, exactly three fraction digits.
LAP_TIME_PATTERN = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})\z"
# Calendar date as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text: str | Column) -> Column:
    """The text read as a double; NULL when it is not a number."""
    return F.when(is_strict_decimal(text), _c(text).try_cast("double"))


def decimal_or_zero(text: str | Column) -> Column:
    """The text read as a double; 0 when it is not a number (points that cannot be read)."""
    return F.coalesce(decimal_or_null(text), F.lit(0.0))


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of a ``m:ss.SSS`` lap time; NULL for other texts and times beyond 32 bits."""
    t = _c(text)
    ms = (F.regexp_extract(t, LAP_TIME_PATTERN, 1).try_cast("decimal(30, 0)") * 60000
          + F.regexp_extract(t, LAP_TIME_PATTERN, 2).try_cast("int") * 1000
          + F.regexp_extract(t, LAP_TIME_PATTERN, 3).try_cast("int"))
    return F.when(t.rlike(LAP_TIME_PATTERN), ms.try_cast("int"))


def is_strict_int32(text: str | Column) -> Column:
    """True when the whole text is an optionally signed integer that fits in 32 bits."""
    t = _c(text)
    v = t.try_cast("bigint")
    return t.rlike(INT_PATTERN) & v.isNotNull() & v.between(_INT32_MIN, _INT32_MAX)


def is_strict_decimal(text: str | Column) -> Column:
    """True when the whole text is a decimal number with an optional fraction."""
    return _c(text).rlike(DECIMAL_PATTERN)


def strict_date(text: str | Column) -> Column:
    """The text read as a real calendar date written yyyy-MM-dd; NULL otherwise."""
    t = _c(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_missing(text: str | Column, token: str = NULL_TOKEN) -> Column:
    """True for a NULL cell or the missing-value token."""
    t = _c(text)
    return t.isNull() | (t == F.lit(token))
