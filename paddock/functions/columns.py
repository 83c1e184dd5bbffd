"""Column operators that know nothing about racing.

Each function returns a Column or a DataFrame built from one projection, so a chain of
them collapses into a single ``Project`` node that stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The two-character marker the landing files use for a missing value.
NULL_TOKEN = "\\N"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an explicit mapping in one projection.

    Names are matched the way the session resolves them (case-insensitively by default)
    and a name that is not present is skipped, so a mapping written for a slightly
    different file still applies where it can.
    """
    return df.withColumnsRenamed(dict(mapping)) if mapping else df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; names that are not present are ignored."""
    cols = list(columns)
    return df.drop(*cols) if cols else df


def select_alias(df: DataFrame, pairs: Iterable[tuple[str | Column, str]]) -> DataFrame:
    """Pick, order and alias columns: each pair is (source column or expression, new name)."""
    return df.select([(F.col(c) if isinstance(c, str) else c).alias(name) for c, name in pairs])


def sentinel_to_null(df: DataFrame, token: str = NULL_TOKEN) -> DataFrame:
    """Turn every string cell exactly equal to ``token`` into NULL.

    Only string columns are touched: comparing a typed column with the token would need a
    cast that fails under ANSI mode, and a typed column holds no token text anyway.
    """
    targets = {f.name: F.nullif(F.col(f.name), F.lit(token))
               for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(targets) if targets else df


def concat_columns(*cols: str | Column, sep: str = " ") -> Column:
    """Join columns with a separator; the result is NULL if any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def combine_timestamp(date_col: str | Column, time_col: str | Column,
                      pattern: str = "yyyy-MM-dd HH:mm:ss", zone: str | None = "UTC") -> Column:
    """Build a timestamp from date text and time text.

    NULL when either part is NULL or the joined text does not match ``pattern``.  With a
    ``zone`` the wall-clock text is read in that zone whatever the session's zone is; with
    ``zone=None`` it is read in the session's zone.
    """
    text = concat_columns(date_col, time_col, sep=" ")
    if zone is None:
        return F.try_to_timestamp(text, F.lit(pattern))
    # Appending the zone id makes the parse independent of the session's zone.
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(pattern + " VV"))


def audit_timestamp(as_of: _dt.datetime | None = None) -> Column:
    """One timestamp per write: the caller's fixed clock, or the query's start time."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def conditional_value(cond: Column, value, otherwise=None) -> Column:
    """Pick ``value`` where ``cond`` is true; a NULL condition takes the else branch."""
    expr = F.when(cond, value)
    return expr.otherwise(otherwise) if otherwise is not None else expr
