"""Mergeable sketches for approximate aggregates.

All of them are Spark's built-in partial aggregates: each task folds its rows into a
small sketch, only sketches cross the shuffle and the final step merges them, so the
memory per group is fixed however many rows a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantiles(col: str | Column, probabilities: Sequence[float], relative_error: float = 1e-4) -> Column:
    """Approximate quantiles (Greenwald-Khanna): each returned value is a value of the data
    whose rank lies within ``relative_error * n`` of the exact rank."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return F.percentile_approx(col, list(probabilities), accuracy)


def distinct_count(col: str | Column, relative_sd: float = 0.01) -> Column:
    """Approximate distinct count (HyperLogLog++) with the given relative standard deviation."""
    return F.approx_count_distinct(col, rsd=relative_sd)
