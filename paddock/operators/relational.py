"""Joins and grouped measures used by the marts and the analytics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dimension: DataFrame, key: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join of a fact table with a dimension on one shared key column.

    NULL or unmatched keys drop the fact row; a repeated dimension key multiplies it.  No
    strategy is forced: the planner broadcasts the dimension when its measured size is
    under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    dim = dimension.select(key, *columns) if columns is not None else dimension
    return fact.join(dim, on=key, how="inner")


def standings(df: DataFrame, keys: Sequence[str], measure: str = "points",
              win: Column | None = None, total_name: str = "total_points",
              wins_name: str = "wins") -> DataFrame:
    """Sum a measure and count wins per key in one aggregate.

    NULL measures are skipped (all-NULL gives NULL), NULL keys form their own group and the
    win count is 0, never NULL, when no row matches.  Partial aggregation runs before the
    shuffle, so a key holding a large share of rows costs one partial row per task.
    """
    win = win if win is not None else (F.col("position") == 1)
    return df.groupBy(*keys).agg(F.sum(measure).alias(total_name),
                                 F.count_if(win).alias(wins_name))
