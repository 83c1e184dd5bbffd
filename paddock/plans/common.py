"""Helpers shared by the analytics jobs that read the landing tables directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.parsing import decimal_or_zero


def unique_results(results: DataFrame) -> DataFrame:
    """Results rows equal in resultId are copies: keep one of each."""
    return results.dropDuplicates(["resultId"])


def season_of(races: DataFrame) -> DataFrame:
    """raceId with its season as race_year."""
    return races.select("raceId", F.col("year").alias("race_year"))


def with_season(df: DataFrame, races: DataFrame) -> DataFrame:
    """Attach race_year by inner join on raceId; rows whose race is missing drop out."""
    return df.join(season_of(races), "raceId", "inner")


def points_value(col: str | Column = "points") -> Column:
    """Points text as a decimal number, 0 when it is not a number."""
    return decimal_or_zero(col)


def is_win(col: str = "position") -> Column:
    return F.col(col) == 1


def season_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each distinct result once, with its season; results of missing races left out."""
    return with_season(unique_results(results), races)
