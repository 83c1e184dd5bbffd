"""Access to a folder of source tables stored as ``<root>/<name>.parquet``.

The analytics jobs read the landing tables in this form: one Parquet file or folder per
landing table, with the landing files' own column names and the cells' text kept as
delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("circuits", "constructors", "drivers", "statuses", "seasons", "races",
                  "results", "sprint_results", "qualifying", "lap_times", "pit_stops")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several source tables from ``root``, in the order named."""
    return [read_table(spark, root, n) for n in names]
