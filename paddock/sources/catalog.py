"""Catalog tables over the lake: managed copies, external tables and guarded reads.

Everything goes through the session catalog with plain SQL or ``spark.catalog`` calls, so
the same code works with the built-in catalog, a Hive metastore or any catalog plugin the
session is configured with.  Writes to an outside warehouse go through ``format``/
``options`` on ``warehouse_overwrite``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_dataset(spark: SparkSession, dataset: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist (optionally at a given location)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(dataset)}{loc}")


def rename_table(spark: SparkSession, table: str, name: str) -> None:
    """Give a catalog table another name in the same namespace."""
    spark.sql(f"ALTER TABLE {_quote(table)} RENAME TO {_quote(name)}")


def warehouse_overwrite(df: DataFrame, table: str, fmt: str | None = None,
                        options: Mapping[str, str] | None = None) -> DataFrame:
    """Replace a named table's contents with ``df``; returns the table as now stored.

    With ``fmt`` the rows go to an outside connector (``df.write.format(fmt)``), which gets
    the table's name as option ``table``, ``direct`` as ``writeMethod`` and the given
    options, which win where they clash.  Otherwise the session catalog keeps a managed
    table: the rows are stored under a name of their own, which then takes the table's
    place.  The old table is only dropped after that, and gets its name back if the exchange
    fails, so any failure leaves the table as it was.
    """
    spark = df.sparkSession
    if fmt:
        settings = {"table": table, "writeMethod": "direct", **dict(options or {})}
        df.write.mode("overwrite").format(fmt).options(**settings).save()
        return spark.read.format(fmt).options(**settings).load()
    if "." in table:
        ensure_dataset(spark, table.rsplit(".", 1)[0])
    new = f"{table}_{uuid.uuid4().hex[:12]}"
    try:
        df.write.options(**dict(options or {})).saveAsTable(new)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(new)}")
        raise
    old = f"{new}_old" if spark.catalog.tableExists(table) else None
    try:
        if old:
            rename_table(spark, table, old)
        rename_table(spark, new, table)
    except Exception:
        if old and spark.catalog.tableExists(old):
            rename_table(spark, old, table)
        spark.sql(f"DROP TABLE IF EXISTS {_quote(new)}")
        raise
    if old:
        spark.sql(f"DROP TABLE {_quote(old)}")
    return spark.table(table)


def publish_table(spark: SparkSession, source_path: str, table: str, schema: StructType | None = None,
                  fmt: str | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Copy a Parquet folder unchanged into a managed or outside table, replacing its contents."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return warehouse_overwrite(reader.parquet(source_path), table, fmt, options)


def table_location(spark: SparkSession, table: str) -> str:
    """Where a catalog table's files lie."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else ""


def external_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Name a Parquet folder in the catalog without copying it; the schema comes from the files.

    Re-registering replaces the name's definition; dropping an external table never
    deletes its files.
    """
    if "." in table:
        ensure_dataset(spark, table.rsplit(".", 1)[0])
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    spark.catalog.createTable(table, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        return sync_partitions(spark, table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def external_partitioned_table(spark: SparkSession, table: str, path: str,
                               partition_columns: Iterable[str]) -> DataFrame:
    """Name a partitioned Parquet folder; partition values come from folder names.

    The partitions are synchronised with the folders (added and dropped) and cached file
    listings are refreshed, so the name never answers with rows of deleted partitions.
    """
    if "." in table:
        ensure_dataset(spark, table.rsplit(".", 1)[0])
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    # The column list and the partition columns are inferred from the folder layout.
    spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{path}'")
    found = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    expected = list(partition_columns)
    if found != expected:
        raise ValueError(f"{path} is partitioned by {found}, expected {expected}")
    return sync_partitions(spark, table)


def sync_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Add partitions found in the folders, drop vanished ones, refresh cached listings."""
    spark.sql(f"MSCK REPAIR TABLE {_quote(table)} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def partition_filtered_read(spark: SparkSession, table: str, column: str,
                            values: Iterable) -> DataFrame:
    """Read a partitioned table only for the named partition values.

    Refuses a read that names no value; the filter is on the partition column, so only the
    named partitions' folders are listed and scanned.
    """
    vals = list(values) if values is not None else []
    if not vals:
        raise ValueError(f"reading {table} requires at least one {column} value")
    return spark.table(table).where(F.col(column).isin(vals))


def truncate_load(spark: SparkSession, pattern: str, table: str,
                  schema: StructType | None = None) -> DataFrame:
    """Load the Parquet files matching a path pattern into a table, replacing its rows.

    Files are listed when the source is created, so a pattern matching nothing raises
    before the table is touched.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return warehouse_overwrite(reader.parquet(pattern), table)
