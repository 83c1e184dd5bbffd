"""Landing CSV files to curated Parquet tables.

``curate`` is a pure DataFrame transform driven by a ``TableSpec``; ``curate_table`` adds
the CSV scan and the Parquet write; ``refresh_curated`` rebuilds the whole curated zone.
None of these shuffle except the clustering of a partitioned table before its write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.functions.columns import (audit_timestamp, drop_columns, rename_columns,
                                       sentinel_to_null)
from paddock.plans.specs import AUDIT_COLUMN, CURATED_ZONE, TableSpec
from paddock.sources.files import (csv_typed_scan, parquet_overwrite, parquet_scan,
                                   partitioned_overwrite, partitioned_scan)


def curate(df: DataFrame, spec: TableSpec, as_of: _dt.datetime | None = None) -> DataFrame:
    """Clean, rename, derive, stamp and order one landing table as ``spec`` describes."""
    if spec.clean_nulls:
        df = sentinel_to_null(df)
    df = rename_columns(df, spec.renames)
    if spec.derived:
        df = df.withColumns({name: make() for name, make in spec.derived.items()})
    df = drop_columns(df, spec.drop)
    return df.select(*spec.columns, audit_timestamp(as_of).alias(AUDIT_COLUMN))


def curated_schema(spark: SparkSession, spec: TableSpec) -> StructType:
    """The curated table's schema, derived from the spec without running a job."""
    return curate(spark.createDataFrame([], spec.schema), spec).schema


def landing_path(landing_dir: str, spec: TableSpec) -> str:
    return f"{landing_dir.rstrip('/')}/{spec.landing_file}"


def curated_path(curated_dir: str, spec: TableSpec) -> str:
    return f"{curated_dir.rstrip('/')}/{spec.name}"


def scan_landing(spark: SparkSession, landing_dir: str, spec: TableSpec,
                 csv_options: dict | None = None) -> DataFrame:
    """Scan one landing file under its declared schema."""
    options = {"multiLine": str(spec.multi_line).lower(), **(csv_options or {})}
    return csv_typed_scan(spark, landing_path(landing_dir, spec), spec.schema, options)


def write_curated(df: DataFrame, curated_dir: str, spec: TableSpec) -> int | None:
    """Replace the curated folder of ``spec`` with ``df``; returns the rows written if the writer counts them."""
    path = curated_path(curated_dir, spec)
    if spec.partition_by:
        return partitioned_overwrite(df, path, spec.partition_by)
    parquet_overwrite(df, path)
    return None


def read_curated(spark: SparkSession, curated_dir: str, spec: TableSpec,
                 columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a curated table back with its known schema, columns in the spec's order.

    The schema is given so that partition columns keep their declared type and an empty
    partitioned table still reads.  With ``columns``, which must include the partition column,
    no others are read from the files.
    """
    schema = curated_schema(spark, spec)
    if columns:
        schema = StructType([field for field in schema if field.name in columns])
    path = curated_path(curated_dir, spec)
    df = partitioned_scan(spark, path, schema) if spec.partition_by else parquet_scan(spark, path, schema)
    return df.select(*schema.fieldNames())


def curate_table(spark: SparkSession, landing_dir: str, curated_dir: str, spec: TableSpec,
                 as_of: _dt.datetime | None = None, csv_options: dict | None = None) -> DataFrame:
    """Curate one landing file into its Parquet folder and return the written table."""
    write_curated(curate(scan_landing(spark, landing_dir, spec, csv_options), spec, as_of),
                  curated_dir, spec)
    return read_curated(spark, curated_dir, spec)


def refresh_curated(spark: SparkSession, landing_dir: str, curated_dir: str,
                    as_of: _dt.datetime | None = None,
                    specs: tuple[TableSpec, ...] = CURATED_ZONE) -> DataFrame:
    """Rebuild every curated table from one landing folder with one shared timestamp.

    All landing files are located before the first write, so a missing file fails the run
    with the curated zone untouched.  Each write is a full overwrite, so rerunning after a
    stop converges to the same tables.  Returns (table_name, row_count) per table.
    """
    stamp = as_of or _dt.datetime.now(_dt.timezone.utc)
    scans = [(spec, scan_landing(spark, landing_dir, spec)) for spec in specs]
    counts = []
    for spec, df in scans:
        rows = write_curated(curate(df, spec, stamp), curated_dir, spec)
        # Where the writer has not counted, counting the written table reads only Parquet footers.
        counts.append((spec.name, read_curated(spark, curated_dir, spec).count() if rows is None else rows))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
