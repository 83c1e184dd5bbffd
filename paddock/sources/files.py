"""CSV and Parquet scans and writes.

Every path is a URI; the session's configured filesystems decide what is reachable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources import folders


def csv_typed_scan(spark: SparkSession, path: str, schema: StructType,
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Read headed CSV under a declared schema, binding columns by position.

    Header names are ignored, cells that do not parse as their declared type become NULL,
    short rows are padded with NULL and extra cells are cut; the row is always kept
    (``PERMISSIVE`` mode).  A doubled quote inside a quoted cell is one quote.  Extra reader options pass straight through.  The path is
    listed when the DataFrame is created, so a missing file fails here, before any write.
    """
    reader = (spark.read.schema(schema)
              .option("header", "true")
              .option("mode", "PERMISSIVE")
              .option("escape", '"')
              .option("enforceSchema", "true"))
    if options:
        reader = reader.options(**dict(options))
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder or glob, optionally under a known schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def partitioned_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet folder, restoring partition columns from folder names.

    The schema must include the partition columns; giving it fixes their types and lets an
    empty table (a folder with no data files) read as an empty, correctly typed DataFrame.
    Local tables of very many small partitions, as results by race, are read by ``folders``.
    """
    names = folders.many_folders(spark, path, schema)
    if names:
        return folders.scan(spark, path, schema, names)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder with the DataFrame's rows."""
    df.write.mode("overwrite").parquet(path)


#: Rows that one task writes of a partition value, at most by about half more.
WRITER_ROWS = 5_000_000


def _cluster(df: DataFrame, column: str, writer_rows: int) -> DataFrame:
    """Deal rows out by the partition column, values of more than ``writer_rows`` to several tasks.

    Values are counted first, which reads only their column.  A hash of the whole row picks
    the task, so a task that runs again gets the same rows.  The fixed number of tasks, the
    session's shuffle width, keeps the writers spread: partition folders are many and small,
    and folding the shuffle into a few tasks would make each open hundreds of files in turn.
    """
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = {row[column]: -(-row["count"] // writer_rows)
             for row in df.groupBy(column).count().where(F.col("count") > writer_rows).collect()}
    if not large:
        return df.repartition(width, F.col(column))
    # One entry per value that fills several writers: their number is that of all rows over writer_rows.
    writers = F.lit(1)
    for value, count in large.items():
        writers = F.when(F.col(column).eqNullSafe(F.lit(value)), count).otherwise(writers)
    return df.repartition(max(width, sum(large.values())), F.col(column), F.pmod(F.xxhash64(*df.columns), writers))


def partitioned_overwrite(df: DataFrame, path: str, column: str, *, cluster: bool = True,
                          writer_rows: int = WRITER_ROWS) -> int | None:
    """Replace a whole partitioned Parquet table; returns the rows written where the writer counts them.

    Partitions missing from the new rows disappear: the write uses static overwrite
    whatever the session default is.  With ``cluster`` the rows are first dealt out by the
    partition column, so that each partition folder gets one file per ``writer_rows`` rows
    instead of one file per task.  Tables that ``folders`` can write, as those partitioned by
    race on a local file system, are written by it.
    """
    out = _cluster(df, column, writer_rows) if cluster else df
    if folders.can_write(df, path, column):
        return folders.overwrite(out, path, column)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(column)
        .parquet(path))


def replace_partitions(df: DataFrame, path: str, column: str, writer_rows: int = WRITER_ROWS) -> None:
    """Overwrite only the partitions of ``path`` for which ``df`` has rows.

    Every other partition keeps its files untouched (dynamic partition overwrite).
    """
    out = _cluster(df, column, writer_rows)
    if folders.can_write(df, path, column):
        folders.overwrite(out, path, column, keep_others=True)
        return
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path))

