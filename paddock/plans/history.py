"""Every version that the rows of a table had across its snapshots, kept as a stored table.

Each snapshot gets one folder with the versions that are valid in it and those that ended
just before it.  Adding a snapshot therefore reads and writes about one snapshot's rows,
however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def added_snapshots(spark: SparkSession, table: str) -> list[int]:
    """The numbers of the snapshots that were added completely, in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/snapshot=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or [])


def add_snapshot(rows: DataFrame, table: str, keys: list[str], number: int) -> None:
    """Add the snapshot ``rows`` to the history in the folder ``table``.

    A version ends when its key is missing or any column differs; NULL equals only NULL and
    text is compared exactly.  Rows with equal keys count as copies; of copies that differ the
    largest by their columns' values counts.  The latest snapshot may be added again, also
    after a run that was stopped: its folder is made anew from the snapshot before it.
    """
    spark = rows.sparkSession
    known = added_snapshots(spark, table)
    if known and number < known[-1]:
        raise ValueError(f"snapshot {number} is older than the latest one, {known[-1]}")
    previous = max((other for other in known if other < number), default=None)
    values = F.struct(*[name for name in rows.columns if name not in keys])
    sides = rows.select(*keys, values.alias("new"), F.lit(None).cast("int").alias("valid_from"))
    sides = sides.withColumn("old", F.lit(None).cast(sides.schema["new"].dataType))
    if previous is not None:
        valid = spark.read.parquet(f"{table}/snapshot={previous}").where("NOT ended")
        sides = sides.unionByName(valid.select(*keys, "valid_from", values.alias("old")), allowMissingColumns=True)
    met = sides.groupBy(*keys).agg(F.max("new").alias("new"), F.max("old").alias("old"), F.max("valid_from").alias("valid_from"))
    same = F.col("old").eqNullSafe(F.col("new"))
    ended = F.struct("valid_from", F.lit(previous).cast("int").alias("valid_to"), F.col("old").alias("row"))
    current = F.struct(F.when(same, F.col("valid_from")).otherwise(number).alias("valid_from"),
                       F.lit(None).cast("int").alias("valid_to"), F.col("new").alias("row"))
    versions = F.array_compact(F.array(F.when(F.col("old").isNotNull() & ~same, ended), F.when(F.col("new").isNotNull(), current)))
    (met.select(*keys, F.explode(versions).alias("version"))
        .select(*keys, "version.valid_from", "version.valid_to", "version.row.*", F.col("version.valid_to").isNotNull().alias("ended"))
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ended").parquet(f"{table}/snapshot={number}"))


def versions(spark: SparkSession, table: str) -> DataFrame:
    """All versions: the table's columns with ``valid_from`` and ``valid_to``, the first and last snapshot that held them.

    ``valid_to`` is NULL for versions of the latest snapshot.
    """
    known = added_snapshots(spark, table)
    stored = spark.read.option("basePath", table).parquet(*[f"{table}/snapshot={number}" for number in known])
    return stored.where(F.col("ended") | (F.col("snapshot") == known[-1])).drop("ended", "snapshot")


def rows_at(spark: SparkSession, table: str, number: int) -> DataFrame:
    """The rows of one snapshot, as they were added."""
    return (versions(spark, table).where((F.col("valid_from") <= number) & (F.coalesce("valid_to", F.lit(number)) >= number))
            .drop("valid_from", "valid_to"))
