"""Shared scratch folders for intermediate tables.

Jobs that cut a long lineage or iterate write their intermediate tables under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared filesystem every executor can
reach), never into a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for this session")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Folders that ``written`` made in this process.
_own: set[str] = set()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored as Parquet in a fresh shared folder and read back.

    Cuts the lineage: later steps read the stored rows, also after executors are lost.
    """
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    _own.add(folder)
    stored = df.sparkSession.read.schema(df.schema).parquet(folder)
    stored.stored_in = folder
    return stored


def discard(stored: DataFrame) -> None:
    """Free the folder of a table that ``written`` returned; nothing may read it any more."""
    folder = stored.stored_in
    if folder in _own:
        _own.remove(folder)
        context = stored.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
