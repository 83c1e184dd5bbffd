"""Exact copies, found through a hash index of all texts in shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.workspace import written


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _bucket(depth: int) -> Column:
    """The first ``depth`` bits of a key: its place in a directory of that depth."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def _chained(rows: DataFrame) -> DataFrame:
    """One entry per distinct text; texts with an equal key are told apart by their bytes."""
    return rows.groupBy("bucket", "key", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def text_index(docs: DataFrame, bucket_rows: int = 50_000) -> DataFrame:
    """Extendible-hash index with one entry per distinct text of ``docs``.

    The directory comes first, from the row counts of the 64-bit keys alone: it starts at the
    depth at which an even spread fits ``bucket_rows`` and doubles while a bucket is overfull.
    Then each row moves to the task that owns its bucket, a range of keys.  There, texts with
    the same key are chained and their bytes compared, so each has its own entry.  A key with
    more than ``bucket_rows`` rows would overfill its bucket at any depth.  Copies under such
    a key merge within each task before they move, so a text that fills a third of the table
    costs its owner one row per task.  Returns (bucket, key, text_sha256, keep_id,
    group_size), where keep_id is the largest doc_id with that text.
    """
    rows = docs.select("doc_id", _text().alias("text"), F.xxhash64(_text()).alias("key"))
    keys = written(rows.groupBy("key").agg(F.count("*").alias("rows")), "text-keys")
    heavy = written(keys.where(F.col("rows") > bucket_rows).select("key"), "heavy-keys")
    light = keys.where(F.col("rows") <= bucket_rows)
    total = light.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    depth = max(0, (total - 1) // bucket_rows).bit_length()
    while not (light.groupBy(_bucket(depth).alias("bucket")).agg(F.sum("rows").alias("rows"))
               .where(F.col("rows") > bucket_rows).isEmpty()):
        depth += 1
    rows = rows.withColumn("bucket", _bucket(depth))
    # At most one key in ``bucket_rows`` rows is heavy, so this table is small beside the documents.
    entries = _chained(rows.join(F.broadcast(heavy), "key", "left_anti").repartition(1 << depth, "bucket"))
    if not heavy.isEmpty():
        entries = entries.unionByName(_chained(rows.join(F.broadcast(heavy), "key", "left_semi")))
    return written(entries.select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "text-index")


def exact_copies(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Every document with its group of equal texts: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when their bytes are; NULL counts as the empty text.  Of a group the
    row with the largest doc_id stays.  Rows that repeat a doc_id count as copies and are
    all marked like it.  Columns other than doc_id and text are ignored.
    """
    index = text_index(docs) if index is None else index
    found = docs.select("doc_id", F.xxhash64(_text()).alias("key"), F.sha2(_text(), 256).alias("text_sha256"))
    return (found.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
