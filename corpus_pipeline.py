"""From raw documents to packed training sequences, in five stages stored one after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exact_copies import exact_copies
from paddock.llm.mixing import mixed_documents, mixing_plan
from paddock.llm.near_copies import near_copy_groups
from paddock.llm.packing import packed_pieces
from paddock.llm.toxicity import toxicity_scores
from paddock.sources.workspace import written


def _row() -> Column:
    """Tells rows apart by id and text, so that a table may repeat an id."""
    return F.xxhash64("doc_id", "text")


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _row())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ids of ``_by_row`` are in ``rejected``."""
    return (docs.withColumn("__row", _row()).join(rejected.select(F.col("doc_id").alias("__row")), "__row", "left_anti")
            .select(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under one half for toxicity, judged by the labelled ones.

    A text without words, a NULL one too, is judged by the examples without words.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    labels = labels.join(docs.select("doc_id", _row().alias("__row")), "doc_id").select(F.col("__row").alias("doc_id"), "toxic")
    return _without(docs, toxicity_scores(_by_row(docs), labels).where("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; NULL and empty texts are one group."""
    single = _without(docs, exact_copies(_by_row(docs)).where("NOT kept")).withColumn("__row", _row())
    repeated = written(docs.groupBy(_row().alias("__row")).count().where("count > 1").select("__row"), "repeated-rows")
    return (single.join(repeated, "__row", "left_anti")
            .unionByName(single.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles that overlap by 0.8 or more.

    Texts without words are near no other and stay.
    """
    return _without(docs, near_copy_groups(_by_row(docs), percent=80, width=5).where("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as their source's share asks for, in training order.

    A NULL source is a source of its own; texts without words are not read.
    """
    rows = _by_row(docs.withColumn("__document", F.col("doc_id")))
    return (mixed_documents(rows, mixing_plan(rows, cut=False)).withColumn("doc_id", F.col("__document")).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1024; repeated rows are packed as often."""
    return packed_pieces(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; each one's rows are stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
