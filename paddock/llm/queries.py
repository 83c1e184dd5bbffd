"""The corpus jobs over a folder of tables: each takes (spark, root) and covers all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exact_copies import exact_copies
from paddock.llm.language import fit_language_model, predicted_languages
from paddock.llm.licences import licence_notices
from paddock.llm.mixing import mixing_plan
from paddock.llm.near_copies import near_copy_groups
from paddock.llm.packing import packed_pieces
from paddock.llm.personal_data import KINDS, personal_data
from paddock.llm.quality import quality_verdicts
from paddock.llm.repeated_lines import without_repeated_lines
from paddock.llm.shared_passages import without_shared_passages
from paddock.llm.token_alignment import aligned_tokens, with_pair_counts
from paddock.llm.toxicity import toxicity_scores


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: plain spans counted per kind and digested, and all spans as text."""
    found = personal_data(_documents(spark, root))
    plain = F.filter("spans", lambda span: ~span["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a shingle overlap of nine tenths."""
    return near_copy_groups(_documents(spark, root), percent=90, width=3)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights reads, and when."""
    return mixing_plan(_documents(spark, root), weights=(5, 2, 1), share=1.5, repeats=2)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 1024."""
    return packed_pieces(_documents(spark, root), capacity=1024)


def lines_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of three lines or sentences or more that stand earlier in the corpus."""
    return without_repeated_lines(_documents(spark, root))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the scores."""
    docs, held_out = _documents(spark, root), _fold(5) == 0
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return (toxicity_scores(docs, labels.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return quality_verdicts(_documents(spark, root))


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names, and where the short notices stand."""
    found = licence_notices(_documents(spark, root))
    exact = F.filter("notices", lambda notice: notice["exact"])
    starts = F.transform(exact, lambda notice: notice["first_word"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda notice: notice["share"])), F.lit(0.0)).alias("score"))


def copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with the same text, and which one stays."""
    return exact_copies(_documents(spark, root))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = _documents(spark, root), _fold(3) == 1
    return (predicted_languages(docs, fit_language_model(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def texts_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the runs of 35 words that stand elsewhere too; what is left, as a digest of its words."""
    left = without_shared_passages(_documents(spark, root), width=35)
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their pairs are."""
    return with_pair_counts(aligned_tokens(_documents(spark, root), with_groups=False)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
