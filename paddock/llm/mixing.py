"""A training mixture: how often each document is read, and when, under source weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.workspace import written

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: float) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and split ``share``
    times all words by them.  No target exceeds ``repeats`` times its source's size; what is
    cut off goes to the others by weight.  The level at which that settles is the highest of
    those found by assuming, for each source in the order in which they fill up, that just
    the ones before it are full.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1))
            .withColumn("most", F.col("source_size") * F.lit(float(repeats)))
            .withColumn("full", F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max((share * F.sum("source_size").over(everything) - F.col("full")) / F.col("open"))
                        .over(everything))
            .select("source", "source_size", (F.row_number().over(order) % len(weights)).alias("turn"),
                    F.least(F.col("level") * F.col("weight"), F.col("most")).alias("target")))


def _progress(share: Column, tilt: Column) -> Column:
    """When a source has met ``share`` of its demand, if its weight runs from 1 - tilt to 1 + tilt."""
    even = 1 - tilt
    return F.when(tilt == 0, share).otherwise((F.sqrt(even * even + 4 * tilt * share) - even) / (2 * tilt))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                tilts: tuple[float, ...] = (0.5, 0.0, -0.5), blocks: int = 1024, cut: bool = True) -> DataFrame:
    """One row per document: (doc_id, size, source_size, target, taken, first_position, readings).

    ``size`` counts words (runs without white space; none in a NULL text).  A source's
    documents lie on a line in a fixed shuffled order, and the mix reads that line from its
    start, again from the start after its end, until the source's target is met; the last
    document may be read in part.  Without ``cut`` that document is read whole or not at all,
    whichever comes nearer to the target.  ``taken`` counts the words read, repeats included.

    Each source's weight changes evenly over training, by the tilt for its turn; inverting
    the source's cumulative demand turns a place on its line into a training position from 0
    to 1.  ``readings`` lists (position, words) of each reading.  Rows come sorted by first
    position, unread documents last.  Results depend on the rows alone, so reruns agree;
    rows that repeat a doc_id are separate documents.
    """
    sizes = written(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit("mix")).alias("shuffled"))
        .withColumn("block", F.pmod("shuffled", F.lit(blocks)).cast("int")), "document-sizes")
    by_block = sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_block.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    targets = source_targets(by_block.groupBy("source").agg(F.sum("block_size").alias("source_size")),
                             weights, share, repeats)
    placed = (starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
              .select("s.source", "block", "block_start", "source_size", "target",
                      F.element_at(F.array(*map(F.lit, tilts)), (F.col("turn") + len(tilts) - 1) % len(tilts) + 1).alias("tilt")))
    before = (Window.partitionBy("source", "block").orderBy("shuffled", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.round("target").cast("long")

    def reading(k: int) -> Column:
        start = F.col("start") + k * F.col("source_size")
        room = whole - start
        words = F.least(F.col("size"), room) if cut else F.when(F.col("size") <= 2 * room, F.col("size")).otherwise(0)
        return F.struct(_progress(F.try_divide(start, "target"), F.col("tilt")).alias("position"),
                        words.alias("words"))

    return (sizes.withColumn("inner", F.coalesce(F.sum("size").over(before), F.lit(0))).alias("d")
            .join(placed.alias("p"), F.expr("d.source <=> p.source AND d.block = p.block"))
            .withColumn("start", F.col("block_start") + F.col("inner"))
            .withColumn("readings", F.filter(F.array(*map(reading, range(repeats))), lambda r: r["words"] > 0))
            .select("doc_id", "size", "source_size", "target",
                    F.aggregate("readings", F.lit(0).cast("long"), lambda total, r: total + r["words"]).alias("taken"),
                    F.get("readings", F.lit(0))["position"].alias("first_position"), "readings")
            .orderBy(F.asc_nulls_last("first_position"), "doc_id"))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents in training order, once per reading, with the columns of ``docs``.

    A document read in part keeps its first words, joined by single spaces.
    """
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("__words").cast("int")), " ")
    readings = plan.select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.explode("readings").alias("__reading"))
    return (docs.join(readings, docs["doc_id"] == F.col("__id"))
            .withColumn("__words", F.col("__reading.words"))
            .withColumn("text", F.when(F.col("__words") < F.col("__size"), cut).otherwise(F.col("text")))
            .repartitionByRange("__reading.position", "__id").sortWithinPartitions("__reading.position", "__id")
            .select(*docs.columns))
