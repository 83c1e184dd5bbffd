"""Removal of passages that repeat line by line or sentence by sentence across or within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.workspace import written

_END = r"[.!?…][\"')\]”’»]{0,2} "
#: Line breaks, and spaces after a sentence.  Less than 10 characters after another full stop there
#: is no sentence end, so "J. R. R. Tolkien" is not three sentences.
BREAK = rf"\n| (?<={_END})(?<=[^.!?…\n]{{10}}{_END}) *(?=\S)"

#: A piece that says something; blank lines, brackets and rules do not.
TELLING = r"[\p{L}\p{N}]"


def _removed(text: Column, covered: Column) -> Column:
    """Places of the pieces that go: the telling ones at the ranks in ``covered``, and what lies between two of them.

    The start and the end of a text count as covered neighbours.
    """
    def places(parts: Column) -> Column:
        def from_rank(rank: Column, k: Column) -> Column:
            at, after = F.get(parts["telling"], rank), F.get(parts["telling"], rank + 1)
            last = (F.when(after.isNull(), parts["size"] - 1)
                    .when(F.get(parts["covered"], k + 1) == rank + 1, after - 1).otherwise(at))
            return F.sequence(F.when(rank == 0, 0).otherwise(at), last)
        return F.flatten(F.transform(parts["covered"], from_rank))

    pieces = F.split(text, BREAK)
    telling = F.filter(F.transform(pieces, lambda piece, i: F.when(piece.rlike(TELLING), i)), lambda i: i.isNotNull())
    # A one-element array, so that the text is split once and not for every rank.
    parts = F.array(F.struct(telling.alias("telling"), F.size(pieces).alias("size"), F.sort_array(covered).alias("covered")))
    return F.get(F.transform(parts, places), F.lit(0))


def _rejoined(text: Column, covered: Column) -> Column:
    """The pieces of a text that are not covered; a line break that stood between two of them stays."""
    pieces, breaks = F.split(text, BREAK), F.regexp_extract_all(text, F.lit(BREAK), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), covered)

    def joined(parts: Column) -> Column:
        def piece(i: Column, k: Column) -> Column:
            before = F.get(parts["kept"], k - 1)
            between = F.slice(parts["breaks"], before + 1, i - before)
            lead = F.when(k == 0, "").when(F.array_contains(between, "\n"), "\n").otherwise(F.get(parts["breaks"], i - 1))
            return F.concat(lead, F.get(parts["pieces"], i))
        return F.array_join(F.transform(parts["kept"], piece), "")

    # A one-element array, so that the text is split once and not for every piece.
    parts = F.array(F.struct(pieces.alias("pieces"), breaks.alias("breaks"), kept.alias("kept")))
    return F.get(F.transform(parts, joined), F.lit(0))


def without_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): texts without later copies of ``width`` lines or sentences in a row.

    Texts are cut into pieces at line breaks and sentence ends, so a passage is also found
    inside a line.  Every run of ``width`` consecutive pieces with a letter or digit is a window;
    blank lines, lone brackets and the like only go where the pieces on both sides go.  Of equal windows
    the first, by doc_id and then by place, stays; the pieces that all others cover are
    removed together, so a longer copied passage goes as a whole.  A copy that overlaps its
    own first occurrence only loses the pieces beyond it.  ``n_removed`` counts the lines of
    which nothing is left.  Texts with fewer pieces stay as they are; a NULL text stays NULL.
    Documents with an equal doc_id are treated as one place, so such repeated rows stay alike.
    """
    hashes = F.transform(F.filter(F.split("text", BREAK), lambda piece: piece.rlike(TELLING)), lambda piece: F.struct(
        F.xxhash64(piece).alias("a"), F.xxhash64(F.lit(width), piece).alias("b")))
    windows = written(
        docs.select("doc_id", hashes.alias("pieces"))
        .select("doc_id", F.posexplode(F.transform(
            F.slice("pieces", 1, F.greatest(F.size("pieces") - (width - 1), F.lit(0))),
            lambda _, i: F.struct(*[F.xxhash64(*[F.get("pieces", i + k)[half] for k in range(width)]).alias(half)
                                    for half in ("a", "b")]))).alias("at", "window"))
        .select("doc_id", "at", "window.a", "window.b"), "line-windows")
    firsts = written(windows.groupBy("a", "b").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("a", "b", "first"), "first-windows")
    own = F.col("first.doc_id") == F.col("doc_id")
    covered = (windows.join(firsts, ["a", "b"]).where(~(own & (F.col("first.at") == F.col("at"))))
               .select("doc_id", F.when(own, F.greatest(F.col("at"), F.col("first.at") + width)).otherwise(F.col("at")).alias("from"),
                       (F.col("at") + width - 1).alias("to"))
               .where("from <= to")
               .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("from", "to")))).alias("covered")))
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).cast("long")
    left = F.when(F.col("whole"), F.lit(0)).otherwise(F.regexp_count("left", F.lit("\n")) + 1)
    return (docs.select("doc_id", "text").join(covered, "doc_id", "left")
            .withColumn("covered", F.when(F.col("covered").isNotNull(), _removed(F.col("text"), F.col("covered"))))
            .withColumn("left", F.when(F.col("covered").isNotNull(), _rejoined(F.col("text"), F.col("covered"))))
            .withColumn("whole", F.when(F.col("covered").isNotNull(), F.size("covered") == F.size(F.split("text", BREAK))))
            .select("doc_id", F.coalesce("left", "text").alias("text"), n_lines.alias("n_lines"),
                    F.when(F.col("covered").isNull(), F.lit(0)).otherwise(n_lines - left).cast("long").alias("n_removed")))
