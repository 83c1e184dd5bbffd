"""Quality rules whose thresholds follow the texts of each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.sources.workspace import written

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
#: Measures with a threshold, and how far above the upper quartile a value is never odd.
MARGINS = {"symbols_per_word": 0.5, "repeated_lines": 0.3, "repeated_words": 0.3, "word_length": 4.0}
#: Bits of a packed value that hold a word's position; the other 36 hold part of a hash.
PLACE_BITS = 28


def _repeated_places(packed: str) -> Column:
    """Positions of the values in a sorted packed array whose hash part isn't unique, in order."""
    def same(value: Column, k: Column) -> Column:
        return F.coalesce(F.shiftright(value.bitwiseXOR(F.get(packed, k)), PLACE_BITS) == 0, F.lit(False))

    return F.sort_array(F.transform(
        F.filter(packed, lambda value, k: same(value, k + 1) | same(value, k - 1)),
        lambda value: value.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, with its lang and source.

    Three-word windows are hashed and sorted together with their positions, so repeats are
    neighbours.  A 64-bit value holds a position and 36 bits of the hash; windows that agree
    there are compared again by the hash's other bits.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    high = F.lit(-(1 << PLACE_BITS))
    window = lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2))
    return (
        docs.select(
            "doc_id", "lang", "source",
            F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
        .withColumn("packed", F.sort_array(F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda word, at: window(word, at).bitwiseAND(high).bitwiseOR(at.cast("long")))))
        .withColumn("places", _repeated_places("packed"))
        .withColumn("packed", F.sort_array(F.transform("places", lambda at: F.shiftleft(
            window(F.get("words", at.cast("int")), at.cast("int")), PLACE_BITS).bitwiseOR(at))))
        .withColumn("places", _repeated_places("packed"))
        .select(
            "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            # Each window adds its three words, or as many as lie between it and the next.
            F.aggregate(F.transform("places", lambda at, k: F.least(F.lit(3), F.coalesce(
                F.get("places", k + 1) - at, F.lit(3)))), F.lit(0).cast("long"), lambda a, b: a + b)
            .alias("n_repeat_words")))


def _fence(sketch: Column, margin: float) -> Column:
    """Upper limit from a sketch's quartiles: three interquartile ranges above, a margin at least."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + F.greatest(3 * (high - low), F.lit(margin))


def quality_verdicts(docs: DataFrame, language_rows: int = 20) -> DataFrame:
    """Every document's measures, ``base_failed``, and ``kept`` after the adaptive rules.

    A text fails at once if it has under 50 words or over half of them lie in repeated
    three-word windows.  Each (lang, source) group has a mergeable quantile sketch of every
    measure; a text is dropped if a measure lies far above the group's upper quartile.  The
    limit is a mean of the group's own and its language's, from the merged sketches: the
    group's counts by its documents, the language's as ``language_rows`` documents, so a
    small group leans on its language and a large one goes its own way.  NULL lang and source
    are groups of their own; a NULL text counts as empty.  One row comes back per input row.
    """
    words = F.greatest("n_words", F.lit(1))
    measured = written(
        text_measures(docs)
        .withColumn("symbols_per_word", F.col("n_symbols") / words)
        .withColumn("repeated_lines", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))
        .withColumn("repeated_words", F.col("n_repeat_words") / words)
        .withColumn("word_length", F.col("word_chars") / words), "text-measures")
    own = written(measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(name, F.lit(1000)).alias(name) for name in MARGINS)),
        "quantile-sketches")
    merged = [F.kll_merge_agg_double(name, F.lit(1000)).alias(name) for name in MARGINS]
    by_lang = own.groupBy("lang").agg(*merged)
    limits = [F.round((F.col("rows") * _fence(F.col(f"o.{name}"), margin) + language_rows * _fence(F.col(f"l.{name}"), margin))
                      / (F.col("rows") + language_rows), 2).alias(f"most_{name}") for name, margin in MARGINS.items()]
    # Stored, so that their size is known and the measures need not move to meet them.
    fences = written(own.alias("o").join(by_lang.alias("l"), F.expr("o.lang <=> l.lang")).select("o.lang", "source", *limits), "quality-limits")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = F.lit(True)
    for name in MARGINS:
        usual &= F.col(name) <= F.col(f"most_{name}")
    return (measured.alias("m").join(fences.alias("f"), F.expr("m.lang <=> f.lang AND m.source <=> f.source"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & usual).alias("kept")))
