"""Words of a corpus grouped with the frequent words that they are one letter away from.

Two words one edit apart share most of their two-letter grams.  Give all grams one order, rare
ones first.  An edit changes at most ``PREFIX - 1`` grams, so each word is indexed by its first
``PREFIX`` ones only, and searched for by just two of them that do not overlap: one edit cannot
change both.  Of two near words, the one whose prefix ends earlier in the order finds the other.

A gram that an edit left alone also limits where the edit is: all letters on one side of the
gram are the same, and of the other side either the first or the last half.  Grams are joined
together with these letters, so that even common grams meet few words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.shipping import ship_by_value
from paddock.sources.workspace import written

ship_by_value(__name__)

#: A letter of a word.
LETTER = "[A-Za-z\u00C0-\u00FF]"
#: An edit changes two grams at most, so of three one is left.
PREFIX = 3


def lowered(text: str | None) -> str:
    """The text with a-z for A-Z; NULL is empty."""
    return (text or "").encode().lower().decode()


def _counted(shortest: int, held: int = 500_000):
    """Words with their counts in a partition, given out whenever there are ``held`` different ones."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(f"{LETTER}{{{shortest},}}").findall, Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(find(lowered(text.as_py())))
                if len(counts) >= held:
                    yield out()
                    counts.clear()
        yield out()
    return counted


def word_counts(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n): all words of at least ``shortest`` letters that stand ``rarest`` times or more.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased.  A NULL text
    has none.  Columns other than text are ignored.
    """
    return (docs.select("text").mapInArrow(_counted(shortest), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest))


def pivots(prefix: list[tuple[int, int]], weights: list[int]) -> list[tuple[int, int]]:
    """Of the (rank, position) grams of a prefix, the two that do not overlap with the least weight.

    Goes through the grams by position.  The best pair so far is either that of the grams
    before, or this gram with the lightest one that ends before it.
    """
    order = sorted(prefix, key=lambda gram: gram[1])
    single, pair, ended = None, None, 0
    for gram in order:
        while order[ended][1] <= gram[1] - 2:
            if single is None or weights[order[ended][0]] < weights[single[0]]:
                single = order[ended]
            ended += 1
        if single and (pair is None or weights[single[0]] + weights[gram[0]] < sum(weights[rank] for rank, _ in pair)):
            pair = [single, gram]
    return pair


def halves(side: str) -> set[str]:
    """First and last halves of the letters in which an edit may be; its partner may have one letter more or less."""
    found = set()
    for size in {max(0, len(side) - 1) // 2, len(side) // 2}:
        found |= {"<" + side[:size], ">" + side[len(side) - size:]}
    return found


def keys(word: str, grams: list[tuple[int, int]]) -> list[str]:
    """What a near word must share with ``word`` if one of its (rank, position) grams is left alone."""
    found = set()
    for _, at in grams:
        found |= {f"{half} {word[at:]}" for half in halves(word[:at])}
        found |= {f"{word[:at + 2]} {half}" for half in halves(word[at + 2:])}
    return list(found)


def _signatures(ranks: dict[str, int], weights: list[int]):
    """Each word's keys to be found by, and its keys to search for."""
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed, searched = [], []
            for word in batch["word"].to_pylist():
                grams = sorted((ranks[word[i:i + 2]], i) for i in range(len(word) - 1))
                # Equal grams stay together, so that each is indexed at all its positions.
                prefix = [gram for gram in grams if gram[0] <= grams[PREFIX - 1][0]]
                indexed.append(keys(word, prefix))
                searched.append(keys(word, pivots(prefix, weights)))
            lists = [pa.array(column, pa.list_(pa.string())) for column in (indexed, searched)]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *lists], names=["word", "n", "indexed", "searched"])
    return signatures


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): all pairs, in both directions, that differ by one inserted, deleted or replaced letter.

    ``words`` holds (word, n), each word once and of at least four letters.  The counts of all
    grams pass through the driver; the letters of ``word_counts`` can form 8,100 of them.
    """
    grams = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    counts = sorted((row["count"], row.gram) for row in words.select(grams.alias("gram")).groupBy("gram").count().collect())
    ranks = {gram: rank for rank, (_, gram) in enumerate(counts)}
    signed = written(words.select("word", "n").mapInArrow(
        _signatures(ranks, [n for n, _ in counts]), "word string, n long, indexed array<string>, searched array<string>"), "signatures")

    def by_key(column: str, *names: str) -> DataFrame:
        return signed.select(F.explode(column).alias("key"), "word", "n").select(F.xxhash64("key").alias("key"), "word", "n").toDF("key", *names)

    found = written(by_key("searched", "word", "n").join(by_key("indexed", "other", "other_n"), "key")
                    .where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n"), "one-edit-apart")
    turned = found.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.unionByName(turned).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where the forms lead in the end; every round doubles the steps taken."""
    steps = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.select("word", "root").join(onward, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """One row per word: (word, form, root, n, n_near, form_n).

    Near words differ by exactly one inserted, deleted or replaced letter; ``n_near`` counts
    them.  A word's form is the most frequent of them (of equal ones the first in code-point
    order), if that is at least ``times`` as frequent as the word itself, which must be more
    than once; else NULL.  ``root`` is the word that following forms ends at, or the word
    itself.  An empty table gives no rows.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form")))
    near = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"), F.first("n").alias("own"))
            .withColumn("followed", -F.col("best.minus") >= times * F.col("own")))
    near = written(near.select("word", "n_near", F.when(F.col("followed"), F.col("best.form")).alias("form"),
                               F.when(F.col("followed"), -F.col("best.minus")).alias("form_n")), "near-words")
    return (words.join(near, "word", "left").join(_roots(near.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
