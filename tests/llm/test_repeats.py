"""Removal of repeated lines, and the hash index of exact copies, against plain loops.  All texts are made up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.llm.exact_copies import exact_copies, text_index
from paddock.llm.quality import quality_verdicts
from paddock.llm.repeated_lines import without_repeated_lines


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def left_over(texts, width=3):
    """What stays of texts whose pieces all end at line breaks, by a loop over all windows."""
    telling = [[k for k, line in enumerate(text.split("\n")) if any(c.isalnum() for c in line)] for text in texts]
    seen, covered = {}, defaultdict(set)
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        for at in range(len(telling[doc]) - width + 1):
            first = seen.setdefault(tuple(lines[k] for k in telling[doc][at:at + width]), (doc, at))
            if first != (doc, at):
                start = max(at, first[1] + width) if first[0] == doc else at
                covered[doc].update(range(start, at + width))
    out = []
    for doc, text in enumerate(texts):
        kept, last = [], len(telling[doc])
        for k, line in enumerate(text.split("\n")):
            before = sum(place < k for place in telling[doc])
            around = {before} if k in telling[doc] else {before - 1, before} - {-1, last}
            if not around or not around <= covered[doc]:
                kept.append(line)
        out.append("\n".join(kept))
    return out


def test_lines_equal_a_plain_loop(spark):
    rng = random.Random(11)
    lines = ["one", "two", "three", "four 4", "five", "}", "", "  }", "---"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 25))) for _ in range(120)]
    got = {r.doc_id: r.text for r in without_repeated_lines(docs_of(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == left_over(texts)


def test_closing_brackets_and_blank_lines_stay(spark):
    texts = ["def a {\n  if x {\n    while y {\n      go()\n    }\n  }\n}\n\n\n\nend", "def b {\n  if z {\n    while q {\n      stop()\n    }\n  }\n}\n\n\n\nfin"]
    assert [r.text for r in without_repeated_lines(docs_of(spark, texts)).orderBy("doc_id").collect()] == texts


@pytest.mark.parametrize("bucket_rows", [1, 7, 50, 10_000])
def test_copies_are_found_at_any_bucket_size(spark, bucket_rows):
    texts = ["hot"] * 200 + [f"text {i % 40}" for i in range(120)] + [None, ""]
    docs = docs_of(spark, texts)
    index = text_index(docs, bucket_rows)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert sorted((r.keep_id, r.group_size) for r in index.collect()) == sorted((max(g), len(g)) for g in groups.values())
    assert {r.doc_id: r.keep_id for r in exact_copies(docs, index).collect()} == {i: max(g) for g in groups.values() for i in g}


def test_limits_follow_the_source_without_a_switch(spark):
    """A source of symbol-rich texts keeps them at 99, 100 and 101 documents; a lone one leans on its language."""
    rng = random.Random(12)
    plain = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(80))
    rows = [(plain(), "plain") for _ in range(300)]
    for size in (1, 99, 100, 101):
        rows += [(plain().replace(" ", " # "), f"code {size}") for _ in range(size)]
    docs = spark.createDataFrame([(i, text, "en", source) for i, (text, source) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = quality_verdicts(docs).join(docs, "doc_id").groupBy("source").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    assert {r.source: r.share for r in kept} == {"plain": 1, "code 1": 1, "code 99": 1, "code 100": 1, "code 101": 1}
