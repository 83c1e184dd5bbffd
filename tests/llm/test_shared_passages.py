"""Passages removed wherever they repeat, against a plain count of all windows.  All texts are made up."""

import hashlib
import random
from collections import Counter

import pytest

from paddock.llm import queries
from paddock.llm.shared_passages import without_shared_passages

WIDTH = 35
SCHEMA = "doc_id long, text string, first long, print string, covered int"


def direct(texts):
    """(n_words, n_removed, kept words) of every text."""
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + WIDTH]) for w in words for i in range(len(w) - WIDTH + 1))
    found = []
    for own in words:
        gone = {i + k for i in range(len(own) - WIDTH + 1) if counts[tuple(own[i:i + WIDTH])] > 1 for k in range(WIDTH)}
        found.append((len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return found


def texts():
    rng = random.Random(5)

    def prose(n, pool=400):
        return [f"w{rng.randrange(pool)}" for _ in range(n)]

    shared, long = prose(60), prose(30_000)
    edited = shared[:40] + ["new"] + shared[41:]
    joined = "\t".join(prose(20) + shared + prose(10))
    return [
        None, "", " \n", "one", " ".join(prose(34)), " ".join(shared[:34]), " ".join(shared[:35]), " ".join(shared), joined,
        joined, " ".join(edited + prose(50)), " ".join(w.upper() for w in shared), "the " * 100, "a b " * 40 + "end", " ".join(long),
        " ".join(prose(9) + long[500:560] + ["é x"] + prose(9)), " ".join(shared[:20] + prose(5) + shared[20:]),
        "\n".join(prose(30, 2)), " ".join(prose(400, 2))]


@pytest.mark.parametrize("bits", [27, 4])
def test_equals_a_plain_count_of_windows(spark, bits):
    """A sketch of 32 counters, in which nearly all anchors collide, gives the same result."""
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(rows)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in without_shared_passages(docs, WIDTH, bits).collect()}
    for i, (n_words, n_removed, kept) in enumerate(direct(rows)):
        left = " ".join(w.decode() for w in (got[i].text or "").encode().split())
        assert (got[i].n_words, got[i].n_removed, left) == (n_words, n_removed, kept), i
        if not n_removed:
            assert got[i].text == rows[i]


def test_rows_that_repeat_an_id_are_places_of_their_own(spark):
    text, other = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (None, other + " end")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed, r.text) for r in without_shared_passages(docs).collect())
    assert got == [(0, 50, "end"), (1, 50, ""), (1, 50, ""), (1, 50, "")]


def test_empty_table(spark):
    assert without_shared_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_of_the_kept_words(spark, tmp_dir):
    rows = texts()
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    got = {r.doc_id: r for r in queries.texts_without_shared_passages(spark, tmp_dir).collect()}
    for i, (n_words, n_removed, kept) in enumerate(direct(rows)):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())
