"""Spelling variants against all pairs of words.  All texts are made up."""

import itertools
import random
import re
from collections import Counter

import pytest

from paddock.llm.spelling import near_words, pivots, spelling_forms, word_counts


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def direct(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word
    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def rows(df):
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("letters", ["ab", "abcé", "aeinrst"])
def test_equals_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(5, 9))) for _ in range(400)}
    counts = {w: rng.choice([3, 4, 7, 8, 16, 33, 100]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {(r.word, r.other) for r in near_words(table).collect()}
    assert found == {pair for pair in itertools.permutations(counts, 2) if one_apart(*pair)}
    assert rows(spelling_forms(table)) == direct(counts)


def test_long_chains_of_forms_end_at_one_root(spark):
    chain = {"abcdefghijkl"[:5 + k]: 3 << k for k in range(8)}
    got = {r.word: r.root for r in spelling_forms(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert set(got.values()) == {"abcdefghijkl"}


def test_words_of_texts(spark):
    texts = [None, "", "House HOUSE house, hous3 Äpfel äpfel", "Äpfel Äpfel-Äpfel", "x" * 50_000 + " four four four four", "house", "...\n"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    lowered = ("".join(c.lower() if c.isascii() else c for c in run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    expected = {w: n for w, n in Counter(lowered).items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in word_counts(docs).collect()} == expected == {"house": 4, "Äpfel": 4}


def test_empty_tables(spark):
    assert word_counts(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_pivots_are_the_lightest_pair_without_overlap():
    rng = random.Random(1)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randrange(3, 7)))
        prefix = [(rng.randrange(6), at) for at in places]
        weights = [rng.randrange(1, 50) for _ in range(6)]
        found = pivots(sorted(prefix), weights)
        weight = sum(weights[rank] for rank, _ in found)
        pairs = [pair for pair in itertools.combinations(prefix, 2) if abs(pair[0][1] - pair[1][1]) >= 2]
        assert abs(found[0][1] - found[1][1]) >= 2 and weight == min(sum(weights[r] for r, _ in pair) for pair in pairs)
