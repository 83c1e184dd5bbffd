"""Corpus operators against direct re-computations over small rows, odd ones included.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import (exact_copies, language, licences, mixing, near_copies, packing, personal_data, quality,
                         repeated_lines, toxicity)

WORDS = [f"w{i}" for i in range(400)]
# The extra columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size int, label int"


def docs_of(spark, texts, lang="en", source="s"):
    rows = [(i, t, lang, source, 1, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    base = prose(rng, 200)
    edited = base.split()
    edited[50] = "new"
    return [None, "", " \n\t", "one", "one two", "ONE two", base, base, " ".join(edited), prose(rng, 9), prose(rng, 30_000),
            base.upper(), "a\n\nb", prose(rng, 60)]


def operators(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return {
        "exact_copies": lambda: exact_copies.exact_copies(docs),
        "near_copies": lambda: near_copies.near_copy_groups(docs),
        "quality": lambda: quality.quality_verdicts(docs),
        "mixing": lambda: mixing.mixing_plan(docs),
        "packing": lambda: packing.packed_pieces(docs).where("start = 0"),
        "lines": lambda: repeated_lines.without_repeated_lines(docs),
        "licences": lambda: licences.licence_notices(docs),
        "personal_data": lambda: personal_data.personal_data(docs),
        "language": lambda: language.predicted_languages(docs, language.fit_language_model(docs)),
        "toxicity": lambda: toxicity.toxicity_scores(docs, labels),
    }


NAMES = ["exact_copies", "near_copies", "quality", "mixing", "packing", "lines", "licences", "personal_data", "language", "toxicity"]


@pytest.mark.parametrize("name", NAMES)
def test_every_row_comes_back(spark, odd_texts, name):
    docs = docs_of(spark, odd_texts, None, None).unionByName(docs_of(spark, ["x y z"], "en", "t").withColumn("doc_id", F.lit(99).cast("long")))
    got = sorted(r.doc_id for r in operators(docs)[name]().select("doc_id").collect())
    assert got == [*range(len(odd_texts)), 99]


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, name):
    assert operators(spark.createDataFrame([], SCHEMA))[name]().count() == 0


def test_equal_texts_share_the_largest_id(spark, odd_texts):
    got = {r.doc_id: r for r in exact_copies.exact_copies(docs_of(spark, odd_texts), None).collect()}
    texts = [t or "" for t in odd_texts]
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_overfull_buckets_double_the_directory(spark):
    docs = docs_of(spark, [f"text {i % 300}" for i in range(900)])
    index = exact_copies.text_index(docs, bucket_rows=20)
    assert index.groupBy("bucket").count().agg(F.max("count")).collect()[0][0] <= 20
    assert index.count() == 300 and index.agg(F.sum("group_size")).collect()[0][0] == 900


@pytest.mark.parametrize("percent, width, block", [(90, 3, 512), (80, 5, 512), (90, 3, 4)])
def test_near_copies_match_all_pairs(spark, percent, width, block):
    rng, texts = random.Random(percent + block), []
    for size in (4, 12, 40, 150, 400):
        base = prose(rng, size).split()
        for edits in [0, 0, 1, 1, 2, 3, 5, 8, size // 8, size // 5]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or {tuple(words)})
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_copies.near_copy_groups(docs_of(spark, texts), percent=percent, width=width, block_rows=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_quality_measures_and_adaptive_limit(spark):
    rng = random.Random(5)
    texts = [prose(rng, 120) for _ in range(150)] + [prose(rng, 120).replace(" ", "$$ ## "), "a b c " * 40, "x\ny\nx\n" + prose(rng, 60)]
    got = {r.doc_id: r for r in quality.quality_verdicts(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines, got[i].n_symbols) == (
            len(words), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
    assert [got[i].kept for i in (0, 149, 150, 151)] == [True, True, False, False]
    assert not got[150].base_failed and got[151].base_failed


def test_mixture_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randrange(1, 80)), "en", rng.choice(["a", "b", "b", "c", "d", None]), 0, 0) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.mixing_plan(docs).collect()
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, targets = set(), {}
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in order if s not in full)
        targets = {s: 2 * sizes[s] if s in full else rest * weights[s] / open_weight for s in order}
        over = {s for s in order if targets[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    taken, source_of = Counter(), {row[0]: row[3] for row in rows}
    for row in plan:
        taken[source_of[row.doc_id]] += row.taken
        assert abs(row.target - targets[source_of[row.doc_id]]) < 1e-6 and row.taken <= 2 * row["size"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    positions = [r.first_position for r in plan if r.first_position is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] < 1
    assert plan == mixing.mixing_plan(docs.repartition(7)).collect()
    mixed = mixing.mixed_documents(docs, mixing.mixing_plan(docs))
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_pipeline_mixes_whole_documents(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, rng.randrange(20, 80)).replace(" ", "\n", 5), "en", "abcde"[i % 5], 0, 0) for i in range(200)]
    docs, texts = spark.createDataFrame(rows, SCHEMA), {row[0]: row[1] for row in rows}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)
    taken, targets = Counter(), {}
    for r in mixed:
        taken[r.source] += len(r.text.split())
    for r in mixing.mixing_plan(docs).collect():
        targets[rows[r.doc_id][3]] = r.target
    assert all(abs(taken[s] - target) <= 41 for s, target in targets.items())


def test_packed_tokens_equal_the_tokenizer_and_fill_sequences(spark, odd_texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    texts = [*odd_texts, end, f"one {end} two", f"{end}{end} x  {end}", "<|endoftext |>", "it's  two \n spaces here 　 x", "naïve café 12345 \U0001f600!!"]
    pieces = packing.packed_pieces(docs_of(spark, texts), with_ids=True).collect()
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [t for p in own for t in p.ids] == want and own[0].doc_tokens == len(want)
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    ends = Counter()
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == ends[piece.sequence_id]
        ends[piece.sequence_id] += piece.length
    assert max(ends.values()) <= 1024


def test_patterns_hold_every_piece():
    rng = random.Random(1)
    histogram = {length: rng.randrange(1, 5000) for length in range(1, 1025)}
    patterns, held = packing.packing_patterns(histogram, 1024), Counter()
    for lengths, count in patterns:
        assert sum(lengths) <= 1024
        for length in lengths:
            held[length] += count
    assert held == histogram
    assert sum(k * v for k, v in histogram.items()) / (1024 * sum(count for _, count in patterns)) > 0.98


def test_repeated_passages_go_once(spark):
    passage = "p1\np2\np3\np4\np5"
    texts = [f"a\n{passage}\nb", f"c\n{passage}\nd", "x\nx\nx\nx\nx\nx", None, "p1\np2"]
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.without_repeated_lines(docs_of(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: ("c\nd", 5), 2: ("x\nx\nx", 3), 3: (None, 0), 4: ("p1\np2", 0)}


def test_repeated_sentences_go_from_inside_lines(spark):
    one, two, three = (f"The {word} sentence of this passage is here." for word in ("first", "second", "third"))
    texts = [f"Some words that only open this text. {one} {two} {three}\nEnd", f"Here is quite another opening line. {one}  {two} {three} And this is how it ends.",
             f"A heading\n{one}\n{two} {three} More words follow.", f"{one} {two}", "By J. R. R. Tolkien", "Of J. R. R. Tolkien", f"{one} {two} {three}"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in repeated_lines.without_repeated_lines(docs_of(spark, texts)).collect()}
    assert got == {0: (texts[0], 2, 0), 1: ("Here is quite another opening line. And this is how it ends.", 1, 0),
                   2: ("A heading\nMore words follow.", 3, 1), 3: (texts[3], 1, 0), 4: (texts[4], 1, 0), 5: (texts[5], 1, 0), 6: ("", 1, 1)}


def test_licence_notices(spark):
    texts = ["Released UNDER the MIT-License. under the mit license", "under the old mit license", None,
             "Licensed under the Apache License, Version 2.0. CC BY NC", "GNU General Public License, version 3"]
    got = {r.doc_id: [(n.label, n.first_word, n.exact) for n in r.notices] for r in licences.licence_notices(docs_of(spark, texts)).collect()}
    assert got == {0: [("mit", 1, True), ("mit", 5, True)], 1: [], 2: [], 3: [("apache-2", 3, True), ("cc-by-nc", 8, True)],
                   4: [("gpl-3", 0, False)]}


def test_personal_data_plain_and_disguised(spark):
    cases = {
        "mail a.b@c.example.org, 10.0.0.255 or 10.0.0.256": [("email", "a.b@c.example.org", False), ("ip", "10.0.0.255", False)],
        "card 4111 1111 1111 1111, +44 (20) 7946-0958": [("card", "4111 1111 1111 1111", False), ("phone", "+44 (20) 7946-0958", False)],
        "write to jane [at] mail (dot) example dot com now": [("email", "jane [at] mail (dot) example dot com", True)],
        "call plus four four two zero seven nine four six zero": [("phone", "plus four four two zero seven nine four six zero", True)],
        "pаul@examplе.org": [("email", "pаul@examplе.org", True)],
        "bob@example.c\u043em": [("email", "bob@example.c", False), ("email", "bob@example.c\u043em", True)],
        "+44 20 7946 095\uff18": [("phone", "+44 20 7946 095", False), ("phone", "+44 20 7946 095\uff18", True)],
        "meet me at example.com, one two three": [],
        "4" * 5000: [],
    }
    found = personal_data.personal_data(docs_of(spark, list(cases))).orderBy("doc_id").collect()
    for (text, want), row in zip(cases.items(), found):
        assert [(s.kind, text[s.start:s.end], s.disguised) for s in row.spans] == want


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ei", "ver"], "cc": ["ção", "os", "qu", "ar"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randrange(2, 6))) for _ in range(30)), lang, "s", 0, 0)
            for i, lang in enumerate(sorted(parts) * 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_language_model(docs.where("doc_id < 90"))
    got = language.predicted_languages(docs.where("doc_id >= 90"), model).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in got]) > 0.95 and all(0 <= r.score <= 1 for r in got)
    assert language.predicted_languages(docs_of(spark, ["12 %", None, "é"]), model).orderBy("doc_id").collect()[0].lang_pred == "und"


def test_toxicity_follows_telling_words(spark):
    rng = random.Random(4)
    texts = [prose(rng, 60) + (" " + rng.choice(["vile", "nasty"]) if i % 4 == 0 else "") for i in range(400)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(6)
    vectors = rng.random((500, 40)) * (rng.random((500, 40)) < 0.1)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    filled = [np.flatnonzero(vector) for vector in vectors]
    index = toxicity.ExampleIndex(filled, [vector[own] for vector, own in zip(vectors, filled)], 40)
    edges = np.cumsum([0, *map(len, filled)])
    found = list(index.nearest(np.concatenate(filled), vectors[vectors > 0], edges, 15))
    assert len(found) == 500
    for query, (_, cosines) in zip(vectors, found):
        best = np.sort(vectors @ query)[::-1][:15]
        assert np.allclose(cosines, best[best > 0])
