"""Token groups against a direct walk over both tokenizations.  All texts are made up."""

import hashlib
import os
import random
from collections import defaultdict

import pytest

from paddock.llm import queries
from paddock.llm.token_alignment import aligned_tokens, with_pair_counts

WORDS = "the résumé of naïve über-cool 12345 日本語 😀 don't ---- ........ \t\t x<|endoftext|>y ‘a’ ﬁ ▁ Zürich\n\n  indent".split(" ")


def texts():
    rng = random.Random(2)
    return [None, "", " ", "  two", "a", "▁", "x\u0000y", "=" * 3000, "€" * 40, "<s>", *(
        " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 60))) for _ in range(40)), "the of the of", "the of"]


def direct(rows):
    """The expected columns of every text."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}

    def spell(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    found, docs = [], defaultdict(set)
    for k, text in enumerate(rows):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = list(map(spell, b))
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            found.append((0, 0, [], []))
            continue
        groups, i, j, a_end, b_end = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if a_end <= b_end and i < len(a):
                groups[-1][0].append(a[i])
                a_end, i = a_end + len(a_bytes[i]), i + 1
            else:
                groups[-1][1].append(b[j])
                b_end, j = b_end + len(b_bytes[j]), j + 1
            if a_end == b_end:
                groups.append(([], []))
        groups.pop()
        links = [(x, y) for own in groups for x in own[0] for y in own[1]]
        for link in links:
            docs[link].add(k)
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), own in docs.items():
        best[x] = max(best[x], len(own))
    out = []
    for n_a, n_b, groups, links in found:
        line = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(len(docs[link]) == best[link[0]] for link in links),
                    sum(len(docs[link]) for link in links), hashlib.sha256(line.encode()).hexdigest() if line else "", line))
    return out


@pytest.mark.parametrize("slice_pairs", [4_000_000, 50])
def test_equals_a_direct_walk(spark, slice_pairs):
    rows = texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(rows)], "doc_id long, text string, n_a int, row string").repartition(3)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256, r.groups)
           for r in with_pair_counts(aligned_tokens(docs), slice_pairs).collect()}
    for i, expected in enumerate(direct(rows)):
        assert got[i] == expected, rows[i]


def test_repeated_rows_and_empty_table(spark, tmp_dir):
    rows = [(1, "the cat"), (1, "the cat"), (1, "dog"), (None, "the cat")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    got = queries.token_alignment(spark, tmp_dir).collect()
    expected = direct([text for _, text in rows])
    assert sorted(tuple(r)[1:] for r in got) == sorted(e[:7] for e in expected)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert with_pair_counts(aligned_tokens(none)).count() == 0
