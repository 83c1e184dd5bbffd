"""Alignment of the tokens that two tokenizers cut from the same texts.

A byte-level BPE vocabulary (A) and a piece vocabulary with byte fallback (B) both cover a text
byte by byte.  Tokens of both are sorted together by where they start; wherever a token starts
at or after the furthest end so far, all earlier ones have ended, and a new group begins.
Inside a group every token of A is linked with every token of B.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.packing import SPLIT
from paddock.operators.shipping import ship_by_value
from paddock.sources.workspace import written

ship_by_value(__name__)

#: A pair of ids as one number: A's id, then B's in this many bits.
B_BITS = 16


class TokenizerPair:
    """Both vocabularies: the ids of texts, and how many bytes each id stands for."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.a_sizes[rank] = len(token)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both ids of a space and the text; none if B's tokens do not spell the same bytes."""
        if text:
            b = self.pieces.encode(text, num_threads=1)
            if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                return np.array(self.encoding.encode_ordinary(" " + text)), np.array(b)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


def groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and every B token, given their sizes in order; both cover the same bytes."""
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((starts,))
    furthest = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), np.int64)
    begins[1:] = starts[order[1:]] >= furthest[:-1]
    found = np.empty(len(order), np.int64)
    found[order] = np.cumsum(begins) - 1
    return found[:len(a_sizes)], found[len(a_sizes):]


def _tally(ids: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, id, times) of the distinct ids of every group, in group order."""
    keys, times = np.unique(own << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair of ids, times) of all links between A and B tokens of one group."""
    a_times, b_times = np.ones_like(a), np.ones_like(b)
    if (np.bincount(in_a) * np.bincount(in_b)).sum() > 4 * (len(a) + len(b)):
        # Long groups, as of repeated characters, hold few different ids.
        (in_a, a, a_times), (in_b, b, b_times) = _tally(a, in_a), _tally(b, in_b)
    b_counts = np.bincount(in_b)
    reach = b_counts[in_a]
    left = np.repeat(np.arange(len(a)), reach)
    right = np.arange(len(left)) - np.repeat(np.cumsum(reach) - reach - (np.cumsum(b_counts) - b_counts)[in_a], reach)
    return in_a[left], a[left] << B_BITS | b[right], a_times[left] * b_times[right]


class GroupText:
    """Writes groups as text: ids of A, a bar, ids of B; commas inside and semicolons between."""

    def __init__(self, a_size: int, b_size: int):
        # Each id with what follows it: another of its kind, or the end of its part of the group.
        self.words = [b"%d%b" % (i, end) for size, ends in ((a_size, b",|"), (b_size, b",;")) for end in (ends[:1], ends[1:])
                      for i in range(size)]
        self.a_size, self.b_size = a_size, b_size

    def places(self, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> np.ndarray:
        """Numbers of the words of a whole batch, group by group."""
        a_counts, b_counts = np.bincount(in_a), np.bincount(in_b)
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + (np.cumsum(b_counts) - b_counts)[in_a]] = a + self.a_size * np.diff(in_a, append=-1).astype(bool)
        out[np.arange(len(b)) + np.cumsum(a_counts)[in_b]] = 2 * self.a_size + b + self.b_size * np.diff(in_b, append=-1).astype(bool)
        return out

    def of(self, places: np.ndarray) -> bytes:
        return b"".join(map(self.words.__getitem__, places.tolist()))[:-1]


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def _align(ranks_path: str, pieces_path: str, with_groups: bool, held: int = 1 << 20):
    """Token groups of texts, worked out together for runs of rows of about ``held`` characters."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(ranks_path, pieces_path)
        text = GroupText(len(tokenizers.a_sizes), len(tokenizers.b_sizes))

        def aligned(ids: list, encoded: list) -> pa.RecordBatch:
            a_sizes, b_sizes = (np.array([len(pair[k]) for pair in encoded]) for k in (0, 1))
            a, b = (np.concatenate([pair[k] for pair in encoded]) for k in (0, 1))
            in_a, in_b = groups(tokenizers.a_sizes[a], tokenizers.b_sizes[b])
            a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
            groups_before = np.append(in_a, in_a[-1] + 1 if len(in_a) else 0)
            group_edges = groups_before[np.concatenate([[0], a_ends])]
            own, pairs, times = links(a, b, in_a, in_b)
            doc = np.searchsorted(group_edges, own, "right") - 1
            order = np.lexsort((pairs, doc))
            doc, pairs, times = doc[order], pairs[order], times[order]
            firsts = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
            times = np.add.reduceat(times, firsts) if len(firsts) else times
            doc, pairs = doc[firsts], pairs[firsts]
            edges = np.searchsorted(doc, np.arange(len(ids) + 1))
            words, word_edges = text.places(a, b, in_a, in_b), np.concatenate([[0], a_ends + b_ends])
            written_out = [text.of(words[i:j]) for i, j in zip(word_edges[:-1], word_edges[1:])]
            n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[edges])
            columns = [pa.array(ids, pa.int64()), pa.array(a_sizes), pa.array(b_sizes), pa.array(np.diff(group_edges)), pa.array(n_links),
                       pa.array([hashlib.sha256(out).hexdigest() if out else "" for out in written_out]),
                       pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(pairs)),
                       pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(times, pa.int32()))]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            if with_groups:
                columns.append(pa.array([out.decode() for out in written_out]))
                names.append("groups")
            return pa.RecordBatch.from_arrays(columns, names=names)

        ids, encoded, size = [], [], 0
        for batch in batches:
            for doc, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = value.as_py()
                ids.append(doc)
                encoded.append(tokenizers.encode(own))
                size += len(own or "")
                if size >= held:
                    yield aligned(ids, encoded)
                    ids, encoded, size = [], [], 0
        if ids:
            yield aligned(ids, encoded)
    return align


def aligned_tokens(docs: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None,
                   with_groups: bool = True) -> DataFrame:
    """Every document's token groups under two vocabularies, one row per document.

    Both tokenizers read a space and the text, without special tokens.  Returns (doc_id, n_a,
    n_b, n_groups, n_links, groups_sha256, pairs, times[, groups]): numbers of tokens, groups
    and links, the different pairs of linked ids with how often each is linked, and the groups
    as text, like ``a1,a2|b1;a3|b2,b3``.  A pair is A's id shifted by ``B_BITS``, plus B's id.
    A NULL or empty text has no tokens, nor has one that B's tokens do not spell byte for byte.
    By default the vocabularies are byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder
    that TOKENIZER_DIR names.  Columns other than doc_id and text are ignored.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces_path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", "text").mapInArrow(
        _align(ranks_path, pieces_path, with_groups), ALIGNED + ", groups string" * with_groups)


def _look_up(table: Broadcast):
    """Adds up the counts of the pairs that ``table`` holds."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            edges = batch["pairs"].offsets.to_numpy()
            own, times = (batch[name].values.to_numpy()[edges[0]:edges[-1]] for name in ("pairs", "times"))
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            times = times * (pairs[at] == own)
            sums = [np.concatenate([[0], np.cumsum(times * factor[at])])[edges - edges[0]] for factor in (best, counts)]
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(np.diff(total)) for total in sums)],
                                             names=["row", "n_best", "count_sum"])
    return look_up


def with_pair_counts(aligned: DataFrame, slice_pairs: int = 4_000_000) -> DataFrame:
    """``aligned`` documents with how common their links are: adds (n_best, count_sum).

    A pair's count is the number of documents that link it.  ``count_sum`` adds the counts of
    all links; ``n_best`` are the links whose count is the highest of all pairs with their A id.
    The table of counts goes to the executors in slices of about ``slice_pairs`` pairs, one
    after another, so memory does not grow with the number of different pairs.
    """
    stored = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    a_id = F.shiftright("pair", B_BITS)
    counts = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = written(counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(a_id))), "pair-counts")
    slices = 1 + counts.count() // slice_pairs
    parts = []
    for k in range(slices):
        found = counts.where(a_id % slices == k).sort("pair").toArrow()
        if found.num_rows:
            table = stored.sparkSession.sparkContext.broadcast(tuple(found[name].to_numpy() for name in ("pair", "n", "best")))
            parts.append(written(stored.select("row", "pairs", "times").mapInArrow(
                _look_up(table), "row long, n_best long, count_sum long"), "pair-sums"))
            table.destroy()
    sums = stored.select("row", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).limit(0)
    for part in parts:
        sums = sums.unionByName(part)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
