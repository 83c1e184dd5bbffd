"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import re
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.shipping import ship_by_value
from paddock.sources.workspace import written

ship_by_value(__name__)

#: How the byte-pair vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Where this stands in a text, it is one token, with the id after all others.
END_OF_TEXT = "<|endoftext|>"


class TokenBytes(dict):
    """Token ids, as little-endian 32-bit bytes, of text pieces; keeps those of recent pieces."""

    def __init__(self, ranks_path: str, kept: int = 400_000):
        import tiktoken
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.end_of_text = np.array([len(ranks)], "<u4").tobytes()
        self.kept = kept

    def __missing__(self, piece: str) -> bytes:
        found = np.array(self.encode(piece), "<u4").tobytes()
        if len(piece) < 40:
            if len(self) >= self.kept:
                self.clear()
            self[piece] = found
        return found

    def of(self, text: str) -> bytes:
        """The ids of a text.  A space after anything but white space always begins a token."""
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.of, text.split(END_OF_TEXT)))
        if re.search(r"\s ", text):
            pieces = re.split(r"(?<=\S)(?= )", text)
        else:
            first, *rest = text.split(" ")
            pieces = [first, *[" " + piece for piece in rest]]
        return b"".join(map(self.__getitem__, pieces))


def _cut(ranks_path: str, capacity: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = TokenBytes(ranks_path), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows, ids = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = tokens.of(text.as_py() or "") + bytes(4)
                size = len(data) // 4
                for start in range(0, size, capacity):
                    length = min(capacity, size - start)
                    seen[length] = rank = seen.get(length, -1) + 1
                    own = data[4 * start:4 * (start + length)]
                    rows.append((doc, start, length, zlib.crc32(own), size, task, rank))
                    if with_ids:
                        ids.append(own)
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 7
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "rank"]
            if with_ids:
                ends = np.cumsum([0, *[len(own) // 4 for own in ids]])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return cut


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, count) of the sequence patterns that hold all pieces of a length histogram.

    Lengths are placed longest first, each into the shortest sequences so far if it fits
    there, else into new ones.  Whole counts move at once, so work and result depend on the
    number of different lengths, not of pieces.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                by_room.setdefault(capacity - length, []).append(((length,), left))
                break
            pattern, count = by_room[room].pop()
            placed = min(count, left)
            if placed < count:
                by_room[room].append((pattern, count - placed))
            elif not by_room[room]:
                del by_room[room]
            by_room.setdefault(room - length, []).append((pattern + (length,), placed))
            left -= placed
    return [entry for room in sorted(by_room) for entry in by_room[room]]


def _place(patterns: list[tuple[tuple[int, ...], int]]):
    """Gives each piece its sequence and offset by its rank among the pieces of its length."""
    slots, sequence = {}, 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            slots.setdefault(length, []).append((count, sequence, offset))
            offset += length
        sequence += count
    tables = {}
    for length, own in slots.items():
        counts, sequences, offsets = (np.array(column, np.int64) for column in zip(*own))
        tables[length] = (np.cumsum(counts) - counts, sequences, offsets)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequences, offsets = np.zeros_like(ranks), np.zeros_like(ranks)
            for length in np.unique(lengths):
                firsts, at, offset = tables[int(length)]
                rows = np.flatnonzero(lengths == length)
                slot = np.searchsorted(firsts, ranks[rows], "right") - 1
                sequences[rows], offsets[rows] = at[slot] + ranks[rows] - firsts[slot], offset[slot]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i) for i in kept], pa.array(sequences), pa.array(offsets)],
                names=[*[batch.schema.names[i] for i in kept], "sequence_id", "offset"])
    return place


def packed_pieces(docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Every document's token pieces and their places in sequences of at most ``capacity`` tokens.

    A document's ids are those of the byte-pair vocabulary in ``ranks_path`` (by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names), then id 0; a NULL text is
    just that.  Longer documents are cut every ``capacity`` ids.  Returns, per piece,
    (doc_id, start, length, ids_crc32, doc_tokens, [ids,] sequence_id, offset); rows that
    repeat a doc_id are packed as often.  Only the length histogram and the patterns, both
    bounded by ``capacity``, pass through the driver.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = ", ids array<int>" if with_ids else ""
    facts = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        _cut(ranks_path, capacity, with_ids), f"{facts}, task long, rank long{ids}"), "token-pieces")
    counts = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Stored first: its size is then known, so the pieces need no shuffle to get their ranks.
    firsts = written(counts.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")), "first-ranks")
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    return (pieces.join(firsts, ["task", "length"])
            .withColumn("rank", F.col("first") + F.col("rank"))
            .select(*[name for name in pieces.columns if name != "task"])
            .mapInArrow(_place(packing_patterns(histogram, capacity)),
                        f"{facts}{ids}, sequence_id long, offset long"))
