"""Removal of passages that stand word for word in more than one place.

A passage is found by its windows of ``width`` words.  Only few windows repeat, so a first
pass counts them in count-min sketches, one per partition, that are merged into one of fixed
size; a second pass groups only the windows that the sketch gives more than one place.

Both passes name windows by their anchor: of the runs of ``GRAM`` words inside a window, the
first with the smallest hash.  Equal windows have equal anchors, so a count of anchors is
never less than the count of a window.  Neighbouring windows mostly share an anchor; such a
stretch of windows is one row, not one row per window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import SOLID, WordReader, scramble, text_chunks
from paddock.operators.shipping import ship_by_value
from paddock.sources.workspace import written

ship_by_value(__name__)

#: Words of an anchor.
GRAM = 8


def first_smallest(values: np.ndarray, span: int) -> np.ndarray:
    """For every run of ``span`` values, the place of its smallest one (of equal ones, the first)."""
    least, place, size = values, np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = least[:-step], least[step:]
        place = np.where(right < left, place[step:], place[:-step])
        least = np.minimum(left, right)
        size += step
    return place


class Stretches:
    """The stretches of windows in one chunk of texts: row, first word, number of windows, anchor and content.

    Words count from 0 in the chunk.  ``contents`` are hashes of all words of a stretch.
    """

    def __init__(self, reader: WordReader, data: np.ndarray, offsets: np.ndarray, width: int):
        starts, ends, self.rows = reader.spans(data, offsets)
        self.width, self.down = width, reader.down
        self.first = self.counts = np.zeros(0, np.int64)
        self.anchors = np.zeros(0, np.uint64)
        if len(starts) < width:
            return
        words = reader.hashes(data, starts, ends)
        self.down = reader.down
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * reader.up[:len(words)], out=self.sums[1:])
        grams = np.full(len(words) - GRAM + 1, GRAM, np.uint64)
        for k in range(GRAM):
            grams = scramble(grams + words[k:k + len(grams)])
        anchors = first_smallest(grams, width - GRAM + 1)
        inside = np.zeros(len(words) + 1, np.int8)
        long = np.flatnonzero(np.diff(self.rows) >= width)
        inside[self.rows[long]], inside[self.rows[long + 1] - width + 1] = 1, -1
        windows = np.flatnonzero(np.cumsum(inside[:len(anchors)]))
        anchors = anchors[windows]
        edges = np.flatnonzero(np.diff(anchors, prepend=-1))
        self.first, self.counts = windows[edges], np.diff(np.append(edges, len(windows)))
        self.anchors = grams[anchors[edges]]

    def contents(self, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros(0, np.uint64)
        return (self.sums[first + counts + self.width - 1] - self.sums[first]) * self.down[first] + scramble(counts.astype(np.uint64))

    def places(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each word and its number in that row."""
        row = np.searchsorted(self.rows, first, "right") - 1
        return row, first - self.rows[row]


def stretches(texts: pa.Array, width: int) -> Iterator[tuple[int, Stretches]]:
    """(first row, stretches) for each chunk of a text column."""
    reader = WordReader(SOLID, exact=True)
    for first_row, data, offsets in text_chunks(texts):
        yield first_row, Stretches(reader, data, offsets, width)


def cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of every anchor, one in each half of a sketch of 2 << bits counters."""
    shift = np.uint64(64 - bits)
    return (anchors >> shift).astype(np.int64), (scramble(anchors) >> shift).astype(np.int64) + (1 << bits)


def _partition_sketch(width: int, bits: int, held: int = 1 << 21):
    """Counters of a partition's anchors; those at zero are left out."""
    def flushed(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["cell", "n"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, found in stretches(batch["text"], width):
                parts += cells(found.anchors, bits)
                size += 2 * len(found.anchors)
                if size >= held:
                    yield flushed(parts)
                    parts, size = [], 0
        if parts:
            yield flushed(parts)
    return sketch


def _column_cells(column: str, bits: int):
    """Both counters of each hash in a column, as if it had two places."""
    def counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate(cells(batch[column].to_numpy().view(np.uint64), bits))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), 2))], names=["cell", "n"])
    return counters


def repeated_cells(counters: DataFrame, bits: int) -> Broadcast:
    """One bit per counter of a merged sketch, set where the counters (cell, n) sum to more than one."""
    place = F.col("cell") + 1
    maps = (counters.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
            .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    merged = np.zeros((2 << bits) // 8, np.uint8)
    for row in maps.toLocalIterator():
        first = (row.bucket - 1) * len(row.bits)
        merged[first:first + len(row.bits)] = np.frombuffer(row.bits, np.uint8)[:len(merged) - first]
    return counters.sparkSession.sparkContext.broadcast(merged)


def marked(marks: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Whether both counters of each hash are set; never wrong where they should be."""
    a, b = cells(hashes, bits)
    return ((marks[a >> 3] >> (a & 7)) & (marks[b >> 3] >> (b & 7)) & 1).astype(bool)


PLACES = "doc_id long, print long, first long, windows long, anchor long, content long, n long"


def _placed(batch: pa.RecordBatch, first_row: int, found: Stretches, first: np.ndarray, counts: np.ndarray,
            anchors: np.ndarray) -> pa.RecordBatch:
    row, word = found.places(first)
    own = [batch[name].take(pa.array(first_row + row)) for name in ("doc_id", "print")]
    hashes = [anchors.view(np.int64), found.contents(first, counts).view(np.int64)]
    return pa.RecordBatch.from_arrays([*own, *map(pa.array, [word, counts, *hashes, np.ones_like(word)])],
                                      names=["doc_id", "print", "first", "windows", "anchor", "content", "n"])


def _whole_places(width: int, bits: int, repeated: Broadcast):
    """Stretches whose anchors have more than one place by the sketch."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, found in stretches(batch["text"], width):
                kept = np.flatnonzero(marked(repeated.value, found.anchors, bits))
                yield _placed(batch, first_row, found, found.first[kept], found.counts[kept], found.anchors[kept])
    return places


def _single_places(width: int, bits: int, mixed: Broadcast, alone: Broadcast):
    """The windows of stretches whose anchors have different contents.

    A stretch whose content stands elsewhere too is decided.  Its windows only serve to find
    equal ones, so they have no place, count twice and are given once per task.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            for first_row, found in stretches(batch["text"], width):
                kept = np.flatnonzero(marked(mixed.value, found.anchors, bits))
                first, counts, anchors = found.first[kept], found.counts[kept], found.anchors[kept]
                contents = found.contents(first, counts)
                open_ = marked(alone.value, contents, bits)
                fresh = np.array([not (is_open or content in given or given.add(content))
                                  for is_open, content in zip(open_.tolist(), contents.tolist())], bool)
                for chosen in (open_, fresh):
                    n = counts[chosen]
                    starts = np.repeat(first[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    out = _placed(batch, first_row, found, starts, np.ones_like(starts), np.repeat(anchors[chosen], n))
                    if chosen is fresh:
                        none = pa.nulls(len(starts), pa.int64())
                        out = pa.RecordBatch.from_arrays(
                            [none, none, none, none, out["anchor"], out["content"], pa.array(np.full(len(starts), 2))], names=out.schema.names)
                    yield out
    return places


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their covered words; white space after a removed passage goes with it."""
    reader = WordReader(SOLID, exact=True)
    for batch in batches:
        texts, sizes, removed = [], [], []
        covered = batch["covered"]
        for first_row, data, offsets in text_chunks(batch["text"]):
            starts, ends, rows = reader.spans(data, offsets)
            for k in range(len(offsets) - 1):
                spans, begins = covered[first_row + k].as_py(), starts[rows[k]:rows[k + 1]]
                sizes.append(len(begins))
                whole = data[offsets[k]:offsets[k + 1]].tobytes()
                if not spans:
                    texts.append(whole if batch["text"][first_row + k].is_valid else None)
                    removed.append(0)
                    continue
                changes = np.zeros(len(begins) + 1, np.int64)
                for span in spans:
                    changes[span["first"]] += 1
                    changes[span["end"]] -= 1
                gone = np.cumsum(changes[:-1]) > 0
                removed.append(int(gone.sum()))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                cuts = np.append(begins - offsets[k], len(whole))[edges].reshape(-1, 2)
                keeps = zip([0, *cuts[:, 1]], [*cuts[:, 0], len(whole)])
                texts.append(b"".join(whole[a:b] for a, b in keeps))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"])


def without_shared_passages(docs: DataFrame, width: int = 35, sketch_bits: int = 27) -> DataFrame:
    """(doc_id, text, n_words, n_removed): texts without the words that stand elsewhere too.

    Words are runs without white space, compared as they are.  Every word inside a run of
    ``width`` words that also starts at another place, in any document or the same one, is
    removed: no occurrence stays.  Shorter texts stay as they are, and a NULL text stays NULL.
    Rows that repeat a doc_id, or have none, are different places.  Columns other than doc_id and text are
    ignored.

    The sketch has 2 << ``sketch_bits`` counters whatever the size of the input; only one bit
    of each leaves the cluster.  Where they are too few, more windows are grouped, with the
    same result.  Whole stretches are grouped first.  Only anchors that also stand in other
    surroundings, at the edges of passages, are then grouped window by window.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    same = ["anchor", "content"]

    def sums(places: DataFrame) -> DataFrame:
        return written(places.groupBy(*same).agg(F.sum("n").alias("n")), "place-counts")

    def spans(places: DataFrame, counts: DataFrame) -> DataFrame:
        end = F.col("first") + F.col("windows") + (width - 1)
        return (places.drop("n").join(counts.where("n > 1").drop("n"), same)
                .select("doc_id", "print", F.struct("first", end.alias("end")).alias("span")))

    counters = "cell long, n long"
    repeated = repeated_cells(docs.select("text").mapInArrow(_partition_sketch(width, sketch_bits), counters), sketch_bits)
    whole = written(docs.mapInArrow(_whole_places(width, sketch_bits, repeated), PLACES), "stretches")
    counts = sums(whole)
    mixed = written(counts.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1").select("anchor"), "mixed-anchors")
    alone = counts.where("n = 1").join(mixed, "anchor", "left_semi")
    marks = [repeated_cells(hashes.mapInArrow(_column_cells(column, sketch_bits), counters), sketch_bits)
             for hashes, column in ((mixed, "anchor"), (alone, "content"))]
    single = written(docs.mapInArrow(_single_places(width, sketch_bits, *marks), PLACES), "windows")
    covered = (spans(whole, counts).unionByName(spans(single.where("windows = 1"), sums(single)))
               .groupBy("doc_id", "print").agg(F.collect_set("span").alias("covered")))
    own = docs.doc_id.eqNullSafe(covered.doc_id) & docs.print.eqNullSafe(covered.print)
    return (docs.join(covered, own, "left").select(docs.doc_id, "text", "covered")
            .mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long"))
