"""Words of Arrow text columns, found and hashed for whole batches at once.

Texts stay UTF-8 bytes.  A byte table says which bytes belong to words, so every rule here
can tell apart ASCII characters but treats all others alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from paddock.operators.shipping import ship_by_value

ship_by_value(__name__)

STEP = 0x9E3779B97F4A7C15
INVERSE = pow(STEP, -1, 1 << 64)


def byte_table(*spans: tuple[int, int]) -> np.ndarray:
    """True for every byte value inside one of the inclusive spans."""
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first:last + 1] = True
    return table


#: Everything but white space.
SOLID = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters after lower-casing, and all characters beyond ASCII.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
#: Letters after lower-casing, and all characters beyond ASCII.
LETTERS = byte_table((0x61, 0x7A), (0x80, 0xFF))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64's final steps)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about ``limit`` bytes; NULL is empty.

    A longer text gets a run of its own, so memory follows the longest text, not the batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    rows = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + rows + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class WordReader:
    """Finds and hashes the words of text chunks; letters A-Z count as a-z unless ``exact``."""

    def __init__(self, word_bytes: np.ndarray, exact: bool = False):
        lower = np.arange(256, dtype=np.uint8)
        if not exact:
            lower[0x41:0x5B] += 0x20
        self.inside = word_bytes[lower]
        self.values = scramble(lower.astype(np.uint64) + np.uint64(1))
        self.up = self.down = np.ones(1, np.uint64)

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and each row's first word (one more at the end)."""
        inside = self.inside[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of every word: a difference of running polynomial sums, moved to power 0."""
        size = len(data) + 1
        if len(self.up) < size:
            steps = np.full(size, STEP, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = INVERSE
            self.down = np.cumprod(steps)
        sums = np.zeros(size, np.uint64)
        np.cumsum(self.values[data] * self.up[:size - 1], out=sums[1:])
        return scramble((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def hash_words(self, words: list[str]) -> np.ndarray:
        """The hashes that ``hashes`` gives to these single words."""
        data = np.frombuffer("".join(words).encode(), np.uint8)
        ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
        return self.hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)
