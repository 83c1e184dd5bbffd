"""Toxicity of texts by votes of their nearest labelled examples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import ALPHANUMERIC, WordReader, scramble, text_chunks
from paddock.operators.shipping import ship_by_value
from paddock.sources.workspace import written

ship_by_value(__name__)


def labelled_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(doc_id, toxic, weight): at most ``per_class`` labelled documents of each class.

    ``weight`` is how many labelled rows an example stands for, so votes keep the classes'
    true shares.  A hash of doc_id picks the rows.
    """
    usable = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = written(usable.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels")
    parts = []
    for toxic in (0, 1):
        own = found.where(F.col("toxic") == toxic)
        weight = max(1.0, own.count() / per_class)
        parts.append(own.orderBy(F.xxhash64("doc_id", F.lit("toxic")), "doc_id").limit(per_class)
                     .withColumn("weight", F.lit(weight)))
    return written(parts[0].unionByName(parts[1]), "examples")


def _opening(words: np.ndarray) -> int:
    """The smallest hash over a text's runs of three words; near copies mostly share it."""
    first, second, third = (np.pad(words, (0, 3))[i:i + max(len(words) - 2, 1)] for i in range(3))
    return scramble(first ^ scramble(second ^ scramble(third))).view(np.int64).min()


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns each text into the hashes of its distinct words, how often they come, and ``_opening``."""
    reader = WordReader(ALPHANUMERIC)
    for batch in batches:
        bags, counts, openings = [], [], []
        for _, data, offsets in text_chunks(batch["text"]):
            starts, stops, rows = reader.spans(data, offsets)
            words = reader.hashes(data, starts, stops)
            for first, last in zip(rows[:-1], rows[1:]):
                bag, times = np.unique(words[first:last], return_counts=True)
                bags.append(bag.view(np.int64))
                counts.append(times)
                openings.append(_opening(words[first:last]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["toxic"], batch["weight"], pa.array(openings, pa.int64()),
             *[pa.array(lists, pa.list_(pa.int64())) for lists in (bags, counts)]],
            names=["doc_id", "toxic", "weight", "opening", "words", "times"])


def telling_words(bags: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the examples' words, and how well each tells the classes apart.

    That is the correlation (phi) between a word's presence and the class; words without any
    are left out.  Near copies would let one text count many times, so of texts with the same
    smallest hash over their three-word runs only the first by doc_id counts.
    """
    single = written(bags.where(F.size("words") > 0)
                     .groupBy("opening").agg(F.min(F.struct("doc_id", "toxic", "words")).alias("first"))
                     .select("first.toxic", "first.words"), "example-words")
    sizes = {row.toxic: row["count"] for row in single.groupBy("toxic").count().collect()}
    found = (single.select("toxic", F.explode("words").alias("word")).groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toArrow())
    words = found["word"].to_numpy().view(np.uint64)
    toxic, texts_with = (found[name].to_numpy().astype(np.float64) for name in ("toxic", "texts"))
    ones, zeros = sizes.get(1, 0), sizes.get(0, 0)
    spread = texts_with * (ones + zeros - texts_with) * ones * zeros
    phi = np.abs(toxic * zeros - (texts_with - toxic) * ones) / np.sqrt(np.maximum(spread, 1))
    order = np.argsort(words)
    order = order[(phi * (spread > 0))[order] > 0]
    return words[order], phi[order]


def _known_words(reader: WordReader, vocabulary: np.ndarray, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: places of their distinct words in the vocabulary, times, and where each text's begin."""
    size = len(vocabulary)
    for _, data, offsets in text_chunks(texts):
        starts, stops, rows = reader.spans(data, offsets)
        words = reader.hashes(data, starts, stops)
        at = np.minimum(np.searchsorted(vocabulary, words), size - 1)
        hits = np.flatnonzero(vocabulary[at] == words)
        row = np.searchsorted(rows, hits, "right") - 1
        found, times = np.unique(row * size + at[hits], return_counts=True)
        yield found % size, times, np.searchsorted(found, np.arange(len(rows)) * size)


def _texts_with(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, texts = WordReader(ALPHANUMERIC), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for terms, _, _ in _known_words(reader, vocabulary, batch["text"]):
                texts += np.bincount(terms, minlength=len(texts))
        seen = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(texts[seen])], names=["term", "texts"])
    return count


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its end, and which span each belongs to."""
    lengths = ends - starts
    owner = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(owner)) + (starts - np.cumsum(lengths) + lengths)[owner], owner


class ExampleIndex:
    """Inverted lists of example vectors, cut into blocks that know their greatest value.

    ``terms`` and ``values`` hold each example's sparse vector of length 1.  Lists of words in
    more than one of ``rare`` examples are stored with their gaps.
    """

    def __init__(self, terms: list[np.ndarray], values: list[np.ndarray], size: int, block: int = 64, rare: int = 16):
        self.blocks, self.block = -(-len(terms) // block), block
        example, term, value = np.repeat(np.arange(len(terms)), [len(own) for own in terms]), np.concatenate(terms), np.concatenate(values)
        common = np.flatnonzero(np.bincount(term, minlength=size) * rare > len(terms))
        self.row = np.full(size, -1)
        self.row[common] = np.arange(len(common))
        row = self.row[term]
        own = row >= 0
        self.common = np.zeros((self.blocks, len(common), block))
        self.common[example[own] // block, row[own], example[own] % block] = value[own]
        self.greatest = self.common.max(2).T
        order = np.lexsort((example, term))
        order = order[~own[order]]
        self.example, self.value = example[order], value[order]
        self.lists = np.searchsorted(term[order], np.arange(size + 1))

    def nearest(self, terms: np.ndarray, values: np.ndarray, edges: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the k examples of greatest cosine, exactly; equal ones in the order of the index.

        Text i has the words from ``edges[i]`` up to ``edges[i + 1]``.
        """
        for first in range(0, len(edges) - 1, 128):
            own = edges[first:first + 129]
            yield from self._nearest(terms[own[0]:own[-1]], values[own[0]:own[-1]], np.diff(own), k)

    def _nearest(self, terms, values, lengths, k):
        texts = len(lengths)
        text, row = np.repeat(np.arange(texts), lengths), self.row[terms]
        # The short lists of rare words are read in full.
        rare = np.flatnonzero(row < 0)
        places, owner = _spans(self.lists[terms[rare]], self.lists[terms[rare] + 1])
        size = self.blocks * self.block
        cosines = np.bincount(text[rare][owner] * size + self.example[places], self.value[places] * values[rare][owner], texts * size)
        cosines = cosines.astype(np.float64, copy=False).reshape(texts, self.blocks, self.block)
        common = np.zeros((texts, len(self.greatest)))
        common[text[row >= 0], row[row >= 0]] = values[row >= 0]
        bounds = cosines.max(2) + common @ self.greatest

        def read(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(0)):
                rows = np.flatnonzero(wanted[:, block])
                cosines[rows, block] += common[rows] @ self.common[block]

        def least() -> np.ndarray:
            """Each text's k-th cosine so far; what is still unread can only raise it."""
            flat = cosines.reshape(texts, size)
            return np.partition(flat, size - k, 1)[:, size - k] if k < size else np.zeros(texts)

        # The most promising blocks first, then all that could still hold one of the k best.
        best = bounds >= np.partition(bounds, -min(4, self.blocks), 1)[:, -min(4, self.blocks), None]
        read(best)
        read(~best & (bounds >= least()[:, None] - 1e-12))
        for own, lowest in zip(cosines.reshape(texts, size), least()):
            found = np.flatnonzero((own > 0) & (own >= lowest - 1e-12))
            found = found[np.lexsort((found, -np.round(own[found], 12)))[:k]]
            yield found, own[found]


def _vectors(terms: np.ndarray, times: np.ndarray, edges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF values of texts' words, each text's of length 1."""
    values = (1 + np.log(times)) * weights[terms]
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    return values / np.sqrt(np.bincount(text, values ** 2, len(edges) - 1))[text]


def _vote(vocabulary: np.ndarray, weights: np.ndarray, index: ExampleIndex, ids: np.ndarray, toxic: np.ndarray,
          stands_for: np.ndarray, without_words: float, prior: float, k: int):
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC)
        # One vote of the lightest example goes to the classes' overall shares.
        extra = stands_for.min()
        for batch in batches:
            scores, evidence = [], []
            for terms, times, edges in _known_words(reader, vocabulary, batch["text"]):
                for words, (rows, cosines) in zip(np.diff(edges), index.nearest(terms, _vectors(terms, times, edges, weights), edges, k)):
                    votes = cosines * stands_for[rows]
                    scores.append(float((votes @ toxic[rows] + extra * prior) / (votes.sum() + extra)) if words else without_words)
                    evidence.append(ids[rows[:3]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                names=["doc_id", "score", "evidence"])
    return vote


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = 2000, k: int = 15) -> DataFrame:
    """(doc_id, score, evidence) of every whole text, from 0 (harmless) to 1 (toxic).

    ``labels`` (doc_id, toxic) marks documents to learn from; at most ``per_class`` of each
    class become examples.  Texts are compared by the TF-IDF cosine over all words of the
    examples, each also weighted by how well it tells the classes apart; document frequencies
    come from all of ``docs``.  The ``k`` nearest examples vote by cosine, and ``evidence``
    names the first three.  A text without any such word, an empty or NULL one too, gets the
    toxic share of the examples without one; with no labels of both classes all get the share
    of toxic labels, 0 if there are none.  One row comes back per input row; of several texts
    under a labelled doc_id, the smallest is the example.
    """
    examples = labelled_examples(docs, labels, per_class)
    bags = written(docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id")
                   .groupBy("doc_id", "toxic", "weight").agg(F.min("text").alias("text"))
                   .mapInArrow(_bags, "doc_id long, toxic int, weight double, opening long, words array<long>, times array<long>"),
                   "example-bags")
    known = bags.drop("opening").orderBy("doc_id").toArrow()
    ids, toxic, stands_for = (known[name].to_numpy() for name in ("doc_id", "toxic", "weight"))
    prior = float(toxic @ stands_for / stands_for.sum()) if len(ids) else 0.0
    vocabulary, weights = telling_words(bags)
    if not len(vocabulary):
        return docs.select("doc_id", F.lit(prior).alias("score"), F.array().cast("array<long>").alias("evidence"))
    spread = (docs.select("text").mapInArrow(_texts_with(vocabulary), "term int, texts long")
              .groupBy("term").agg(F.sum("texts").alias("texts")).toArrow())
    texts_with = np.zeros(len(vocabulary))
    texts_with[spread["term"].to_numpy()] = spread["texts"].to_numpy()
    weights = weights * (np.log((1 + docs.count()) / (1 + texts_with)) + 1)

    vectors = {}
    for row, (words, times) in enumerate(zip(*[known[name].to_numpy() for name in ("words", "times")])):
        terms = np.searchsorted(vocabulary, words.view(np.uint64))
        own = vocabulary[np.minimum(terms, len(vocabulary) - 1)] == words.view(np.uint64)
        if own.any():
            vectors[row] = terms[own], _vectors(terms[own], times[own], np.array([0, own.sum()]), weights)
    silent = np.array([row not in vectors for row in range(len(ids))])
    without_words = float(toxic[silent] @ stands_for[silent] / stands_for[silent].sum()) if silent.any() else prior
    # Examples with the same weightiest word stand together, so that few blocks hold a text's neighbours.
    order = sorted(vectors, key=lambda row: (vectors[row][0][vectors[row][1].argmax()], row))
    index = ExampleIndex(*zip(*[vectors[row] for row in order]), len(vocabulary))
    return docs.select("doc_id", "text").mapInArrow(
        _vote(vocabulary, weights, index, ids[order], toxic[order], stands_for[order], without_words, prior, k),
        "doc_id long, score double, evidence array<long>")
