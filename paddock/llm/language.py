"""Language of texts by known words, and by ever shorter character runs for the others."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.text import LETTERS, WordReader, text_chunks
from paddock.operators.shipping import ship_by_value

ship_by_value(__name__)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Log frequencies per language of known words and of character runs of known words."""

    languages: list[str]
    words: dict[str, list[float]]
    runs: dict[str, list[float]]
    longest: int


def fit_language_model(docs: DataFrame, texts_per_language: int = 1000, words_per_language: int = 5000,
                       longest: int = 4) -> LanguageModel:
    """Learn from ``docs``, of which each language gives ``texts_per_language`` texts at most.

    Which texts count follows from a hash of doc_id.  The model keeps the most frequent
    words of each language, so its size has a bound per language.  Rows with a NULL text or
    lang teach nothing.
    """
    sample = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit("language")), "doc_id")
    common = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
            .withColumn("turn", F.row_number().over(sample)).where(F.col("turn") <= texts_per_language)
            .select("lang", F.explode(F.regexp_extract_all(
                F.translate("text", UPPER, LOWER), F.lit(r"[^\x00-\x60\x7B-\x7F]+"), F.lit(0))).alias("word"))
            .groupBy("lang", "word").count()
            .withColumn("place", F.row_number().over(common)).where(F.col("place") <= words_per_language)
            .select("lang", "word", "count").collect())
    languages = sorted({row.lang for row in rows})
    words, runs = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        if row["count"] > 1:
            words[row.word][row.lang] = row["count"]
        padded = f" {row.word} "
        for size in range(1, longest + 1):
            for at in range(len(padded) - size + 1):
                runs[padded[at:at + size]][row.lang] += row["count"]

    def frequencies(counts: dict[str, Counter], group) -> dict[str, list[float]]:
        totals = Counter()
        for key, own in counts.items():
            for lang, count in own.items():
                totals[group(key), lang] += count
        return {key: [math.log((own[lang] + 0.1) / (totals[group(key), lang] + 1.0)) for lang in languages]
                for key, own in counts.items()}

    return LanguageModel(languages, frequencies(words, lambda _: 0), frequencies(runs, len), longest)


def _run_scores(word: str, runs: dict[str, list[float]], longest: int, none: list[float]) -> list[float]:
    """Mean over the word's characters of the longest known run that ends there."""
    padded, found = f" {word} ", []
    for end in range(2, len(padded) + 1):
        for size in range(min(longest, end), 0, -1):
            known = runs.get(padded[end - size:end])
            if known is not None:
                found.append(known)
                break
    return [sum(column) / len(found) for column in zip(*found)] if found else none


def _predict(languages: list[str], known: dict[str, list[float]], runs: dict[str, list[float]], longest: int,
             kept: int = 200_000):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, none = WordReader(LETTERS), [0.0] * len(languages)
        hashes = reader.hash_words(list(known)) if known else np.zeros(1, np.uint64)
        order = np.argsort(hashes)
        hashes = hashes[order]
        weights = np.array(list(known.values()) or [none], np.float64).reshape(len(hashes), -1)[order]
        seen: dict[int, list[float]] = {}
        for batch in batches:
            best, scores = [], []
            for _, data, offsets in text_chunks(batch["text"]):
                starts, ends, rows = reader.spans(data, offsets)
                words = reader.hashes(data, starts, ends)
                at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                values = weights[at]
                new = np.flatnonzero(hashes[at] != words)
                distinct, firsts, inverse = np.unique(words[new], return_index=True, return_inverse=True)
                if len(seen) > kept:
                    seen.clear()
                table = []
                for value, word in zip(distinct.tolist(), new[firsts]):
                    own = seen.get(value)
                    if own is None:
                        text = data[starts[word]:ends[word]].tobytes().decode("utf-8", "replace").translate(
                            str.maketrans(UPPER, LOWER))
                        own = seen[value] = _run_scores(text, runs, longest, none)
                    table.append(own)
                if table:
                    values[new] = np.array(table)[inverse]
                sums = np.concatenate([np.zeros((1, len(languages))), np.cumsum(values, 0)])
                totals = (sums[rows[1:]] - sums[rows[:-1]]) / np.sqrt(np.maximum(1, np.diff(rows)))[:, None]
                chances = np.exp(totals - totals.max(1, keepdims=True))
                chances /= chances.sum(1, keepdims=True)
                best.append(chances.argmax(1))
                scores.append(chances.max(1))
            best = np.concatenate(best) if best else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lettered"], pa.array([languages[i] for i in best], pa.string()),
                 pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=["doc_id", "lettered", "lang_pred", "score"])
    return predict


def predicted_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; score is the chosen language's share, 0 to 1.

    A known word adds its log frequency per language, any other the mean over its characters
    of the longest known run that ends there.  Texts without a letter, NULL ones too, are
    'und' with score 0, and so are all if the model has learned no language.  One row comes
    back per input row; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return (rows.mapInArrow(_predict(*model), "doc_id long, lettered boolean, lang_pred string, score double")
            .select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                    F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score")))
