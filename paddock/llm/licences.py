"""Licence notices in texts, found through a positional index of their rarest words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.text import ALPHANUMERIC, WordReader, text_chunks
from paddock.operators.shipping import ship_by_value

ship_by_value(__name__)

#: Short notices: a label holds wherever all words of one stand in a row.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Longer wordings: (label, wording, phrase in it that must be there word for word).
WORDINGS = (
    ("agpl-3", "gnu affero general public license version 3", "affero general public license"),
    ("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is "
     "distributed on an as is basis without warranties or conditions of any kind", "distributed on an as is basis"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0 international"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "for any purpose with or without fee"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "permission is hereby granted free of charge"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
)
SCHEMA = ("doc_id long, n_words long, "
          "notices array<struct<label: string, first_word: long, exact: boolean, share: double>>")


def _index(phrases, wordings, rarest: int):
    """Templates as words, and the places of each one's highest-IDF words."""
    templates = [(label, words.split(), 0, len(words.split()), True) for label, words in phrases]
    for label, words, key in wordings:
        words, key = words.split(), key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        templates.append((label, words, at, len(key), False))
    spread = Counter(word for _, words, *_ in templates for word in set(words))
    postings = defaultdict(list)
    for number, (_, words, *_) in enumerate(templates):
        idf = [math.log(len(templates) / spread[word]) for word in words]
        for at in sorted(range(len(words)), key=lambda i: (-idf[i], i))[:rarest]:
            postings[words[at]].append((number, at))
    return templates, dict(postings)


def _scan(phrases, wordings, rarest: int, least_share: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC)
        templates, postings = _index(phrases, wordings, rarest)
        hashed = [reader.hash_words(words) for _, words, *_ in templates]
        rare = reader.hash_words(list(postings))
        places = [np.array(own) for own in postings.values()]
        order = np.argsort(rare)
        rare, places = rare[order], [places[i] for i in order]

        for batch in batches:
            counts, notices = [], []
            for _, data, offsets in text_chunks(batch["text"]):
                starts, ends, rows = reader.spans(data, offsets)
                words = reader.hashes(data, starts, ends)
                own: list[list[dict]] = [[] for _ in rows[1:]]
                at = np.minimum(np.searchsorted(rare, words), len(rare) - 1)
                # A rare word at its place in a template says where the template would begin.
                votes = Counter()
                for word in np.flatnonzero(rare[at] == words):
                    for number, place in places[at[word]]:
                        votes[number, word - place] += 1
                for (number, begin), agreed in sorted(votes.items(), key=lambda vote: (vote[0][1], vote[0][0])):
                    label, template, key_at, key_size, exact = templates[number]
                    if agreed < min(rarest, len(template)) * (1.0 if exact else 0.5):
                        continue
                    row = int(np.searchsorted(rows, begin + key_at, "right")) - 1
                    low, high = begin + key_at, begin + key_at + key_size
                    if low < 0 or row >= len(own) or high > rows[row + 1] or not np.array_equal(
                            words[low:high], hashed[number][key_at:key_at + key_size]):
                        continue
                    first, last = max(begin, rows[row]), min(begin + len(template), rows[row + 1])
                    share = float(np.mean(np.pad(words[first:last] == hashed[number][first - begin:last - begin],
                                                 (0, len(template) - (last - first)))))
                    if share >= least_share:
                        own[row].append({"label": label, "first_word": int(first - rows[row]), "exact": exact, "share": share})
                counts.append(np.diff(rows))
                notices += own
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(notices, pa.list_(pa.struct(
                    [("label", pa.string()), ("first_word", pa.int64()), ("exact", pa.bool_()), ("share", pa.float64())])))],
                names=["doc_id", "n_words", "notices"])
    return scan


def licence_notices(docs: DataFrame, phrases=PHRASES, wordings=WORDINGS, rarest: int = 3, least_share: float = 0.6) -> DataFrame:
    """(doc_id, n_words, notices) of every whole text, one notice per place where a licence is named.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased.  The ``rarest`` words of each template vote for the place where it would
    begin; there its key phrase must stand word for word, and ``least_share`` of its words
    must match.  Notices of ``phrases`` are ``exact``.  A NULL text has no words; one row
    comes back per input row, and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan(phrases, wordings, rarest, least_share), SCHEMA)
