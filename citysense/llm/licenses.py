"""Finding licence names and licence notices in texts with a positional index of rare words.

Every name or notice is a template: a sequence of words. The index knows at which places of which
templates each licence word stands. All documents are counted first, to learn how rare these
words are. Then, for each text, the rarest words of each template are looked up. A word at
place p of the text and at place t of a template says that the template would start at p - t.

* A name must be complete, so one word is enough to propose a start, and all others must follow.
* A notice may be reworded or cut. Where several of its rare words propose starts close to each
  other, its words at or near their places are counted. It is found if enough of them are there and one of
  its key phrases stands in this part of the text.

Words are runs of ASCII letters and digits and of all other characters beyond ASCII; case doesn't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citysense.llm.textops import chunks, word_hashes
from citysense.sources.tables import load

# Licence names and the label that each gives. The places of the first four are counted.
COUNTED_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
OTHER_NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
}
# The opening words of common licence notices, with their label and the phrases of which one must be there.
NOTICES = [
    ("mit", ["permission is hereby granted free of charge"],
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", ["licensed under the apache license", "except in compliance with the license"],
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
     "License. You may obtain a copy of the License at"),
    ("gpl", ["terms of the gnu general public license"],
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("bsd", ["redistribution and use in source and binary forms"],
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met"),
    ("isc", ["permission to use copy modify and or distribute this software"],
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", ["terms of the mozilla public license"],
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at"),
]
RARE_WORDS = 8  # of each notice that are looked up
AGREEING = 3  # rare words that must propose about the same start
SHIFT = 6  # words by which insertions and deletions may move parts of a notice
LEAST_SHARE = 0.6  # of a notice's words that must be there

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[:0x30] = _SPACED[0x3A:0x41] = _SPACED[0x5B:0x61] = _SPACED[0x7B:0x80] = 0x20


def license_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word."""
    return word_hashes(_SPACED[data], offsets)


def _hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return license_words(data, np.array([0, len(data)]))[0]


class Template(NamedTuple):
    label: str
    words: np.ndarray  # numbers in the vocabulary
    keys: list[np.ndarray]  # phrases of which a notice needs one; none for a name
    counted: bool


class Found(NamedTuple):
    """What a run of texts holds: a row per text."""
    n_words: np.ndarray
    n_places: np.ndarray
    first: np.ndarray
    last: np.ndarray
    counted_labels: list[set]
    labels: list[set]
    score: np.ndarray


class LicenseIndex:
    """All templates by the places of their words. ``seen`` holds in how many documents each word
    of ``vocabulary()`` occurs; without it, all count as equally rare."""

    def __init__(self, seen: np.ndarray | None = None):
        self.known = self.vocabulary()
        number = lambda text: np.searchsorted(self.known, _hashed(text))
        seen = np.zeros(len(self.known)) if seen is None else seen
        names = [(COUNTED_NAMES, True), (OTHER_NAMES, False)]
        self.names = [Template(label, number(name), [], counted) for group, counted in names for name, label in group.items()]
        self.notices = [Template(label, number(text), [number(k) for k in keys], False) for label, keys, text in NOTICES]
        # Postings of the words that are looked up: the rarest word of a name, some of each notice.
        self.name_postings = [int(np.argmin(seen[t.words])) for t in self.names]
        self.notice_postings = []
        for notice in self.notices:
            words, times = np.unique(notice.words, return_counts=True)
            once = words[times == 1]
            rare = once[np.argsort(seen[once], kind="stable")[:RARE_WORDS]]
            self.notice_postings.append(np.flatnonzero(np.isin(notice.words, rare)))

    @staticmethod
    def vocabulary() -> np.ndarray:
        """The hashes of all words of the templates, in order."""
        texts = [*COUNTED_NAMES, *OTHER_NAMES, *(text for _, keys, text in NOTICES for text in (text, *keys))]
        return np.unique(np.concatenate([_hashed(t) for t in texts]))

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number in the vocabulary, -1 for those that no template has."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, at, -1)

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Found:
        """Names and notices in each of these texts."""
        words, words_at = license_words(data, offsets)
        n_texts, numbers = len(offsets) - 1, self.numbers(words)
        text_of = np.repeat(np.arange(n_texts), np.diff(words_at))
        licence = np.flatnonzero(numbers >= 0)
        by_number = licence[np.argsort(numbers[licence], kind="stable")]
        bounds = np.searchsorted(numbers[by_number], np.arange(len(self.known) + 1))
        places_of = lambda number: by_number[bounds[number]:bounds[number + 1]]

        none = np.zeros(n_texts, np.int64)
        found = Found(np.diff(words_at), none, np.full(n_texts, len(words)), none - 1,
                      [set() for _ in range(n_texts)], [set() for _ in range(n_texts)], np.zeros(n_texts))
        for name, rarest in zip(self.names, self.name_postings):
            start = places_of(name.words[rarest]) - rarest
            start = self._complete(name.words, start, numbers, text_of)
            text = text_of[start]
            found.score[text] = 1
            for i in np.unique(text):
                found.labels[i].add(name.label)
                if name.counted:
                    found.counted_labels[i].add(name.label)
            if name.counted:
                place = start - words_at[text]
                np.add.at(found.n_places, text, 1)
                np.minimum.at(found.first, text, place)
                np.maximum.at(found.last, text, place)
        for notice, rare in zip(self.notices, self.notice_postings):
            for text, share in self._notices(notice, rare, places_of, numbers, words_at, text_of):
                found.labels[text].add(notice.label)
                found.score[text] = max(found.score[text], share)
        return found

    @staticmethod
    def _complete(words: np.ndarray, start: np.ndarray, numbers: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Those starts at which all the words follow each other within one text."""
        start = start[(start >= 0) & (start + len(words) <= len(numbers))]
        start = start[text_of[start] == text_of[start + len(words) - 1]]
        for place, word in enumerate(words):
            start = start[numbers[start + place] == word]
        return start

    def _notices(self, notice: Template, rare: np.ndarray, places_of, numbers: np.ndarray, words_at: np.ndarray,
                 text_of: np.ndarray) -> Iterator[tuple[int, float]]:
        """Texts that hold the notice, with the share of its words that are there."""
        places = [places_of(notice.words[t]) for t in rare]
        place = np.concatenate(places)
        word = np.repeat(np.arange(len(rare)), [len(p) for p in places])
        text, start = text_of[place], place - rare[word]
        order = np.lexsort((start, text))
        text, start, word = text[order], start[order], word[order]
        # Runs of proposals for one text whose starts are close to each other.
        new = np.ones(len(start), bool)
        new[1:] = (text[1:] != text[:-1]) | (start[1:] - start[:-1] > SHIFT)
        runs = np.flatnonzero(new)
        distinct = np.zeros((len(runs), len(rare)), bool)
        distinct[np.cumsum(new) - 1, word] = True
        ends = np.append(runs[1:], len(start))
        for run in np.flatnonzero(distinct.sum(axis=1) >= AGREEING):
            first, last, own = start[runs[run]], start[ends[run] - 1], text[runs[run]]
            low, high = max(first - SHIFT, words_at[own]), min(last + len(notice.words) + SHIFT, words_at[own + 1])
            covered = np.zeros(len(notice.words), bool)
            for shift in np.unique(start[runs[run]:ends[run], None] + np.arange(-SHIFT, SHIFT + 1)):
                inside = np.arange(max(low, shift), min(high, shift + len(notice.words)))
                covered[inside - shift] |= numbers[inside] == notice.words[inside - shift]
            key = any(len(self._complete(k, np.arange(low, max(low, high - len(k) + 1)), numbers, text_of)) for k in notice.keys)
            if key and covered.mean() >= LEAST_SHARE:
                yield int(own), float(covered.mean())


def word_rarity(docs: DataFrame) -> np.ndarray:
    """In how many documents each word of the index's vocabulary occurs."""
    known = LicenseIndex.vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen = LicenseIndex(), np.zeros(len(known), np.int64)
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                words, words_at = license_words(data, offsets)
                numbers = index.numbers(words)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(words_at))[numbers >= 0]
                once = np.unique(text * len(known) + numbers[numbers >= 0])
                seen += np.bincount(once % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(known), np.int64)
    seen[counts["word"].to_numpy()] = counts["n"].to_numpy()
    return seen


def license_report(docs: DataFrame) -> DataFrame:
    """Licences that each document names or quotes.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places of the four counted
    names and where the first and last start, in words from 0, null without any; ``base_labels`` and
    ``labels``: those of the counted names, and of all names and notices; ``score``: the largest share
    of a name or notice that is there, 0 without any. Null texts read as empty, and repeated rows stay."""
    seen = word_rarity(docs)
    kind = T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_base", "first_word", "last_word")]
                        + [T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def scan(texts: pa.Array) -> pa.Array:
        index, parts = LicenseIndex(seen), []
        for _, data, offsets in chunks(texts):
            found = index.scan(data, offsets)
            missing = found.n_places == 0
            joined = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(found.n_words, pa.int64()), pa.array(found.n_places, pa.int64()), pa.array(found.first, pa.int64(), mask=missing),
                 pa.array(found.last, pa.int64(), mask=missing), joined(found.counted_labels), joined(found.labels), pa.array(found.score)],
                names=kind.names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(f.name, pa.null()) for f in kind]))

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_report(load(spark, data_dir, "documents"))
