"""Finds licence notices in texts through an index of their rarest words.

The index holds, for each known notice, the words that occur in the fewest
texts, and where in the notice they stand.  Each such word in a text says
where the notice would have to begin; where most of a notice's rare words
agree on that, give or take a few words, and its key phrases stand there too,
the notice is found.  Wording between the rare words may differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.arrays import text_slices
from comanda.llm.words import Words


class Notice(NamedTuple):
    """The opening of a licence or of a reference to it, with phrases it must contain."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that name a licence or reserve rights, wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The usual openings of common licences, and the usual references to them.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
           ("source and binary forms", "conditions are met")),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 "
           "International License", ("creative commons",)),
    Notice("gpl-2.0", "This work is licensed under the GNU General Public License, version 2",
           ("general public license", "version 2")),
    Notice("gpl-3.0", "This work is licensed under the GNU General Public License, version 3",
           ("general public license", "version 3")),
    Notice("gpl-or-later", "This program is free software: you can redistribute it and/or modify it "
           "under the terms of the GNU General Public License as published by the Free Software "
           "Foundation", ("free software", "general public license")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
           "with or without fee is hereby granted", ("with or without fee",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
           "this software and associated documentation files (the \"Software\"), to deal in the "
           "Software without restriction", ("hereby granted free of charge",)),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
           "v. 2.0", ("mozilla public license",)),
    Notice("public-domain", "This is free and unencumbered software released into the public domain",
           ("public domain",)),
)

# Indexed words of a notice; over half of them must agree on where it begins,
# to within SLACK words.
RARE_WORDS, SLACK = 6, 3

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True

FOUND = ("n_words long, phrases array<struct<label:string,start:long>>, "
         "notices array<struct<label:string,start:long,score:double>>")


def _hashes(text: str) -> list[int]:
    return Words(pa.array([text], pa.large_string()), IN_WORD).hashes(lower=True).tolist()


class _Slice:
    """The words of a run of texts, as numbers in a vocabulary (others: -1).

    Places count the words, with a gap between texts that no notice spans.
    """

    def __init__(self, texts: pa.LargeStringArray, vocabulary: np.ndarray, gap: int = 0):
        words = Words(texts, IN_WORD)
        hashes = words.hashes(lower=True)
        codes = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[codes] == hashes)
        self.counts, self.codes = words.counts, codes[known]
        self.text = words.text_of(known)
        self.places, self.first, self.gap = known + self.text * gap, words.first, gap

    def phrase(self, codes: list[int]) -> np.ndarray:
        """The places where the words stand one after another."""
        at = np.arange(max(0, len(self.codes) - len(codes) + 1))
        for i, code in enumerate(codes):
            at = at[(self.codes[at + i] == code) & (self.places[at + i] == self.places[at] + i)]
        return self.places[at]

    def found(self, places: np.ndarray, labels: np.ndarray, **columns: np.ndarray) -> pa.Array:
        """A list for each text of what was found, in order of place and label."""
        order = np.lexsort([labels, places])
        starts = np.arange(len(self.counts)) * self.gap + self.first[:-1]
        text = np.searchsorted(starts, places[order], "right") - 1
        rows = pa.StructArray.from_arrays(
            [pa.array(labels[order], pa.string()), pa.array(places[order] - starts[text]),
             *(pa.array(c[order]) for c in columns.values())], ["label", "start", *columns])
        ends = np.searchsorted(text, np.arange(len(self.counts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def _texts_with(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many texts each word of the vocabulary occurs."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                words = _Slice(part, vocabulary)
                total += np.bincount(np.unique(words.text * size + words.codes) % size, minlength=size)
        yield pa.record_batch({"code": np.arange(size), "texts": total})

    texts = np.zeros(size, np.int64)
    for row in (documents.select("text").mapInArrow(count, "code long, texts long")
                .groupBy("code").agg(F.sum("texts").alias("texts")).collect()):
        texts[row.code] = row.texts
    return texts


def _places(words: _Slice, rare: dict[int, list[int]], length: int,
            phrases: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Where a notice's first key phrase stands, and the share of its rare words in place.

    ``rare`` has the positions in the notice of each of its rare words.
    """
    begins = [np.sort(np.concatenate([words.places[words.codes == code] - i for i in positions]))
              for code, positions in rare.items()]
    starts = np.unique(np.concatenate(begins))
    agree = sum(np.searchsorted(b, starts + SLACK, "right") > np.searchsorted(b, starts)
                for b in begins)
    starts, agree = starts[2 * agree > len(rare)], agree[2 * agree > len(rare)]
    first = starts
    for phrase in reversed(phrases):
        places = np.append(words.phrase(phrase), np.iinfo(np.int64).max)
        first = places[np.searchsorted(places, starts - SLACK)]
        there = first <= starts + length + SLACK
        starts, agree, first = starts[there], agree[there], first[there]
    # Starts a few words apart mean the same notice.
    first, new = np.unique(first, return_index=True)
    return first, np.maximum.reduceat(agree, new) / len(rare) if len(new) else np.empty(0)


def scan(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES,
         phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``notices`` for each document.

    ``phrases`` lists every place where a phrase stands, ``notices`` every
    notice found, where its first key phrase stands, with the share of its
    rare words in place as ``score``; ``start`` counts words from 0.  Letters A-Z count as a-z.  Null and empty
    texts have neither, and every row of documents gives a row.  ``notices``
    and ``phrases`` are the only data kept in memory.
    """
    known = [*phrases, *(n.text for n in notices), *(p for n in notices for p in n.key_phrases)]
    vocabulary = np.unique(np.array([h for text in known for h in _hashes(text)], np.uint64))
    texts = _texts_with(documents, vocabulary)

    def codes(text: str) -> list[int]:
        return np.searchsorted(vocabulary, np.array(_hashes(text), np.uint64)).tolist()

    fixed, index = [(label, codes(phrase)) for phrase, label in phrases.items()], []
    for notice in notices:
        words = codes(notice.text)
        rare = sorted(set(words), key=lambda w: (texts[w], w))[:RARE_WORDS]
        index.append((notice.label, {r: [i for i, w in enumerate(words) if w == r] for r in rare},
                      len(words), [codes(p) for p in notice.key_phrases]))
    gap = 2 * max([SLACK, *(length for _, _, length, _ in index)]) + 2 * SLACK

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch["text"]):
                words = _Slice(part, vocabulary, gap)
                places = [(label, words.phrase(phrase)) for label, phrase in fixed]
                begins = [(label, *_places(words, *notice)) for label, *notice in index]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(done, len(part)),
                    "n_words": words.counts.astype(np.int64),
                    "phrases": words.found(*_joined(places)),
                    "notices": words.found(*_joined(begins)[:2], score=_joined(begins)[2])})
                done += len(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {FOUND}")


def _joined(found: list[tuple]) -> list[np.ndarray]:
    """Places (and scores) of all labels on end, with a label for each."""
    places = np.concatenate([np.empty(0, np.int64), *(f[1] for f in found)])
    labels = np.concatenate([np.empty(0, object), *(np.full(len(f[1]), f[0], object) for f in found)])
    return [places, labels, *(np.concatenate([np.empty(0), *more]) for more in
                              zip(*(f[2:] for f in found)))]
