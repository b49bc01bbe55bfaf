"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from comanda.llm.arrays import text_slices

# Distinct words a Python worker remembers before it starts afresh.
CACHED_WORDS = 500_000
SLICE_BYTES = 4_000_000
# New words are encoded in lines of so many.
LINE_WORDS = 100


class _Codes(dict):
    """Numbers words in the order they are first looked up."""

    def __missing__(self, word):
        self[word] = code = len(self)
        return code

    def of(self, words: Sequence[str]) -> tuple[np.ndarray, list[str]]:
        """The words' numbers, and those words that are new."""
        known = len(self)
        codes = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return codes, list(itertools.islice(self, known, None))


class _Runs(NamedTuple):
    """Runs of values in one array; run i goes from starts[i] to starts[i + 1]."""

    values: np.ndarray
    starts: np.ndarray

    def take(self, runs: np.ndarray) -> _Runs:
        lengths = self.starts[runs + 1] - self.starts[runs]
        starts = np.append(0, np.cumsum(lengths))
        at = np.arange(starts[-1]) + np.repeat(self.starts[runs] - starts[:-1], lengths)
        return _Runs(self.values[at], starts)

    def extended(self, values: list[np.ndarray], ends: list[np.ndarray]) -> _Runs:
        """These runs and more, whose ends count from the first of the new values."""
        return _Runs(np.concatenate([self.values, *values]),
                     np.concatenate([self.starts, self.starts[-1] + np.concatenate(ends)]))


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file and ends each with ``end_id``.

    Some vocabularies drop white space and case and never join letters with
    the marks after them.  A text's ids are then those of its words, and
    natural text repeats its words, so each is encoded only once.  With a
    vocabulary that lacks these traits, whole texts are encoded.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = (self._same("Ab a\nb  ab\tc", ["ab", "a", "b", "ab", "c"])
                        and all(self._same("ab" + m, ["ab", m]) for m in string.punctuation))
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _same(self, text: str, parts: list[str]) -> bool:
        return self._ids(text) == [i for part in parts for i in self._ids(part)]

    def _forget(self) -> None:
        # A word has two parts, letters and trailing marks; either may be empty.
        self.words, self.parts = _Codes(), _Codes()
        self.word_ids = self.part_ids = _Runs(np.empty(0, np.uint32), np.zeros(1, np.int64))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order; a null counts as an empty text."""
        for part in text_slices(texts, SLICE_BYTES):
            if self.by_word:
                yield from self._by_word(part)
            else:
                for text in part.to_pylist():
                    yield np.array([*self._ids(text), self.end_id], np.uint32)

    def _by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        low = pc.ascii_lower(texts)
        for mark in self.special:  # special tokens are written in one case only
            low = pc.if_else(pc.match_substring(low, mark), texts, low)
        split = pc.split_pattern(pc.replace_substring(low, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        if len(self.words) > CACHED_WORDS:
            self._forget()
        codes, new = self.words.of(coded.dictionary.to_numpy(zero_copy_only=False))
        if new:
            self._learn_words(new)
        found = self.word_ids.take(codes[coded.indices.to_numpy()])
        ids, cuts = found.values, found.starts[split.offsets.to_numpy() - split.offsets[0].as_py()]
        for start, end in itertools.pairwise(cuts.tolist()):
            yield np.append(ids[start:end], np.uint32(self.end_id))

    @functools.cache
    def _stays_letter(self, letter: str) -> bool:
        """Whether the tokenizer sees a letter as one, not as a letter and an accent."""
        normalizer = self.tokenizer.normalizer
        return (normalizer.normalize_str(letter) if normalizer else letter)[-1:].isalpha()

    def _learn_words(self, words: list[str]) -> None:
        letters = [word.rstrip(string.punctuation) for word in words]
        letters = [x if x.isalpha() and self._stays_letter(x[-1]) else word
                   for x, word in zip(letters, words)]
        marks = [word[len(x):] for x, word in zip(letters, words)]
        codes, new = self.parts.of(letters + marks)
        if new:
            self._learn_parts(new)
        both = self.part_ids.take(codes.reshape(2, -1).T.ravel())
        self.word_ids = self.word_ids.extended([both.values], [both.starts[2::2]])

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode new parts in lines: the offset of a token tells its part."""
        groups = [parts[i:i + LINE_WORDS] for i in range(0, len(parts), LINE_WORDS)]
        lines = self.tokenizer.encode_batch([" ".join(g) for g in groups],
                                            add_special_tokens=False)
        ids, ends, known = [], [], 0
        for group, line in zip(groups, lines):
            part_ends = np.cumsum([len(p) + 1 for p in group])
            offsets = np.fromiter((start for start, _ in line.offsets), np.int64, len(line))
            ids.append(np.array(line.ids, np.uint32))
            ends.append(known + np.searchsorted(offsets, part_ends))
            known += len(line)
        self.part_ids = self.part_ids.extended(ids, ends)


@functools.cache
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The worker's encoder for a vocabulary file; what it has learnt outlasts a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, end_id)
