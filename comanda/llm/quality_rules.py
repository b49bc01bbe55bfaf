"""Quality rules: repetition, and distance from what a language looks like.

The share of each character class and of each common word in a text is
compared with the same shares over all texts of each language, by
Jensen-Shannon distance.  A text far from every language is boilerplate,
markup, symbols or shouting rather than prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.arrays import text_slices
from comanda.llm.words import IN_WORD, Words, mixed, per_text
from comanda.sources.workspace import ensure_checkpoint_dir

# Classes of bytes; each symbol and mark class holds what junk overuses.
CLASSES = ["a-z", "A-Z", "0-9", "space", "line end", "stop", "quote", "symbol", "other mark",
           "beyond ASCII"]
_CLASS = np.full(256, 8)
for _number, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  b"0123456789", b" \t", b"\r\n", b".,;:?-", b"\"'()", b"#*$%&|<>!"]):
    _CLASS[list(_bytes)] = _number
_CLASS[128:] = 9
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Common words are short in every language; only words of so many bytes are
# counted, which also keeps the counts few.
WORD_BYTES = 6
COMMON_WORDS = 40
# Distances beyond these reject a text, if it has enough words to tell.
CLASS_LIMIT, CLASS_LEAST_WORDS = 0.36, 60
WORD_LIMIT, WORD_LEAST_WORDS = 0.31, 150
# Counts that a task holds before it hands them on.
HELD_COUNTS = 500_000


def _short_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of letters up to WORD_BYTES long, and their letters as one integer."""
    lengths = words.ends - words.starts
    at = np.flatnonzero(lengths <= WORD_BYTES)
    code = np.zeros(len(at), np.int64)
    letters = np.ones(len(at), bool)
    for i in range(WORD_BYTES):
        byte = words.data[np.minimum(words.starts[at] + i, len(words.data) - 1)].astype(np.int64)
        there = i < lengths[at]
        letters &= ~there | np.isin(_CLASS[byte], (0, 1, 9))
        code = np.where(there, code << 8 | np.where(_CLASS[byte] == 1, byte + 32, byte), code)
    return at[letters], code[letters]


def language_counts(documents: DataFrame) -> DataFrame:
    """How often each class and each short word occurs in all texts of a language.

    Rows are ``lang`` (empty for null), ``code`` and ``n``.  A code is a
    word's letters, or -1 - c for class c, or 0 for all words together.
    """
    def held(total: Counter) -> pa.RecordBatch:
        lang, code = zip(*total)
        return pa.record_batch({"lang": lang, "code": code, "n": list(total.values())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            coded = batch["lang"].fill_null("").dictionary_encode()
            langs, done = coded.dictionary.to_pylist(), 0
            for texts in text_slices(batch["text"]):
                words, lang = Words(texts), coded.indices.to_numpy()[done:done + len(texts)]
                done += len(texts)
                at, code = _short_words(words)
                keys = lang[words.text_of(at)].astype(np.int64) << 8 * WORD_BYTES | code
                keys, n = np.unique(keys, return_counts=True)
                for key, times in zip(keys.tolist(), n.tolist()):
                    total[langs[key >> 8 * WORD_BYTES], key & (1 << 8 * WORD_BYTES) - 1] += times
                for i, classes, n in zip(lang.tolist(), _class_counts(words).tolist(),
                                         words.counts.tolist()):
                    total[langs[i], 0] += n
                    for c, times in enumerate(classes):
                        total[langs[i], -1 - c] += times
                if len(total) > HELD_COUNTS:
                    yield held(total)
                    total.clear()
        if total:
            yield held(total)

    parts = documents.select("text", F.col("lang").cast("string")).mapInArrow(
        count, "lang string, code long, n long")
    return parts.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _class_counts(words: Words) -> np.ndarray:
    """A row for each text: its bytes of each class."""
    text = np.repeat(np.arange(len(words.counts)), np.diff(words.offsets))
    counts = np.bincount(text * len(CLASSES) + _CLASS[words.data],
                         minlength=len(words.counts) * len(CLASSES))
    return counts.reshape(-1, len(CLASSES))


class References:
    """Shares of classes, and of common words among all words, for every language.

    A language takes less than a kilobyte.  A text without a language is
    compared with the nearest one by classes, and by words with the one whose
    common words it has the most of.
    """

    def __init__(self, counts: DataFrame):
        ensure_checkpoint_dir(counts.sparkSession)
        counts = counts.where("lang <> ''").checkpoint()  # used twice, and costs a pass over all texts
        order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
        common = counts.where("code > 0").withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= COMMON_WORDS)
        rows = common.unionByName(counts.where("code <= 0").withColumn("rank", F.lit(0))).collect()
        sizes = {r.lang: r.n for r in rows if r.code == 0}
        # The largest language comes first: it stands in where no word tells.
        self.langs = {lang: i for i, lang in enumerate(sorted(sizes, key=lambda x: (-sizes[x], x)))}
        self.classes = np.zeros((len(self.langs), len(CLASSES)))
        # The first column is for words that are not common.
        self.common = np.zeros((len(self.langs), COMMON_WORDS + 1))
        words = []
        for r in rows:
            lang = self.langs[r.lang]
            if r.code < 0:
                self.classes[lang, -1 - r.code] = r.n
            else:
                self.common[lang, r.rank] = r.n
                if r.code:
                    words.append((r.code, lang, r.rank))
        self.common[:, 0] -= self.common[:, 1:].sum(axis=1)
        # Common words by their letters; several languages may have the same.
        self.codes, self.lang_of, self.rank_of = np.array(sorted(words), np.int64).reshape(-1, 3).T

    def distances(self, words: Words, langs: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Of each text to its language: by character classes and by common words."""
        if not self.langs:
            return np.zeros(len(langs)), np.zeros(len(langs))
        own = np.array([self.langs.get(lang or "", -1) for lang in langs], int)
        classes = _class_counts(words)
        by_class, lost = jensen_shannon(classes, self.classes[own]), own < 0
        if lost.any():
            by_class[lost] = np.min([jensen_shannon(classes[lost], reference[None])
                                     for reference in self.classes], axis=0)
        # Every word of a text with every language that has it among its common ones.
        at, code = _short_words(words)
        first = np.searchsorted(self.codes, code)
        matches = np.searchsorted(self.codes, code, "right") - first
        text = np.repeat(words.text_of(at), matches)
        entry = np.arange(len(text)) - np.repeat(np.cumsum(matches) - matches - first, matches)
        lang, rank = self.lang_of[entry], self.rank_of[entry]
        own = np.where(lost, _most_frequent(text[lost[text]], lang[lost[text]], len(own)), own)
        same = lang == own[text]
        width = COMMON_WORDS + 1
        common = np.bincount(text[same] * width + rank[same], minlength=len(own) * width).reshape(-1, width)
        common[:, 0] = words.counts - common.sum(axis=1)
        return by_class, jensen_shannon(common, self.common[own])


def _most_frequent(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The value that each of ``count`` rows has most often, the lowest of several; 0 without any."""
    pairs, times = np.unique(np.stack([rows, values]), axis=1, return_counts=True)
    order = np.lexsort((-pairs[1], times))  # the last one written stays
    found = np.zeros(count, int)
    found[pairs[0, order]] = pairs[1, order]
    return found


def jensen_shannon(counts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance from 0 to 1 between the rows' shares; 0 where a row is empty."""
    p, q = (x / np.maximum(x.sum(axis=1, keepdims=True), 1) for x in (counts, others))
    middle = np.maximum((p + q) / 2, 1e-300)
    entropy = sum(x * np.log2(np.maximum(x, 1e-300) / middle) for x in (p, q)).sum(axis=1) / 2
    return np.where((p.sum(axis=1) > 0) & (q.sum(axis=1) > 0), np.sqrt(np.clip(entropy, 0, 1)), 0)


def text_counts(texts: pa.LargeStringArray, words: Words) -> dict[str, np.ndarray]:
    """Sizes and repetition of each text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in any five that occur twice or more.
    """
    letters = (words.data & 0xC0) != 0x80
    at, windows = words.windows(words.hashes(), 5)
    # The text's number is mixed in, so windows match within a text only.
    windows = mixed(windows ^ mixed(words.text_of(at).astype(np.uint64)))
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(words.starts) + 5, bool)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
        begins = at[twice[place] == windows]
        for i in range(5):
            repeated[begins + i] = True
    duplicates = []
    for text in texts.to_numpy(zero_copy_only=False):
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        duplicates.append(len(lines) - len(set(lines)))
    return {"n_words": words.counts.astype(np.int64),
            "word_chars": per_text(letters & IN_WORD[words.data], words.offsets),
            "n_symbols": per_text(_SYMBOL[words.data], words.offsets),
            "n_dup_lines": np.array(duplicates, np.int64),
            "n_repeat_words": per_text(repeated[:len(words.starts)], words.first)}


def judge(documents: DataFrame) -> DataFrame:
    """Measures of each document's whole text, and whether to keep it.

    Columns: ``doc_id``, those of ``text_counts``, ``class_distance``,
    ``word_distance``, ``base_failed`` (under 10 words, or over a fifth of
    them repeated) and ``kept``.  There is a row for each row of documents.
    A null text counts as empty, and fails for having no words.
    """
    references = References(language_counts(documents))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                rows = batch.slice(done, len(texts))
                words, done = Words(texts), done + len(texts)
                classes, common = references.distances(words, rows["lang"].to_pylist())
                yield pa.record_batch({"doc_id": rows["doc_id"], **text_counts(texts, words),
                                       "class_distance": classes, "word_distance": common})

    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType),
                           *(T.StructField(name, T.LongType()) for name in names),
                           T.StructField("class_distance", T.DoubleType()),
                           T.StructField("word_distance", T.DoubleType())])
    measured = documents.select("doc_id", "text", F.col("lang").cast("string")).mapInArrow(
        measure, schema)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    odd = (((F.col("n_words") >= CLASS_LEAST_WORDS) & (F.col("class_distance") > CLASS_LIMIT))
           | ((F.col("n_words") >= WORD_LEAST_WORDS) & (F.col("word_distance") > WORD_LIMIT)))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~odd)
