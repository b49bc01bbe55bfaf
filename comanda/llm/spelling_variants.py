"""Groups spelling variants: words one letter apart, of which one is much more frequent.

Words are kept in tries by how often each group of letters occurs in them.
One letter inserted, deleted or replaced adds at most one to one group and
takes at most one from another, so a depth-first search for the words near
another has a surplus and a deficit of one to spend on its way down.  The
words in the leaves that it reaches are compared letter by letter.

The first levels of the trie are dealt out: words of one length with the same
counts of the first groups share a trie of their own, in a task of its own,
and every word visits the tries that its budget reaches.  Crowded tries are
cut, so a task holds at most TRIE_WORDS words and as many visitors.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.sources.workspace import ensure_checkpoint_dir

# Basic and accented Latin letters, once A-Z are in lower case.  All fit in a byte.
LETTERS = re.compile("[a-zÀ-ÿ]+")
# Letters are grouped by code.  The levels of the trie begin with the groups
# of e, a and i, whose counts differ most between words.
GROUPS = 16
LEVEL = np.array([3, 1, 4, 5, 6, 0, 7, 8, 9, 2, 10, 11, 12, 13, 14, 15])
DEALT_LEVELS = 3

# Distinct words a task counts before it passes them on.
COUNTED_WORDS = 300_000
TRIE_WORDS = 20_000
# Nodes with so few words are searched at once, and so many pairs compared.
LEAF_WORDS, PAIRS = 16, 500_000


def count_words(texts: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` for the frequent long words of the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch["text"]):
                counts.update(LETTERS.findall(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter) -> pa.RecordBatch:
        long = {word: n for word, n in counts.items() if len(word) >= least_letters}
        return pa.record_batch({"word": pa.array(long.keys(), pa.string()),
                                "n": pa.array(long.values(), pa.int64())})

    return (texts.select("text").mapInArrow(count, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def group_counts(words: list[str]) -> np.ndarray:
    """How often each group of letters occurs in each word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(word * GROUPS + LEVEL[letters % GROUPS], minlength=len(words) * GROUPS)
    return counts.reshape(-1, GROUPS)


def _routes() -> list[tuple[int, ...]]:
    """From a word to the tries it visits: what to add to its length and first
    counts to get those of words as long or one letter longer."""
    steps = [r for r in itertools.product((-1, 0, 1), repeat=DEALT_LEVELS)
             if r.count(1) <= 1 and r.count(-1) <= 1]
    return [(0, *r) for r in steps] + [(1, *r) for r in steps if -1 not in r]


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word in its own trie, and one for each trie it visits."""
    routes = np.array([(0,) * (DEALT_LEVELS + 1), *_routes()])
    for batch in batches:
        words = batch["word"].to_pylist()
        own = np.column_stack([[len(w) for w in words], group_counts(words)[:, :DEALT_LEVELS]])
        for i, route in enumerate(routes):
            yield pa.record_batch({
                "trie": pa.array((own + route).tolist(), pa.list_(pa.int32())),
                "visits": pa.array([i > 0] * len(words)), "word": batch["word"], "n": batch["n"]})


class _Words:
    """Words of one length, in the order in which a trie holds them."""

    def __init__(self, words: pd.DataFrame):
        self.counts = group_counts(words["word"].tolist()).astype(np.int16)
        order = np.lexsort(self.counts.T[::-1])
        self.words, self.n = words["word"].to_numpy()[order], words["n"].to_numpy()[order]
        self.counts = self.counts[order]
        self.letters = np.frombuffer("".join(self.words).encode("latin-1"), np.uint8)
        self.letters = self.letters.reshape(len(words), -1)
        # Rank by frequency, then by spelling.
        self.by_rank = np.lexsort([self.words.astype(str), -self.n])
        self.rank = np.argsort(self.by_rank)

    def ends(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first and last letters, up to eight, as a number each."""
        size, ends = min(size, 8), np.zeros((2, len(self.words), 8), np.uint8)
        ends[0, :, :size] = self.letters[:, :size]
        ends[1, :, :size] = self.letters[:, self.letters.shape[1] - size:]
        return tuple(ends.view(np.uint64)[:, :, 0])


def _reached(trie: _Words, visitors: _Words, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a word in the trie and a visitor whose search reaches it.

    All visitors search at once: a node is entered with those that can afford it.
    """
    def search(level, first, last, who, surplus, deficit):
        if last - first <= LEAF_WORDS or level == GROUPS:
            step = max(1, PAIRS // (last - first))
            for part in range(0, len(who), step):
                some = slice(part, part + step)
                more = trie.counts[first:last, None, level:] - visitors.counts[who[some], level:]
                word, fits = np.nonzero((np.maximum(more, 0).sum(axis=2) <= surplus[some])
                                        & (np.maximum(-more, 0).sum(axis=2) <= deficit[some]))
                yield first + word, who[some][fits]
            return
        column = trie.counts[first:last, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), last - first]
        for start, end in itertools.pairwise(cuts):
            more = column[start] - visitors.counts[who, level]
            on = np.flatnonzero((more <= surplus) & (-more <= deficit))
            if len(on):
                yield from search(level + 1, first + start, first + end, who[on],
                                  surplus[on] - np.maximum(more[on], 0),
                                  deficit[on] - np.maximum(-more[on], 0))

    everyone = np.arange(len(visitors.words))
    yield from search(0, 0, len(trie.words), everyone, np.ones(len(everyone), np.int16),
                      np.full(len(everyone), deficit, np.int16))


def _one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` come from ``b`` by one letter replaced or, if longer, inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    size = b.shape[1]
    left, right = a[:, :-1] != b, (a[:, 1:] != b)[:, ::-1]
    same = [np.where(x.any(axis=1), x.argmax(axis=1), size) for x in (left, right)]
    return same[0] + same[1] >= size


def _near(trie: _Words, visitors: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of a word in the trie and a visitor that are one letter apart."""
    same_length = trie.letters.shape[1] == visitors.letters.shape[1]
    half = visitors.letters.shape[1] // 2
    ends, others = trie.ends(half), visitors.ends(half)
    pairs, held = [], 0
    for pair in itertools.chain(_reached(trie, visitors, int(same_length)), [None]):
        if pair:
            pairs.append(pair)
            held += len(pair[0])
        if pairs and (held > PAIRS or not pair):
            word, who = map(np.concatenate, zip(*pairs))
            # One change leaves the first or the second half as it is.
            half_same = (ends[0][word] == others[0][who]) | (ends[1][word] == others[1][who])
            word, who = word[half_same], who[half_same]
            found = _one_apart(trie.letters[word], visitors.letters[who])
            yield word[found], who[found]
            pairs, held = [], 0


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word with others near it in one trie: their number and the most frequent.

    Two words of one length visit each other's tries, so the visitor takes the
    find.  A shorter word is not visited back, so both do.
    """
    trie, visits, found = rows[~rows["visits"]], rows[rows["visits"]], []
    if trie.empty:  # all words of a cut trie may be in its other parts
        return pd.DataFrame(columns=["word", "n_near", "form_n", "form"])
    trie = _Words(trie)
    for length, group in visits.groupby(visits["word"].str.len()):
        visitors = _Words(group)
        takers = [(visitors, trie, 1)] + [(trie, visitors, 0)] * (length < trie.letters.shape[1])
        totals = [(np.zeros(len(t.words), np.int64), np.full(len(t.words), len(o.words)))
                  for t, o, _ in takers]
        for pair in _near(trie, visitors):
            for (taker, other, side), (count, best) in zip(takers, totals):
                count += np.bincount(pair[side], minlength=len(count))
                np.minimum.at(best, pair[side], other.rank[pair[1 - side]])
        for (taker, other, _), (count, best) in zip(takers, totals):
            some = np.flatnonzero(count)
            form = other.by_rank[best[some]]
            found.append(pd.DataFrame({"word": taker.words[some], "n_near": count[some],
                                       "form_n": other.n[form], "form": other.words[form]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one letter apart) and the most frequent of
    these as ``form`` and ``form_n``, for the ``words`` that have any.

    Of equally frequent ones the first in code-point order counts.
    """
    dealt = words.mapInArrow(_deal, "trie array<int>, visits boolean, word string, n long")
    crowds = dealt.groupBy("trie").agg(F.count_if(~F.col("visits")).alias("words"),
                                       F.count_if("visits").alias("visitors"))
    crowds = crowds.where("words > 0 and visitors > 0").select(
        "trie", *(F.ceil(F.col(c) / TRIE_WORDS).cast("int").alias(c) for c in ("words", "visitors")))
    # Each part of a trie's words meets each part of its visitors.
    def own(kind: str) -> Column:
        return F.pmod(F.xxhash64("word"), F.col(kind)).cast("int")

    def every(kind: str) -> Column:
        return F.sequence(F.lit(0), F.col(kind) - 1)

    parts = (F.when(F.col("visits"), F.transform(every("words"), lambda i: F.array(i, own("visitors"))))
             .otherwise(F.transform(every("visitors"), lambda i: F.array(own("words"), i))))
    return (dealt.join(crowds, "trie").select("trie", F.explode(parts).alias("part"), "visits",
                                              "word", "n")
            .repartition("trie", "part")  # or all parts of a trie would stay in one task
            .groupBy("trie", "part")
            .applyInPandas(_search, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms it begins.

    Each round follows all chains twice as far.  Forms grow in frequency, so
    there are no circles, and few rounds.
    """
    roots, moved = forms.select("word", F.col("form").alias("root")).checkpoint(), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def variants(texts: DataFrame, least_letters: int = 6, least_count: int = 5,
             times: int = 5) -> DataFrame:
    """The frequent words of the column ``text``, with the spelling each stands for.

    Words are runs of Latin letters, A-Z in lower case, with ``least_letters``
    letters and ``least_count`` occurrences.  A word's ``form`` is the most
    frequent word one letter apart, if that occurs ``times`` as often; its
    ``root`` is where following forms ends, or the word itself.  ``n``,
    ``form_n`` and ``n_near`` count occurrences of both and the words one
    letter apart.  Null and empty texts have no words; without words there
    are no rows.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    words = count_words(texts, least_letters, least_count).checkpoint()
    found = words.join(near_words(words), "word", "left")
    often = F.col("form_n") >= times * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         *(F.when(often, F.col(c)).alias(c) for c in ("form", "form_n"))).checkpoint()
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
