"""Long passages that several documents share, from a sparse suffix array.

Of all suffixes of the texts, only those are kept that begin at a minimiser,
the word run with the lowest hash among its neighbours.  Texts that share a
passage pick the same places in it.  The suffixes are sorted across the
cluster, which brings those with equal first words together.  A few of them
are compared word by word, each with each.  Of many, the windows of words
around them are hashed, and equal hashes counted, so that no pairs are listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.arrays import text_slices
from comanda.llm.words import Words, mixed, powers

# A suffix begins with this many words, which are hashed as one.
SEED_WORDS = 10
# Up to so many suffixes with the same first words are compared each with each.
FEW = 16

SUFFIXES = "suffix binary, before binary, doc_id long, word long, fewest long, most long"
FOUND = "doc_id long, start long, end long, other long, window long"


def first_lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The first place of the lowest of each ``size`` values in a row, by doubling."""
    places, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        reach += step
    return places


def minimisers(seeds: np.ndarray, texts: np.ndarray,
               window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places whose seed is the first lowest of some ``window`` in a row of one
    text, and the least and greatest distance from the start of such a window."""
    if len(seeds) < window:
        return (np.empty(0, np.int64),) * 3
    starts = np.flatnonzero(texts[:len(texts) - window + 1] == texts[window - 1:])
    places, first, counts = np.unique(first_lowest(seeds, window)[starts],
                                      return_index=True, return_counts=True)
    most = places - starts[first]
    return places, most - counts + 1, most


def _suffixes(texts: pa.LargeStringArray, context: int) -> dict[str, np.ndarray]:
    """Suffixes at minimisers: the seed with ``context`` words after it, those
    before it, their text and first word, and how many words before the seed
    the windows have that it is the minimiser of.  A context has four bytes for
    each word, and 0 beyond the text."""
    words = Words(texts)
    hashes = words.hashes()
    at, seeds = words.windows(hashes, SEED_WORDS)
    picked, fewest, most = minimisers(seeds, words.text_of(at), context + 1)
    at, seeds = at[picked], seeds[picked]
    text = words.text_of(at)
    edge = np.zeros(context + SEED_WORDS, np.uint32)
    letters = np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype(np.uint32)
    letters = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, letters, edge]), context)
    steps = np.arange(context)
    after = letters[at + len(edge) + SEED_WORDS]
    after[steps >= (words.first[text + 1] - at - SEED_WORDS)[:, None]] = 0
    before = letters[at + len(edge) - context][:, ::-1].copy()
    before[steps >= (at - words.first[text])[:, None]] = 0
    # Big-endian numbers sort as their bytes do.
    return {"suffix": np.hstack([seeds.astype(">u8").view(">u4").reshape(-1, 2), after], dtype=">u4"),
            "before": before.astype(">u4"), "text": text, "word": at - words.first[text],
            "fewest": fewest, "most": most}


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array(list(map(bytes, rows)), pa.binary())


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(len(column), -1)


def _seeds(suffix: np.ndarray) -> np.ndarray:
    return suffix[:, :2].copy().view(">u8").ravel().astype(np.uint64)


def _equal_words(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words two contexts share from their start."""
    differ = (left != right) | (left == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), left.shape[1])


def _matches(rows: pa.Table, least: int) -> pa.Table:
    """Passages that suffixes share with one from another document.

    Sorted by seed; at most FEW suffixes have the same.
    """
    suffix, before = _matrix(rows["suffix"]), _matrix(rows["before"])
    doc, word, parts = rows["doc_id"].to_numpy(), rows["word"].to_numpy(), []
    seeds = _seeds(suffix)
    for step in range(1, FEW):
        i = np.flatnonzero((seeds[:-step] == seeds[step:]) & (doc[:-step] != doc[step:]))
        after = _equal_words(suffix[i, 2:], suffix[i + step, 2:])
        ahead = _equal_words(before[i], before[i + step])
        long = SEED_WORDS + after + ahead >= least
        for a, b in ((i, i + step), (i + step, i)):
            parts.append((doc[a][long], (word[a] - ahead)[long],
                          (word[a] + SEED_WORDS + after)[long], doc[b][long]))
    found = dict(zip(["doc_id", "start", "end", "other"], map(np.concatenate, zip(*parts))))
    return pa.table(found | {"window": pa.nulls(len(found["start"]), pa.int64())})


def _windows(rows: pa.Table, least: int) -> pa.Table:
    """The windows of ``least`` words that the suffixes are minimisers of, with
    a hash of their words."""
    suffix, before = _matrix(rows["suffix"]), _matrix(rows["before"])
    context = before.shape[1]
    factors = powers(2 * context + 2)[1:]

    def sums(letters: np.ndarray, factors: np.ndarray) -> np.ndarray:
        total = np.zeros((len(letters), context + 1), np.uint64)
        np.cumsum(letters * factors, axis=1, out=total[:, 1:])
        return total

    ahead, after = sums(before, factors[:context]), sums(suffix[:, 2:], factors[context:2 * context])
    fewest, most = rows["fewest"].to_numpy(), rows["most"].to_numpy()
    counts = most - fewest + 1
    row = np.repeat(np.arange(len(rows)), counts)
    n = fewest[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    words = mixed(ahead[row, n] + after[row, context - n] + n.astype(np.uint64) * factors[-1])
    start = rows["word"].to_numpy()[row] - n
    return pa.table({"doc_id": rows["doc_id"].to_numpy()[row], "start": start, "end": start + least,
                     "other": pa.nulls(len(row), pa.int64()),
                     "window": mixed(words + _seeds(suffix)[row]).view(np.int64)})


def repeated_passages(documents: DataFrame, area: str, least_words: int = 50) -> DataFrame:
    """Passages of ``least_words`` or more that occur in another document too.

    Columns: ``doc_id``, ``start`` and ``end`` (words from the start of the
    text, ``end`` exclusive), ``n_words`` and ``other_doc_id``, a document
    that shares some of it.  Passages of a document that touch are one.  Null
    and short texts, and rows without a doc_id, have none.  Rows with the same
    doc_id count as one document.  Intermediate results go to the new folder
    ``area``.
    """
    if least_words <= SEED_WORDS:
        raise ValueError(f"least_words must be over {SEED_WORDS}")
    context = least_words - SEED_WORDS

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                found = _suffixes(texts, context)
                yield pa.record_batch({
                    "suffix": _binary(found["suffix"]), "before": _binary(found["before"]),
                    "doc_id": batch["doc_id"].slice(done, len(texts)).take(pa.array(found["text"])),
                    **{name: found[name] for name in ("word", "fewest", "most")}})
                done += len(texts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages shared by few suffixes, and the windows of many.

        Those at the edges of this part of the order count as many, since
        there may be more of them in another part.
        """
        held, spread = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            if not len(rows):
                continue
            seeds = _seeds(_matrix(rows["suffix"]))
            spread = seeds[0] if spread is None else spread
            first = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
            counts = np.diff(np.append(first, len(rows)))
            many = np.repeat((counts > FEW) | (seeds[first] == spread), counts)
            # More suffixes with the last seed may follow.
            end = len(rows) if many[-1] else int(first[-1])
            spread = seeds[-1] if many[-1] else spread
            held = rows.slice(end)
            for found_in, chosen in ((_matches, ~many[:end]), (_windows, many[:end])):
                if chosen.any():
                    yield from found_in(rows.slice(0, end).filter(pa.array(chosen)), least_words).to_batches()
        if held:
            yield from _windows(held, least_words).to_batches()

    ids = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    # By all columns, so that suffixes with one seed can go to several tasks.
    suffixes = (ids.mapInArrow(pick, SUFFIXES).repartitionByRange("suffix", "before", "doc_id", "word")
                .sortWithinPartitions("suffix"))
    suffixes.mapInArrow(compare, FOUND).write.parquet(f"{area}/found")
    found = documents.sparkSession.read.schema(FOUND).parquet(f"{area}/found")
    windows = found.where("window is not null")
    # Written first, so that the join can split a window that very many documents have.
    (windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
     .where("low < high").write.parquet(f"{area}/shared"))
    shared = documents.sparkSession.read.schema("window long, low long, high long").parquet(f"{area}/shared")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return _joined(found.where("window is null").drop("window").unionByName(
        windows.join(shared, "window").select("doc_id", "start", "end", other.alias("other"))))


def _joined(passages: DataFrame) -> DataFrame:
    """Passages of a document that overlap or touch, as one."""
    passages = passages.groupBy("doc_id", "start", "end").agg(F.min("other").alias("other"))
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    return (passages.withColumn("new", new)
            .withColumn("passage", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min("other").alias("other_doc_id"))
            .select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("n_words"),
                    "other_doc_id"))
