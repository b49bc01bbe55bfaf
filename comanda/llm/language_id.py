"""Language of whole texts, by the nearest of several centroids per language.

A text's vector has the TF-IDF weights of its three-letter runs, hashed to
FEATURES places.  A language is written in several ways, so its texts are
clustered, and a new text takes the language of the centroid with the
highest cosine.  One too far from it is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.arrays import text_bytes, text_slices

FEATURES = 2048
CLUSTERS = 4
# Centroids are fitted on about so many different texts of each language;
# document frequencies count all texts.
SAMPLE_TEXTS = 1000
# A text is rejected if it is farther away than all but this share of its cluster.
REJECTED_SHARE = 0.002

# ASCII letters in lower case, all of UTF-8's longer codes, and space for the rest.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _counts(texts: pa.LargeStringArray) -> np.ndarray:
    """A row for each text: how often each feature occurs."""
    data, offsets = text_bytes(texts)
    letters = _LETTER[data]
    runs = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[:len(runs)]
    last = np.repeat(offsets[1:], np.diff(offsets))[:len(runs)]
    # Runs stay within a text and have a letter in the middle.
    own = (np.arange(len(runs)) + 3 <= last) & (letters[1:-1] != 32)
    feature = (runs[own] * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.bincount(text[own] * FEATURES + feature, minlength=len(texts) * FEATURES)
    return counts.reshape(-1, FEATURES)


def _vectors(texts: pa.Array, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Unit vectors of the texts, some rows at a time; zeros for texts without letters."""
    for part in text_slices(texts):
        for first in range(0, len(part), 1000):
            vectors = np.log1p(_counts(part.slice(first, 1000))).astype(np.float32) * weights
            yield vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class LanguageModel:
    """Weights of the features, and centroids with their languages and limits.

    A language takes 32 KB, so all of the world's would take about 250 MB.
    """

    def __init__(self, weights: np.ndarray, centroids: list):
        self.weights = weights
        self.langs = np.array([c.lang for c in centroids], object)
        self.limits = np.array([c.limit for c in centroids])
        self.centroids = np.array([c.centroid for c in centroids], np.float32).reshape(-1, FEATURES)


def fit(documents: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of documents; rows with null in either are left out.

    Every language is learnt, however few texts it has.  Copies of a text
    count once in the centroids.
    """
    known = documents.select(F.col("lang").cast("string"), "text").dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                for first in range(0, len(part), 1000):
                    total += (_counts(part.slice(first, 1000)) > 0).sum(axis=0)
        yield pa.record_batch({"feature": np.arange(FEATURES), "texts": total})

    frequencies = np.zeros(FEATURES)
    for row in (known.select("text").mapInArrow(count, "feature long, texts long")
                .groupBy("feature").agg(F.sum("texts").alias("texts")).collect()):
        frequencies[row.feature] = row.texts
    sizes = (known.groupBy("lang").agg(F.count("*").alias("count"),
                                       F.approx_count_distinct(F.xxhash64("text")).alias("different"))
             .orderBy(F.desc("count"), "lang").collect())
    weights = np.log((1 + sum(r["count"] for r in sizes)) / (1 + frequencies)) + 0.1
    weights = np.maximum(weights, 0.1).astype(np.float32)
    if not sizes:
        return LanguageModel(weights, [])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.empty((0, FEATURES), np.float32),
                                    *_vectors(batch["text"], weights)])
            yield pa.record_batch({"lang": batch["lang"], "vector": pa.array(list(found),
                                                                            pa.list_(pa.float32()))})

    shares = known.sparkSession.createDataFrame(
        [(r.lang, SAMPLE_TEXTS / max(r.different, 1)) for r in sizes], "lang string, share double")
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # A row for each language: small beside the centroids, which every task gets.
    sample = (known.join(F.broadcast(shares), "lang").where(chance < F.col("share"))
              .groupBy("lang", F.xxhash64("text")).agg(F.first("text").alias("text"))
              .select("lang", "text"))
    centroids = (sample.mapInArrow(vectors, "lang string, vector array<float>")
                 .groupBy("lang").applyInPandas(
                     _clusters, "lang string, centroid array<float>, limit double"))
    # Of equally near centroids the first wins, so the largest language leads.
    rank = {r["lang"]: i for i, r in enumerate(sizes)}
    return LanguageModel(weights, sorted(centroids.collect(),
                                         key=lambda c: (rank[c.lang], c.centroid)))


def _clusters(texts: pd.DataFrame) -> pd.DataFrame:
    """Spherical k-means of one language's sample."""
    vectors = np.stack(texts["vector"].to_numpy())
    vectors = vectors[np.lexsort(vectors.T[:8])]  # rows arrive in any order
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(CLUSTERS, len(vectors))).astype(int)]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centroids.T
    limits = [np.quantile(cosines[cosines.argmax(axis=1) == i, i], REJECTED_SHARE)
              if (cosines.argmax(axis=1) == i).any() else 0.0 for i in range(len(centroids))]
    return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids),
                         "limit": limits})


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each document.

    ``lang_pred`` is the nearest centroid's language and ``score`` the cosine,
    0 to 1.  Texts that are null or have no letter get ``und`` and 0, as all
    do with an empty model.  Only the text is looked at.
    """
    def predict(texts: pa.Array) -> pa.Array:
        nearest, score = [np.empty(0, int)], [np.empty(0, np.float32)]
        for vectors in _vectors(texts, model.weights):
            cosines = vectors @ model.centroids.T
            nearest.append(cosines.argmax(axis=1))
            score.append(cosines.max(axis=1))
        nearest, score = np.concatenate(nearest), np.clip(np.concatenate(score), 0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(model.langs[nearest], pa.string()), pa.array(score.astype(float)),
             pa.array(score < model.limits[nearest])], ["lang", "score", "rejected"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & (len(model.langs) > 0)
    udf = F.arrow_udf(predict, "lang string, score double, rejected boolean")
    found: Column = udf("text") if len(model.langs) else F.lit(None).cast(
        "struct<lang:string,score:double,rejected:boolean>")
    return (documents.select("doc_id", has_letter.alias("known"), found.alias("found"))
            .select("doc_id", F.when(F.col("known"), F.col("found.lang")).otherwise("und").alias("lang_pred"),
                    F.when(F.col("known"), F.col("found.score")).otherwise(0.0).alias("score"),
                    F.when(F.col("known"), F.col("found.rejected")).otherwise(True).alias("rejected")))
