"""Training sequences made of one document each, by cutting at powers of two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.arrays import binary_runs, in_groups
from comanda.llm.tokens import text_encoder

# Ids held by a task before it hands their sequences on.
BATCH_IDS = 1_000_000


def pack(documents: DataFrame, tokenizer: str, end_id: int,
         sequence_tokens: int = 4096) -> DataFrame:
    """Sequences of at most ``sequence_tokens`` token ids, none with two documents.

    A document's ids, ``end_id`` last, are cut into full sequences and then
    into one piece for each binary digit of what is left, longest first.  So
    every sequence has a power of two as its length.  Those of one length
    make a bucket from which a trainer draws batches, with no padding and no
    attention across documents.

    Each row is a sequence: ``doc_id``, ``start`` (ids of the document before
    it), ``length`` (the bucket), ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` (unique) and ``offset`` (always 0).  A
    null or empty text gives the sequence of its end id.  Repeated rows are
    packed one by one; columns other than doc_id and text are not read.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")
    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        for batch in batches:
            done = 0
            for ids in in_groups(encoder.encode(batch["text"]), BATCH_IDS):
                yield _sequences(batch["doc_id"].slice(done, len(ids)), ids, sequence_tokens)
                done += len(ids)

    return (documents.select("doc_id", "text").mapInArrow(cut, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def piece_lengths(tokens: int, sequence_tokens: int) -> list[int]:
    """Full sequences, then the powers of two that make up the rest."""
    full, rest = divmod(tokens, sequence_tokens)
    return [sequence_tokens] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1)
                                       if rest >> b & 1]


def _sequences(doc_ids: pa.Array, ids: list[np.ndarray], most: int) -> pa.RecordBatch:
    pieces = [piece_lengths(len(x), most) for x in ids]
    counts = np.array([len(p) for p in pieces])
    lengths = np.concatenate(pieces).astype(np.int64)
    doc_tokens = np.repeat([len(x) for x in ids], counts)
    before_doc = np.cumsum([0, *(len(x) for x in ids[:-1])])
    starts = np.cumsum(lengths) - lengths - np.repeat(before_doc, counts)
    return pa.record_batch({
        "doc_id": doc_ids.take(pa.array(np.repeat(np.arange(len(ids)), counts))),
        "start": starts, "length": lengths,
        "ids": binary_runs(np.concatenate(ids), lengths), "doc_tokens": doc_tokens})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with a folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
