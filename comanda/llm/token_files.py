"""Token ids in binary files, with document boundaries in Elias-Fano code.

A folder written here holds Parquet files whose rows are blocks of documents
in ascending ``doc_id`` order: the ids of the block's documents on end, and
where each document ends.  Boundaries ascend, so Elias-Fano code stores them
in about two bits more than the logarithm of the mean document length, and
still finds the n-th boundary without decoding those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from comanda.llm.arrays import binary_runs, in_groups
from comanda.llm.tokens import text_encoder

BLOCK_IDS = 1_000_000
# select() starts counting at every so many bytes of the upper bits.
STRIDE = 64

CODE = pa.struct({"size": pa.int64(), "low_bits": pa.int32(), "low": pa.binary(),
                  "high": pa.binary()})
# Of a block: its file, the ids before it in that file, ids of ``width``
# bytes each, where documents end, and their doc_ids as nulls, then distances
# from the first.
BLOCK = pa.schema({"shard": pa.int32(), "first": pa.int64(), "tokens": pa.int64(),
                   "width": pa.int32(), "ids": pa.binary(), "ends": CODE,
                   "null_ids": pa.int64(), "first_id": pa.int64(), "doc_ids": CODE})


class EliasFano:
    """Ascending whole numbers from 0 in near-minimal space.

    Each number's ``low_bits`` lower bits lie in a packed array; the rest is
    written in unary: bit ``(number >> low_bits) + index`` of ``high`` is set.
    """

    def __init__(self, size: int, low_bits: int, low: bytes, high: bytes):
        self.size, self.low_bits = size, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.before = None

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        n = len(numbers)
        low_bits = max(0, int(numbers[-1] // n).bit_length() - 1) if n else 0
        lower = (numbers[:, None] >> np.arange(low_bits)) & 1
        upper = np.zeros(int((numbers[-1] >> low_bits) + n) if n else 0, np.uint8)
        upper[(numbers >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(lower.astype(np.uint8).ravel()).tobytes(),
                   np.packbits(upper).tobytes())

    def stored(self) -> dict:
        """The constructor's arguments."""
        return {"size": self.size, "low_bits": self.low_bits, "low": self.low.tobytes(),
                "high": self.high.tobytes()}

    def decode(self) -> np.ndarray:
        """All the numbers."""
        lower = np.unpackbits(self.low, count=self.size * self.low_bits)
        lower = lower.reshape(self.size, self.low_bits).astype(np.int64) << np.arange(self.low_bits)
        upper = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.size)
        return (upper << self.low_bits) + lower.sum(axis=1)

    def select(self, index: int) -> int:
        """The number at ``index``, reading one stride of the upper bits."""
        if self.before is None:
            ones = np.bitwise_count(self.high).astype(np.int64)
            self.before = np.append(0, np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), STRIDE))))
        stride = int(np.searchsorted(self.before, index, "right")) - 1
        bits = np.unpackbits(self.high[stride * STRIDE:(stride + 1) * STRIDE])
        at = stride * STRIDE * 8 + int(np.flatnonzero(bits)[index - self.before[stride]])
        first = index * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(first + self.low_bits + 7) // 8])
        lower = bits[first % 8:first % 8 + self.low_bits] @ (1 << np.arange(self.low_bits))
        return ((at - index) << self.low_bits) + int(lower)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode all texts and write their ids to the new folder ``path``.

    ``doc_id`` must be a whole number or null; nulls come first.  Rows with
    the same doc_id are all kept, in order of their texts.  A null text
    counts as empty.  Every document ends with ``end_id``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, end_id)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for ids in in_groups(encoder.encode(batch["text"]), BLOCK_IDS):
                flat = np.concatenate(ids).astype(f"<u{width}")
                keys = batch["doc_id"].slice(done, len(ids)).drop_null().to_numpy()
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first": first, "tokens": len(flat), "width": width,
                    "ids": flat.tobytes(),
                    "ends": EliasFano.encode(np.cumsum([len(x) for x in ids])).stored(),
                    "null_ids": len(ids) - len(keys), "first_id": int(keys[0]) if len(keys) else 0,
                    "doc_ids": EliasFano.encode(keys - keys[:1]).stored()}], BLOCK)
                done, first = done + len(ids), first + len(flat)

    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, from_arrow_schema(BLOCK))
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files: ``doc_id``, ``start`` (ids before it in the
    whole folder), ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    blocks = spark.read.schema(from_arrow_schema(BLOCK)).parquet(path)
    # One row for each file; their running sum is small enough for one task.
    files = blocks.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    before = files.select("shard", (F.sum("tokens").over(Window.orderBy("shard"))
                                    - F.col("tokens")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(**row["ends"]).decode()
                lengths = np.diff(ends, prepend=0)
                keys = row["first_id"] + EliasFano(**row["doc_ids"]).decode()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                yield pa.record_batch({
                    "doc_id": pa.concat_arrays([pa.nulls(row["null_ids"], pa.int64()),
                                                pa.array(keys, pa.int64())]),
                    "start": row["before"] + row["first"] + ends - lengths,
                    "n_tokens": lengths, "ids": binary_runs(ids, lengths)})

    return blocks.join(F.broadcast(before), "shard").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")
