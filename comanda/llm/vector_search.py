"""Exact nearest vectors by inner product, from an impact-ordered index.

Components are whole numbers of 1/SCALE.  The index cuts the rows into
blocks.  In a block, a component's distance from the smallest one in its
dimension is written in binary, and the rows with bit b set in a dimension
form a posting segment of impact 2**b.  A search adds up segments from the
highest impact down.  After each level the bits not read yet bound every
score from both sides.  Once few rows can still be among the best, the search
stops and scores exactly those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 8192
# Queries whose running scores a task holds at a time.
QUERY_ROWS = 256
# A search goes on while so many times the wanted rows are still possible.
POSSIBLE_TIMES = 20

INDEX = ("block long, dimensions int, ids binary, vectors binary, smallest binary, levels int, "
         "segments binary")


def write_index(vectors: DataFrame, path: str, id_column: str, vector_column: str) -> None:
    """Index all rows in the new folder ``path``.

    Rows with a null id, a null vector or a component that is null or not
    finite take no part.  Shorter vectors count as ending in zeros.
    """
    vector = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE))
    whole = (F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & F.forall(
        vector_column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))))
    rows = vectors.where(whole).select(F.col(id_column).cast("long").alias("id"), vector.alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                yield _indexed(block, part["id"].to_numpy(), part["v"])
                block += 1

    rows.mapInArrow(pack, INDEX).write.parquet(path)


def _indexed(block: int, ids: np.ndarray, vectors: pa.ListArray) -> pa.RecordBatch:
    lengths = vectors.value_lengths().to_numpy()
    dense = np.zeros((len(ids), max(1, int(lengths.max()))), np.int64)
    dense[np.arange(dense.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    smallest = dense.min(axis=0)
    above = dense - smallest
    levels = int(above.max()).bit_length()
    segments = [np.packbits((above >> bit & 1).astype(np.uint8)) for bit in range(levels)]
    return pa.RecordBatch.from_pylist([{
        "block": block, "dimensions": dense.shape[1], "ids": ids.astype("<i8").tobytes(),
        "vectors": dense.astype("<i8").tobytes(), "smallest": smallest.astype("<i8").tobytes(),
        "levels": levels, "segments": b"".join(s.tobytes() for s in segments)}],
        pa.schema({"block": pa.int64(), "dimensions": pa.int32(), "ids": pa.binary(),
                   "vectors": pa.binary(), "smallest": pa.binary(), "levels": pa.int32(),
                   "segments": pa.binary()}))


class _Block:
    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.shape = len(self.ids), row["dimensions"]
        self.vectors = np.frombuffer(row["vectors"], "<i8").reshape(self.shape)
        self.smallest = np.frombuffer(row["smallest"], "<i8")
        self.levels, self.segments = row["levels"], np.frombuffer(row["segments"], np.uint8)

    def segment(self, bit: int) -> np.ndarray:
        """For each row and dimension, 1 if it is in the segment of impact 2**bit."""
        size = -(-self.shape[0] * self.shape[1] // 8)
        bits = np.unpackbits(self.segments[bit * size:(bit + 1) * size],
                             count=self.shape[0] * self.shape[1])
        return bits.reshape(self.shape).astype(float)

    def best(self, queries: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """For each query, the rows that may be among its k best: all of these and few others."""
        scores = np.repeat((queries @ self.smallest)[:, None].astype(float), self.shape[0], axis=1)
        above, below = np.maximum(queries, 0).sum(axis=1), np.minimum(queries, 0).sum(axis=1)
        k = min(k, self.shape[0])
        for bit in range(self.levels - 1, -1, -1):
            scores += (queries * 2.0**bit) @ self.segment(bit).T
            unread = 2**bit - 1
            # k rows are sure to score this much.
            sure = np.partition(scores, -k, axis=1)[:, -k] + below * unread
            possible = scores + (above * unread)[:, None] >= sure[:, None]
            if possible.sum() <= POSSIBLE_TIMES * k * len(queries):
                break
        else:
            possible = scores >= np.partition(scores, -k, axis=1)[:, -k:][:, :1]
        return map(np.flatnonzero, possible)


def search(spark: SparkSession, path: str, is_query: Column, k: int) -> DataFrame:
    """The k rows with the highest inner product for each query.

    Queries are the indexed rows whose ``id`` meets ``is_query``.  Every
    indexed row but the query's own is a candidate.  Columns: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, an integer.  Of equal scores
    the smaller id comes first.  Each of several rows with one id is a query
    or candidate of its own.
    """
    index = spark.read.schema(INDEX).parquet(path)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<i8")
                vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1)
                yield pa.record_batch({
                    "query_block": np.full(len(ids), row["block"]), "place": np.arange(len(ids)),
                    "id": ids, "query": pa.array([v.tobytes() for v in vectors], pa.binary())})

    queries = (index.select("block", "ids", "vectors")
               .mapInArrow(pick, "query_block long, place long, id long, query binary")
               .where(is_query).groupBy("query_block")
               .agg(F.collect_list(F.struct("place", "id", "query")).alias("queries")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _compare(_Block(row), row["block"], row["query_block"], row["queries"], k)
                yield from found

    # The query set meets all rows, a block of each at a time.
    best = index.crossJoin(queries).mapInArrow(
        compare, "query_block long, place long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_block", "place").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _compare(block: _Block, number: int, query_block: int, queries: list[dict],
             k: int) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(queries), QUERY_ROWS):
        part = queries[first:first + QUERY_ROWS]
        vectors = np.zeros((len(part), block.shape[1]), np.int64)
        for i, query in enumerate(part):
            values = np.frombuffer(query["query"], "<i8")[:block.shape[1]]
            vectors[i, :len(values)] = values
        rows = []
        # One more than k, for the query itself may be among them.
        for query, vector, possible in zip(part, vectors, block.best(vectors, k + 1)):
            if number == query_block:
                possible = possible[possible != query["place"]]
            scores = block.vectors[possible] @ vector
            for i in np.lexsort((block.ids[possible], -scores))[:k]:
                rows.append((query_block, query["place"], query["id"], int(block.ids[possible[i]]),
                             int(scores[i])))
        if rows:
            names = ["query_block", "place", "query_id", "vec_id", "score"]
            yield pa.record_batch(dict(zip(names, map(np.array, zip(*rows)))))
