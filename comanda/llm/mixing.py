"""Interleaving sources so that every stretch of the corpus has the target mix.

Each source is a stream of blocks of equal size.  Ideally all sources flow at
once, each as fast as its weight, and when one runs out, the others share its
part.  As in Pfair scheduling, a block may take a slot from the time at which
its first part would flow and must have one when its last part has, and each
slot goes to the waiting block with the earliest deadline.  Up to any slot, a
source is then less than one block away from its share, and no document is
dropped or repeated.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Running sizes are summed within buckets of about so many rows.
BUCKET_ROWS, BUCKETS = 2000, 20_000
# Times this close, in slots, are the same but for rounding.
ROUNDING = 1e-7


def flow(blocks: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The slots that all sources fill until one of weight 1 has had ``at`` blocks."""
    ends = blocks / weights
    order = np.argsort(ends)
    left = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0)
    filled = np.cumsum(blocks[order]) + ends[order] * left
    return np.interp(at, np.append(0, ends[order]), np.append(0, filled))


def schedule(blocks: list[int], weights: list[float]) -> np.ndarray:
    """A slot for each block: those of the first source, of the second, and so on.

    ``blocks`` has the number of blocks of each source, one or more.
    """
    if not blocks:
        return np.empty(0, np.int64)
    blocks, weights = np.array(blocks, np.int64), np.array(weights, float)
    source = np.repeat(np.arange(len(blocks)), blocks)
    nth = np.arange(len(source)) - (np.cumsum(blocks) - blocks)[source]
    by_deadline = np.argsort((nth + 1) / weights[source], kind="stable")
    urgency = np.empty(len(source), np.int64)
    urgency[by_deadline] = np.arange(len(source))
    release = np.floor(flow(blocks, weights, nth / weights[source]) + ROUNDING)
    by_release = np.argsort(release, kind="stable")
    coming = zip(release[by_release].tolist(), urgency[by_release].tolist())
    ready, taken, following = [], np.empty(len(source), np.int64), next(coming)
    for slot in range(len(source)):
        while following and (following[0] <= slot or not ready):
            heapq.heappush(ready, following[1])
            following = next(coming, None)
        taken[slot] = heapq.heappop(ready)
    slots = np.empty(len(source), np.int64)
    slots[by_deadline[taken]] = np.arange(len(source))
    return slots


def mix(documents: DataFrame, size: Column, block_size: int,
        weights: dict[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """Give each document its place in the mixed corpus.

    ``size`` is a document's length in any unit; null counts as 0.  Weights
    are positive and go by ``source``.  Without them, a source gets its total
    size to the power ``flatten``: 1 keeps the proportions, 0 makes all equal.
    Null and sources that have no weight form one stream, which gets the mean
    weight or its own power.  The schedule is made in memory: a few numbers for
    each source and block.

    Columns: ``document`` (a struct of all columns, so that none can clash),
    ``stream``, ``block``, ``slot`` and ``place``.  Ordered by slot and place,
    the documents of a source come in random but repeatable order.  A document
    longer than a block takes the slots of the blocks it fills.
    """
    spark = documents.sparkSession.sparkContext
    source = F.col("source").cast("string")
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long")
    totals = (documents.groupBy(source.alias("source")).agg(F.sum(size).alias("size"),
                                                            F.count("*").alias("rows")))
    known = totals.where(F.col("source").isNotNull())
    if weights is not None:
        known = known.where(F.col("source").isin(list(weights)))
    sources = known.orderBy(F.desc("size"), "source").collect()
    everything = totals.agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).first()
    names = [r.source for r in sources]
    sizes = [r.size for r in sources]
    sizes.append((everything.size or 0) - sum(sizes))
    rest_rows = (everything.rows or 0) - sum(r.rows for r in sources)
    if weights is None:
        shares = [max(1, x) ** flatten for x in sizes]
    else:
        shares = [weights[name] for name in names]
        shares.append(sum(shares) / len(shares) if shares else 1.0)
    blocks = [x // block_size + 1 for x in sizes]
    if not rest_rows:
        blocks, shares = blocks[:-1], shares[:-1]
    slots = spark.broadcast(schedule(blocks, shares))
    first = np.cumsum([0, *blocks])
    numbers = spark.broadcast(pa.array(names, pa.string()))

    buckets = min(max((everything.rows or 0) // BUCKET_ROWS, 1), BUCKETS)
    stream = source if weights is None else F.when(source.isin(list(weights)), source)
    key = F.xxhash64(*map(_hashable, documents.schema))
    # One key for both, so that documents are summed and joined where they were moved once.
    rows = documents.select(
        F.struct("*").alias("document"), size.alias("size"), key.alias("key"),
        F.struct(stream.alias("stream"), F.pmod(key, F.lit(buckets)).cast("int").alias("bucket")).alias("part"))
    # Sizes are summed over buckets first, so no task orders a whole source.
    order = Window.partitionBy("part.stream").orderBy("part.bucket")
    before = rows.groupBy("part").agg(F.sum("size").alias("sum")).select(
        "part", (F.sum("sum").over(order) - F.col("sum")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("part").orderBy("key")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (rows.withColumn("within", within).join(before, "part")
              .withColumn("stream", F.col("part.stream"))
              .withColumn("place", F.col("before") + F.col("within"))
              .withColumn("block", F.floor(F.col("place") / block_size)))

    def slot(stream: pa.Array, block: pa.Array) -> pa.Array:
        number = pc.index_in(stream.cast(pa.string()), numbers.value, skip_nulls=True)
        number = pc.fill_null(number, len(numbers.value)).to_numpy()
        return pa.array(slots.value[first[number] + block.to_numpy()])

    return placed.select("document", "stream", "block",
                         F.arrow_udf(slot, "long")("stream", "block").alias("slot"), "place")


def _hashable(field: T.StructField) -> Column:
    """The column, as text if it holds maps, which Spark doesn't hash."""
    column = F.col(f"`{field.name.replace('`', '``')}`")
    return column.cast("string") if "map<" in field.dataType.simpleString() else column


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents with their own columns, sorted into the mixed order."""
    return mixed.orderBy("slot", "place").select("document.*")
