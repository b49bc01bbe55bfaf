"""Quality classifier: how well a language model of trusted text predicts a document.

The model is an interpolated, modified Kneser-Ney model of runs of ORDER bytes,
with every byte value told apart.  Its counts form tables that grow with the
trusted text.  Nothing of them passes through the driver: a slice of documents
asks for the runs that it holds, a join finds their weights, and the slice is
scored with these alone.

The probability of a byte is a product.  Each run that ends in it adds a factor
``step`` if the model knows it, and each run before it a factor ``back``, the
share that is left to shorter runs.  So unknown runs need no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.llm.arrays import in_groups, small_batches, text_bytes, text_slices

ORDER = 5
SLICE_BYTES = 32_000_000
# Slices are packed in parts of this size, so that no more of one is unpacked at a time.
PART_BYTES = 4_000_000
# Weights are packed for the slices that asked for them, so many at a time.
PACKED_WEIGHTS = 500_000
# A fifth less room than at level 1.
PACKING_LEVEL = 9
SHORT_BYTES = 32
HELD_SHARE, MARGIN, LEAST_TEXTS = 0.99, 0.3, 30


def _runs(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The run of ORDER bytes that ends in each byte, as one number, and where
    each text starts, with the end.  Zeros stand before a text."""
    data, offsets = text_bytes(texts)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    runs = data.astype(np.int64)
    for i in range(1, min(ORDER, len(data))):
        runs[i:] += np.where(place[i:] >= i, data[:-i], 0).astype(np.int64) << (8 * i)
    return runs, offsets


def _distinct_runs(texts: pa.Array,
                   known: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of all texts, and ``known`` ones, and how often each occurs.

    Each part is added to the runs before it, so that memory holds every run
    once, however many parts repeat it.
    """
    runs, counts = known or (np.empty(0, np.int64), np.empty(0, np.int64))
    for part in text_slices(texts):
        found, n = np.unique(_runs(part)[0], return_counts=True)
        runs, counts = np.append(runs, found), np.append(counts, n)
        order = np.argsort(runs, kind="stable")  # fast, as both halves are sorted
        runs, counts = runs[order], counts[order]
        first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[:len(runs)])
        runs, counts = runs[first], np.add.reduceat(counts, first)
    return runs, counts


def _keys(runs: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For runs of ORDER bytes, the keys of all runs that end with them, from
    one byte on, and of the runs before their last byte, from none on."""
    def key(size: int, values: np.ndarray) -> np.ndarray:
        return (values & (256**size - 1)) + size * 256**ORDER

    return ([key(size, runs) for size in range(1, ORDER + 1)],
            [key(size, runs >> 8) for size in range(ORDER)])


def _packed(*parts: pa.RecordBatch) -> bytes:
    sink, codec = pa.BufferOutputStream(), pa.Codec("zstd", compression_level=PACKING_LEVEL)
    with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as stream:
        for part in parts:
            stream.write_batch(part)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> Iterator[pa.RecordBatch]:
    """The packed parts, one after the other."""
    yield from pa.ipc.open_stream(data.as_buffer())


def _in_parts(rows: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``size`` bytes of text."""
    first = 0
    for texts in text_slices(rows["text"], size):
        yield rows.slice(first, len(texts))
        first += len(texts)


def _parts_of_all(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in such runs, wherever one batch ends and the next begins."""
    rest = None
    for batch in batches:
        if len(batch):
            *full, rest = _in_parts(batch if rest is None else pa.concat_batches([rest, batch]), size)
            yield from full
    if rest is not None:
        yield rest


def _with_places(parts: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each part with those of the ``places``, counted over all parts, that lie in it."""
    first = 0
    for part in parts:
        yield part, places[(places >= first) & (places < first + len(part))] - first
        first += len(part)


def _in_slices(documents: DataFrame) -> DataFrame:
    """``slice``, its ``doc_ids`` and its ``rows``, compressed, of about
    SLICE_BYTES each, however small the batches are.  Final once written."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows in in_groups(_parts_of_all(batches, PART_BYTES), SLICE_BYTES, lambda part: part.nbytes):
            ids = [doc_id for part in rows for doc_id in part["doc_id"].cast(pa.string()).to_pylist()]
            yield pa.record_batch({"slice": [number], "doc_ids": pa.array([ids], pa.list_(pa.string())),
                                   "rows": pa.array([_packed(*rows)], pa.binary())})
            number += 1

    return documents.mapInArrow(cut, "slice long, doc_ids array<string>, rows binary")


def _trusted_places(slices: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The places in each slice of trusted documents: those to learn from, and
    a fifth that is held out."""
    ids = trusted_ids.select(F.col("doc_id").cast("string")).distinct()
    places = slices.select("slice", F.posexplode("doc_ids").alias("place", "doc_id"))
    held_out = F.crc32(F.col("doc_id").cast("binary")) % 5 == 0
    return places.join(ids, "doc_id", "left_semi").groupBy("slice").agg(
        F.collect_list(F.when(~held_out, F.col("place"))).alias("learnt"),
        F.collect_list(F.when(held_out, F.col("place"))).alias("held_out"))


def count_runs(slices: DataFrame) -> DataFrame:
    """``run`` and ``n`` over the texts of ``rows`` at the places ``learnt``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, places in zip(batch["rows"], batch["learnt"]):
                found = None
                for part, learnt in _with_places(_unpacked(rows), places.values.to_numpy()):
                    found = _distinct_runs(part["text"].take(pa.array(learnt)), found)
                yield pa.record_batch({"run": found[0], "n": found[1]})

    trusted = slices.where(F.size("learnt") > 0).select("rows", "learnt")
    return trusted.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _discount(row: T.Row | None) -> Column:
    """What a count ``n`` gives up, from how many runs occur one to four times."""
    n = [max(1, row[f"n{i}"] if row else 0) for i in range(1, 5)]
    share = n[0] / (n[0] + 2 * n[1])
    amounts = [min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.05), i) for i in (1, 2, 3)]
    return F.element_at(F.array(*map(F.lit, amounts)), F.least("n", F.lit(3)).cast("int"))


def train(counts: DataFrame, area: str) -> DataFrame:
    """The model of counted runs of ORDER bytes: ``key``, ``step`` and ``back``,
    in bits.  Its tables are written under ``area``.

    Shorter runs count the bytes seen before them, not how often they occur.
    Groups of runs that share all but one byte have 256 rows at most.
    """
    spark = counts.sparkSession
    for size in range(ORDER, 0, -1):
        counts.write.parquet(f"{area}/counts/size={size}")
        counts = (spark.read.schema("run long, n long").parquet(f"{area}/counts/size={size}")
                  .groupBy(F.col("run").bitwiseAND(256**(size - 1) - 1).alias("run"))
                  .agg(F.count("*").alias("n")))
    counts = spark.read.schema("run long, n long, size int").parquet(f"{area}/counts")
    rare = {r.size: r for r in counts.groupBy("size").agg(
        *(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5))).collect()}

    shorter = spark.createDataFrame([(0, 1 / 256)], "suffix long, shorter double")
    followers = Window.partitionBy("context")
    for size in range(1, ORDER + 1):
        level = counts.where(F.col("size") == size).select(
            "run", "n", F.shiftright("run", 8).alias("context"), _discount(rare.get(size)).alias("less"),
            F.col("run").bitwiseAND(256**(size - 1) - 1).alias("suffix"))
        total = F.sum("n").over(followers)
        level = level.select("run", "context", "suffix", ((F.col("n") - F.col("less")) / total).alias("own"),
                             (F.sum("less").over(followers) / total).alias("left"))
        probability = F.col("own") + F.col("left") * F.col("shorter")
        (level.join(shorter, "suffix").select(
            "run", "context", "left", probability.alias("probability"),
            F.log2(probability / F.col("shorter") / F.col("left")).alias("step"))
         .write.parquet(f"{area}/levels/size={size}"))
        shorter = spark.read.parquet(f"{area}/levels/size={size}").select(
            F.col("run").alias("suffix"), F.col("probability").alias("shorter"))

    levels = spark.read.schema("run long, context long, left double, step double, size int").parquet(
        f"{area}/levels")
    known = levels.select((F.col("run") + F.col("size") * F.lit(256**ORDER)).alias("key"), "step",
                          F.lit(0.0).alias("back"))
    before = levels.groupBy("size", "context").agg(F.log2(F.first("left")).alias("back")).select(
        (F.col("context") + (F.col("size") - 1) * F.lit(256**ORDER)).alias("key"),
        F.lit(0.0).alias("step"), "back")
    return known.unionByName(before).groupBy("key").agg(
        F.sum("step").cast("float").alias("step"), F.sum("back").cast("float").alias("back"))


def _runs_asked_for(slices: DataFrame) -> DataFrame:
    """``slice`` and ``key`` of every run that scoring the slice looks up."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch["slice"], batch["rows"]):
                found = None
                for part in _unpacked(rows):
                    found = _distinct_runs(part["text"], found)
                ending, before = _keys(found[0])
                keys = np.unique(np.concatenate([np.unique(k) for k in ending + before]))
                yield pa.record_batch({"slice": np.full(len(keys), number.as_py()), "key": keys})

    return slices.select("slice", "rows").mapInArrow(ask, "slice long, key long")


def _for_slices(weights: DataFrame) -> DataFrame:
    """The weights of each ``slice`` as compressed ``rows``, which take a third of the room.

    Sorted keys are kept as the steps between them, most of which are small.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in in_groups(batches, PACKED_WEIGHTS):
            rows = pa.Table.from_batches(group).sort_by([("slice", "ascending"), ("key", "ascending")])
            numbers, first = np.unique(rows["slice"].to_numpy(), return_index=True)
            for number, start, end in zip(numbers, first, [*first[1:], len(rows)]):
                own = rows.slice(start, end - start)
                packed = _packed(pa.record_batch({
                    "key": np.diff(own["key"].to_numpy(), prepend=0),
                    "step": own["step"].to_numpy(), "back": own["back"].to_numpy()}))
                yield pa.record_batch({"slice": [number], "rows": pa.array([packed], pa.binary())})

    return weights.select("slice", "key", "step", "back").mapInArrow(pack, "slice long, rows binary")


def _lookup(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys with their ``step`` and ``back``, and one more key above all others."""
    parts = [part for rows in packed for part in _unpacked(rows)]
    keys = np.concatenate([*(np.cumsum(part["key"]) for part in parts), [np.iinfo(np.int64).max]])
    order = np.argsort(keys)
    step, back = (np.concatenate([*(part[name] for part in parts), np.zeros(1, np.float32)])[order]
                  for name in ("step", "back"))
    return keys[order], step, back


def _text_bits(texts: pa.Array, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each text costs under the model's weights, and its bytes."""
    keys, step, back = model

    def weights(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, values[at], 0)

    bits, sizes = [np.empty(0)], [np.empty(0, np.int64)]
    for part in text_slices(texts):
        runs, offsets = _runs(part)
        runs, at = np.unique(runs, return_inverse=True)
        ending, before = _keys(runs)
        cost = 8.0 - sum(weights(step, k) for k in ending) - sum(weights(back, k) for k in before)
        total = np.append(0, np.cumsum(cost[at]))
        bits.append(total[offsets[1:]] - total[offsets[:-1]])
        sizes.append(np.diff(offsets))
    return np.concatenate(bits), np.concatenate(sizes)


def _scored(slices: DataFrame, trusted: DataFrame, model: DataFrame, document: T.StructType) -> DataFrame:
    """Every ``document`` with its ``lang``, ``bits``, ``bytes`` and whether it is ``held_out``.

    Weights and places are moved to the slices, which stay where they are if
    their table is bucketed by ``slice``.
    """
    def score(slices: pa.Table, needed: pa.Table) -> pa.Table:
        weights = _lookup(needed["rows"].drop_null())
        places = pc.list_flatten(needed["held_out"]).to_numpy()
        found = []
        for packed in slices["rows"]:
            for part, held_out in _with_places(_unpacked(packed), places):
                bits, sizes = _text_bits(part["text"], weights)
                held = np.zeros(len(part), bool)
                held[held_out] = True
                found.append(pa.table({
                    "document": part.select(document.names).to_struct_array(),
                    "lang": part["lang"].cast(pa.string()), "bits": bits, "bytes": sizes, "held_out": held}))
        return pa.concat_tables(found)

    schema = T.StructType([T.StructField("document", document), T.StructField("lang", T.StringType()),
                           T.StructField("bits", T.DoubleType()), T.StructField("bytes", T.LongType()),
                           T.StructField("held_out", T.BooleanType())])
    needed = _for_slices(_runs_asked_for(slices).join(model, "key")).unionByName(
        trusted.select("slice", "held_out"), allowMissingColumns=True)
    return (slices.select("slice", "rows").groupBy("slice")
            .cogroup(needed.groupBy("slice")).applyInArrow(score, schema))


def judge(documents: DataFrame, trusted_ids: DataFrame, area: str,
          columns: list[str] | None = None) -> DataFrame:
    """Score all documents with a model of those whose ``doc_id`` is in ``trusted_ids``.

    Returns ``document`` (a struct of the given columns; without them, of all),
    ``perplexity`` for each byte of the whole text, and ``perplexity_limit``, up
    to which a document is good.  The limit for a language lies MARGIN bits
    above what HELD_SHARE of its trusted texts cost, measured on a fifth of them
    that the model has not seen.  Languages with under LEAST_TEXTS of these, and
    documents without one, use the limit of all.

    SHORT_BYTES bytes of average text are added, so that a few odd letters don't
    condemn a very short text; a null or empty one is average.  Without trusted
    text every document is good.  Tables are written under ``area``.
    """
    spark = documents.sparkSession
    columns = columns or documents.columns
    document = documents.select(columns).schema
    needed = list(dict.fromkeys([*columns, "doc_id", "lang", "text"]))
    # Spark knows the buckets of tables only.  This one leaves the catalog again below.
    table = f"slices_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        with small_batches(spark):
            (_in_slices(documents.select(needed)).write.format("parquet").bucketBy(buckets, "slice")
             .option("path", f"{area}/slices").saveAsTable(table))
            slices = spark.table(table)
            _trusted_places(slices, trusted_ids).write.parquet(f"{area}/trusted")
            trusted = spark.read.parquet(f"{area}/trusted")
            model = train(count_runs(slices.join(trusted, "slice")), area)
            _scored(slices, trusted, model, document).write.parquet(f"{area}/scored")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    scored = spark.read.parquet(f"{area}/scored")

    held_out = scored.where("held_out")
    mean = held_out.agg(F.sum("bits") / F.nullif(F.sum("bytes"), F.lit(0))).first()[0] or 8.0
    perplexity = F.pow(F.lit(2.0), (F.col("bits") + SHORT_BYTES * mean) / (F.col("bytes") + SHORT_BYTES))
    limit = F.percentile_approx(perplexity, HELD_SHARE, 10_000) * 2**MARGIN
    everywhere = held_out.agg(limit).first()[0] or float("inf")
    held_out.groupBy("lang").agg(F.count("*").alias("n"), limit.alias("limit")).where(
        F.col("n") >= LEAST_TEXTS).write.parquet(f"{area}/limits")
    limits = spark.read.parquet(f"{area}/limits").select("lang", "limit")
    return scored.join(limits, "lang", "left").select(
        "document", perplexity.alias("perplexity"),
        F.coalesce("limit", F.lit(everywhere)).alias("perplexity_limit"))


def accepted(judged: DataFrame) -> DataFrame:
    """The judged documents that are good, with their own columns."""
    return judged.where("perplexity <= perplexity_limit").select("document.*")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids that every label calls good and none calls toxic."""
    return (labels.groupBy("doc_id").agg(F.min(F.coalesce("quality", F.lit(0))).alias("quality"),
                                         F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
            .where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id"))
