"""Groups of near-duplicate documents, by circulant MinHash and exact checks.

A document's set holds the hashes of its word shingles.  One permutation
shuffles the hashes into PLACES places, and a second one, shifted by one more
place for each coordinate, gives every minimum of the signature.  Documents
that agree on a band of coordinates become candidates, and full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.arrays import small_batches, text_slices
from comanda.llm.components import connected_components
from comanda.llm.words import Words, mixed, powers

BAND_ROWS = 7
# The chance that a pair right at the similarity limit shares no band.
MISSED = 1e-6
PART_NODES = 1000
PLACES = 1 << 18
_SECOND = np.random.default_rng(7).permutation(PLACES).astype(np.int32)
_SECOND = np.concatenate([_SECOND, _SECOND])  # so that a shift is a slice


def shingle_sets(texts: pa.LargeStringArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of the texts on end, and where each text's start, with the end.

    A text with fewer words than ``size`` has all of them as its one shingle.
    A-Z count as a-z.
    """
    words = Words(texts)
    hashes = words.hashes(lower=True)
    at, shingles = words.windows(hashes, size)
    for short in range(1, size):
        firsts = words.first[:-1][words.counts == short]
        own = sum((hashes[firsts + i] * factor for i, factor in enumerate(powers(short + 1)[1:])),
                  np.zeros(len(firsts), np.uint64))
        at, shingles = np.append(at, firsts), np.append(shingles, mixed(own + np.uint64(short)))
    order = np.argsort(at, kind="stable")
    return shingles[order], np.searchsorted(at[order], words.first)


def signatures(shingles: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band for every set; sets must not be empty."""
    places = (shingles >> np.uint64(46)).astype(np.int64)
    found = np.zeros((len(starts), bands), np.uint64)
    for band in range(bands):
        for row in range(BAND_ROWS):
            shift = 1 + band * BAND_ROWS + row
            least = np.minimum.reduceat(_SECOND[shift:].take(places), starts)
            found[:, band] = mixed(found[:, band] * np.uint64(PLACES) + least.astype(np.uint64)
                                   + np.uint64(band + 1))
    return found


def bands_for(similarity: float) -> int:
    """Bands needed to find pairs of this similarity."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**BAND_ROWS))


def _sets(texts: pa.LargeStringArray, size: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's set, sorted, and an id that only equal sets share."""
    shingles, starts = shingle_sets(texts, size)
    for own in np.split(shingles, starts[1:-1]):
        own = np.unique(own)
        yield own, np.array([own.sum(), (own * own).sum()], np.uint64).tobytes()


def _signed(documents: DataFrame, size: int, bands: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``bands`` of each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                sets, ids = zip(*_sets(texts, size))
                sizes = np.array([len(s) for s in sets])
                keys = np.zeros((len(texts), bands), np.uint64)
                if sizes.any():
                    full = [s for s in sets if len(s)]
                    starts = np.cumsum([0, *map(len, full[:-1])])
                    keys[sizes > 0] = signatures(np.concatenate(full), starts, bands)
                ends = np.arange(len(texts) + 1, dtype=np.int32) * bands
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(done, len(texts)), "n_shingles": sizes,
                    "set_id": pa.array(ids, pa.binary()),
                    "bands": pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())})
                done += len(texts)

    return documents.mapInArrow(
        sign, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def _full_sets(documents: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and ``shingles`` for the sets in ``nodes`` (node, doc_id, set_id)."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                sets, ids = zip(*_sets(texts, size))
                wanted = batch["set_id"].slice(done, len(texts)).to_pylist()
                own = [i for i, x in enumerate(ids) if x == wanted[i]]
                yield pa.record_batch({
                    "node": batch["node"].slice(done, len(texts)).take(pa.array(own, pa.int64())),
                    "shingles": pa.array([sets[i].tobytes() for i in own], pa.binary())})
                done += len(texts)

    # Documents may share an id; the set tells which of them is meant.
    found = documents.join(nodes.hint("shuffle_hash"), "doc_id").select("node", "set_id", "text")
    return found.mapInArrow(collect, "node long, shingles binary").dropDuplicates(["node"])


def _similar(percent: int) -> Callable[..., Column]:
    """Whether two full sets share ``percent`` of their union or more."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)):
            total = (len(a) + len(b)) // 8
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= percent * (total - both))
        return pa.array(found, pa.bool_())

    return F.arrow_udf(compare, "boolean")


def _links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that are in different components so far.

    ``members`` has ``key``, ``node`` and ``component``.  Those outside a
    bucket's largest component are probes, and meet all others.  Both sides
    are dealt into parts of about PART_NODES, and a task gets two parts.
    """
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"),
                                    F.sum("n").alias("n"), F.count("*").alias("components"))
    main = main.where("components > 1").select(
        "key", F.col("main.component").alias("main"),
        F.ceil(F.col("n") / PART_NODES).cast("int").alias("parts"),
        F.ceil((F.col("n") - F.col("main.n")) / PART_NODES).cast("int").alias("probe_parts"))
    rows = members.join(main, "key").join(sets, "node")

    def dealt(probe: bool, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        return (rows.where("component <> main") if probe else rows).select(
            "key", "node", "component", "shingles", F.lit(probe).alias("probe"),
            part.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    both = dealt(False, "parts", "probe_parts").unionByName(dealt(True, "probe_parts", "parts"))

    def compare(table: pa.Table) -> pa.Table:
        nodes, components = table["node"].to_numpy(), table["component"].to_numpy()
        probe = table["probe"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_numpy()]
        lengths = np.array([len(s) for s in sets])
        others = np.flatnonzero(~probe)
        values = np.concatenate([sets[i] for i in others] + [np.empty(0, np.uint64)])
        order = np.argsort(values)
        values, owners = values[order], np.repeat(np.arange(len(others)), lengths[others])[order]
        links = []
        for i in np.flatnonzero(probe):
            first = np.searchsorted(values, sets[i])
            counts = np.searchsorted(values, sets[i], "right") - first
            at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[at], minlength=len(others))
            union = lengths[i] + lengths[others] - shared
            near = (100 * shared >= percent * union) & (components[others] != components[i])
            links += [(int(nodes[i]), int(n)) for n in nodes[others[near]]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    return both.groupBy("key", "parts", "probe_parts").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, area: str, shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """The group of near-duplicates each document is in.

    Documents are linked if their sets of ``shingle_words``-word shingles
    share ``percent`` of their union or more, and grouped with all they reach
    over links.  Columns: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (the group's smallest doc_id) and ``kept`` (the document
    is that one).  Each row of documents gives a row.  Texts that are null or
    have no word are linked with nothing.  A row without a doc_id never
    stands for a group; it is kept if none of its group has an id.

    Intermediate tables go to the new folder ``area``.
    """
    spark = documents.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            rows.write.option("compression", "zstd").parquet(f"{area}/{name}")
        return spark.read.parquet(f"{area}/{name}")

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_signed(documents, shingle_words, bands_for(percent / 100)), "signed")
    # Equal sets are one node from here on, so exact copies add no work.
    nodes = stored(signed.where("n_shingles > 0 and doc_id is not null").dropDuplicates(["set_id"])
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    rows = nodes.select("node", F.explode("bands").alias("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(rows.join(buckets, "key"), "members")

    # A bucket's members are compared with the one that has most in common
    # with others; in a family of copies, that is the text they stem from.
    common = members.groupBy("node").agg(F.sum("size").alias("common"))
    centre = members.join(common, "node").groupBy("key").agg(
        F.max(F.struct("common", "node")).alias("centre")).select("key", F.col("centre.node").alias("a"))
    pairs = members.join(centre, "key").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    sets = stored(_full_sets(documents, common.join(nodes, "node").select("node", "doc_id", "set_id"),
                             shingle_words), "sets")
    links = stored(pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
                   .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
                   .where(_similar(percent)("left", "right")).select("a", "b"), "links")

    # Whoever is still apart from others in a bucket is compared with all of them.
    components = connected_components(links)
    members = members.join(components, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    more = stored(_links_within(members, sets, percent).distinct(), "more_links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    groups = nodes.join(components, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("group"))
    placed = signed.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    # Written first, so that the join can split a group with very many documents.
    firsts = stored(placed.where("n_shingles > 0").groupBy("group")
                    .agg(F.min("doc_id").alias("first")), "firsts")
    component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return placed.join(firsts, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.when(component.isNull(), True).otherwise(F.coalesce(F.col("doc_id") == component, F.lit(False)))
        .alias("kept"))
