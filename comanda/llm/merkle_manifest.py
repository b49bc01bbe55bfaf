"""A Merkle manifest: one digest for a dataset, and a short proof for each document.

The documents of each part of the dataset (a language, say) are the leaves of
a tree in which every two neighbours become the digest of both; the last node
of a level may be alone and is digested by itself.  The roots of the parts are
the leaves of one more tree, whose root stands for the dataset.  A proof holds
the nodes beside the way from a leaf to that root, so a single document can be
verified without the others.

Trees are cut into superblocks of BLOCK neighbouring nodes.  First each is
reduced to its top node, and the tops in superblocks of their own, up to the
root.  On the way back, the nodes of a superblock meet the proof of its top,
which all of them share, and one task finishes their proofs.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.sources.workspace import ensure_checkpoint_dir

BLOCK_LEVELS = 10
BLOCK = 2**BLOCK_LEVELS

NODE = "tree string, place long, size long, node string"
# How a node leads to the root: for each level, whether the node beside it is
# on the left (l), on the right (r) or missing (-), and those nodes on end.
PROOF = "sides string, beside string, subroot string, root string"


def leaf(*columns: Column) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and the
    value as text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(node: str, sides: str, beside: str) -> str:
    """The root that a leaf leads to with a proof."""
    at = 0
    for side in sides:
        other = "" if side == "-" else beside[at:at + 64]
        at += len(other)
        node = digest(other + node if side == "l" else node + other)
    return node


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock and all levels above them, for a tree of ``size`` nodes."""
    levels = [nodes]
    for _ in range(min(BLOCK_LEVELS, (size - 1).bit_length())):
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def _top(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    first = block.iloc[0]
    top = _levels(block["node"].tolist(), int(first["size"]))[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // BLOCK],
                         "size": [-(-first["size"] // BLOCK)], "node": [top]})


def _proofs(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The proof of each node in a superblock, given that of its top."""
    block, above = block.sort_values("place"), above.iloc[0]
    levels = _levels(block["node"].tolist(), int(block["size"].iloc[0]))[:-1]
    sides, beside = [], []
    for i in range(len(block)):
        way, nodes = "", []
        for level in levels:
            other = i ^ 1
            way += "-" if other == len(level) else "l" if other < i else "r"
            nodes += level[other:other + 1]
            i //= 2
        sides.append(way + above["sides"])
        beside.append("".join(nodes) + above["beside"])
    return block.assign(sides=sides, beside=beside, subroot=above["subroot"], root=above["root"])


def _verified(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    proofs = _proofs(block, above)
    proofs["folded_root"] = list(map(fold, proofs["claimed"], proofs["sides"], proofs["beside"]))
    return proofs.drop(columns=["tree", "place", "size"])


def _superblock() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("superblock")


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, their superblocks' tops, and so on to one node for each tree."""
    tables, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(tables) == 1:
        tables.append(tables[-1].select("tree", "place", "size", "node")
                      .groupBy("tree", _superblock()).applyInPandas(_top, NODE).checkpoint())
        largest = -(-largest // BLOCK)
    return tables


def _shared(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the proofs of the roots down to the tops of the lowest superblocks."""
    for nodes in reversed(tables[1:-1]):
        above = nodes.groupBy("tree", _superblock()).cogroup(
            above.groupBy("tree", "place")).applyInPandas(_proofs, f"{NODE}, {PROOF}")
    return above


def _placed(nodes: DataFrame, path: str, *order: str) -> DataFrame:
    """The nodes with their ``place`` in their tree, by ``order``, and its ``size``.

    They are sorted over all tasks and written to the new folder ``path``.
    Only the number of nodes that each task has of a tree is summed up.
    """
    (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(path))
    nodes = nodes.sparkSession.read.parquet(path)
    tree = Window.partitionBy("tree")
    runs = (nodes.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
            .select("tree", "task", "first", F.sum("n").over(tree).alias("size"),
                    (F.sum("n").over(tree.orderBy("task")) - F.col("n")).alias("before")))
    return (nodes.join(runs, ["tree", "task"])
            .withColumn("place", F.col("row") - F.col("first") + F.col("before"))
            .drop("task", "row", "first", "before"))


def manifest(leaves: DataFrame, path: str) -> DataFrame:
    """Build the trees and verify each document's claimed leaf.

    ``leaves`` has ``doc_id``, ``part`` (text), ``leaf`` and ``claimed``, the
    leaf made from the document as it is now.  Parts are in the order of their
    names, null first, and documents in that of ``doc_id``, nulls first and
    equal ones by leaf; each row is a leaf of its own.  The new folder ``path``
    takes the sorted leaves.

    Adds to each row ``subroot`` (of its part), ``root``, the proof in
    ``sides`` and ``beside`` (see ``fold``), and ``folded_root``, to which the
    claimed leaf leads; it equals ``root`` if the document is unchanged.  No
    rows give no rows.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    # Names keep their order behind a mark that null lacks.
    tree = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "claimed")
    parts = _reduced(_placed(rows, f"{path}/leaves", "doc_id", "node"))
    subroots = parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "node")
    whole = _reduced(_placed(subroots, f"{path}/subroots", "part"))
    root = whole[-1].select("tree", "place", F.lit("").alias("sides"), F.lit("").alias("beside"),
                            F.col("node").alias("subroot"), F.col("node").alias("root"))
    above = whole[0].groupBy("tree", _superblock()).cogroup(
        _shared(whole, root).groupBy("tree", "place")).applyInPandas(
            _proofs, f"part string, {NODE}, {PROOF}")
    above = above.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), "sides",
                         "beside", F.col("node").alias("subroot"), "root")
    # As text, doc_ids survive pandas, which makes whole numbers beside nulls inexact.
    documents = parts[0].withColumn("doc_id", F.col("doc_id").cast("string"))
    found = documents.groupBy("tree", _superblock()).cogroup(
        _shared(parts, above).groupBy("tree", "place")).applyInPandas(
            _verified, f"doc_id string, node string, claimed string, {PROOF}, folded_root string")
    return (found.withColumn("doc_id", F.col("doc_id").cast(leaves.schema["doc_id"].dataType))
            .withColumnRenamed("node", "leaf"))
