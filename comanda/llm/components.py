"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.sources.workspace import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of all linked nodes.

    ``links`` has whole numbers ``a`` and ``b``.  Each round hangs every node
    under its smallest neighbour, follows these to their roots, and goes on
    with links between roots.  Every root of a round has taken in a neighbour,
    so the number of roots at least halves and few rounds are needed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = _between(links).checkpoint()
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = found.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        roots = _roots(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
        found = _renamed(found, "component", roots).checkpoint()
        links = _between(_renamed(_renamed(links, "a", roots), "b", roots)).checkpoint()
    return found


def _between(links: DataFrame) -> DataFrame:
    """Each pair of different nodes once, the smaller as ``a``."""
    return (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where("a < b").distinct())


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``root`` of each ``a`` until it leads to itself, twice as far each time."""
    parents, moved = parents.checkpoint(), True
    while moved:
        names = parents.select(F.col("a").alias("root"), F.col("root").alias("_next"))
        further = parents.join(names, "root", "left").select(
            "a", F.coalesce("_next", "root").alias("root"),
            F.coalesce(F.col("_next") != F.col("root"), F.lit(False)).alias("moved")).checkpoint()
        moved, parents = not further.where("moved").isEmpty(), further.drop("moved")
    return parents


def _renamed(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """The rows with the root of each value in ``column``; values without one stay."""
    names = roots.select(F.col("a").alias(column), F.col("root").alias("_root"))
    return (rows.join(names, column, "left")
            .withColumn(column, F.coalesce("_root", column)).select(*rows.columns))
