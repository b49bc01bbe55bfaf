"""Comparing the keys of a few rows with those of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_known_keys(rows: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose key does not occur in ``table``.

    The table's key columns are scanned once for the keys of ``rows``, and the
    keys found, never more than there are rows, are taken out.  Spark picks
    both joins by size: persist and count ``rows`` first, and it knows that a
    small batch can be broadcast, so that the table is not shuffled.
    """
    known = table.select(*key).join(rows.select(*key), key, "left_semi").distinct()
    return rows.join(known, key, "left_anti")
