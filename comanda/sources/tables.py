"""Batch and streaming readers for the shop's tables.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a
tables folder.  Readers always apply the declared schema, so nothing is
inferred and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from comanda.schema import EVENT_SCHEMA, PRICE_SCHEMA, REQUEST_SCHEMA, STORE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, location: str) -> bool:
    try:
        spark.read.parquet(location).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def food_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored orders table."""
    return read_table(spark, tables_dir, "food_orders", STORE_SCHEMA)


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump of both order topics, one row per received message."""
    return read_table(spark, tables_dir, "order_events", EVENT_SCHEMA)


def order_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order-form submissions."""
    return read_table(spark, tables_dir, "order_requests", REQUEST_SCHEMA)


def menu_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price list."""
    return read_table(spark, tables_dir, "menu_prices", PRICE_SCHEMA)


def stream_path(path: str) -> str:
    """A glob that matches exactly ``path``, file or folder.

    A file stream over a single file fails because Spark takes a plain path
    as the partition base folder; a glob path has no base folder, and it
    still matches a folder of part files when the table is one.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream, from its first file onwards."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def order_event_stream(spark: SparkSession, tables_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """``order_events`` as a stream from its earliest message."""
    return stream_table(spark, table_path(tables_dir, "order_events"),
                        EVENT_SCHEMA, max_files_per_trigger)
