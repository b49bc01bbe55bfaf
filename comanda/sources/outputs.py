"""Tables that jobs write: append-once keyed tables and rewritten result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from comanda.operators.keys import drop_known_keys
from comanda.sources.tables import table_exists


class KeyedTable:
    """An append-only Parquet table in which each key is written once.

    Appends drop rows whose key the table already holds, so a retried
    micro-batch, a replay from the start of a topic or a re-read copy of a
    message never writes a row twice.
    """

    def __init__(self, location: str, schema: T.StructType, key: list[str]):
        self.location = location.rstrip("/")
        self.schema = schema
        self.key = key

    def ensure(self, spark: SparkSession) -> None:
        if not table_exists(spark, self.location):
            spark.createDataFrame([], self.schema).write.mode("append").parquet(self.location)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.location)

    def append_once(self, spark: SparkSession, rows: DataFrame) -> None:
        """Append ``rows`` (unique per key) whose key is not in the table yet."""
        cols = [f.name for f in self.schema.fields]
        rows = rows.select(*cols).persist()
        try:
            rows.count()  # tells Spark how small the batch is
            (drop_known_keys(rows, self.read(spark), self.key)
             .write.mode("append").parquet(self.location))
        finally:
            rows.unpersist()


class BatchTable:
    """A Parquet table in which every micro-batch owns a part, a folder of its own.

    Writing a part needs no look at the others, and a batch that is run again
    replaces its part, so retries add nothing.
    """

    def __init__(self, location: str, schema: T.StructType):
        self.location = location.rstrip("/")
        self.schema = schema

    def ensure(self, spark: SparkSession) -> None:
        if not table_exists(spark, self.location):
            spark.createDataFrame([], self.schema).write.mode("append").parquet(self.location)

    def read(self, spark: SparkSession, part: str = "") -> DataFrame:
        """All parts, or one."""
        return (spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                .parquet(f"{self.location}/{part}"))

    def write(self, rows: DataFrame, part: str) -> None:
        rewrite(rows.select(*self.schema.names), f"{self.location}/{part}")


def rewrite(df: DataFrame, location: str) -> None:
    """Replace a derived result table; rewriting with the same rows is a no-op.

    Ids and texts made from them are most of what streams write; Zstandard
    packs them into half the space that Spark's default takes.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(location)
