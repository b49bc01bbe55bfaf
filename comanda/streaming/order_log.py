"""The confirmed-order log: the first usable message per order id.

A micro-batch may bring an earlier message for an order than the batches
before it, since the partitions of a topic are read at different speeds.  The
log then takes the order it held back, with sign -1, and enters the earlier one
with sign +1.  So what the log says never depends on where batches were cut,
it is only ever appended to, and aggregates that sum the signs can read it as
a stream.  A batch that is retried, or read again under another checkpoint,
brings nothing earlier and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.operators.messages import first_in_log_order, usable_orders
from comanda.schema import LOG_ORDER, STORE_COLUMNS, STORE_SCHEMA
from comanda.sources.tables import table_exists
from comanda.sources.tables import stream_table
from comanda.streaming.runner import start_foreach_batch

LOG_SCHEMA = T.StructType(STORE_SCHEMA.fields + [
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("sign", T.IntegerType()),
])


class OrderLog:
    def __init__(self, location: str):
        self.location = location.rstrip("/")

    def ensure(self, spark: SparkSession) -> None:
        if not table_exists(spark, self.location):
            spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self.location)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        found = first_in_log_order(usable_orders(batch).select(*STORE_COLUMNS, *LOG_ORDER)).persist()
        try:
            found.count()  # tells Spark how small the batch is
            held = self.orders(batch.sparkSession, only=found)
            place = F.struct(*LOG_ORDER)
            earlier = (found.join(held.select("id", place.alias("held")), "id", "left")
                       .where(F.col("held").isNull() | (place < F.col("held"))).drop("held"))
            replaced = held.join(earlier.select("id"), "id", "left_semi")
            (earlier.withColumn("sign", F.lit(1))
             .unionByName(replaced.withColumn("sign", F.lit(-1)))
             .select(*LOG_SCHEMA.names).write.mode("append").parquet(self.location))
        finally:
            found.unpersist()

    def start(self, spark: SparkSession, events: DataFrame, checkpoint: str,
              trigger: dict | None = None):
        self.ensure(spark)
        return start_foreach_batch(events, self.process, checkpoint, trigger)

    def orders(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """Each order with its place in the log; with ``only``, the orders with these ids."""
        entries = spark.read.schema(LOG_SCHEMA).parquet(self.location).where("sign = 1")
        if only is not None:
            entries = entries.join(only.select("id"), "id", "left_semi")
        return first_in_log_order(entries.drop("sign"))

    def stream(self, spark: SparkSession) -> DataFrame:
        """The log's entries as a stream, for checkpointed downstream aggregates."""
        return stream_table(spark, self.location, LOG_SCHEMA)
