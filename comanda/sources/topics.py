"""The order topics on Kafka, or as folders of the same ``topic, value`` rows.

Kafka needs the ``spark-sql-kafka`` package on the cluster's classpath; the
folder form carries the same envelope for tests and for replays of a topic
dump.  Readers start from the earliest offset so a new ingest sees the whole
log; the checkpoint then keeps the position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.schema import COMPLETED_TOPIC, CONFIRMED_TOPIC


def kafka_event_stream(spark: SparkSession, bootstrap_servers: str,
                       topics: tuple[str, ...] = (CONFIRMED_TOPIC, COMPLETED_TOPIC),
                       options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the topics from their earliest offsets, in the envelope of
    ``order_events``; extra source options (limits per trigger, security,
    ``failOnDataLoss``) are passed through."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"),
        "value")


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str,
                     key_column: str | None = None) -> None:
    """Write ``topic, value`` rows to Kafka, each to the topic it names."""
    cols = [F.col("topic"), F.col("value").cast("binary").alias("value")]
    if key_column:
        cols.append(F.col(key_column).cast("string").alias("key"))
    (messages.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Append ``topic, value`` rows to a topic folder, one sub-folder per topic."""
    messages.write.mode("append").partitionBy("topic").parquet(folder)
