"""Schemas and constants of the shop's data model.

The orders store holds eight columns with ``id`` as its identity; money is
``decimal(18,2)`` (sums widen to ``decimal(28,2)``) and order times are local
wall-clock timestamps without a zone.  Messages arrive on two topics as UTF-8
JSON bytes in a ``topic, kafka_partition, kafka_offset, broker_ts, value``
envelope.
"""

from pyspark.sql import types as T

# Topic names of the two message streams.
CONFIRMED_TOPIC = "order_confirmed"
COMPLETED_TOPIC = "order_completed"

# Longest text the store accepts in username, email, food and size.
MAX_TEXT_LENGTH = 255

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)

STORE_COLUMNS = [
    "id", "username", "email", "food", "size", "cost", "time", "order_completed",
]

STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("food", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("cost", MONEY),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("order_completed", T.IntegerType()),
])

STORE_DDL = (
    "id STRING, username STRING, email STRING, food STRING, size STRING, "
    "cost DECIMAL(18,2), time TIMESTAMP_NTZ, order_completed INT"
)

EVENT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# A message is identified by where it sits in the log.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
# Log order: broker append time, then partition, then offset.
LOG_ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]

# An order as a micro-batch of a streaming run stored it, with its message's place in the log.
VERSION_SCHEMA = T.StructType(STORE_SCHEMA.fields + [
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("batch", T.TimestampType()),
])

REQUEST_FIELDS = ["name", "email", "phone_number", "food", "size", "city"]

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("food", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

PRICE_SCHEMA = T.StructType([
    T.StructField("food", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("price", MONEY),
])

COMPLETION_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("email_id", T.StringType()),
    T.StructField("run", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# ``notice_id`` names a notice for good: a confirmation by its order, a
# completion notice by its message.
NOTICE_SCHEMA = T.StructType([
    T.StructField("notice_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("message", T.StringType()),
])
