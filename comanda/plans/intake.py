"""The order-form intake job: quarantine incomplete forms, publish the rest.

Submissions that fail validation go to a review table with the names of the
missing fields; valid ones become priced ``order_confirmed`` messages.  Both
writes are keyed by ``request_id``, so rerunning the job over the same
submissions adds nothing: order ids are derived from the request ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from comanda.operators.intake import order_intake, quarantine_requests
from comanda.sources.outputs import KeyedTable
from comanda.sources.store import OrderStore

REQUEST_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    *[T.StructField(c, T.StringType())
      for c in ["name", "email", "phone_number", "food", "size", "city"]],
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])


def quarantine_invalid_requests(spark: SparkSession, requests: DataFrame,
                                location: str) -> DataFrame:
    table = KeyedTable(location, REQUEST_QUARANTINE_SCHEMA, ["request_id"])
    table.ensure(spark)
    table.append_once(spark, quarantine_requests(requests))
    return table.read(spark)


def run_order_intake(spark: SparkSession, requests: DataFrame, prices: DataFrame,
                     quarantine_location: str, topic_location: str) -> DataFrame:
    """Quarantine invalid submissions and append the messages of valid ones
    to the topic folder; returns the folder's messages."""
    quarantine_invalid_requests(spark, requests, quarantine_location)
    topic = KeyedTable(topic_location, MESSAGE_SCHEMA, ["request_id"])
    topic.ensure(spark)
    topic.append_once(spark, order_intake(requests, prices))
    return topic.read(spark)


def append_built_orders(spark: SparkSession, store: OrderStore, built: DataFrame) -> DataFrame:
    """Append orders built from submissions to the store; ids already stored
    are skipped, so a rerun adds nothing."""
    store.append_new(spark, built)
    return store.scan(spark)


def _append_sql() -> str:
    from comanda.operators.intake import BUILD_ORDERS_SQL
    return f"""
WITH built AS ({BUILD_ORDERS_SQL})
SELECT id, username, email, food, size, cost, "time", order_completed FROM food_orders
UNION ALL
SELECT id, username, email, food, size, cost, "time", order_completed FROM built
WHERE id NOT IN (SELECT id FROM food_orders)
"""


APPEND_ORDERS_TO_STORE_SQL = _append_sql()
