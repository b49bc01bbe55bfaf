"""Readable projections of orders and completions: feed lines, billing
records and customer notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.text import (
    completion_message, confirmation_message, transaction_line,
)
from comanda.operators.messages import classify_completions, distinct_messages


def transaction_feed(orders: DataFrame) -> DataFrame:
    return orders.select("id", transaction_line(
        F.col("username"), F.col("food"), F.col("size"), F.col("cost"), F.col("time"))
        .alias("line"))


def billing_records(orders: DataFrame) -> DataFrame:
    return orders.select("id", F.col("username").alias("customer_name"),
                         F.col("email").alias("customer_email"),
                         F.col("cost").alias("food_cost"))


def confirmation_notices(orders: DataFrame) -> DataFrame:
    """One notice per order, repeat customers included; a null address is listed."""
    return orders.select(F.col("id").alias("order_id"), "email", "username",
                         confirmation_message(F.col("username"), F.col("id"))
                         .alias("message"))


def completion_notices(events: DataFrame) -> DataFrame:
    """One notice per distinct usable completion message, unknown ids included."""
    return (classify_completions(distinct_messages(events)).filter("usable")
            .select("kafka_partition", "kafka_offset", "order_id",
                    F.col("email_id").alias("email"),
                    completion_message(F.col("order_id")).alias("message")))


TRANSACTION_FEED_SQL = """
SELECT id, 'Order by: ' || coalesce(username, 'null') || ': ' || coalesce(food, 'null')
  || ' (size ' || coalesce(size, 'null') || '). Cost: ' || coalesce(CAST(cost AS VARCHAR), 'null')
  || '. Order time: ' || coalesce(strftime("time", '%Y-%m-%d %H:%M:%S'), 'null') AS line
FROM food_orders
"""

BILLING_RECORDS_SQL = """
SELECT id, username AS customer_name, email AS customer_email, cost AS food_cost FROM food_orders
"""

CONFIRMATION_NOTICES_SQL = """
SELECT id AS order_id, email, username,
       printf('Hello %s, thank you for your order %s. It is confirmed.',
              coalesce(username, 'null'), coalesce(id, 'null')) AS message
FROM food_orders
"""


def _completion_notices_sql() -> str:
    from comanda.operators.messages import COMPLETED_CTE
    return f"""
WITH {COMPLETED_CTE}
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, order_id,
       email_id AS email, printf('Your order %s is ready.', order_id) AS message
FROM completions
"""


COMPLETION_NOTICES_SQL = _completion_notices_sql()
