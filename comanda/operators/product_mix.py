"""Product mix: orders per exact food value, and each food's share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def orders_by_food(orders: DataFrame) -> DataFrame:
    """Orders per food over all time; 'pizza', 'Pizza' and ' pizza ' stay apart
    and null food is one row."""
    return orders.groupBy("food").agg(F.count(F.lit(1)).alias("num_orders"))


def food_share(orders: DataFrame) -> DataFrame:
    """Each food's percentage of all orders, as the product-mix pie shows it.

    The total is a window over the aggregate, whose size is the number of
    distinct food values, not the number of orders.
    """
    return (orders_by_food(orders)
            .withColumn("share_pct",
                        F.col("num_orders") * 100.0
                        / F.sum("num_orders").over(Window.partitionBy())))


ORDERS_BY_FOOD_SQL = "SELECT food, count(*) AS num_orders FROM food_orders GROUP BY food"

FOOD_SHARE_SQL = """
SELECT food, count(*) AS num_orders,
       100.0 * count(*) / (SELECT count(*) FROM food_orders) AS share_pct
FROM food_orders GROUP BY food
"""


def orders_by_food_and_size(orders: DataFrame) -> DataFrame:
    """Orders per exact (food, size) pair over all time: the mix per menu item."""
    return orders.groupBy("food", "size").agg(F.count(F.lit(1)).alias("num_orders"))


ORDERS_BY_FOOD_AND_SIZE_SQL = (
    "SELECT food, size, count(*) AS num_orders FROM food_orders GROUP BY food, size")
