"""Filters and top-k views over the stored orders table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.buckets import on_day
from comanda.schema import STORE_COLUMNS

BOARD_SIZE = 20


def latest_order_day(orders: DataFrame) -> dt.date | None:
    """The date of the newest order time: the store's "today"."""
    return orders.agg(F.max("time").cast("date").alias("day")).first()["day"]


def orders_on_day(orders: DataFrame, day: dt.date) -> DataFrame:
    """Orders whose local time falls on ``day``; null times never do."""
    return orders.filter(on_day(F.col("time"), day))


def active_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 0; 1, other values and null are left out."""
    return orders.filter(F.col("order_completed") == 0)


def _board_order() -> list[Column]:
    # Newest first with unknown times on top, as PostgreSQL's DESC puts them;
    # the id breaks ties so the board is deterministic.
    return [F.col("time").desc_nulls_first(), F.col("id").asc()]


def latest_orders(orders: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """The ``n`` newest orders, any status, in board order.

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject), so no task ever sorts the whole table.
    """
    return orders.select(*STORE_COLUMNS).orderBy(*_board_order()).limit(n)


def order_board(orders: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    """``latest_orders`` with a zero-based position and a completed flag.

    A null status shows as pending.  The window runs after the limit, over
    at most ``n`` rows.
    """
    w = Window.orderBy(*_board_order())
    return (latest_orders(orders, n)
            .withColumn("position", (F.row_number().over(w) - 1).cast("int"))
            .select("position", "id", "time", "username", "email", "food", "size",
                    "cost", "order_completed",
                    F.coalesce(F.col("order_completed") != 0, F.lit(False))
                    .alias("is_completed"))
            .orderBy("position"))


LATEST_ORDERS_SQL = """
SELECT id, username, email, food, size, cost, "time", order_completed
FROM food_orders
ORDER BY "time" DESC NULLS FIRST, id ASC
LIMIT 20
"""

ORDER_BOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "time" DESC NULLS FIRST, id) - 1 AS INTEGER) AS position,
       id, "time", username, email, food, size, cost, order_completed,
       coalesce(order_completed <> 0, false) AS is_completed
FROM (SELECT * FROM food_orders ORDER BY "time" DESC NULLS FIRST, id LIMIT 20)
ORDER BY position
"""

_LATEST_DAY = '(SELECT max(CAST("time" AS DATE)) FROM food_orders)'

ORDERS_ON_DAY_SQL = f"""
SELECT id, username, email, food, size, cost, "time", order_completed
FROM food_orders WHERE CAST("time" AS DATE) = {_LATEST_DAY}
"""

ACTIVE_ORDERS_SQL = """
SELECT id, username, email, food, size, cost, "time", order_completed
FROM food_orders WHERE order_completed = 0
"""

SCAN_ORDER_STORE_SQL = """
SELECT id, username, email, food, size, cost, "time", order_completed FROM food_orders
"""
