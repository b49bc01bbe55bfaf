"""Readable text for feeds and customer notices.

``format_string`` writes a null argument as ``null``, so notices are never
null even when a field is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.functions.payloads import TIME_FORMAT


def or_null_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def transaction_line(username: Column, food: Column, size: Column,
                     cost: Column, time: Column) -> Column:
    """``Order by: <user>: <food> (size <size>). Cost: <cost>. Order time: <time>``."""
    return F.concat(
        F.lit("Order by: "), or_null_text(username),
        F.lit(": "), or_null_text(food),
        F.lit(" (size "), or_null_text(size),
        F.lit("). Cost: "), or_null_text(cost),
        F.lit(". Order time: "), or_null_text(F.date_format(time, TIME_FORMAT)),
    )


def confirmation_message(username: Column, order_id: Column) -> Column:
    return F.format_string("Hello %s, thank you for your order %s. It is confirmed.",
                           username, order_id)


def completion_message(order_id: Column) -> Column:
    return F.format_string("Your order %s is ready.", order_id)
