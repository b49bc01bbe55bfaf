"""Orders, revenue and customers for all combinations of day, city, food and size."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.messages import CONFIRMED_CTE, contact_field, first_in_log_order, usable_orders
from comanda.schema import LOG_ORDER, MONEY_TOTAL

DIMENSIONS = ["day", "city", "food", "size"]


def confirmed_sales(events: DataFrame) -> DataFrame:
    """Each order of the confirmed topic with its ``day`` and ``city``, the first message winning."""
    return first_in_log_order(usable_orders(events).select(
        "id", *LOG_ORDER, F.col("time").cast("date").alias("day"), contact_field("city").alias("city"),
        "food", "size", "email", "cost"))


def sales_cube(sales: DataFrame) -> DataFrame:
    """A row for every combination that occurs of every subset of DIMENSIONS.

    ``grouped_by`` names the subset; the other dimensions are null.  A null
    value is a value like any other.  Orders are first folded to one row per
    customer and combination, so the sixteen subsets repeat those rows only,
    and distinct customers are counted without holding them in a set.
    """
    folded = sales.groupBy(*DIMENSIONS, "email").agg(F.count(F.lit(1)).alias("n"), F.sum("cost").alias("cost"))
    subsets = [[*subset, "email"] for size in range(len(DIMENSIONS) + 1)
               for subset in itertools.combinations(DIMENSIONS, size)]
    left_out = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS))
    by_customer = folded.groupingSets(
        [[F.col(c) for c in subset] for subset in subsets], *DIMENSIONS, "email").agg(
            left_out.alias("grouped_by"), F.sum("n").alias("n"), F.sum("cost").alias("cost"))
    return (by_customer.groupBy("grouped_by", *DIMENSIONS)
            .agg(F.sum("n").alias("num_orders"),
                 F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
                 F.count("email").alias("customers")))


SALES_CUBE_SQL = f"""
WITH {CONFIRMED_CTE}, sales AS (
  SELECT CAST("time" AS DATE) AS day,
         CASE WHEN json_type(payload, '$.city') = 'VARCHAR' THEN payload ->> '$.city' END AS city,
         food, size, email, cost
  FROM firsts
)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
                 CASE WHEN grouping(food) = 0 THEN 'food' END, CASE WHEN grouping(size) = 0 THEN 'size' END)
         AS grouped_by,
       day, city, food, size, count(*) AS num_orders,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS revenue, count(DISTINCT email) AS customers
FROM sales GROUP BY CUBE (day, city, food, size) HAVING count(*) > 0
"""
