"""One record per customer, from everything the shop has heard of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.operators.messages import CONFIRMED_CTE, contact_field, usable_orders

DETAILS = ["name", "phone_number", "city"]


def _newest(column: str) -> Column:
    """The value with its time in the newest row where it isn't blank; rows without a time are the oldest."""
    return F.max(F.when(F.trim(F.col(column)) != "", F.struct("at", column))).alias(column)


def customer_directory(orders: DataFrame, events: DataFrame, requests: DataFrame) -> DataFrame:
    """Each customer's latest contact details and the time they were first and last seen.

    A customer is an email address, whatever its case and the spaces around
    it; ``spellings`` has the ways it was written.  Sources are stored orders,
    usable order messages and all order forms.  Only minima, maxima and
    distinct spellings are taken, so every task folds its rows before the
    shuffle, and copies of a row change nothing.
    """
    nothing = F.lit(None).cast("string")
    seen = orders.select("email", F.col("username").alias("name"), nothing.alias("phone_number"),
                         nothing.alias("city"), F.col("time").alias("at"))
    seen = seen.unionByName(usable_orders(events).select(
        "email", F.col("username").alias("name"), contact_field("phone_number").alias("phone_number"),
        contact_field("city").alias("city"), F.col("time").alias("at")))
    seen = seen.unionByName(requests.select("email", *DETAILS, F.col("submitted_at").alias("at")))
    spelt = (seen.withColumn("customer", F.lower(F.trim("email"))).where("customer <> ''")
             # A spelling's rows become one first, so lists are short however often it was used.
             .groupBy("customer", "email").agg(
                 *map(_newest, DETAILS),
                 F.min("at").alias("first_seen"), F.max("at").alias("last_seen")))
    return (spelt.groupBy("customer")
            .agg(F.array_sort(F.collect_list("email")).alias("spellings"),
                 *(F.max(c)[c].alias(c) for c in DETAILS),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .withColumnRenamed("customer", "email"))


def _newest_sql(column: str) -> str:
    return (f"(max({{'seen_at': coalesce(seen_at, TIMESTAMP '0001-01-01'), 'value': {column}}}) "
            f"FILTER (WHERE trim({column}, ' ') <> '')).value AS {column}")


CUSTOMER_DIRECTORY_SQL = f"""
WITH {CONFIRMED_CTE}, seen AS (
  SELECT email, username AS name, NULL AS phone_number, NULL AS city, "time" AS seen_at FROM food_orders
  UNION ALL
  SELECT email, username,
         CASE WHEN json_type(payload, '$.phone_number') = 'VARCHAR' THEN payload ->> '$.phone_number' END,
         CASE WHEN json_type(payload, '$.city') = 'VARCHAR' THEN payload ->> '$.city' END, "time"
  FROM classified WHERE usable
  UNION ALL
  SELECT email, name, phone_number, city, submitted_at FROM order_requests
)
SELECT lower(trim(email, ' ')) AS email, list_sort(list(DISTINCT seen.email)) AS spellings,
       {", ".join(map(_newest_sql, DETAILS))},
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM seen WHERE trim(email, ' ') <> '' GROUP BY lower(trim(seen.email, ' '))
"""
