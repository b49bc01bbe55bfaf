"""What the order history leads one to expect: outages in the past, demand next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.buckets import BUCKET_MINUTES
from comanda.operators.intervals import by_weekday, checkpointed, orders_by_interval_all_days

# A food's own average at an hour counts as much as the shop's pattern once it
# rests on so many weeks.
PATTERN_WEEKS = 25


def order_outages(orders: DataFrame, min_expected: float = 5) -> DataFrame:
    """Stretches of quarter-hours without any order in which ``min_expected`` or more were due.

    ``expected_orders`` adds up the average orders of these quarter-hours on
    the same weekday.  A stretch lies between two orders and may cross
    midnight.  Everything after the first count goes over one row per
    quarter-hour of the history, however many orders there are.
    """
    counts = checkpointed(orders_by_interval_all_days(orders))
    in_order = Window.orderBy("time_window")
    busy = F.when(F.col("num_orders") > 0, F.col("time_window"))
    quiet = (counts.withColumn("before", F.max(busy).over(in_order))
             .withColumn("after", F.min(busy).over(in_order.rowsBetween(0, Window.unboundedFollowing)))
             .where("num_orders = 0 and before is not null and after is not null")
             .withColumn("weekday", F.weekday("time_window") + 1)
             .withColumn("time_of_day", F.date_format("time_window", "HH:mm")))
    return (quiet.join(by_weekday(counts), ["weekday", "time_of_day"])
            .groupBy((F.col("before") + F.make_dt_interval(mins=F.lit(BUCKET_MINUTES))).alias("start_time"),
                     F.col("after").alias("end_time"))
            .agg(F.round(F.sum("avg_orders"), 6).alias("expected_orders"))
            .where(F.col("expected_orders") >= min_expected))


def forecast_demand(orders: DataFrame, pattern_weeks: float = PATTERN_WEEKS) -> DataFrame:
    """Orders to expect of each food in every hour of the seven days after the history.

    A food's average at that hour of that weekday rests on few orders, so it is
    drawn towards the shop's pattern: the average of all foods at that hour
    times the food's share of all orders.  ``pattern_weeks`` tells how strongly.
    Foods are the same whatever their case and the spaces around them.
    """
    span = orders.agg(F.min("time").cast("date").alias("first"), F.max("time").cast("date").alias("last")).first()
    first, last = span.first or dt.date(1970, 1, 1), span.last or dt.date(1970, 1, 1)
    counts = checkpointed(
        orders.where("food is not null and time is not null")
        .groupBy(F.lower(F.trim("food")).alias("food"), F.weekday("time").alias("weekday"),
                 F.hour("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders")))
    # The seven days, with the number of such weekdays in the history.
    days = [(last + dt.timedelta(days=n)) for n in range(1, 8)]
    weeks = F.create_map(*(F.lit(x) for day in days for x in (day.weekday(), (day - first).days // 7)))
    start = F.lit(dt.datetime.combine(days[0], dt.time())).cast("timestamp_ntz")
    hours = F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    total = F.sum("food_orders").over(Window.partitionBy())  # over one row per food
    foods = (counts.groupBy("food").agg(F.sum("orders").alias("food_orders"))
             .withColumn("share", F.col("food_orders") / total))
    slots = (foods.select("food", "share", "food_orders", hours.alias("n"))
             .withColumn("time_window", start + F.make_dt_interval(hours=F.col("n")))
             .withColumn("weekday", F.weekday("time_window")).withColumn("hour", F.hour("time_window"))
             .withColumn("weeks", weeks[F.col("weekday")]))
    shop = counts.groupBy("weekday", "hour").agg(F.sum("orders").alias("shop_orders"))
    # A weekday that the history lacks has the average of all hours.
    overall = F.col("food_orders") / (24 * ((last - first).days + 1))
    pattern = F.when(F.col("weeks") == 0, overall).otherwise(
        F.col("share") * F.coalesce("shop_orders", F.lit(0)) / F.greatest("weeks", F.lit(1)))
    expected = ((F.coalesce("orders", F.lit(0)) + pattern_weeks * pattern)
                / (F.col("weeks") + pattern_weeks))
    return (slots.join(shop, ["weekday", "hour"], "left").join(counts, ["food", "weekday", "hour"], "left")
            .select("food", "time_window", expected.alias("expected_orders")))


ORDER_OUTAGES_SQL = """
WITH grid AS (
  SELECT unnest(generate_series(CAST(min(CAST("time" AS DATE)) AS TIMESTAMP),
                                CAST(max(CAST("time" AS DATE)) AS TIMESTAMP) + INTERVAL 1425 MINUTE,
                                INTERVAL 15 MINUTE)) AS quarter
  FROM food_orders
), counts AS (
  SELECT g.quarter, count(o."time") AS n
  FROM grid g LEFT JOIN food_orders o ON time_bucket(INTERVAL 15 MINUTE, o."time") = g.quarter GROUP BY g.quarter
), expected AS (
  SELECT quarter, n, avg(n) OVER (PARTITION BY isodow(quarter), CAST(quarter AS TIME)) AS due,
         sum(CAST(n > 0 AS INTEGER)) OVER (ORDER BY quarter) AS stretch
  FROM counts
)
SELECT min(quarter) AS start_time, max(quarter) + INTERVAL 15 MINUTE AS end_time, round(sum(due), 6) AS expected_orders
FROM expected WHERE n = 0 AND stretch > 0 AND stretch < (SELECT max(stretch) FROM expected)
GROUP BY stretch HAVING round(sum(due), 6) >= 5
"""
