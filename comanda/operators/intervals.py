"""Quarter-hour demand: orders attached to and counted per 15-minute bucket.

No range join is planned.  Each order's bucket start is computed from its own
time, so attaching orders to buckets is a projection and counting them is a
hash aggregate; only the grid of bucket starts, whose size is set by the
number of days and not by the data, is joined back to keep empty buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.buckets import BUCKET_MINUTES, bucket_start, day_buckets
from comanda.operators.orders import orders_on_day
from comanda.schema import MONEY_TOTAL
from comanda.sources.workspace import ensure_checkpoint_dir


def bucket_counts(orders: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Orders per non-empty bucket, over all non-null times."""
    return (orders.filter(F.col("time").isNotNull())
            .groupBy(bucket_start(F.col("time"), minutes).alias("time_window"))
            .agg(F.count(F.lit(1)).alias("num_orders")))


def bucket_orders(spark: SparkSession, orders: DataFrame, day: dt.date,
                  minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Each of the day's orders with its bucket, plus one null-id row per empty bucket."""
    attached = (orders_on_day(orders, day)
                .select(bucket_start(F.col("time"), minutes).alias("time_window"), "id"))
    used = attached.select("time_window").distinct()
    empty = (day_buckets(spark, day, minutes)
             .join(used, "time_window", "left_anti")
             .select("time_window", F.lit(None).cast("string").alias("id")))
    return attached.unionByName(empty)


def orders_by_interval(spark: SparkSession, orders: DataFrame, day: dt.date,
                       minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Order counts for each bucket of ``day``, zeros included, in time order.

    The counts side has at most one row per bucket of the day, so it is
    broadcast to the grid.
    """
    counts = bucket_counts(orders_on_day(orders, day), minutes)
    return (day_buckets(spark, day, minutes)
            .join(F.broadcast(counts), "time_window", "left")
            .select("time_window",
                    F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders"))
            .orderBy("time_window"))


def history_buckets(counts: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Every bucket start from the first to the last day of ``counts``, gaps included.

    ``counts`` has one row per non-empty bucket; the calendar is generated
    from its two end dates, so its size is set by the number of days.
    """
    days = (counts.agg(F.min("time_window").cast("date").alias("lo"),
                       F.max("time_window").cast("date").alias("hi"))
            .filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("day")))
    starts = F.sequence(F.lit(0), F.lit(24 * 60 - minutes), F.lit(minutes))
    return (days.select("day", F.explode(starts).alias("minute"))
            .select((F.col("day").cast("timestamp_ntz")
                     + F.make_dt_interval(mins=F.col("minute"))).alias("time_window")))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small aggregate in the shared checkpoint folder, so the
    calendar and the join read it instead of scanning the orders again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def orders_by_interval_all_days(orders: DataFrame,
                                minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Bucket counts for every day from the first to the last order date, zeros included.

    The counts have at most one row per bucket of the history.
    """
    counts = checkpointed(bucket_counts(orders, minutes))
    return (history_buckets(counts, minutes)
            .join(counts, "time_window", "left")
            .select("time_window",
                    F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders")))


def weekday_demand_profile(orders: DataFrame) -> DataFrame:
    """Orders in each quarter-hour of each weekday (1 is Monday), for staffing.

    ``num_orders`` over all ``num_days`` such weekdays of the history, from its
    first day to its last, days without orders included, and their average.
    """
    return by_weekday(orders_by_interval_all_days(orders))


def by_weekday(counts: DataFrame) -> DataFrame:
    """Bucket counts of whole days, put together by weekday and time of day."""
    return (counts.groupBy((F.weekday("time_window") + 1).alias("weekday"),
                           F.date_format("time_window", "HH:mm").alias("time_of_day"))
            .agg(F.count("*").alias("num_days"), F.sum("num_orders").alias("num_orders"),
                 F.avg("num_orders").alias("avg_orders")))


def hourly_revenue_by_day(orders: DataFrame) -> DataFrame:
    """Orders and revenue per hour for every day of the history; empty hours are 0."""
    per_hour = checkpointed(
        orders.filter(F.col("time").isNotNull())
        .groupBy(bucket_start(F.col("time"), 60).alias("time_window"))
        .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("cost").alias("revenue")))
    return (history_buckets(per_hour, 60)
            .join(per_hour, "time_window", "left")
            .select(F.col("time_window").alias("hour_start"),
                    F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("revenue")))


_DAY = '(SELECT max(CAST("time" AS DATE)) FROM food_orders)'
_GRID = f"""
SELECT CAST({_DAY} AS TIMESTAMP) + to_minutes(CAST(i * 15 AS BIGINT)) AS time_window
FROM range(96) t(i)
"""

BUCKET_ORDERS_SQL = f"""
SELECT g.time_window, o.id
FROM ({_GRID}) g LEFT JOIN food_orders o
  ON o."time" >= g.time_window AND o."time" < g.time_window + INTERVAL 15 MINUTE
"""

ORDERS_BY_INTERVAL_SQL = f"""
SELECT g.time_window, count(o."time") AS num_orders
FROM ({_GRID}) g LEFT JOIN food_orders o
  ON o."time" >= g.time_window AND o."time" < g.time_window + INTERVAL 15 MINUTE
GROUP BY g.time_window ORDER BY g.time_window
"""

ORDERS_BY_INTERVAL_ALL_DAYS_SQL = """
WITH grid AS (
  SELECT unnest(generate_series(CAST(min(CAST("time" AS DATE)) AS TIMESTAMP),
                                CAST(max(CAST("time" AS DATE)) AS TIMESTAMP) + INTERVAL 1425 MINUTE,
                                INTERVAL 15 MINUTE)) AS time_window
  FROM food_orders
), counts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS time_window, count(*) AS n
  FROM food_orders WHERE "time" IS NOT NULL GROUP BY 1
)
SELECT g.time_window, coalesce(c.n, 0) AS num_orders
FROM grid g LEFT JOIN counts c ON c.time_window = g.time_window
"""

HOURLY_REVENUE_BY_DAY_SQL = """
WITH grid AS (
  SELECT unnest(generate_series(CAST(min(CAST("time" AS DATE)) AS TIMESTAMP),
                                CAST(max(CAST("time" AS DATE)) AS TIMESTAMP) + INTERVAL 23 HOUR,
                                INTERVAL 1 HOUR)) AS hour_start
  FROM food_orders
), per_hour AS (
  SELECT date_trunc('hour', "time") AS hour_start, count(*) AS n, sum(cost) AS revenue
  FROM food_orders WHERE "time" IS NOT NULL GROUP BY 1
)
SELECT g.hour_start, coalesce(p.n, 0) AS num_orders,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM grid g LEFT JOIN per_hour p ON p.hour_start = g.hour_start
"""
