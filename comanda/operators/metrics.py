"""Daily and all-time figures over the stored orders.

A customer is an exact email string (case, spaces and Unicode matter) and
null emails are never customers.  Completed orders are counted as total minus
active, so a null status counts as completed; active means status exactly 0.
Revenue sums the non-null costs whatever the status: it is null on a day
without a cost but 0 all-time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.buckets import on_day
from comanda.operators.orders import latest_order_day, orders_on_day
from comanda.schema import MONEY_TOTAL
from comanda.sources.workspace import ensure_checkpoint_dir



def _active():
    return F.col("order_completed") == 0


def _zero(c):
    return F.coalesce(c, F.lit(0)).cast("bigint")


def daily_order_count(orders: DataFrame, day: dt.date) -> DataFrame:
    return orders_on_day(orders, day).agg(F.count(F.lit(1)).alias("total_orders"))


def daily_active_count(orders: DataFrame, day: dt.date) -> DataFrame:
    return orders_on_day(orders, day).agg(F.count_if(_active()).alias("active_orders"))


def daily_completed_count(orders: DataFrame, day: dt.date) -> DataFrame:
    return orders_on_day(orders, day).agg(
        (F.count(F.lit(1)) - F.count_if(_active())).alias("completed_orders"))


def daily_revenue(orders: DataFrame, day: dt.date) -> DataFrame:
    return orders_on_day(orders, day).agg(F.sum("cost").cast(MONEY_TOTAL).alias("revenue"))


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Each customer's earliest order date over all history.

    The minimum is taken on the raw timestamp (a fixed-width hash aggregate)
    and only then turned into a date.  Partial aggregation folds a hot
    customer's rows map-side, so no task receives all of them.
    """
    return (orders.filter(F.col("email").isNotNull() & F.col("time").isNotNull())
            .groupBy("email")
            .agg(F.min("time").cast("date").alias("first_order_date")))


def customer_retention(orders: DataFrame) -> DataFrame:
    """For each week's new customers, how many ordered again in each week since.

    Weeks start on Monday and run to the week of the newest order, quiet ones
    included.  A customer counts once a week.
    """
    monday = F.date_trunc("week", "time").cast("date")
    weeks = (orders.where("email is not null and time is not null")
             .groupBy("email").agg(F.collect_set(monday).alias("weeks")))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", later.alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("n")))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("weeks_later", "n"))).alias("active"))
    last = F.floor(F.date_diff(F.lit(latest_order_day(orders)), "cohort_week") / 7).cast("int")
    size = F.col("active")[0]
    came = F.coalesce(F.col("active")[F.col("weeks_later")], F.lit(0))
    return (cohorts.withColumn("weeks_later", F.explode(F.sequence(F.lit(0), last)))
            .select("cohort_week", "weeks_later", size.alias("cohort_size"),
                    came.alias("active_customers"), (100.0 * came / size).alias("retention_pct")))


def new_customers(orders: DataFrame, day: dt.date) -> DataFrame:
    """Customers whose first-ever order is on ``day``; later orders do not matter."""
    return (first_order_dates(orders)
            .agg(F.count_if(F.col("first_order_date") == F.lit(day)).alias("new_customers")))


def daily_kpis(orders: DataFrame, day: dt.date) -> DataFrame:
    """The dashboard's KPI row for ``day`` from one read of the table.

    Orders are folded per email first (first order time, and the day's count,
    active count and revenue), then once more into the row; the null email
    keeps its day figures but is never a new customer.
    """
    today = on_day(F.col("time"), day)
    per_customer = orders.groupBy("email").agg(
        F.min("time").alias("first_time"),
        F.count_if(today).alias("n"),
        F.count_if(today & _active()).alias("active"),
        F.sum(F.when(today, F.col("cost"))).alias("revenue"),
    )
    total = _zero(F.sum("n"))
    active = _zero(F.sum("active"))
    return per_customer.agg(
        total.alias("total_orders"),
        active.alias("active_orders"),
        (total - active).alias("completed_orders"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.count_if(F.col("email").isNotNull()
                   & (F.col("first_time").cast("date") == F.lit(day))).alias("new_customers"),
    )


def _per_customer_day(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("time").isNotNull())
            .groupBy("email", F.col("time").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(_active()).alias("active"),
                 F.sum("cost").alias("revenue")))


def history_days(per_day: DataFrame) -> DataFrame:
    """Every date from the first to the last date of ``per_day``, gaps included."""
    return (per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
            .filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("day")))


def daily_kpis_by_day(orders: DataFrame) -> DataFrame:
    """``daily_kpis`` for every date of the history, days without orders included.

    Orders are folded per (customer, day); a window over each customer's
    days (at most one row per day, however many orders a customer has)
    marks the first order date; one more fold gives the day rows.  That
    result has one row per calendar day, so it is checkpointed to the shared
    checkpoint folder and the calendar and the final join read it instead of
    scanning the table again.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    first_day = F.min("day").over(Window.partitionBy("email"))
    per_day = (_per_customer_day(orders)
               .withColumn("is_first", F.col("email").isNotNull() & (F.col("day") == first_day))
               .groupBy("day")
               .agg(F.sum("n").alias("n"), F.sum("active").alias("active"),
                    F.sum("revenue").alias("revenue"),
                    F.count_if("is_first").alias("new_customers"))
               .checkpoint())
    total = _zero(F.col("n"))
    active = _zero(F.col("active"))
    return (history_days(per_day)
            .join(per_day, "day", "left")
            .select("day",
                    total.alias("total_orders"),
                    active.alias("active_orders"),
                    (total - active).alias("completed_orders"),
                    F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
                    _zero(F.col("new_customers")).alias("new_customers"))
            .orderBy("day"))


def repeat_customer_share_by_day(orders: DataFrame) -> DataFrame:
    """Per day with orders from known customers: how many distinct customers
    ordered, how many of them had ordered on an earlier day, and that share.

    Orders are folded per (customer, day) first, so the window that finds a
    customer's first day holds at most one row per day of that customer.
    """
    first_day = F.min("day").over(Window.partitionBy("email"))
    return (_per_customer_day(orders.filter(F.col("email").isNotNull()))
            .select("day", (F.col("day") > first_day).alias("returning"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if("returning").alias("returning_customers"))
            .withColumn("returning_share",
                        F.col("returning_customers") / F.col("customers")))


def new_customers_by_day(orders: DataFrame) -> DataFrame:
    return (first_order_dates(orders)
            .groupBy(F.col("first_order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def approx_daily_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per day by HyperLogLog++; fixed-size state per day."""
    return (orders.filter(F.col("time").isNotNull())
            .groupBy(F.col("time").cast("date").alias("day"))
            .agg(F.approx_count_distinct("email", rsd).cast("double")
                 .alias("customers_estimate")))


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Per customer over all history: orders, revenue, first and last order date.

    The basis of repeat-customer reports.  A hot customer's rows are folded
    map-side by partial aggregation before the shuffle on email.
    """
    return (orders.filter(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("num_orders"),
                 F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
                 F.min("time").cast("date").alias("first_order_date"),
                 F.max("time").cast("date").alias("last_order_date")))


def total_order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias("total_orders"))


def total_revenue(orders: DataFrame) -> DataFrame:
    return orders.agg(F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY_TOTAL)
                      .alias("total_revenue"))


def total_active_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_if(_active()).alias("active_orders"))


def order_totals(orders: DataFrame) -> DataFrame:
    """All-time count, revenue and backlog in one pass."""
    return orders.agg(F.count(F.lit(1)).alias("total_orders"),
                      F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY_TOTAL)
                      .alias("total_revenue"),
                      F.count_if(_active()).alias("active_orders"))


_DAY = '(SELECT max(CAST("time" AS DATE)) FROM food_orders)'
_ON_DAY = f'CAST("time" AS DATE) = {_DAY}'

DAILY_ORDER_COUNT_SQL = f"SELECT count(*) AS total_orders FROM food_orders WHERE {_ON_DAY}"

DAILY_ACTIVE_COUNT_SQL = (
    f"SELECT count(*) AS active_orders FROM food_orders WHERE {_ON_DAY} AND order_completed = 0")

DAILY_COMPLETED_COUNT_SQL = f"""
SELECT count(*) - count(*) FILTER (WHERE order_completed = 0) AS completed_orders
FROM food_orders WHERE {_ON_DAY}
"""

DAILY_REVENUE_SQL = (
    f"SELECT CAST(sum(cost) AS DECIMAL(28,2)) AS revenue FROM food_orders WHERE {_ON_DAY}")

FIRST_ORDER_DATES_SQL = """
SELECT email, min(CAST("time" AS DATE)) AS first_order_date
FROM food_orders WHERE email IS NOT NULL AND "time" IS NOT NULL
GROUP BY email
"""

_NEW_CUSTOMER_COUNT = f"""
SELECT count(*) FROM ({FIRST_ORDER_DATES_SQL}) f WHERE first_order_date = {_DAY}
"""

NEW_CUSTOMERS_SQL = f"SELECT ({_NEW_CUSTOMER_COUNT}) AS new_customers"

DAILY_KPIS_SQL = f"""
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_completed = 0) AS active_orders,
       count(*) - count(*) FILTER (WHERE order_completed = 0) AS completed_orders,
       CAST(sum(cost) AS DECIMAL(28,2)) AS revenue,
       ({_NEW_CUSTOMER_COUNT}) AS new_customers
FROM food_orders WHERE {_ON_DAY}
"""

DAILY_KPIS_BY_DAY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST("time" AS DATE)), max(CAST("time" AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM food_orders
), per_day AS (
  SELECT CAST("time" AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE order_completed = 0) AS active, sum(cost) AS revenue
  FROM food_orders WHERE "time" IS NOT NULL GROUP BY 1
), firsts AS (
  SELECT first_order_date AS day, count(*) AS new_customers
  FROM (SELECT email, min(CAST("time" AS DATE)) AS first_order_date FROM food_orders
        WHERE email IS NOT NULL AND "time" IS NOT NULL GROUP BY email) GROUP BY 1
)
SELECT d.day, coalesce(p.n, 0) AS total_orders, coalesce(p.active, 0) AS active_orders,
       coalesce(p.n, 0) - coalesce(p.active, 0) AS completed_orders,
       CAST(p.revenue AS DECIMAL(28,2)) AS revenue,
       coalesce(f.new_customers, 0) AS new_customers
FROM days d LEFT JOIN per_day p ON p.day = d.day LEFT JOIN firsts f ON f.day = d.day
"""

NEW_CUSTOMERS_BY_DAY_SQL = f"""
SELECT first_order_date AS day, count(*) AS new_customers
FROM ({FIRST_ORDER_DATES_SQL}) GROUP BY 1
"""

CUSTOMER_ORDER_COUNTS_SQL = """
SELECT email, count(*) AS num_orders, CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS revenue,
       min(CAST("time" AS DATE)) AS first_order_date, max(CAST("time" AS DATE)) AS last_order_date
FROM food_orders WHERE email IS NOT NULL GROUP BY email
"""

REPEAT_CUSTOMER_SHARE_BY_DAY_SQL = """
WITH per_customer_day AS (
  SELECT DISTINCT email, CAST("time" AS DATE) AS day FROM food_orders
  WHERE email IS NOT NULL AND "time" IS NOT NULL
), marked AS (
  SELECT day, day > min(day) OVER (PARTITION BY email) AS came_back FROM per_customer_day
)
SELECT day, count(*) AS customers, count(*) FILTER (WHERE came_back) AS returning_customers,
       CAST(count(*) FILTER (WHERE came_back) AS DOUBLE) / count(*) AS returning_share
FROM marked GROUP BY day
"""

TOTAL_ORDER_COUNT_SQL = "SELECT count(*) AS total_orders FROM food_orders"

TOTAL_REVENUE_SQL = (
    "SELECT CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS total_revenue FROM food_orders")

TOTAL_ACTIVE_COUNT_SQL = (
    "SELECT count(*) AS active_orders FROM food_orders WHERE order_completed = 0")
