"""The shop dashboard: KPI row, all-time food counts and quarter-hour counts.

All three tables come from one DataFrame over the orders.  A file-based
DataFrame keeps the file listing it was planned with, so the three results
describe the same snapshot of an append-only store and agree with each
other: the buckets sum to the KPI row's total, and the food counts to the
number of orders in that snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from comanda.operators.intervals import orders_by_interval
from comanda.operators.metrics import daily_kpis
from comanda.operators.product_mix import orders_by_food
from comanda.sources.outputs import rewrite


def dashboard_tables(spark: SparkSession, orders: DataFrame,
                     day: dt.date) -> dict[str, DataFrame]:
    return {
        "kpis": daily_kpis(orders, day),
        "food_counts": orders_by_food(orders),
        "buckets": orders_by_interval(spark, orders, day),
    }


def refresh_dashboard(spark: SparkSession, orders: DataFrame, day: dt.date,
                      out_dir: str) -> DataFrame:
    """Write the three dashboard tables under ``out_dir``; return the KPI row."""
    for name, table in dashboard_tables(spark, orders, day).items():
        rewrite(table, f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/kpis")


def _refresh_sql() -> str:
    from comanda.operators.metrics import DAILY_KPIS_SQL
    return DAILY_KPIS_SQL


# The KPI row the refresh returns is the daily KPI row of the snapshot.
REFRESH_DASHBOARD_SQL = _refresh_sql()
