"""Approximate distinct counts stay within 5% of the exact count."""

import pytest
from pyspark.sql import functions as F

from comanda import jobs
from comanda.operators import metrics
from comanda.sources import tables

from helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_customers_estimate_is_within_five_percent(spark, folder):
    stored = tables.food_orders(spark, data_dir(folder))
    exact = {r.day: r.n for r in stored.filter(F.col("time").isNotNull())
             .groupBy(F.col("time").cast("date").alias("day"))
             .agg(F.count_distinct("email").alias("n")).collect()}
    estimate = {r.day: r.customers_estimate for r in metrics.approx_daily_customers(stored).collect()}
    assert set(estimate) == set(exact)
    for day, n in exact.items():
        assert abs(estimate[day] - n) <= 0.05 * n


def test_recipients_estimate_is_within_five_percent(spark):
    d = data_dir("odd")
    estimate = jobs.approx_unique_recipients(spark, d).first().recipients_estimate
    exact = jobs.running_unique_recipients(spark, d).first().recipients
    assert abs(estimate - exact) <= 0.05 * exact
