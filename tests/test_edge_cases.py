"""Semantics that are easy to get wrong, on small rows built here.

All names, addresses and payloads below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from comanda.operators import intervals, metrics, orders, product_mix
from comanda.schema import STORE_SCHEMA


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def money(s):
    return Decimal(s) if s else None


# Made-up orders around a day boundary, with a case variant of one address,
# a null email, food, cost and status, and a null time.
EDGE_ORDERS = [
    ("o01", "ana", "ana@example.com", "pizza", "big", "15.00", "2024-04-02 23:59:59", 0),
    ("o02", "ana", "ana@example.com", "pizza", "small", "10.00", "2024-04-03 00:00:00", 1),
    ("o03", "bo", "bo@example.com", "sandwich", "big", "12.00", "2024-04-03 12:14:59", 0),
    ("o04", "bo", "bo@example.com", "sushi", "medium", "7.35", "2024-04-03 12:15:00", 1),
    ("o05", "bo", "Bo@example.com", "Pizza", "big", "15.00", "2024-04-03 12:15:00", 0),
    ("o06", "cy", None, None, "small", None, "2024-04-03 23:59:59", None),
    ("o07", "di", "di@example.com", "taco", "large", "19.99", "2024-04-04 00:00:00", 0),
    ("o08", "ed", "ed@example.com", "burger", "small", "5.00", None, 0),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, u, e, f, s, money(c), ts(t), st) for i, u, e, f, s, c, t, st in EDGE_ORDERS]
    return spark.createDataFrame(rows, STORE_SCHEMA)


DAY = dt.date(2024, 4, 3)


def test_daily_kpis_on_a_busy_day(edge):
    row = metrics.daily_kpis(edge, DAY).first()
    assert (row.total_orders, row.active_orders, row.completed_orders) == (5, 2, 3)
    assert row.revenue == Decimal("44.35")
    assert row.new_customers == 2


def test_daily_kpis_on_an_empty_day(edge):
    row = metrics.daily_kpis(edge, dt.date(2024, 4, 10)).first()
    assert tuple(row) == (0, 0, 0, None, 0)


def test_single_figures_agree_with_the_kpi_row(edge):
    assert metrics.daily_order_count(edge, DAY).first()[0] == 5
    assert metrics.daily_active_count(edge, DAY).first()[0] == 2
    assert metrics.daily_completed_count(edge, DAY).first()[0] == 3
    assert metrics.daily_revenue(edge, DAY).first()[0] == Decimal("44.35")
    assert metrics.new_customers(edge, DAY).first()[0] == 2
    assert metrics.daily_revenue(edge, dt.date(2024, 4, 10)).first()[0] is None


def test_food_counts_keep_case_and_null(edge):
    got = {r.food: r.num_orders for r in product_mix.orders_by_food(edge).collect()}
    assert got == {"pizza": 2, "Pizza": 1, "burger": 1, "sandwich": 1, "sushi": 1,
                   "taco": 1, None: 1}
    shares = product_mix.food_share(edge).collect()
    assert abs(sum(r.share_pct for r in shares) - 100.0) < 1e-9


def test_quarter_hour_counts(spark, edge):
    got = {r.time_window.strftime("%H:%M"): r.num_orders
           for r in intervals.orders_by_interval(spark, edge, DAY).collect()}
    assert len(got) == 96
    nonzero = {k: v for k, v in got.items() if v}
    assert nonzero == {"00:00": 1, "12:00": 1, "12:15": 2, "23:45": 1}


def test_bucket_orders_keeps_empty_buckets(spark, edge):
    rows = intervals.bucket_orders(spark, edge, DAY).collect()
    assert len([r for r in rows if r.id is None]) == 92
    assert {r.id for r in rows if r.id} == {"o02", "o03", "o04", "o05", "o06"}


def test_all_time_figures(edge):
    assert metrics.total_order_count(edge).first()[0] == 8
    assert metrics.total_revenue(edge).first()[0] == Decimal("84.34")
    assert metrics.total_active_count(edge).first()[0] == 5


def test_total_revenue_is_zero_not_null_when_empty(spark):
    empty = spark.createDataFrame([], STORE_SCHEMA)
    assert metrics.total_revenue(empty).first()[0] == Decimal("0.00")


def test_latest_orders_put_null_times_first_and_break_ties_by_id(edge):
    ids = [r.id for r in orders.latest_orders(edge, 20).collect()]
    assert ids == ["o08", "o07", "o06", "o04", "o05", "o03", "o02", "o01"]


def test_order_board_positions_and_pending_null_status(edge):
    board = orders.order_board(edge, 3).collect()
    assert [(r.position, r.id) for r in board] == [(0, "o08"), (1, "o07"), (2, "o06")]
    assert [r.is_completed for r in board] == [False, False, False]


def test_first_dates_count_case_variants_apart(edge):
    got = {r.email: r.first_order_date for r in metrics.first_order_dates(edge).collect()}
    assert got["bo@example.com"] == DAY and got["Bo@example.com"] == DAY
    assert None not in got and "ed@example.com" not in got


def test_kpis_by_day_cover_every_day_and_sum_new_customers(edge):
    rows = metrics.daily_kpis_by_day(edge).collect()
    assert [r.day for r in rows] == sorted(r.day for r in rows)
    assert [r.day for r in sorted(rows, key=lambda r: r.day)] == [
        dt.date(2024, 4, 2), dt.date(2024, 4, 3), dt.date(2024, 4, 4)]
    assert sum(r.new_customers for r in rows) == metrics.first_order_dates(edge).count()


def test_all_days_intervals_sum_to_timed_orders(edge):
    rows = intervals.orders_by_interval_all_days(edge).collect()
    assert len(rows) == 3 * 96
    assert sum(r.num_orders for r in rows) == 7
