"""One entry point per query: ``name(spark, tables_dir, ...) -> DataFrame``.

``tables_dir`` is the folder holding ``food_orders``, ``order_events``,
``order_requests`` and ``menu_prices`` as ``<name>.parquet``.  Queries over a
day take ``day``; left out, it is the date of the newest stored order, the
store's "today".  Jobs that write (stores, quarantines, outboxes, dashboard
tables, streaming checkpoints) do so in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.

Streaming jobs read ``order_events`` as a file stream from its first message
and run with an ``availableNow`` trigger: every message available is
processed in micro-batches of at most ``FILES_PER_TRIGGER`` files, then the
query stops.  Against Kafka, the same pipelines take
``sources.topics.kafka_event_stream`` and a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators import (
    audit, customers, demand, intake, intervals, lifecycle, messages, metrics, notices, orders, product_mix,
    sales_cube as cube,
)
from comanda.plans import dashboard
from comanda.plans.intake import append_built_orders, quarantine_invalid_requests, run_order_intake
from comanda.schema import COMPLETED_TOPIC, CONFIRMED_TOPIC, MESSAGE_KEY, QUARANTINE_SCHEMA
from comanda.sources import tables
from comanda.sources.outputs import KeyedTable
from comanda.sources.store import OrderStore, StreamedOrderStore
from comanda.sources.workspace import new_area
from comanda.streaming import monitors
from comanda.streaming.order_log import OrderLog
from comanda.streaming.live_figures import LiveFigures
from comanda.streaming.pipeline import OrderPipeline
from comanda.streaming.runner import (
    rocksdb_state, run_to_end, run_with_follower, start_append, start_complete,
)


# Files of the topic dump read per micro-batch, which bounds the size of a batch.
FILES_PER_TRIGGER = 64


def _event_stream(spark, tables_dir):
    return tables.order_event_stream(spark, tables_dir, FILES_PER_TRIGGER)


def _orders(spark, tables_dir):
    return tables.food_orders(spark, tables_dir)


def _events(spark, tables_dir):
    return tables.order_events(spark, tables_dir)


def _day(stored: DataFrame, day: dt.date | None) -> dt.date:
    """The day asked for, or the newest with orders; of an empty store, any day is as empty."""
    return day or orders.latest_order_day(stored) or dt.date(1970, 1, 1)


# Stored orders: filters, board and projections.

def scan_order_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir)


def orders_on_day(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return orders.orders_on_day(stored, _day(stored, day))


def active_orders(spark, tables_dir):
    return orders.active_orders(_orders(spark, tables_dir))


def latest_orders(spark, tables_dir, n=orders.BOARD_SIZE):
    return orders.latest_orders(_orders(spark, tables_dir), n)


def order_board(spark, tables_dir, n=orders.BOARD_SIZE):
    return orders.order_board(_orders(spark, tables_dir), n)


def transaction_feed(spark, tables_dir):
    return notices.transaction_feed(_orders(spark, tables_dir))


def billing_records(spark, tables_dir):
    return notices.billing_records(_orders(spark, tables_dir))


def confirmation_notices(spark, tables_dir):
    return notices.confirmation_notices(_orders(spark, tables_dir))


def encode_confirmed_orders(spark, tables_dir):
    return messages.encode_confirmed_orders(_orders(spark, tables_dir))


def encode_completion_events(spark, tables_dir):
    return messages.encode_completion_events(_orders(spark, tables_dir))


# Metrics.

def daily_order_count(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return metrics.daily_order_count(stored, _day(stored, day))


def daily_active_count(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return metrics.daily_active_count(stored, _day(stored, day))


def daily_completed_count(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return metrics.daily_completed_count(stored, _day(stored, day))


def daily_revenue(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return metrics.daily_revenue(stored, _day(stored, day))


def first_order_dates(spark, tables_dir):
    return metrics.first_order_dates(_orders(spark, tables_dir))


def new_customers(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return metrics.new_customers(stored, _day(stored, day))


def daily_kpis(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return metrics.daily_kpis(stored, _day(stored, day))


def daily_kpis_by_day(spark, tables_dir):
    return metrics.daily_kpis_by_day(_orders(spark, tables_dir))


def repeat_customer_share_by_day(spark, tables_dir):
    return metrics.repeat_customer_share_by_day(_orders(spark, tables_dir))


def new_customers_by_day(spark, tables_dir):
    return metrics.new_customers_by_day(_orders(spark, tables_dir))


def approx_daily_customers(spark, tables_dir):
    return metrics.approx_daily_customers(_orders(spark, tables_dir))


def total_order_count(spark, tables_dir):
    return metrics.total_order_count(_orders(spark, tables_dir))


def total_revenue(spark, tables_dir):
    return metrics.total_revenue(_orders(spark, tables_dir))


def total_active_count(spark, tables_dir):
    return metrics.total_active_count(_orders(spark, tables_dir))


def orders_by_food(spark, tables_dir):
    return product_mix.orders_by_food(_orders(spark, tables_dir))


def orders_by_food_and_size(spark, tables_dir):
    return product_mix.orders_by_food_and_size(_orders(spark, tables_dir))


def customer_order_counts(spark, tables_dir):
    return metrics.customer_order_counts(_orders(spark, tables_dir))


def food_share(spark, tables_dir):
    return product_mix.food_share(_orders(spark, tables_dir))


def bucket_orders(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return intervals.bucket_orders(spark, stored, _day(stored, day))


def orders_by_interval(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return intervals.orders_by_interval(spark, stored, _day(stored, day))


def orders_by_interval_all_days(spark, tables_dir):
    return intervals.orders_by_interval_all_days(_orders(spark, tables_dir))


def hourly_revenue_by_day(spark, tables_dir):
    return intervals.hourly_revenue_by_day(_orders(spark, tables_dir))


def weekday_demand_profile(spark, tables_dir):
    return intervals.weekday_demand_profile(_orders(spark, tables_dir))


def order_outages(spark, tables_dir, min_expected=5):
    return demand.order_outages(_orders(spark, tables_dir), min_expected)


def forecast_demand(spark, tables_dir):
    return demand.forecast_demand(_orders(spark, tables_dir))


def customer_directory(spark, tables_dir):
    return customers.customer_directory(_orders(spark, tables_dir), _events(spark, tables_dir),
                                        tables.order_requests(spark, tables_dir))


def customer_retention(spark, tables_dir):
    return metrics.customer_retention(_orders(spark, tables_dir))


def refresh_dashboard(spark, tables_dir, day=None):
    stored = _orders(spark, tables_dir)
    return dashboard.refresh_dashboard(spark, stored, _day(stored, day),
                                       new_area(spark, "dashboard"))


# Messages.

def route_events(spark, tables_dir, topic=CONFIRMED_TOPIC):
    return messages.route_events(_events(spark, tables_dir), topic)


def decode_orders(spark, tables_dir):
    return messages.decode_orders(_events(spark, tables_dir))


def decode_completions(spark, tables_dir):
    return messages.decode_completions(_events(spark, tables_dir))


def dedupe_confirmed_orders(spark, tables_dir):
    return messages.dedupe_confirmed_orders(_events(spark, tables_dir))


def check_constraints(spark, tables_dir):
    return messages.check_constraints(_events(spark, tables_dir), _orders(spark, tables_dir))


def quarantine_order_events(spark, tables_dir):
    table = KeyedTable(f"{new_area(spark, 'quarantine')}/events", QUARANTINE_SCHEMA, MESSAGE_KEY)
    table.ensure(spark)
    table.append_once(spark, messages.quarantine_messages(_events(spark, tables_dir)))
    return table.read(spark)


def completion_notices(spark, tables_dir):
    return notices.completion_notices(_events(spark, tables_dir))


def apply_completions(spark, tables_dir):
    return lifecycle.apply_completions(_orders(spark, tables_dir),
                                       lifecycle.completed_ids(_events(spark, tables_dir)))


def sales_cube(spark, tables_dir):
    return cube.sales_cube(cube.confirmed_sales(_events(spark, tables_dir)))


def completion_latency(spark, tables_dir):
    return lifecycle.completion_latency(_events(spark, tables_dir))


def price_mismatches(spark, tables_dir):
    """Orders on the confirmed topic (first message per id) charged off the price list."""
    return intake.price_mismatches(messages.dedupe_confirmed_orders(_events(spark, tables_dir)),
                                   tables.menu_prices(spark, tables_dir))


def backlog_history(spark, tables_dir):
    return audit.backlog_history(_events(spark, tables_dir))


def reconcile_order_log(spark, tables_dir):
    return audit.reconcile_order_log(_events(spark, tables_dir), _orders(spark, tables_dir))


def backlog_after_completions(spark, tables_dir):
    return lifecycle.backlog(apply_completions(spark, tables_dir))


def completion_updates(spark, tables_dir):
    """The status delta, written beside the store; ``lifecycle.merge_status_updates``
    merges it by id when the orders are read, so unchanged orders are not rewritten."""
    path = f"{new_area(spark, 'completion_updates')}/delta"
    done = lifecycle.completed_ids(_events(spark, tables_dir))
    lifecycle.completion_updates(_orders(spark, tables_dir), done).write.parquet(path)
    return spark.read.parquet(path)


# Order-form intake.

def validate_requests(spark, tables_dir):
    return intake.validate_requests(tables.order_requests(spark, tables_dir))


def quarantine_requests(spark, tables_dir):
    return quarantine_invalid_requests(spark, tables.order_requests(spark, tables_dir),
                                       f"{new_area(spark, 'quarantine')}/requests")


def double_submits(spark, tables_dir):
    return intake.double_submits(tables.order_requests(spark, tables_dir))


def price_requests(spark, tables_dir):
    return intake.price_requests(tables.order_requests(spark, tables_dir),
                                 tables.menu_prices(spark, tables_dir))


def build_orders(spark, tables_dir):
    return intake.build_orders(tables.order_requests(spark, tables_dir),
                               tables.menu_prices(spark, tables_dir))


def validate_price_list(spark, tables_dir):
    return intake.validate_price_list(tables.menu_prices(spark, tables_dir))


def order_intake(spark, tables_dir):
    area = new_area(spark, "order_intake")
    return run_order_intake(spark, tables.order_requests(spark, tables_dir),
                            tables.menu_prices(spark, tables_dir),
                            f"{area}/quarantine", f"{area}/topics/{CONFIRMED_TOPIC}")


# Stores.

def create_order_store(spark, tables_dir, reset=False):
    """The orders table registered in the catalog, or with ``reset`` an empty one."""
    area = new_area(spark, "store")
    store = OrderStore(tables.table_path(tables_dir, "food_orders"),
                       f"shop.orders_{area.rsplit('-', 1)[1]}")
    return store.reset(spark, f"{area}/orders") if reset else store.create(spark)


def append_orders_to_store(spark, tables_dir):
    store = OrderStore(f"{new_area(spark, 'append')}/orders",
                       base=tables.table_path(tables_dir, "food_orders"))
    store.create(spark)
    built = intake.build_orders(tables.order_requests(spark, tables_dir),
                                tables.menu_prices(spark, tables_dir))
    return append_built_orders(spark, store, built)


# Streaming: the order pipeline over both topics.

def _run_pipeline(spark, tables_dir, job, topics=(CONFIRMED_TOPIC, COMPLETED_TOPIC),
                  figures=False, day=None) -> OrderPipeline:
    area = new_area(spark, job)
    store = StreamedOrderStore(f"{area}/orders", base=tables.table_path(tables_dir, "food_orders"))
    pipeline = OrderPipeline(area, store, LiveFigures(f"{area}/figures", day) if figures else None)
    events = _event_stream(spark, tables_dir).filter(F.col("topic").isin(*topics))
    run_to_end(pipeline.start(spark, events, f"{area}/checkpoint"))
    return pipeline


def ingest_order_events(spark, tables_dir):
    return _run_pipeline(spark, tables_dir, "ingest", (CONFIRMED_TOPIC,)).orders(spark)


def complete_orders(spark, tables_dir):
    return _run_pipeline(spark, tables_dir, "complete").current_orders(spark)


def current_order_board(spark, tables_dir, n=orders.BOARD_SIZE):
    """The order board after the stream; completions never change which orders are on it."""
    pipeline = _run_pipeline(spark, tables_dir, "board")
    newest = orders.latest_orders(pipeline.orders(spark), n)
    return orders.order_board(lifecycle.apply_completions(newest, pipeline.completed_ids(spark)), n)


def order_versions(spark, tables_dir):
    """Every state of each order, with the time in which it held."""
    return _run_pipeline(spark, tables_dir, "versions").versions(spark)


def running_backlog(spark, tables_dir):
    """Active orders after each micro-batch; the latest figure is returned."""
    return _run_pipeline(spark, tables_dir, "backlog", figures=True).figures.backlog(spark)


def legacy_order_monitor(spark, tables_dir):
    """All-time count, revenue and backlog after each micro-batch of both topics."""
    return _run_pipeline(spark, tables_dir, "monitor", figures=True).figures.totals(spark)


def live_dashboard(spark, tables_dir, day=None):
    """The dashboard's KPI row, food counts and quarter-hour counts for ``day``,
    renewed after each micro-batch; the latest KPI row is returned."""
    day = _day(_orders(spark, tables_dir), day)
    pipeline = _run_pipeline(spark, tables_dir, "live_dashboard", figures=True, day=day)
    return pipeline.figures.kpi_row(spark)


def notify_customers(spark, tables_dir):
    """The outbox of customer notices, to which every micro-batch adds."""
    return _run_pipeline(spark, tables_dir, "notify").notices(spark)


# Streaming: the confirmed topic on its own.

def _confirmed_stream(spark, tables_dir):
    return messages.route_events(_event_stream(spark, tables_dir), CONFIRMED_TOPIC)


def read_order_events(spark, tables_dir):
    area = new_area(spark, "read_events")
    run_to_end(start_append(messages.read_confirmed_payloads(_confirmed_stream(spark, tables_dir)),
                            f"{area}/payloads", f"{area}/checkpoint"))
    return spark.read.parquet(f"{area}/payloads")


def merge_events(spark, tables_dir):
    area = new_area(spark, "merge_events")
    run_to_end(start_append(messages.merge_events(_event_stream(spark, tables_dir)),
                            f"{area}/merged", f"{area}/checkpoint"))
    return spark.read.parquet(f"{area}/merged")


def _aggregate_log(spark, tables_dir, job, aggregate):
    """Keep figures of the order log while it is written."""
    area = new_area(spark, job)
    log = OrderLog(f"{area}/order_log")
    writing = log.start(spark, _confirmed_stream(spark, tables_dir), f"{area}/log_checkpoint")
    figures = start_complete(aggregate(log.stream(spark)), f"{area}/result", f"{area}/checkpoint",
                             {"processingTime": "0 seconds"})
    run_with_follower(writing, figures)
    return spark.read.parquet(f"{area}/result")


def running_totals(spark, tables_dir):
    return _aggregate_log(spark, tables_dir, "running_totals", monitors.running_totals)


def stream_orders_by_food(spark, tables_dir):
    return _aggregate_log(spark, tables_dir, "stream_food", monitors.stream_orders_by_food)


def stream_orders_by_interval(spark, tables_dir):
    return _aggregate_log(spark, tables_dir, "stream_interval", monitors.stream_orders_by_interval)


def _aggregate_topic(spark, tables_dir, job, aggregate):
    area = new_area(spark, job)
    with rocksdb_state(spark):
        query = start_complete(aggregate(_confirmed_stream(spark, tables_dir)),
                               f"{area}/result", f"{area}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{area}/result")


def running_unique_recipients(spark, tables_dir):
    return _aggregate_topic(spark, tables_dir, "recipients", monitors.running_unique_recipients)


def approx_unique_recipients(spark, tables_dir):
    return _aggregate_topic(spark, tables_dir, "approx_recipients",
                            monitors.approx_unique_recipients)


def dedupe_orders_within_watermark(spark, tables_dir):
    area = new_area(spark, "watermark_dedupe")
    recent = monitors.RecentOrders(f"{area}/orders")
    run_to_end(recent.start(spark, _confirmed_stream(spark, tables_dir), f"{area}/checkpoint"))
    return recent.read(spark)
