"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
import re

import pytest

from comanda import jobs
from comanda.operators import intervals, messages, metrics, orders
from comanda.schema import COMPLETION_SCHEMA, STORE_SCHEMA
from comanda.sources import tables
from comanda.sources.store import StreamedOrderStore
from comanda.streaming.pipeline import OrderPipeline

from helpers import data_dir

DAY = dt.date(2025, 6, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark):
    return tables.food_orders(spark, data_dir("sf0.01"))


def test_day_filter_reaches_the_parquet_scan(stored):
    plan = plan_of(orders.orders_on_day(stored, DAY))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2025-06-01T00:00)" in plan


def test_quarter_hours_need_no_range_join(spark, stored):
    for df in (intervals.orders_by_interval(spark, stored, DAY),
               intervals.bucket_orders(spark, stored, DAY),
               intervals.orders_by_interval_all_days(stored)):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_interval_counts_read_only_the_time_column(spark, stored):
    plan = plan_of(intervals.orders_by_interval(spark, stored, DAY))
    assert "ReadSchema: struct<time:timestamp_ntz>" in plan


def test_kpi_row_scans_the_table_once(stored):
    plan = plan_of(metrics.daily_kpis(stored, DAY))
    assert plan.count("FileScan parquet") == 1


def test_latest_orders_is_a_top_k(stored):
    assert "TakeOrderedAndProject" in plan_of(orders.latest_orders(stored, 20))


@pytest.mark.parametrize("name", ["daily_kpis", "check_constraints", "apply_completions",
                                  "build_orders", "decode_orders", "transaction_feed",
                                  "daily_kpis_by_day", "food_share"])
def test_no_python_in_the_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["check_constraints", "dedupe_confirmed_orders",
                                  "ingest_order_events"])
def test_first_message_per_id_needs_no_window(spark, name):
    # A window would put every message of a hot id into one task.
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def test_history_is_probed_not_shuffled(spark, stored):
    from comanda.operators.keys import drop_known_keys

    batch = stored.limit(50).select("id", "email").persist()
    batch.count()
    plan = plan_of(drop_known_keys(batch, stored, ["id"]))
    history_scan = [line for line in plan.splitlines()
                    if "food_orders.parquet" in line and "ReadSchema: struct<id:string>" in line]
    assert history_scan, plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    batch.unpersist()


def test_order_fields_are_decoded_once(spark):
    decoded = messages.usable_orders(tables.order_events(spark, data_dir("sf0.001")))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert len(re.findall(r"_p#\d+\.email", plan)) == 1


def test_the_board_takes_its_orders_before_their_status(spark):
    plan = jobs.current_order_board(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("GlobalLimit")


def test_versions_move_no_order_twice_and_none_stored_as_completed(spark, scratch):
    base, noon = f"{scratch}/base", dt.datetime(2025, 6, 1, 12)
    spark.createDataFrame([(i, None, None, None, None, None, None, status) for i, status in
                           [("done", 1), ("open", 0), ("unknown", None), ("waits", 0)]],
                          STORE_SCHEMA).write.parquet(base)
    pipeline = OrderPipeline(f"{scratch}/area", StreamedOrderStore(f"{scratch}/orders", base=base))
    pipeline.prepare(spark, f"{scratch}/checkpoint")
    pipeline.completions.write(spark.createDataFrame(
        [(0, n, noon, i, None, "run") for n, i in enumerate(["done", "open", "unknown"])], COMPLETION_SCHEMA), "part")

    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        versions = pipeline.versions(spark)
        plan = plan_of(versions)
        found = {(r.id, r.order_completed, r.valid_from, r.valid_to) for r in versions.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert found == {("done", 1, None, None), ("waits", 0, None, None), ("open", 0, None, noon),
                     ("open", 1, noon, None), ("unknown", None, None, noon), ("unknown", 1, noon, None)}
    assert "Exchange" not in plan[:plan.index("Union")]
    assert "PushedFilters: [EqualNullSafe(order_completed,1)]" in plan[plan.rindex("Exchange"):]
