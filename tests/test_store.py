"""The orders store and keyed tables: creation, reset and idempotent appends."""

import datetime as dt
from decimal import Decimal

from comanda.operators import lifecycle
from comanda.schema import STORE_SCHEMA
from comanda.sources import tables
from comanda.sources.store import OrderStore

from helpers import data_dir

# Made-up orders for the store tests.
ROWS = [
    ("a", "Ann", "ann@example.com", "pizza", "big", Decimal("15.00"), dt.datetime(2025, 6, 1, 8), 0),
    ("b", "Bob", "bob@example.com", "taco", "small", None, None, None),
]


def test_create_is_idempotent_and_keeps_an_existing_store(spark, scratch):
    store = OrderStore(f"{scratch}/orders", table="shop_test.orders_a")
    assert not store.exists(spark)
    assert store.create(spark).count() == 0
    assert store.scan(spark).schema == STORE_SCHEMA
    store.restore(spark.createDataFrame(ROWS, STORE_SCHEMA))
    assert store.create(spark).count() == 2
    assert store.create(spark).count() == 2
    assert spark.table("shop_test.orders_a").count() == 2


def test_reset_recreates_the_store_empty_with_its_columns(spark, scratch):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS shop_test")
    spark.sql(f"CREATE TABLE shop_test.orders_r (a INT) USING parquet LOCATION '{scratch}/old'")
    store = OrderStore(f"{scratch}/old", table="shop_test.orders_r")
    assert store.reset(spark, f"{scratch}/new").count() == 0
    assert spark.table("shop_test.orders_r").schema == STORE_SCHEMA


def test_orders_read_in_place_are_never_written(spark, scratch):
    base = OrderStore(f"{scratch}/base")
    df = spark.createDataFrame(ROWS, STORE_SCHEMA)
    base.restore(df.where("id = 'a'"))
    store = OrderStore(f"{scratch}/orders", base=base.location)
    store.create(spark)
    for _ in range(2):
        store.append_new(spark, df)
        assert sorted(r.id for r in store.scan(spark).collect()) == ["a", "b"]
    assert [r.id for r in base.scan(spark).collect()] == ["a"]


def test_append_new_skips_stored_ids_and_reruns(spark, scratch):
    store = OrderStore(f"{scratch}/orders")
    store.create(spark)
    df = spark.createDataFrame(ROWS, STORE_SCHEMA)
    store.append_new(spark, df)
    store.append_new(spark, df)
    assert sorted(r.id for r in store.scan(spark).collect()) == ["a", "b"]


def test_merging_the_status_delta_equals_applying_completions(spark):
    d = data_dir("odd")
    stored = tables.food_orders(spark, d)
    done = lifecycle.completed_ids(tables.order_events(spark, d))
    delta = lifecycle.completion_updates(stored, done)
    merged = lifecycle.merge_status_updates(stored, delta)
    applied = lifecycle.apply_completions(stored, done)
    assert sorted(merged.collect()) == sorted(applied.collect())
    twice = lifecycle.merge_status_updates(merged, delta)
    assert sorted(twice.collect()) == sorted(applied.collect())
    again = lifecycle.apply_completions(applied, done)
    assert sorted(again.collect()) == sorted(applied.collect())


def test_a_table_name_bound_elsewhere_is_refused(spark, scratch):
    import pytest

    OrderStore(f"{scratch}/first", table="shop_test.orders_b").create(spark)
    with pytest.raises(ValueError):
        OrderStore(f"{scratch}/second", table="shop_test.orders_b").create(spark)
