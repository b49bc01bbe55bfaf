"""Orders passed on once per id, whatever order they arrive in."""

import json

from pyspark.sql import functions as F

from comanda.functions import payloads
from comanda.streaming.monitors import RecentOrders


def confirmed(spark, rows):
    """Messages of the confirmed topic from (id, time)."""
    values = [(i, json.dumps({"id": key, "username": "a", "email": "a@b.example", "food": "pizza",
                              "size": "big", "cost": 15, "time": time, "order_completed": 0}).encode())
              for i, (key, time) in enumerate(rows)]
    return spark.createDataFrame(values, "kafka_offset long, value binary").select(
        F.lit("order_confirmed").alias("topic"), F.lit(0).alias("kafka_partition"), "kafka_offset",
        F.lit("2025-06-01 00:00:00").cast("timestamp").alias("broker_ts"), "value")


def test_late_orders_are_passed_on_and_recent_copies_are_not(spark, tmp_path):
    recent = RecentOrders(f"{tmp_path}/orders")
    recent.table.ensure(spark)
    batches = [[("new", "2025-06-01 10:00:00"), ("new", "2025-06-01 10:00:00")],
               [("late", "2025-05-01 10:00:00"), ("new", "2025-06-01 10:00:00"), ("no time", None)],
               [("later", "2025-05-02 10:00:00"), ("no time", None), ("new", "2025-06-01 10:00:00")],
               [("last", "2025-06-02 10:00:00"), ("new", "2025-06-01 10:00:00")]]
    for number, rows in enumerate(batches):
        recent.process("run", confirmed(spark, rows), number)
        recent.process("run", confirmed(spark, rows), number)  # a retry
    assert sorted(r.id for r in recent.read(spark).collect()) == ["last", "late", "later", "new", "no time"]


def test_a_new_checkpoint_loses_no_orders(spark, tmp_path):
    recent = RecentOrders(f"{tmp_path}/orders")
    recent.table.ensure(spark)
    for run, ids in (("first", "ab"), ("second", "bcd")):
        recent.process(run, confirmed(spark, [(i, "2025-06-01 10:00:00") for i in ids]), 0)
    assert sorted(r.id for r in recent.read(spark).collect()) == ["a", "b", "c", "d"]


def test_only_whole_json_objects_are_payloads(spark):
    texts = {'{"id":"a"}': True, ' {"id":"a}b"} ': True, '{"id":"a","x":{"y":1},"z":2}': True,
             "{'id':'b'}": False, '{"id":"a"} trailing': False, '{"id":"e"}{"id":"f"}': False,
             '{"id":"a"},{"id":"b"}': False, '{"id":"n","cost":NaN}': False, "[]": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", payloads.is_json_object(payloads.parse_confirmed(F.col("text"))).alias("ok"))
    assert {r.text: r.ok for r in found.collect()} == texts
