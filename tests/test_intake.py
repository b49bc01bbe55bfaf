"""Order-form validation, pricing and order building.  All submissions are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from comanda.operators import intake, messages
from comanda.schema import PRICE_SCHEMA, REQUEST_SCHEMA

T0 = dt.datetime(2025, 5, 20, 12, 0, 0, 654321)

# Made-up submissions: case variants, an unpriced pair, a one-space name,
# an empty email, a null food, and a re-delivered copy.
REQUESTS = [
    ("r1", "Ada", "ada@example.com", "555-01", "PIZZA", "Big", "Rome", T0),
    ("r2", "Ben", "ben@example.com", "555-02", "sushi", "large", "Milan", T0),
    ("r3", " ", "sp@example.com", "555-03", "pizza", "small", "Rome", T0),
    ("r4", "Cy", "", "555-04", "pizza", "small", "Rome", T0),
    ("r5", "Di", "di@example.com", "555-05", None, "small", "Rome", T0),
    ("r1", "Ada", "ada@example.com", "555-01", "PIZZA", "Big", "Rome", T0),
    ("r6", "Ed", "ed@example.com", "555-06", " pizza ", "big", "Rome", T0),
]
PRICES = [("pizza", "big", Decimal("15.00")), ("pizza", "small", Decimal("10.00")),
          ("sandwich", "big", Decimal("12.00")), ("sandwich", "small", Decimal("8.00"))]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, REQUEST_SCHEMA)


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame(PRICES, PRICE_SCHEMA)


def test_validation(requests):
    got = {r.request_id: (r.is_valid, r.missing_fields)
           for r in intake.validate_requests(requests).collect()}
    assert got == {"r1": (True, 0), "r2": (True, 0), "r3": (True, 0), "r4": (False, 1),
                   "r5": (False, 1), "r6": (True, 0)}


def test_quarantine_names_missing_fields(requests):
    got = {r.request_id: r.missing for r in intake.quarantine_requests(requests).collect()}
    assert got == {"r4": ["email"], "r5": ["food"]}


def test_pricing_ignores_case_but_keeps_it(requests, prices):
    got = {r.request_id: (r.food, r.size, r.cost)
           for r in intake.price_requests(requests, prices).collect()}
    assert got["r1"] == ("PIZZA", "Big", Decimal("15.00"))
    assert got["r2"][2] == Decimal("0.00")
    assert got["r5"][2] == Decimal("0.00")
    assert got["r6"][2] == Decimal("0.00")


def test_built_orders_are_stable_and_uuid_shaped(requests, prices):
    first = {r.request_id: r for r in intake.build_orders(requests, prices).collect()}
    again = {r.request_id: r.id for r in intake.build_orders(requests, prices).collect()}
    assert set(first) == {"r1", "r2", "r3", "r6"}
    assert {k: v.id for k, v in first.items()} == again
    assert len({r.id for r in first.values()}) == 4
    for r in first.values():
        parts = r.id.split("-")
        assert [len(p) for p in parts] == [8, 4, 4, 4, 12] and parts[2][0] == "4"
        assert r.time == T0.replace(microsecond=0) and r.order_completed == 0


def test_intake_messages_decode_back(spark, requests, prices):
    built = {r.request_id: r for r in intake.build_orders(requests, prices).collect()}
    for r in intake.order_intake(requests, prices).collect():
        payload = json.loads(r.value)
        assert r.topic == "order_confirmed"
        o = built[r.request_id]
        assert payload["id"] == o.id and payload["username"] == o.username
        assert Decimal(str(payload["cost"])) == o.cost
        assert payload["time"] == o.time.strftime("%Y-%m-%d %H:%M:%S")
        assert payload["city"] == o.city and payload["order_completed"] == 0


def test_price_list_problems(spark):
    bad = spark.createDataFrame(PRICES + [("Pizza", "BIG", Decimal("16.00")),
                                          ("taco", "big", None)], PRICE_SCHEMA)
    got = {(r.food, r.size): (r.n_rows, r.n_null_price)
           for r in intake.validate_price_list(bad).collect()}
    assert got == {("pizza", "big"): (2, 0), ("taco", "big"): (1, 1)}
    good = spark.createDataFrame(PRICES, PRICE_SCHEMA)
    assert intake.validate_price_list(good).count() == 0


def test_encoded_orders_decode_to_the_stored_columns(spark):
    from comanda.schema import EVENT_SCHEMA, STORE_SCHEMA
    from pyspark.sql import functions as F
    stored = spark.createDataFrame([
        ("a1", "Zoë", "z@example.com", "pizza", "big", Decimal("15.00"),
         dt.datetime(2025, 5, 1, 12, 0, 1), 0),
        ("a2", None, None, None, None, None, None, None),
        ("a3", 'quote " and \\ slash', "q@example.com", "taco", "small", Decimal("12.50"),
         dt.datetime(2025, 5, 2, 0, 0, 0), 1),
    ], STORE_SCHEMA)
    encoded = messages.encode_confirmed_orders(stored).select(
        "topic", F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"), F.col("value").cast("binary").alias("value"))
    decoded = messages.decode_orders(spark.createDataFrame(encoded.rdd, EVENT_SCHEMA))
    assert sorted(decoded.drop("kafka_partition", "kafka_offset").collect()) == sorted(stored.collect())


def test_messages_published_to_a_topic_folder_read_back(spark, requests, prices, scratch):
    from comanda.sources.topics import publish_to_folder

    messages_out = intake.order_intake(requests, prices)
    publish_to_folder(messages_out.select("topic", "value"), f"{scratch}/topics")
    done_orders = spark.createDataFrame([("o1", "a@example.com", 1), ("o2", "b@example.com", 0)],
                                        "id string, email string, order_completed int")
    publish_to_folder(messages.encode_completion_events(done_orders).select("topic", "value"),
                      f"{scratch}/topics")
    back = spark.read.parquet(f"{scratch}/topics")
    assert sorted(r.value for r in back.filter("topic = 'order_confirmed'").collect()) == sorted(
        r.value for r in messages_out.collect())
    done = back.filter("topic = 'order_completed'").collect()
    assert [json.loads(r.value) for r in done] == [{"order_id": "o1", "email_id": "a@example.com"}]
