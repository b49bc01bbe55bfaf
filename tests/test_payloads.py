"""Decoding rules for confirmed and completion payloads.

Every payload below is made up for the test, including the broken ones.
"""

import datetime as dt
from decimal import Decimal

import pytest

from comanda.operators import messages
from comanda.schema import EVENT_SCHEMA

T0 = dt.datetime(2025, 6, 1, 10, 0, tzinfo=dt.timezone.utc)

CONFIRMED = [
    '{"id": "a", "username": "Ann", "cost": 12.5, "time": "2025-06-01 12:00:00", "order_completed": 0}',
    '{"id": 12, "username": "numeric id"}',
    '{"id": "b", "cost": "12", "order_completed": "1", "time": 1700000000}',
    '{"id": "c", "cost": 1e2, "order_completed": 1.0, "time": "2025-06-01T12:00:00.5"}',
    '{"id": "d", "user": "Old", "email": 7, "cost": null, "time": "2025-06-01T12:00:00+02:00"}',
    '{"id": "e", "order_completed": 99999999999, "time": "2025-02-30 10:00:00"}',
    '{"id": "f", "id": "g", "extra": {"nested": [1, 2]}}',
    '{"id": ""}',
    '{"id": "h", "username": null, "user": "Fallback", "time": "2025-06-01 12:00"}',
    '{bad', '{}', 'null', '[]', '', None, '"text"', '{"id": "i", "username": "x", "em',
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [("order_confirmed", 0, i, T0, None if p is None else p.encode())
            for i, p in enumerate(CONFIRMED)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    return {r.kafka_offset: r for r in messages.decode_orders(events).collect()}


def test_only_objects_with_a_string_id_decode(decoded):
    assert sorted(r.id for r in decoded.values()) == ["a", "b", "c", "d", "e", "g", "h"]


def test_values_are_typed_by_their_json_type(decoded):
    a, b, c, d, e, h = (decoded[i] for i in (0, 2, 3, 4, 5, 8))
    assert (a.cost, a.order_completed, a.time) == (Decimal("12.50"), 0,
                                                    dt.datetime(2025, 6, 1, 12, 0))
    assert (b.cost, b.order_completed, b.time) == (None, None, None)
    assert (c.cost, c.order_completed) == (Decimal("100.00"), None)
    assert c.time == dt.datetime(2025, 6, 1, 12, 0, 0, 500000)
    assert (d.username, d.email, d.cost, d.time) == ("Old", "7", None, None)
    assert (e.order_completed, e.time) == (None, None)
    assert (h.username, h.time) == ("Fallback", None)


def test_broken_payloads_are_quarantined_not_raised(spark):
    rows = [("order_confirmed", 0, i, T0, None if p is None else p.encode())
            for i, p in enumerate(CONFIRMED)]
    rows += [("order_completed", 0, 100, T0, b'{"order_id": 5, "email_id": "x"}'),
             ("order_completed", 0, 101, T0, b'{"order_id": "z", "email_id": null}')]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    bad = {(r.topic, r.kafka_offset) for r in messages.quarantine_messages(events).collect()}
    assert bad == {("order_confirmed", i) for i in (1, 7, 9, 10, 11, 12, 13, 14, 15, 16)} | {
        ("order_completed", 100)}
    done = messages.decode_completions(events).collect()
    assert [(r.order_id, r.email_id) for r in done] == [("z", None)]
