"""Queries over the whole history, on made-up rows with results written by hand."""

import datetime as dt
import json

from comanda.operators import audit, demand, intake, intervals, metrics
from comanda.schema import EVENT_SCHEMA, REQUEST_SCHEMA, STORE_SCHEMA


def at(hour, minute=0, second=0, day=2):
    return dt.datetime(2025, 6, day, hour, minute, second)


def stored_orders(spark, rows):
    return spark.createDataFrame([(i, "Ann", email, "pizza", "big", None, time, status)
                                  for i, email, time, status in rows], STORE_SCHEMA)


def topics(spark, rows):
    """Messages from (order id, minute, fields), completions where the fields are None."""
    events = []
    for n, (order_id, minute, fields) in enumerate(rows):
        sent = at(10).replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
        if fields is None:
            events.append(("order_completed", 0, n, sent, json.dumps({"order_id": order_id}).encode()))
        else:
            value = {"id": order_id, "username": "Ann", "email": "a@example.com", "food": "pizza",
                     "size": "big", **fields}
            events.append(("order_confirmed", 0, n, sent, json.dumps(value).encode()))
    return spark.createDataFrame(events + events[:1], EVENT_SCHEMA)


def test_open_orders_in_every_quarter_hour(spark):
    events = topics(spark, [("a", 1, {}), ("a", 20, {}), ("b", 2, {}), ("b", 0, None),
                            ("a", 50, None), ("ghost", 70, None)])
    rows = audit.backlog_history(events).orderBy("time_window").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 1, 1), (0, 0, 1), (0, 0, 1), (0, 1, 0)]
    assert audit.backlog_history(events.limit(0)).count() == 0


def test_store_and_topics_compared(spark):
    events = topics(spark, [("new", 1, {}), ("new", 2, {"size": None}), ("fine", 3, {}),
                            ("late", 4, None), ("ghost", 5, None), ("other", 6, {"food": "taco"})])
    stored = stored_orders(spark, [("fine", "a@example.com", None, 0), ("late", "x", None, None),
                                   ("other", "b@example.com", None, 1), ("quiet", "y", None, 0)])
    got = {r.id: tuple(r)[1:] for r in audit.reconcile_order_log(events, stored).collect()}
    assert got == {
        "new": (True, False, False, ["size"]),
        "late": (False, True, False, []),
        "ghost": (False, False, True, []),
        "other": (False, False, False, ["email", "food"]),
    }


def test_customers_who_come_back(spark):
    orders = stored_orders(spark, [
        ("1", "a", at(9, day=2), 0), ("2", "a", at(9, day=3), 0), ("3", "a", at(9, day=16), 0),
        ("4", "b", at(9, day=8), 0), ("5", None, at(9, day=23), 0), ("6", "c", None, 0)])
    got = {(r.cohort_week.day, r.weeks_later): tuple(r)[2:]
           for r in metrics.customer_retention(orders).collect()}
    assert got == {(2, 0): (2, 2, 100.0), (2, 1): (2, 0, 0.0), (2, 2): (2, 1, 50.0),
                   (2, 3): (2, 0, 0.0)}
    assert metrics.customer_retention(orders.limit(0)).count() == 0


def test_forms_sent_twice(spark):
    def form(request_id, time, name="Ann"):
        return (request_id, name, "a@example.com", "555", "pizza", "big", "Rome", time)
    requests = spark.createDataFrame([
        form("a", at(9)), form("b", at(9, 0, 50)), form("c", at(9, 1, 50)), form("d", at(9, 2, 51)),
        form("e", at(9), name="ann"), form("f", at(9), name=""), form("b", at(9, 0, 50))],
        REQUEST_SCHEMA)
    found = intake.double_submits(requests)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("b", "a", "a@example.com"), ("c", "a", "a@example.com")]
    rest = requests.join(found, "request_id", "left_anti")
    assert intake.double_submits(rest.select(*requests.columns)).count() == 0


def test_demand_by_weekday_counts_quiet_days(spark):
    orders = stored_orders(spark, [("1", "a", at(9, 5, day=2), 0), ("2", "a", at(9, 14, day=2), 0),
                                   ("3", "a", at(12, 0, day=9), 0)])
    profile = intervals.weekday_demand_profile(orders)
    assert profile.columns == ["weekday", "time_of_day", "num_days", "num_orders", "avg_orders"]
    got = {(r[0], r[1]): tuple(r[2:]) for r in profile.collect()}
    assert len(got) == 7 * 96
    assert {k: v for k, v in got.items() if v[1]} == {(1, "09:00"): (2, 2, 1.0), (1, "12:00"): (2, 1, 0.5)}
    assert {k[0]: v[0] for k, v in got.items()} == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}


def test_a_food_is_expected_when_it_was_ordered(spark):
    monday = dt.datetime(2025, 6, 2)
    rows = [(str((week, hour, n)), "Ann", "a", " Pizza" if n % 2 else "pizza", "big", None,
             monday + dt.timedelta(weeks=week, hours=hour), 0)
            for week in range(8) for hour in (12, 19) for n in range(6)]
    rows += [("none", "Ann", "a", None, "big", None, monday, 0), ("taco", "Ann", "a", "taco", "big", None, monday, 0)]
    orders = spark.createDataFrame(rows, STORE_SCHEMA)
    forecast = demand.forecast_demand(orders)
    found = {(r.food, r.time_window): r.expected_orders for r in forecast.collect()}
    assert len(found) == 2 * 168 and min(found.values()) >= 0
    assert {food for food, _ in found} == {"pizza", "taco"}
    busy = {hour: n for (food, hour), n in found.items() if food == "pizza" and n > 1}
    # The last orders came on Monday, 21 July.
    assert busy.keys() == {dt.datetime(2025, 7, 28, 12), dt.datetime(2025, 7, 28, 19)}
    assert all(5.5 < n <= 6 for n in busy.values())
    assert demand.forecast_demand(orders.limit(0)).count() == 0


def test_quiet_hours_count_as_outage_only_where_orders_were_due(spark):
    def history(weeks):
        return stored_orders(spark, [
            (f"{week} {quarter}", "a", at(8) + dt.timedelta(weeks=week, minutes=15 * quarter), 0)
            for week, quarters in enumerate(weeks) for quarter in quarters])

    found = demand.order_outages(history([range(16), range(16), [0, 1, 2, 15], range(16)]))
    assert [tuple(r) for r in found.collect()] == [(at(8, 45, day=16), at(11, 45, day=16), 9.0)]
    assert demand.order_outages(history([range(4)] * 3)).count() == 0
