"""Streaming jobs equal their batch meaning, also across restarts and replays.

The topic dump is split into several files so that a file stream reads it in
several micro-batches; made-up messages cover the cases the dump may lack.
"""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comanda.operators import lifecycle, messages
from comanda.schema import EVENT_SCHEMA
from comanda.sources import tables
from comanda.sources.store import StreamedOrderStore
from comanda.streaming import monitors
from comanda.streaming.order_log import OrderLog
from comanda.streaming.order_states import order_states
from comanda.streaming.pipeline import OrderPipeline
from comanda.streaming.runner import run_to_end, run_with_follower, start_complete

from helpers import data_dir


def split_dump(src: str, folder: str, parts: int, only_first: int | None = None):
    """Write the dump's rows, in the order received, as ``parts`` files."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(src)
    size = math.ceil(t.num_rows / parts)
    for k in range(parts if only_first is None else only_first):
        path = os.path.join(folder, f"batch-{k:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(t.slice(k * size, size), path)
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def event_stream(spark, folder):
    return tables.stream_table(spark, folder, EVENT_SCHEMA, max_files_per_trigger=1)


def store_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def base(spark):
    d = data_dir("sf0.001")
    return d, tables.food_orders(spark, d), tables.order_events(spark, d)


def new_pipeline(spark, area, stored, figures=None):
    store = StreamedOrderStore(f"{area}/orders")
    store.restore(stored)
    return OrderPipeline(area, store, figures)


def run_batch(p, spark, events, checkpoint, batch_id=0):
    """A micro-batch as a new query runs it; run again, it has the same time."""
    run = p.prepare(spark, checkpoint)
    at = F.timestamp_seconds(F.lit(4_000_000_000 + batch_id))
    p.keep_messages(run, events, batch_id)
    p.keep_orders(run, order_states(events, at), batch_id)


def test_pipeline_in_batches_equals_batch_result(spark, base, scratch):
    d, stored, events = base
    split_dump(f"{d}/order_events.parquet", f"{scratch}/topic", parts=5)
    p = new_pipeline(spark, f"{scratch}/area", stored)
    run_to_end(p.start(spark, event_stream(spark, f"{scratch}/topic"), f"{scratch}/ck"))

    ingested = messages.ingest_orders(stored, events)
    assert store_rows(p.orders(spark)) == store_rows(ingested)
    expected = lifecycle.apply_completions(ingested, lifecycle.completed_ids(events))
    assert store_rows(p.current_orders(spark)) == store_rows(expected)
    bad = messages.quarantine_messages(events).select("topic", "kafka_partition", "kafka_offset")
    assert store_rows(p.quarantine(spark).select(*bad.columns)) == store_rows(bad)
    n_new = ingested.count() - stored.count()
    n_done = messages.decode_completions(messages.distinct_messages(events)).count()
    assert p.notices(spark).count() == n_new + n_done


def test_restart_and_replay_add_nothing_twice(spark, base, scratch):
    d, stored, events = base
    topic = f"{scratch}/topic"
    split_dump(f"{d}/order_events.parquet", topic, parts=6, only_first=2)
    p = new_pipeline(spark, f"{scratch}/area", stored)
    run_to_end(p.start(spark, event_stream(spark, topic), f"{scratch}/ck"))
    first_part = p.orders(spark).count()
    split_dump(f"{d}/order_events.parquet", topic, parts=6)
    run_to_end(p.start(spark, event_stream(spark, topic), f"{scratch}/ck"))
    after_restart = store_rows(p.orders(spark))
    quarantined = p.quarantine(spark).count()
    outbox = p.notices(spark).count()
    versions = sorted(map(repr, p.versions(spark).collect()))
    current = p.versions(spark).where("valid_to is null").drop("valid_from", "valid_to")
    assert store_rows(current) == store_rows(p.current_orders(spark))
    assert stored.count() <= first_part <= len(after_restart)
    assert after_restart == store_rows(messages.ingest_orders(stored, events))

    run_to_end(p.start(spark, event_stream(spark, topic), f"{scratch}/replay"))
    assert store_rows(p.orders(spark)) == after_restart
    assert p.quarantine(spark).count() == quarantined
    assert p.notices(spark).count() == outbox
    assert sorted(map(repr, p.versions(spark).collect())) == versions
    ids = p.orders(spark).groupBy("id").count().filter("count > 1")
    assert ids.count() == 0


def test_a_retried_batch_changes_nothing(spark, base, scratch):
    _, stored, events = base
    p = new_pipeline(spark, f"{scratch}/area", stored)
    run_batch(p, spark, events, f"{scratch}/ck")
    once = (store_rows(p.orders(spark)), p.quarantine(spark).count(),
            p.notices(spark).count(), p.completions.read(spark).count())
    run_batch(p, spark, events, f"{scratch}/ck")
    twice = (store_rows(p.orders(spark)), p.quarantine(spark).count(),
             p.notices(spark).count(), p.completions.read(spark).count())
    assert once == twice


def test_order_log_aggregates_equal_batch(spark, base, scratch):
    d, _, events = base
    split_dump(f"{d}/order_events.parquet", f"{scratch}/topic", parts=4)
    confirmed = messages.route_events(event_stream(spark, f"{scratch}/topic"), "order_confirmed")
    log = OrderLog(f"{scratch}/log")
    run_to_end(log.start(spark, confirmed, f"{scratch}/log_ck"))
    firsts = messages.dedupe_confirmed_orders(events)
    assert store_rows(log.orders(spark).select(*firsts.columns)) == store_rows(firsts)

    run_to_end(start_complete(monitors.running_totals(log.stream(spark)), f"{scratch}/totals",
                              f"{scratch}/totals_ck"))
    row = spark.read.parquet(f"{scratch}/totals").first()
    want = firsts.agg(F.count(F.lit(1)), F.sum("cost")).first()
    assert (row.total_orders, row.total_revenue) == (want[0], want[1])


def test_unique_recipients_survive_a_restart(spark, base, scratch):
    d, _, events = base
    topic = f"{scratch}/topic"
    split_dump(f"{d}/order_events.parquet", topic, parts=4, only_first=2)

    def run():
        stream = messages.route_events(event_stream(spark, topic), "order_confirmed")
        run_to_end(start_complete(monitors.running_unique_recipients(stream),
                                  f"{scratch}/out", f"{scratch}/ck"))
        return spark.read.parquet(f"{scratch}/out").first().recipients

    run()
    split_dump(f"{d}/order_events.parquet", topic, parts=4)
    exact = (messages.classify_confirmed(events)
             .filter("has_id and length(email) > 0").select("email").distinct().count())
    assert run() == exact

    approx_stream = messages.route_events(event_stream(spark, topic), "order_confirmed")
    run_to_end(start_complete(monitors.approx_unique_recipients(approx_stream),
                              f"{scratch}/approx", f"{scratch}/approx_ck"))
    estimate = spark.read.parquet(f"{scratch}/approx").first().recipients_estimate
    assert abs(estimate - exact) <= 0.05 * exact


# Made-up messages for cases a dump may not hold.
T0 = dt.datetime(2025, 6, 1, 10, 0, 0, tzinfo=dt.timezone.utc)


def order_payload(oid, **extra):
    body = {"id": oid, "username": "Ann", "email": "ann@example.com", "phone_number": "555",
            "food": "pizza", "size": "big", "cost": 15, "city": "Rome",
            "time": "2025-06-01 12:00:00", "order_completed": 0}
    body.update(extra)
    return json.dumps(body).encode()


def write_batch(spark, folder, k, rows):
    df = spark.createDataFrame(
        [(topic, 0, off, T0 + dt.timedelta(seconds=off), value) for topic, off, value in rows],
        EVENT_SCHEMA)
    path = f"{folder}/batch-{k:03d}"
    df.coalesce(1).write.parquet(path)
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(f"{path}/{part}", f"{folder}/batch-{k:03d}.parquet")
    os.utime(f"{folder}/batch-{k:03d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))


def test_made_up_stream_cases(spark, scratch):
    from comanda.schema import STORE_SCHEMA
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    long_name = "x" * 256
    write_batch(spark, topic, 0, [
        ("order_completed", 1, json.dumps({"order_id": "late", "email_id": "B@EXAMPLE.COM"}).encode()),
        ("order_confirmed", 2, order_payload("dup")),
        ("order_confirmed", 3, b"{bad"),
        ("order_confirmed", 4, b"{}"),
        ("order_confirmed", 5, b""),
        ("order_confirmed", 6, None),
        ("order_confirmed", 7, order_payload("long", username=long_name)),
        ("order_confirmed", 8, json.dumps({"id": "legacy", "user": "Old", "email": "o@example.com",
                                           "food": "taco", "size": "small", "cost": 12.5,
                                           "time": "2025-05-01T09:30:00.250000"}).encode()),
    ])
    write_batch(spark, topic, 1, [
        ("order_confirmed", 9, order_payload("late", time="2025-05-28 08:00:00")),
        ("order_confirmed", 10, order_payload("dup", cost=99)),
        ("order_completed", 11, json.dumps({"order_id": "dup", "email_id": "a@example.com"}).encode()),
        ("order_completed", 12, json.dumps({"order_id": "dup", "email_id": "a@example.com"}).encode()),
        ("order_completed", 13, json.dumps({"order_id": "ghost", "email_id": "g@example.com"}).encode()),
    ])
    p = new_pipeline(spark, f"{scratch}/area", spark.createDataFrame([], STORE_SCHEMA))
    run_to_end(p.start(spark, event_stream(spark, topic), f"{scratch}/ck"))
    got = {r.id: r for r in p.current_orders(spark).collect()}
    assert set(got) == {"dup", "late", "legacy"}
    assert got["dup"].cost == 15 and got["dup"].order_completed == 1
    assert got["late"].order_completed == 1
    assert got["late"].time == dt.datetime(2025, 5, 28, 8, 0, 0)
    legacy = got["legacy"]
    assert (legacy.username, str(legacy.cost), legacy.order_completed) == ("Old", "12.50", None)
    assert legacy.time == dt.datetime(2025, 5, 1, 9, 30, 0, 250000)
    bad = {r.kafka_offset for r in p.quarantine(spark).collect()}
    assert bad == {3, 4, 5, 6, 7}
    notices = p.notices(spark).collect()
    assert sorted((r.kind, r.order_id) for r in notices) == [
        ("completed", "dup"), ("completed", "dup"), ("completed", "ghost"), ("completed", "late"),
        ("confirmed", "dup"), ("confirmed", "late"), ("confirmed", "legacy")]


def test_a_frequent_address_is_counted_once_from_several_shares(spark, scratch):
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    for batch in range(2):
        write_batch(spark, topic, batch, [("order_confirmed", batch * 40 + i, order_payload(f"{batch}-{i}"))
                                          for i in range(40)])
    query = start_complete(monitors.running_unique_recipients(event_stream(spark, topic), shares=4),
                           f"{scratch}/out", f"{scratch}/ck")
    run_to_end(query)
    assert spark.read.parquet(f"{scratch}/out").first().recipients == 1
    # The total, the address, and the address in each share.
    assert sorted(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) == [1, 1, 4]


def test_figures_follow_the_order_log_while_it_is_written(spark, base, scratch):
    d, _, events = base
    split_dump(f"{d}/order_events.parquet", f"{scratch}/topic", parts=3)
    log = OrderLog(f"{scratch}/log")
    writing = log.start(spark, event_stream(spark, f"{scratch}/topic"), f"{scratch}/log_ck")
    figures = start_complete(monitors.stream_orders_by_food(log.stream(spark)), f"{scratch}/food",
                             f"{scratch}/ck", {"processingTime": "0 seconds"})
    run_with_follower(writing, figures)
    assert not figures.isActive and figures.exception() is None
    firsts = messages.dedupe_confirmed_orders(events)
    want = firsts.groupBy("food").count()
    assert sorted_rows(spark.read.parquet(f"{scratch}/food")) == sorted_rows(want)


def test_first_order_on_a_new_stream_counts_one(spark, scratch):
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    write_batch(spark, topic, 0, [("order_confirmed", 0, order_payload("first"))])
    log = OrderLog(f"{scratch}/log")
    run_to_end(log.start(spark, event_stream(spark, topic), f"{scratch}/log_ck"))
    run_to_end(start_complete(monitors.running_totals(log.stream(spark)), f"{scratch}/totals",
                              f"{scratch}/ck"))
    row = spark.read.parquet(f"{scratch}/totals").first()
    assert (row.total_orders, str(row.total_revenue)) == (1, "15.00")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_live_figures_in_batches_equal_a_full_computation(spark, base, scratch):
    from comanda.operators import intervals, metrics, orders, product_mix
    from comanda.streaming.live_figures import LiveFigures

    d, stored, events = base
    day = orders.latest_order_day(stored)
    split_dump(f"{d}/order_events.parquet", f"{scratch}/topic", parts=5)
    figures = LiveFigures(f"{scratch}/figures", day)
    p = new_pipeline(spark, f"{scratch}/area", stored, figures)
    run_to_end(p.start(spark, event_stream(spark, f"{scratch}/topic"), f"{scratch}/ck"))

    current = lifecycle.apply_completions(messages.ingest_orders(stored, events),
                                          lifecycle.completed_ids(events))
    assert sorted_rows(figures.totals(spark)) == sorted_rows(metrics.order_totals(current))
    assert sorted_rows(figures.kpi_row(spark)) == sorted_rows(metrics.daily_kpis(current, day))
    assert sorted_rows(figures.food_counts(spark)) == sorted_rows(product_mix.orders_by_food(current))
    assert (sorted_rows(figures.buckets(spark))
            == sorted_rows(intervals.orders_by_interval(spark, current, day)))


def test_live_figures_follow_first_order_dates_and_early_completions(spark, scratch):
    from comanda.operators import metrics
    from comanda.schema import STORE_SCHEMA
    from comanda.streaming.live_figures import LiveFigures

    day = dt.date(2025, 6, 1)
    # Made-up store: e1's first order is on the day, e2's only order is after it.
    stored = spark.createDataFrame([
        ("s1", "E1", "e1@example.com", "pizza", "big", None, dt.datetime(2025, 6, 1, 9, 0), 0),
        ("s2", "E2", "e2@example.com", "taco", "small", None, dt.datetime(2025, 6, 3, 9, 0), 0),
        ("s3", "E3", "e3@example.com", "taco", "small", None, dt.datetime(2025, 6, 1, 10, 0), 0),
    ], STORE_SCHEMA)
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    write_batch(spark, topic, 0, [
        ("order_completed", 1, json.dumps({"order_id": "n1", "email_id": "x"}).encode()),
        ("order_completed", 2, json.dumps({"order_id": "s3", "email_id": "x"}).encode()),
        ("order_confirmed", 3, order_payload("n1", email="e1@example.com",
                                             time="2025-05-30 08:00:00", cost=5)),
    ])
    write_batch(spark, topic, 1, [
        ("order_confirmed", 4, order_payload("n2", email="e2@example.com",
                                             time="2025-06-01 12:00:00", cost=7)),
        ("order_completed", 5, json.dumps({"order_id": "s3", "email_id": "x"}).encode()),
    ])
    figures = LiveFigures(f"{scratch}/figures", day)
    p = new_pipeline(spark, f"{scratch}/area", stored, figures)
    run_to_end(p.start(spark, event_stream(spark, topic), f"{scratch}/ck"))
    row = figures.kpi_row(spark).first()
    # On the day: s1, s3 (completed in batch 0) and n2; e1 first ordered
    # earlier (n1), e2's first order moved onto the day, e3 stays new.
    assert (row.total_orders, row.active_orders, row.completed_orders) == (3, 2, 1)
    assert row.new_customers == 2 and str(row.revenue) == "7.00"
    totals = figures.totals(spark).first()
    assert (totals.total_orders, totals.active_orders) == (5, 3)
    want = metrics.daily_kpis(p.current_orders(spark), day).first()
    assert tuple(row) == tuple(want)


def test_a_retried_batch_keeps_its_figures(spark, base, scratch):
    from comanda.operators import metrics
    from comanda.streaming.live_figures import LiveFigures

    _, stored, events = base
    figures = LiveFigures(f"{scratch}/figures")
    p = new_pipeline(spark, f"{scratch}/area", stored, figures)
    run_batch(p, spark, events, f"{scratch}/ck")
    once = sorted_rows(figures.totals(spark))
    run_batch(p, spark, events, f"{scratch}/ck")
    assert sorted_rows(figures.totals(spark)) == once
    assert once == sorted_rows(metrics.order_totals(p.current_orders(spark)))


def test_preview_shows_decoded_orders(spark, base, scratch):
    from comanda.streaming.runner import preview_stream

    d, _, events = base
    stream = messages.decode_orders(tables.order_event_stream(spark, d))
    query = preview_stream(stream, sink="memory", name="order_preview",
                           trigger={"availableNow": True})
    run_to_end(query)
    assert spark.table("order_preview").count() == messages.decode_orders(events).count()


def test_a_hot_id_keeps_its_first_message(spark):
    # Made-up retry storm: one order id re-sent many times with other content.
    rows = [("order_confirmed", 0, off, T0 + dt.timedelta(seconds=off),
             order_payload("hot", cost=off)) for off in range(2000, 0, -1)]
    rows += [("order_confirmed", 1, 5, T0, order_payload("calm", cost=3))]
    events = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(8)
    got = {r.id: (r.kafka_offset, int(r.cost)) for r in messages.dedupe_confirmed_orders(events).collect()}
    assert got == {"hot": (1, 1), "calm": (5, 3)}
    checks = messages.check_constraints(events, spark.createDataFrame([], "id string"))
    accepted = {(r.kafka_partition, r.kafka_offset) for r in checks.filter("accepted").collect()}
    assert accepted == {(0, 1), (1, 5)}


def test_live_figures_continue_after_a_restart_and_under_a_new_checkpoint(spark, base, scratch):
    from comanda.operators import metrics, orders
    from comanda.streaming.live_figures import LiveFigures

    d, stored, events = base
    day = orders.latest_order_day(stored)
    topic = f"{scratch}/topic"
    store = StreamedOrderStore(f"{scratch}/orders", base=f"{d}/food_orders.parquet")
    for parts, checkpoint in ((2, "ck"), (3, "ck"), (5, "new")):
        split_dump(f"{d}/order_events.parquet", topic, parts=5, only_first=parts)
        figures = LiveFigures(f"{scratch}/figures", day)
        p = OrderPipeline(f"{scratch}/area", store, figures)
        run_to_end(p.start(spark, event_stream(spark, topic), f"{scratch}/{checkpoint}"))
        current = p.current_orders(spark)
        assert sorted_rows(figures.kpi_row(spark)) == sorted_rows(metrics.daily_kpis(current, day))
        assert sorted_rows(figures.totals(spark)) == sorted_rows(metrics.order_totals(current))


def test_figures_half_written_are_not_read(spark, base, scratch):
    from comanda.operators import metrics, orders
    from comanda.streaming.live_figures import LiveFigures

    _, stored, events = base
    day = orders.latest_order_day(stored)
    figures = LiveFigures(f"{scratch}/figures", day)
    p = new_pipeline(spark, f"{scratch}/area", stored, figures)
    p.prepare(spark, f"{scratch}/ck")
    # What a batch leaves that fails after its KPI row and before its totals.
    figures.kpi_row(spark).selectExpr("999 as total_orders").write.parquet(
        f"{scratch}/figures/odd/kpis")
    assert sorted_rows(figures.kpi_row(spark)) == sorted_rows(metrics.daily_kpis(stored, day))
    run_batch(p, spark, events, f"{scratch}/ck")
    assert (sorted_rows(figures.kpi_row(spark))
            == sorted_rows(metrics.daily_kpis(p.current_orders(spark), day)))


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_earlier_messages_in_later_batches_win(spark, scratch, broadcast):
    from comanda.schema import STORE_SCHEMA
    from comanda.streaming.live_figures import LiveFigures

    # Made-up re-sends of two orders, the earliest message read last.
    topic = f"{scratch}/topic"
    os.makedirs(topic)
    for k, offset in enumerate((30, 20, 10)):
        write_batch(spark, topic, k, [
            ("order_confirmed", offset, order_payload(
                "a", cost=offset, food=f"food {offset}", time=f"2025-06-01 0{offset // 10}:00:00")),
            ("order_confirmed", offset + 1, order_payload("stored", cost=99))])
    stored = spark.createDataFrame(
        [("stored", "S", "s@example.com", "taco", "big", None, dt.datetime(2025, 6, 1, 9), 0)],
        STORE_SCHEMA)
    figures = LiveFigures(f"{scratch}/figures", dt.date(2025, 6, 1))
    p = new_pipeline(spark, f"{scratch}/area", stored, figures)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        run_to_end(p.start(spark, event_stream(spark, topic), f"{scratch}/ck"))
        got = {r.id: (r.food, r.cost) for r in p.orders(spark).collect()}
        assert got == {"a": ("food 10", 10), "stored": ("taco", None)}
        assert [(r.order_id, r.source_offset) for r in p.notices(spark).collect()] == [("a", 10)]
        assert tuple(figures.totals(spark).first()) == (2, 10, 2)
        assert {(r.food, r.num_orders) for r in figures.food_counts(spark).collect()} == {
            ("taco", 1), ("food 10", 1)}

        log = OrderLog(f"{scratch}/log")
        run_to_end(log.start(spark, event_stream(spark, topic), f"{scratch}/log_ck"))
        results = {}
        for name in ("running_totals", "stream_orders_by_food", "stream_orders_by_interval"):
            out = f"{scratch}/{name}"
            run_to_end(start_complete(getattr(monitors, name)(log.stream(spark)), out, f"{out}_ck"))
            results[name] = sorted_rows(spark.read.parquet(out))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert results == {
        "running_totals": [(2, 109)],
        "stream_orders_by_food": [("food 10", 1), ("pizza", 1)],
        "stream_orders_by_interval": [(dt.datetime(2025, 6, 1, 1), 1), (dt.datetime(2025, 6, 1, 12), 1)],
    }


def test_a_batch_updates_the_state_of_each_order_once(spark, base, scratch):
    d, stored, events = base
    p = new_pipeline(spark, f"{scratch}/area", stored)
    split_dump(f"{d}/order_events.parquet", f"{scratch}/topic", parts=1)
    queries = p.start(spark, event_stream(spark, f"{scratch}/topic"), f"{scratch}/ck")
    run_to_end(queries)
    updated = sum(s["numRowsUpdated"] for progress in queries.queries[0].recentProgress
                  for s in progress["stateOperators"])
    named = messages.usable_orders(events).select("id").union(
        messages.decode_completions(events).select("order_id"))
    assert updated == named.distinct().count()


def test_parts_are_packed_with_zstandard(spark, base, scratch):
    _, stored, events = base
    p = new_pipeline(spark, f"{scratch}/area", stored)
    run_batch(p, spark, events, f"{scratch}/ck")
    for table in (p.store.parts, p.completions, p.outbox):
        parts = [os.path.join(folder, f) for folder, _, files in os.walk(table.location) for f in files
                 if f.endswith(".parquet") and folder != table.location]
        codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression
                  for f in parts if pq.ParquetFile(f).metadata.num_row_groups}
        assert codecs == {"ZSTD"}
