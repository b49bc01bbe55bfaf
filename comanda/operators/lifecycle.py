"""Order status from completion messages.

Completions carry no time and can arrive before their order, so the status
is derived on read: an order is completed when at least one usable
completion message names its id exactly.  Applying completions is one-way and
idempotent, and completions for unknown ids change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.messages import (
    classify_completions, decode_completions, first_in_log_order, usable_orders,
)
from comanda.schema import STORE_COLUMNS


def completed_ids(events: DataFrame) -> DataFrame:
    """Distinct order ids named by usable completion messages.

    The distinct is a partial-then-final aggregate, so repeated clicks on a
    hot order collapse map-side before the shuffle.
    """
    return decode_completions(events).select(F.col("order_id").alias("id")).distinct()


def apply_completions(orders: DataFrame, done_ids: DataFrame) -> DataFrame:
    """``orders`` with status 1 wherever ``done_ids`` names the id.

    ``done_ids`` must be distinct.  Catalyst broadcasts it when its estimated
    size allows and AQE can still switch at run time; otherwise both sides
    shuffle on the uniformly spread id.
    """
    done = done_ids.select("id", F.lit(True).alias("_done"))
    return (orders.join(done, "id", "left")
            .withColumn("order_completed",
                        F.when(F.col("_done"), F.lit(1)).otherwise(F.col("order_completed")))
            .select(*STORE_COLUMNS))


def completion_updates(orders: DataFrame, done_ids: DataFrame) -> DataFrame:
    """The status changes completions make, as a delta keyed by id."""
    return (orders.filter(F.coalesce(F.col("order_completed") != 1, F.lit(True)))
            .join(done_ids.select("id"), "id", "left_semi")
            .select("id", F.col("order_completed").alias("previous_status"),
                    F.lit(1).alias("new_status")))


def merge_status_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a status delta into orders by id; merging it twice changes nothing."""
    return (orders.join(updates.select("id", "new_status"), "id", "left")
            .withColumn("order_completed",
                        F.coalesce(F.col("new_status"), F.col("order_completed")))
            .select(*STORE_COLUMNS))


def order_versions(orders: DataFrame, completions: DataFrame) -> DataFrame:
    """The states each order was in, from ``valid_from`` until before ``valid_to``.

    ``orders`` has the time of an order's first message in ``broker_ts``, null
    if it isn't known, and ``completions`` one ``completed_at`` for each id.  A
    completion ends the first state and starts a completed one.  One that came
    no later than its order makes it completed from the start.  The current
    state has no ``valid_to``.
    """
    placed, done = F.col("broker_ts"), F.col("completed_at")
    open_before = ~F.col("order_completed").eqNullSafe(F.lit(1))
    splits = done.isNotNull() & open_before & F.coalesce(done > placed, F.lit(True))
    never = F.lit(None).cast("timestamp")

    def state(status, start, end):
        return F.struct(status.alias("status"), start.alias("valid_from"), end.alias("valid_to"))

    one = F.when(done.isNotNull(), F.lit(1)).otherwise(F.col("order_completed"))
    states = F.when(splits, F.array(state(F.col("order_completed"), placed, done),
                                    state(F.lit(1), done, never))).otherwise(F.array(state(one, placed, never)))
    kept = [c for c in STORE_COLUMNS if c != "order_completed"]
    return (orders.join(completions, "id", "left").select(*kept, F.explode(states).alias("state"))
            .select(*kept, F.col("state.status").alias("order_completed"), "state.valid_from", "state.valid_to"))


def backlog(orders: DataFrame) -> DataFrame:
    """Orders still active: status exactly 0, null not counted."""
    return orders.agg(F.count_if(F.col("order_completed") == 0).alias("active_orders"))


_DONE = """
SELECT DISTINCT order_id AS id FROM completions
"""

APPLY_COMPLETIONS_SQL = """
WITH {cte}
SELECT o.id, o.username, o.email, o.food, o.size, o.cost, o."time",
       CASE WHEN d.id IS NOT NULL THEN 1 ELSE o.order_completed END AS order_completed
FROM food_orders o LEFT JOIN ({done}) d ON d.id = o.id
"""

BACKLOG_AFTER_COMPLETIONS_SQL = """
WITH {cte}
SELECT count(*) FILTER (WHERE CASE WHEN d.id IS NOT NULL THEN 1 ELSE o.order_completed END = 0)
       AS active_orders
FROM food_orders o LEFT JOIN ({done}) d ON d.id = o.id
"""

COMPLETION_UPDATES_SQL = """
WITH {cte}
SELECT o.id, o.order_completed AS previous_status, 1 AS new_status
FROM food_orders o JOIN ({done}) d ON d.id = o.id
WHERE o.order_completed IS DISTINCT FROM 1
"""


def _with_completions(sql: str) -> str:
    from comanda.operators.messages import COMPLETED_CTE
    return sql.format(cte=COMPLETED_CTE, done=_DONE)


APPLY_COMPLETIONS_SQL = _with_completions(APPLY_COMPLETIONS_SQL)
BACKLOG_AFTER_COMPLETIONS_SQL = _with_completions(BACKLOG_AFTER_COMPLETIONS_SQL)
COMPLETION_UPDATES_SQL = _with_completions(COMPLETION_UPDATES_SQL)


def completion_latency(events: DataFrame) -> DataFrame:
    """For each order both confirmed and completed on the topics, the time from
    its first usable confirmed message to its first completion message, by
    broker time; negative when the completion was read first.

    Both sides are folded to one row per id before they are joined on it.
    """
    confirmed = (first_in_log_order(usable_orders(events))
                 .select("id", F.col("broker_ts").alias("confirmed_at")))
    completed = (classify_completions(events).filter("usable")
                 .groupBy(F.col("order_id").alias("id"))
                 .agg(F.min("broker_ts").alias("completed_at")))
    micros = F.unix_micros("completed_at") - F.unix_micros("confirmed_at")
    return (confirmed.join(completed, "id")
            .select("id", "confirmed_at", "completed_at",
                    (micros / 1_000_000.0).alias("latency_seconds")))


def _latency_sql() -> str:
    from comanda.operators.messages import COMPLETED_CTE, CONFIRMED_CTE
    return f"""
WITH {CONFIRMED_CTE}, {COMPLETED_CTE}
SELECT f.id, f.broker_ts AS confirmed_at, c.completed_at,
       CAST(epoch_us(c.completed_at) - epoch_us(f.broker_ts) AS DOUBLE) / 1000000 AS latency_seconds
FROM firsts f
JOIN (SELECT order_id, min(broker_ts) AS completed_at FROM completions GROUP BY order_id) c
  ON c.order_id = f.id
"""


COMPLETION_LATENCY_SQL = _latency_sql()
