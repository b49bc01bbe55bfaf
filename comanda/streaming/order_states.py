"""What is known of each order, kept as Spark's own keyed streaming state.

The state has an entry for each order id: its first usable message so far, and
the micro-batches that first placed and first completed it.  A micro-batch gets
the entries of the orders it names and can tell from them what it changes, so
it never reads the messages or orders of earlier batches again, except for an
order of which it brings an earlier message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.operators.messages import classify_completions, computed_once, usable_orders
from comanda.schema import LOG_ORDER, STORE_COLUMNS

DETAILS = [c for c in STORE_COLUMNS if c != "id"]


def order_states(events: DataFrame, batch: Column | None = None) -> DataFrame:
    """The entries of the orders that each micro-batch names, for update mode.

    ``order`` holds the first message, with the batch that brought it;
    ``placed`` and ``completed`` are the batches of the first order and
    completion message; ``batch`` is the present one.  Batches are named by
    their time, which Spark keeps when it runs a batch again.
    """
    batch = F.current_timestamp() if batch is None else batch
    orders = usable_orders(events).select(
        "id", F.struct(*LOG_ORDER, batch.alias("batch"), *DETAILS).alias("order"))
    completions = classify_completions(events).where("usable").select(
        F.col("order_id").alias("id"), batch.alias("completed"))
    return (orders.unionByName(completions, allowMissingColumns=True).groupBy("id")
            .agg(F.min("order").alias("order"), F.min("order.batch").alias("placed"),
                 F.min("completed").alias("completed"),
                 F.max(F.coalesce("order.batch", "completed")).alias("batch")))


def _order(row: Column, details: list[str]) -> Column:
    """An order and its place in the log; of two, the smaller comes first."""
    return F.when(row.isNotNull(), F.struct(*(row[c].alias(c) for c in [*LOG_ORDER, *details])))


def order_changes(states: DataFrame, held: DataFrame, replaced: DataFrame, done: DataFrame,
                  details: list[str] = DETAILS) -> DataFrame:
    """``id``, ``before`` and ``after`` for each order that a micro-batch changes.

    ``states`` are the batch's entries.  For their ids, ``held`` has the orders
    that the stream did not bring, ``replaced`` the orders as earlier batches
    knew them where this one brings an earlier message, and ``done`` the ids
    completed elsewhere.  ``before`` is null for a new order; both have the
    order's place in the log, its status as completions leave it, and no more
    than ``details`` of the rest.  Without the status among these, ``done`` isn't
    read, and only orders that the store does not have yet are changes.  Those
    come with their whole ``order``, as their message places it.
    """
    def as_struct(orders: DataFrame, name: str) -> DataFrame:
        return orders.select("id", F.struct(*LOG_ORDER, *details).alias(name))

    rows = (states.join(as_struct(held, "held"), "id", "left")
            .join(as_struct(replaced, "replaced"), "id", "left"))
    status = "order_completed" in details
    rows = (rows.join(done.select("id", F.lit(True).alias("done")), "id", "left") if status
            else rows.withColumn("done", F.lit(None).cast("boolean")))
    placed = _order(F.col("order"), details)
    earlier = F.when(F.col("order.batch") < F.col("batch"), placed)
    was_done = F.coalesce(F.col("completed") < F.col("batch"), F.lit(False)) | F.col("done").isNotNull()
    is_done = F.col("completed").isNotNull() | F.col("done").isNotNull()

    def with_status(order: Column, completed: Column) -> Column:
        return order if not status else F.when(order.isNotNull(), order.withField(
            "order_completed", F.when(completed, 1).otherwise(order["order_completed"])))

    rows = computed_once(rows, [
        "id", "order", was_done.alias("was_done"), is_done.alias("is_done"),
        F.least("held", "replaced", earlier).alias("before"),
        F.least("held", placed).alias("after")])
    place = [F.struct(*(F.col(f"{side}.{c}") for c in LOG_ORDER)) for side in ("before", "after")]
    enters = F.col("before").isNull() | (place[0] != place[1])
    return rows.select("id", with_status(F.col("before"), F.col("was_done")).alias("before"),
                       with_status(F.col("after"), F.col("is_done")).alias("after"),
                       F.when(enters, F.col("order")).alias("order")
                       ).where(~F.col("before").eqNullSafe(F.col("after")))


def signed_orders(changes: DataFrame) -> DataFrame:
    """The changes as orders taken back (``sign`` -1) and entered (1)."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("order")),
                    F.struct(F.lit(1).alias("sign"), F.col("after").alias("order")))
    return (changes.select("id", F.inline(sides)).where(F.col("order").isNotNull())
            .select("sign", "id", "order.*").drop(*LOG_ORDER))
