"""Looking back over the order topics: open orders over time, and the store's gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.operators.messages import classify_completions, usable_orders

QUARTER_SECONDS = 900
COMPARED = ["username", "email", "food", "size", "cost", "time"]


def backlog_history(events: DataFrame) -> DataFrame:
    """Orders opened, closed and still open in every quarter-hour of the topics.

    An order opens with its first usable message and closes with its first
    completion, but not before it opened.  The running sum goes over one row
    per quarter-hour, however many orders there are.
    """
    opened = usable_orders(events).groupBy("id").agg(F.min("broker_ts").alias("opened"))
    closed = (classify_completions(events).where("usable").groupBy(F.col("order_id").alias("id"))
              .agg(F.min("broker_ts").alias("closed")))
    moves = F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(F.col("closed").isNotNull(), F.greatest("opened", "closed")).alias("at"),
                 F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    quarter = F.floor(F.unix_seconds("at") / QUARTER_SECONDS)
    counts = (opened.where("opened is not null").join(closed, "id", "left")
              .select(F.inline(moves)).where("at is not null")
              .groupBy(quarter.alias("quarter"))
              .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    in_order = Window.orderBy("quarter")
    following = F.coalesce(F.lead("quarter").over(in_order), F.col("quarter") + 1)
    # Quiet quarter-hours follow the one before them.
    every = counts.select(
        "*", F.sum(F.col("opened") - F.col("closed")).over(in_order).alias("open_orders"),
        following.alias("following")).withColumn(
            "shown", F.explode(F.sequence("quarter", F.col("following") - 1)))
    busy = F.col("shown") == F.col("quarter")
    return every.select(F.timestamp_seconds(F.col("shown") * QUARTER_SECONDS).alias("time_window"),
                        F.when(busy, F.col("opened")).otherwise(0).alias("opened"),
                        F.when(busy, F.col("closed")).otherwise(0).alias("closed"), "open_orders")


def reconcile_order_log(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Orders on which the store and the topics disagree.

    ``not_stored``: confirmed but missing from the store.  ``status_behind``:
    completed, but not in the store.  ``unknown_order``: completed, but neither
    stored nor confirmed.  ``conflicts``: fields that differ between the
    order's messages and its stored row.
    """
    spread = [F.struct(F.min(c).alias("least"), F.max(c).alias("most"),
                       F.count_if(F.col(c).isNull()).alias("nulls")).alias(c) for c in COMPARED]
    confirmed = usable_orders(events).groupBy("id").agg(F.count(F.lit(1)).alias("messages"), *spread)
    done = (classify_completions(events).where("usable")
            .select(F.col("order_id").alias("id"), F.lit(True).alias("done")).distinct())
    named = confirmed.join(done, "id", "full")
    known = (stored.join(named.select("id"), "id", "left_semi")
             .select("id", F.struct("order_completed", *COMPARED).alias("stored")))

    def differs(c: str):
        same = ((F.col(f"{c}.nulls") == F.col("messages"))
                | ((F.col(f"{c}.nulls") == 0) & (F.col(f"{c}.least") == F.col(f"{c}.most"))))
        agrees = F.col("stored").isNull() | F.col(f"stored.{c}").eqNullSafe(F.col(f"{c}.least"))
        return F.col("messages").isNotNull() & ~(same & agrees)

    is_done, is_stored = F.col("done").isNotNull(), F.col("stored").isNotNull()
    is_confirmed = F.col("messages").isNotNull()
    behind = is_stored & is_done & ~F.col("stored.order_completed").eqNullSafe(F.lit(1))
    return (named.join(known, "id", "left")
            .select("id", (is_confirmed & ~is_stored).alias("not_stored"),
                    behind.alias("status_behind"),
                    (is_done & ~is_stored & ~is_confirmed).alias("unknown_order"),
                    F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED]))
                    .alias("conflicts"))
            .where("not_stored or status_behind or unknown_order or size(conflicts) > 0"))
