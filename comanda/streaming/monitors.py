"""Live figures aggregated with Spark's checkpointed streaming state.

Each function turns a stream into a streaming aggregate; callers run it in
complete mode (``runner.start_complete``) so the result table is rewritten
after every micro-batch and the state survives restarts in the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from comanda.functions.buckets import BUCKET_MINUTES
from comanda.functions.payloads import non_empty
from comanda.operators.messages import classify_confirmed, usable_orders
from comanda.schema import MONEY_TOTAL, STORE_SCHEMA
from comanda.sources.outputs import BatchTable
from comanda.streaming.runner import run_of, start_foreach_batch

RECENT_SCHEMA = T.StructType(STORE_SCHEMA.fields + [
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("batch", T.LongType()),
])


def _orders() -> Column:
    """Entries of the order log less those taken back."""
    return F.coalesce(F.sum("sign"), F.lit(0))


def running_totals(order_log: DataFrame) -> DataFrame:
    """All-time order count and revenue over the entries of the order log."""
    signed_cost = F.when(F.col("sign") < 0, -F.col("cost")).otherwise(F.col("cost"))
    return order_log.agg(_orders().alias("total_orders"),
                         F.coalesce(F.sum(signed_cost), F.lit(0)).cast(MONEY_TOTAL)
                         .alias("total_revenue"))


def stream_orders_by_food(order_log: DataFrame) -> DataFrame:
    return order_log.groupBy("food").agg(_orders().alias("num_orders")).where("num_orders > 0")


def stream_orders_by_interval(order_log: DataFrame,
                              minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Counts per bucket of order time; late orders count in their own bucket.

    No watermark is set, so nothing is dropped; the state holds one count per
    non-empty bucket, 96 per day of order times.
    """
    return (order_log.filter(F.col("time").isNotNull())
            .groupBy(F.window("time", f"{minutes} minutes").alias("w"))
            .agg(_orders().alias("num_orders")).where("num_orders > 0")
            .select(F.col("w.start").alias("time_window"), "num_orders"))


def _recipients(events: DataFrame) -> DataFrame:
    return (classify_confirmed(events)
            .filter(F.col("has_id") & non_empty(F.col("email")))
            .select("email", "kafka_offset"))


def running_unique_recipients(events: DataFrame, shares: int = 16) -> DataFrame:
    """Exact distinct confirmation addresses so far.

    Streaming rejects an exact distinct count, so addresses are deduplicated
    first (state in the checkpoint) and the survivors counted.  The messages of
    one address are dealt into ``shares`` by their offset and deduplicated within
    each; only the first of a share goes on to the address's own entry.  So a
    customer with a large part of all messages doesn't fill one task.
    """
    share = F.pmod(F.coalesce("kafka_offset", F.lit(0)), F.lit(shares)).alias("share")
    return (_recipients(events).select("email", share).dropDuplicates(["email", "share"])
            .dropDuplicates(["email"]).agg(F.count(F.lit(1)).alias("recipients")))


def approx_unique_recipients(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct confirmation addresses by HyperLogLog++: a few kilobytes of
    state whatever the number of addresses, and repeats never raise it."""
    return (_recipients(events)
            .agg(F.approx_count_distinct("email", rsd).cast("double")
                 .alias("recipients_estimate")))


class RecentOrders:
    """Usable orders passed on once for each id, remembering ids for a while.

    A micro-batch is compared with the ids written before whose order time is
    at most ``days`` older than the batch's newest.  An older id is forgotten,
    so a copy of it may come out again, but no order is ever left out, however
    late it arrives or without a time.
    """

    def __init__(self, location: str, days: int = 7):
        self.table, self.days = BatchTable(location, RECENT_SCHEMA), days

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop("run", "batch")

    def process(self, run: str, batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again must not meet what it wrote before.
        own = (F.col("run") == run) & (F.col("batch") == batch_id)
        known = self.table.read(batch.sparkSession).where(~own)
        orders = usable_orders(batch).dropDuplicates(["id"])
        newest = orders.agg(F.max("time")).first()[0]
        if newest is not None:
            since = F.lit(newest - dt.timedelta(days=self.days)).cast("timestamp_ntz")
            known = known.where(F.col("time").isNull() | (F.col("time") >= since))
        new = orders.join(known.select("id"), "id", "left_anti")
        self.table.write(new.withColumn("run", F.lit(run))
                         .withColumn("batch", F.lit(batch_id).cast("long")), f"{run}-{batch_id}")

    def start(self, spark: SparkSession, events: DataFrame, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
        self.table.ensure(spark)
        return start_foreach_batch(events, functools.partial(self.process, run_of(spark, checkpoint)),
                                   checkpoint, trigger)


def _over_first_orders(select: str) -> str:
    from comanda.operators.messages import CONFIRMED_CTE
    return f"WITH {CONFIRMED_CTE}\n{select}"


RUNNING_TOTALS_SQL = _over_first_orders("""
SELECT count(*) AS total_orders, CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS total_revenue
FROM firsts
""")

STREAM_ORDERS_BY_FOOD_SQL = _over_first_orders(
    "SELECT food, count(*) AS num_orders FROM firsts GROUP BY food")

STREAM_ORDERS_BY_INTERVAL_SQL = _over_first_orders("""
SELECT time_bucket(INTERVAL 15 MINUTE, "time") AS time_window, count(*) AS num_orders
FROM firsts WHERE "time" IS NOT NULL GROUP BY 1
""")

RUNNING_UNIQUE_RECIPIENTS_SQL = _over_first_orders("""
SELECT count(DISTINCT email) AS recipients FROM classified
WHERE has_id AND coalesce(length(email) > 0, false)
""")
