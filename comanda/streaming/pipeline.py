"""The order pipeline: two streaming queries over both order topics.

One reads messages as they are: it quarantines those that can never be used,
with their raw payload, keeps completion messages and writes their notices.
The other keeps the state of every order (``order_states``): it puts new
orders into the store, writes their confirmations and renews the live figures.

Every micro-batch owns a part of each table it writes, and replaces that part
when it is run again, so retries and restarts add nothing twice.  The first
message of an order in log order wins wherever batches are cut, an order
already stored keeps its stored row, and a completion counts whether it was
read before or after its order.  A new checkpoint makes a new run, which knows
the orders and completions of the runs before it and can replay the topics.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.text import completion_message, confirmation_message
from comanda.operators.lifecycle import apply_completions, order_versions
from comanda.operators.messages import classify_completions, quarantine_messages
from comanda.schema import COMPLETION_SCHEMA, LOG_ORDER, NOTICE_SCHEMA, QUARANTINE_SCHEMA
from comanda.sources.outputs import BatchTable, rewrite
from comanda.sources.store import StreamedOrderStore
from comanda.sources.tables import table_exists
from comanda.streaming.live_figures import LiveFigures
from comanda.streaming.order_states import order_changes, order_states, signed_orders
from comanda.streaming.runner import Queries, rocksdb_state, run_of, start_foreach_batch


class OrderPipeline:
    """Keeps ``store`` up to date, and side tables under ``area``."""

    def __init__(self, area: str, store: StreamedOrderStore, figures: LiveFigures | None = None):
        area = area.rstrip("/")
        self.store = store
        self.completions = BatchTable(f"{area}/completions", COMPLETION_SCHEMA)
        self.quarantined = BatchTable(f"{area}/quarantine", QUARANTINE_SCHEMA)
        self.outbox = BatchTable(f"{area}/outbox", NOTICE_SCHEMA)
        self.named = f"{area}/named"
        self.changes = f"{area}/changes"
        self.figures = figures

    def prepare(self, spark: SparkSession, checkpoint: str) -> str:
        """Create missing tables, and return the checkpoint's run."""
        self.store.create(spark)
        for table in (self.completions, self.quarantined, self.outbox):
            table.ensure(spark)
        if self.figures is not None and not table_exists(spark, f"{checkpoint}/run"):
            self.figures.initialize(spark, self.current_orders(spark))
        return run_of(spark, checkpoint)

    def keep_messages(self, run: str, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's unusable messages, completions and completion notices."""
        spark = batch.sparkSession
        part = f"{run}-messages-{batch_id}"
        self.quarantined.write(quarantine_messages(batch), part)
        self.completions.write(classify_completions(batch).where("usable").withColumn("run", F.lit(run))
                               .select(*COMPLETION_SCHEMA.names).distinct(), part)
        place = [F.col("kafka_partition"), F.col("kafka_offset").alias("source_offset")]
        self.outbox.write(self.completions.read(spark, part).select(
            F.concat_ws(":", F.lit("completed"), "kafka_partition", "kafka_offset").alias("notice_id"),
            F.lit("completed").alias("kind"), "order_id", "broker_ts", *place,
            F.col("email_id").alias("email"),
            completion_message(F.col("order_id")).alias("message")), part)

    def keep_orders(self, run: str, states: DataFrame, batch_id: int) -> None:
        """Write the orders that a micro-batch brings, given the states of those it names."""
        spark = states.sparkSession
        part = f"{run}-orders-{batch_id}"
        # Each further use of the states themselves would update the keyed state once more.
        rewrite(states, f"{self.named}/{part}")
        states = spark.read.parquet(f"{self.named}/{part}")
        batch = states.agg(F.max("batch")).first()[0]
        if batch is not None:
            self._keep_orders(spark, run, states, batch, part)

    def _keep_orders(self, spark, run, states, batch, part) -> None:
        others = F.col("run") != run
        before = (F.col("run") == run) & (F.col("batch") < F.lit(batch))
        details = self.figures.columns if self.figures is not None else []
        late = states.where("placed < batch and order.batch = batch")
        replaced = self.store.first_versions(spark, only=late, condition=before, stored=False, details=details)
        if late.isEmpty():
            replaced = replaced.limit(0)
        done = self.completions.read(spark).where(others).select(F.col("order_id").alias("id")).distinct()
        held = self.store.first_versions(spark, only=states, condition=F.col("run").isNull() | others,
                                         details=details)
        changes = order_changes(states, held, replaced, done.join(states.select("id"), "id", "left_semi"), details)
        if self.figures is not None:
            # Written once, the changes are read for every table below.
            rewrite(changes, f"{self.changes}/{part}")
            changes = spark.read.parquet(f"{self.changes}/{part}")
            earlier = self.store.first_versions(spark, condition=F.col("run").isNull() | others | before,
                                                details=details)
            self.figures.renew(spark, signed_orders(changes), batch, earlier.drop(*LOG_ORDER))
        self.store.parts.write(changes.where(F.col("order").isNotNull()).select(
            "id", "order.*", F.lit(run).alias("run")), part)
        orders = self.store.parts.read(spark, part)
        self.outbox.write(orders.select(
            F.concat_ws(":", F.lit("confirmed"), "id").alias("notice_id"),
            F.lit("confirmed").alias("kind"), F.col("id").alias("order_id"), "broker_ts",
            "kafka_partition", F.col("kafka_offset").alias("source_offset"), "email",
            confirmation_message(F.col("username"), F.col("id")).alias("message")), part)

    def start(self, spark: SparkSession, events: DataFrame, checkpoint: str,
              trigger: dict | None = None) -> Queries:
        """Start the pipeline on a stream of ``order_events`` rows."""
        run = self.prepare(spark, checkpoint)
        with rocksdb_state(spark):
            orders = start_foreach_batch(order_states(events), functools.partial(self.keep_orders, run),
                                         f"{checkpoint}/orders", trigger, output_mode="update")
        return Queries([orders, start_foreach_batch(events, functools.partial(self.keep_messages, run),
                                                    f"{checkpoint}/messages", trigger)])

    # What the pipeline has so far.
    def completed_ids(self, spark: SparkSession) -> DataFrame:
        return self.completions.read(spark).select(F.col("order_id").alias("id")).distinct()

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Each unusable message once, however often it was read."""
        return self.quarantined.read(spark).distinct()

    def orders(self, spark: SparkSession) -> DataFrame:
        """All orders as they were placed."""
        return self.store.scan(spark)

    def current_orders(self, spark: SparkSession) -> DataFrame:
        """All orders, with every completion applied."""
        return apply_completions(self.orders(spark), self.completed_ids(spark))

    def versions(self, spark: SparkSession) -> DataFrame:
        """Every state of each order, valid from ``valid_from`` until before ``valid_to``."""
        done = (self.completions.read(spark).groupBy(F.col("order_id").alias("id"))
                .agg(F.min("broker_ts").alias("completed_at")))
        # Streamed orders are grouped by id and meet their completions right there;
        # together with the stored ones they would have to be moved once more.
        streamed = order_versions(self.store.first_versions(spark, stored=False), done)
        if not self.store.base:
            return streamed
        never = F.lit(None).cast("timestamp")
        stored, completed = self.store.stored_orders(spark), F.col("order_completed").eqNullSafe(F.lit(1))
        # No message changes an order that was stored as completed.
        final = stored.where(completed).select("*", never.alias("valid_from"), never.alias("valid_to"))
        still_open = stored.where(~completed).withColumn("broker_ts", never)
        return streamed.unionByName(order_versions(still_open, done)).unionByName(final)

    def notices(self, spark: SparkSession) -> DataFrame:
        """The customer outbox: a notice for each new order and each completion message.

        The outbox may hold a notice again, when its message was read again or
        an earlier one turned up, but always under the same ``notice_id``: a
        mailer that follows it leaves out those it has sent.
        """
        place = ["broker_ts", "kafka_partition", "source_offset"]
        rest = [c for c in NOTICE_SCHEMA.names if c not in ("notice_id", *place)]
        return (self.outbox.read(spark).groupBy("notice_id")
                .agg(F.min(F.struct(*place, *rest)).alias("first"))
                .select(*(f"first.{c}" for c in ("kind", "order_id", *place[1:], "email", "message"))))


# Reference SQL (DuckDB) for what the pipeline leaves behind once it has read
# the whole topic dump on top of the stored orders.
def _after_pipeline(select: str, more_ctes: str = "") -> str:
    from comanda.operators.messages import COMPLETED_CTE, CONFIRMED_CTE
    return f"""
WITH {CONFIRMED_CTE}, {COMPLETED_CTE}, ingested AS (
  SELECT id, username, email, food, size, cost, "time", order_completed FROM food_orders
  UNION ALL
  SELECT id, username, email, food, size, cost, "time", order_completed FROM firsts
  WHERE id NOT IN (SELECT id FROM food_orders)
), current_orders AS (
  SELECT i.id, i.username, i.email, i.food, i.size, i.cost, i."time",
         CASE WHEN i.id IN (SELECT order_id FROM completions) THEN 1 ELSE i.order_completed END
           AS order_completed
  FROM ingested i
){more_ctes}
{select}"""


COMPLETE_ORDERS_SQL = _after_pipeline("SELECT * FROM current_orders")

RESUME_ORDER_INGEST_SQL = _after_pipeline("SELECT * FROM ingested")

CURRENT_ORDER_BOARD_SQL = _after_pipeline("""
SELECT CAST(row_number() OVER (ORDER BY "time" DESC NULLS FIRST, id) - 1 AS INTEGER) AS position,
       id, "time", username, email, food, size, cost, order_completed,
       coalesce(order_completed <> 0, false) AS is_completed
FROM (SELECT * FROM current_orders ORDER BY "time" DESC NULLS FIRST, id LIMIT 20)
""")

ORDER_VERSIONS_SQL = _after_pipeline("""
SELECT v.id, v.username, v.email, v.food, v.size, v.cost, v."time",
       CASE WHEN done_at IS NOT NULL AND (s.second OR NOT splits) THEN 1 ELSE v.order_completed END
         AS order_completed,
       CASE WHEN s.second THEN done_at ELSE placed_at END AS valid_from,
       CASE WHEN splits AND NOT s.second THEN done_at END AS valid_to
FROM (
  SELECT i.*, p.placed_at, d.done_at,
         d.done_at IS NOT NULL AND i.order_completed IS DISTINCT FROM 1
           AND coalesce(d.done_at > p.placed_at, true) AS splits
  FROM ingested i
  LEFT JOIN (SELECT id, min(broker_ts) AS placed_at FROM classified
             WHERE usable AND id NOT IN (SELECT id FROM food_orders) GROUP BY id) p ON p.id = i.id
  LEFT JOIN (SELECT order_id, min(broker_ts) AS done_at FROM completions GROUP BY order_id) d
    ON d.order_id = i.id
) v JOIN (VALUES (false), (true)) s(second) ON v.splits OR NOT s.second
""")

RUNNING_BACKLOG_SQL = _after_pipeline(
    "SELECT count(*) FILTER (WHERE order_completed = 0) AS active_orders FROM current_orders")

LEGACY_ORDER_MONITOR_SQL = _after_pipeline("""
SELECT count(*) AS total_orders, CAST(coalesce(sum(cost), 0) AS DECIMAL(28,2)) AS total_revenue,
       count(*) FILTER (WHERE order_completed = 0) AS active_orders
FROM current_orders
""")

LIVE_DASHBOARD_SQL = _after_pipeline("""
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_completed = 0) AS active_orders,
       count(*) - count(*) FILTER (WHERE order_completed = 0) AS completed_orders,
       CAST(sum(cost) AS DECIMAL(28,2)) AS revenue,
       (SELECT count(*) FROM (SELECT email, min(CAST("time" AS DATE)) AS f FROM current_orders
                              WHERE email IS NOT NULL AND "time" IS NOT NULL GROUP BY email)
        WHERE f = (SELECT d FROM day)) AS new_customers
FROM current_orders WHERE CAST("time" AS DATE) = (SELECT d FROM day)
""", more_ctes=', day AS (SELECT max(CAST("time" AS DATE)) AS d FROM food_orders)')

NOTIFY_CUSTOMERS_SQL = _after_pipeline("""
SELECT 'confirmed' AS kind, id AS order_id, kafka_partition, kafka_offset AS source_offset, email,
       printf('Hello %s, thank you for your order %s. It is confirmed.',
              coalesce(username, 'null'), id) AS message
FROM firsts WHERE id NOT IN (SELECT id FROM food_orders)
UNION ALL
SELECT DISTINCT ON (kafka_partition, kafka_offset) 'completed', order_id, kafka_partition, kafka_offset,
       email_id,
       printf('Your order %s is ready.', order_id)
FROM completions
""")
