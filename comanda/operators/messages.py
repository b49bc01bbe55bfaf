"""Operators over the two order topics.

A confirmed message is *usable* when its payload is a JSON object with a
non-empty string ``id`` and its username (or the older ``user``), email,
food and size are each at most 255 characters.  A completion message is
usable when its payload is a JSON object with a non-empty string
``order_id``.  Exact repeats of a message (same topic, partition and offset)
are copies; log order is broker time, then partition, then offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.payloads import (
    as_string, completion_fields, confirmed_fields, encode_json, is_json_object, non_empty, parse_completed,
    parse_confirmed, payload_text, within_limit,
)
from comanda.schema import (
    COMPLETED_TOPIC, CONFIRMED_TOPIC, LOG_ORDER, MESSAGE_KEY, STORE_COLUMNS,
)

ORDER_FIELDS = STORE_COLUMNS


def route_events(events: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, unchanged, repeats kept."""
    return events.filter(F.col("topic") == F.lit(topic))


def distinct_messages(events: DataFrame) -> DataFrame:
    """One row per message; re-read copies of a message are dropped.

    Copies of a message are equal in every column, so a plain ``distinct``
    drops them: a hash aggregate with map-side combining, where keeping the
    first payload per key would need a sort-based aggregate.
    """
    return events.distinct()


def merge_events(events: DataFrame) -> DataFrame:
    """Both topics as one tagged stream (a bag union: every message is kept)."""
    kind = (F.when(F.col("topic") == CONFIRMED_TOPIC, "confirmed")
            .when(F.col("topic") == COMPLETED_TOPIC, "completed"))
    return (events.filter(F.col("topic").isin(CONFIRMED_TOPIC, COMPLETED_TOPIC))
            .select(kind.alias("kind"), "kafka_partition", "kafka_offset", "broker_ts",
                    payload_text(F.col("value")).alias("payload")))


def read_confirmed_payloads(events: DataFrame) -> DataFrame:
    """The confirmed topic with each payload as text, nothing parsed or dropped."""
    return (route_events(events, CONFIRMED_TOPIC)
            .select("kafka_partition", "kafka_offset", "broker_ts",
                    payload_text(F.col("value")).alias("payload")))


def computed_once(df: DataFrame, columns: list) -> DataFrame:
    """``df.select(*columns)``, without repeating the work in later filters.

    Spark moves a filter below a projection and computes its columns there
    once more, which would parse each payload again; it does not move one
    below ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def classify_confirmed(events: DataFrame, select=computed_once) -> DataFrame:
    """Confirmed messages decoded, with ``has_id``, ``usable`` and ``reason``.

    ``select`` puts the columns together.  ``DataFrame.select`` is faster where
    few of them are read afterwards.
    """
    parsed = (route_events(events, CONFIRMED_TOPIC)
              .select(*MESSAGE_KEY, "broker_ts",
                      payload_text(F.col("value")).alias("payload"))
              .withColumn("_p", parse_confirmed(F.col("payload"))))
    # The rules below name each field several times, so fields are decoded first.
    decoded = select(parsed, [
        *MESSAGE_KEY, "broker_ts", "payload", is_json_object(F.col("_p")).alias("_object"),
        *[c.alias(n) for n, c in confirmed_fields(F.col("_p")).items()]])
    obj = F.col("_object")
    has_id = obj & non_empty(F.col("id"))
    short = (within_limit(F.col("username")) & within_limit(F.col("email"))
             & within_limit(F.col("food")) & within_limit(F.col("size")))
    reason = (F.when(~non_empty(F.col("payload")), "empty payload")
              .when(~obj, "not a JSON object")
              .when(~has_id, "missing or empty id")
              .when(~short, "text longer than the store allows"))
    return decoded.select(*MESSAGE_KEY, "broker_ts", "payload", *ORDER_FIELDS, has_id.alias("has_id"),
                          (has_id & short).alias("usable"), reason.alias("reason"))


def classify_completions(events: DataFrame, select=computed_once) -> DataFrame:
    """Completion messages decoded, with ``usable`` and ``reason``."""
    parsed = (route_events(events, COMPLETED_TOPIC)
              .select(*MESSAGE_KEY, "broker_ts",
                      payload_text(F.col("value")).alias("payload"))
              .withColumn("_p", parse_completed(F.col("payload"))))
    obj = is_json_object(F.col("_p"))
    fields = completion_fields(F.col("_p"))
    usable = obj & non_empty(fields["order_id"])
    reason = (F.when(~non_empty(F.col("payload")), "empty payload")
              .when(~obj, "not a JSON object")
              .when(~usable, "missing or empty order_id"))
    return select(parsed, [*MESSAGE_KEY, "broker_ts", "payload",
                           fields["order_id"].alias("order_id"),
                           fields["email_id"].alias("email_id"),
                           usable.alias("usable"), reason.alias("reason")])


def decode_orders(events: DataFrame) -> DataFrame:
    """Typed order columns of every confirmed message with an id; repeats stay."""
    return (classify_confirmed(events).filter("has_id")
            .select("kafka_partition", "kafka_offset", *ORDER_FIELDS))


def decode_completions(events: DataFrame) -> DataFrame:
    """Order id and address of every usable completion message; repeats stay."""
    return (classify_completions(events).filter("usable")
            .select("kafka_partition", "kafka_offset", "order_id", "email_id"))


def first_in_log_order(df: DataFrame, key: str = "id") -> DataFrame:
    """The first row in log order for each non-null ``key``.

    An aggregate, not a window: the minimum of a struct led by the log
    position is taken partially in every map task before the shuffle, so a
    key repeated across a third of all rows still reaches its reducer as one
    row per task.  Null keys are dropped first.
    """
    rest = [c for c in df.columns if c != key and c not in LOG_ORDER]
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min(F.struct(*LOG_ORDER, *rest)).alias("_first"))
            .select(key, "_first.*"))


def contact_field(name: str) -> Column:
    """A string that producers send along but the store doesn't keep, from ``payload``."""
    return as_string(F.from_json("payload", f"{name} VARIANT")[name])


def usable_orders(events: DataFrame) -> DataFrame:
    return classify_confirmed(events).filter("usable")


def dedupe_confirmed_orders(events: DataFrame) -> DataFrame:
    """One order per id among usable messages, the first in log order winning."""
    return (first_in_log_order(usable_orders(events))
            .select(*ORDER_FIELDS, "kafka_offset"))


def new_orders(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Orders the store does not hold yet: the first usable message per new id."""
    firsts = first_in_log_order(usable_orders(events)).select(*ORDER_FIELDS)
    return firsts.join(stored.select("id"), "id", "left_anti").select(*ORDER_FIELDS)


def ingest_orders(stored: DataFrame, events: DataFrame) -> DataFrame:
    """The store after ingesting ``events``: stored rows unchanged, plus new ids."""
    return stored.select(*ORDER_FIELDS).unionByName(new_orders(events, stored))


def check_constraints(events: DataFrame, stored: DataFrame) -> DataFrame:
    """The store's rules applied to each distinct confirmed message.

    A message is accepted when it is usable, its id is not stored, and it is
    the first usable message with that id in log order; exactly the messages
    an ingest adds.  The first message per id is found by an aggregate that
    folds repeated ids map-side, checked against the stored ids (one row per
    id on each side), and joined back to the messages on their log position,
    which is unique, so no task receives all messages of a hot id.
    """
    msgs = classify_confirmed(distinct_messages(route_events(events, CONFIRMED_TOPIC)))
    firsts = (msgs.filter("usable").groupBy("id")
              .agg(F.min(F.struct(*LOG_ORDER)).alias("_first"))
              .join(stored.select("id", F.lit(True).alias("_stored")), "id", "left")
              .select(F.col("_first.kafka_partition").alias("kafka_partition"),
                      F.col("_first.kafka_offset").alias("kafka_offset"),
                      F.lit(True).alias("_is_first"), "_stored"))
    marked = msgs.join(firsts, ["kafka_partition", "kafka_offset"], "left")
    is_first = F.coalesce(F.col("_is_first"), F.lit(False))
    accepted = F.col("usable") & is_first & F.col("_stored").isNull()
    reason = (F.when(~F.col("usable"), F.col("reason"))
              .when(~is_first, "id already seen earlier in the log")
              .when(F.col("_stored"), "id already stored"))
    return marked.select("kafka_partition", "kafka_offset",
                         F.when(F.col("has_id"), F.col("id")).alias("id"),
                         accepted.alias("accepted"), reason.alias("reject_reason"))


def quarantine_messages(events: DataFrame) -> DataFrame:
    """Every distinct message that can never be stored, with its raw payload."""
    bad_orders = classify_confirmed(events, DataFrame.select).filter(~F.col("usable"))
    bad_completions = classify_completions(events, DataFrame.select).filter(~F.col("usable"))
    cols = [*MESSAGE_KEY, "payload", "reason"]
    return bad_orders.select(*cols).unionByName(bad_completions.select(*cols)).distinct()


def encode_confirmed_orders(orders: DataFrame) -> DataFrame:
    """Stored orders as ``order_confirmed`` messages (JSON text, nulls written)."""
    return orders.select("id", F.lit(CONFIRMED_TOPIC).alias("topic"),
                         encode_json(*ORDER_FIELDS).alias("value"))


def encode_completions(clicks: DataFrame) -> DataFrame:
    """``order_completed`` messages for ``order_id, email_id`` rows, e.g. the
    board's "completed" clicks; whether the order exists is not checked."""
    return clicks.withColumn("topic", F.lit(COMPLETED_TOPIC)).withColumn(
        "value", encode_json("order_id", "email_id"))


def encode_completion_events(orders: DataFrame) -> DataFrame:
    """A completion message for every order already marked completed."""
    done = orders.filter(F.col("order_completed") == 1).select(
        "id", F.col("id").alias("order_id"), F.col("email").alias("email_id"))
    return encode_completions(done).select("id", "topic", "value")


# Reference decoding in DuckDB.  It checks JSON value types strictly where
# Spark reads every field as text; the two agree on the topics' payloads.
CONFIRMED_CTE = r"""
confirmed_raw AS (
  SELECT kafka_partition, kafka_offset, broker_ts, decode(value) AS payload
  FROM order_events WHERE topic = 'order_confirmed'
), confirmed_valid AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid_json FROM confirmed_raw
), confirmed_obj AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj
  FROM confirmed_valid
), confirmed AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload,
    obj ->> '$.id' AS id,
    coalesce(obj ->> '$.username', obj ->> '$.user') AS username,
    obj ->> '$.email' AS email,
    obj ->> '$.food' AS food,
    obj ->> '$.size' AS size,
    CASE WHEN json_type(obj, '$.cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN TRY_CAST(obj ->> '$.cost' AS DECIMAL(18,2)) END AS cost,
    CASE WHEN regexp_full_match(obj ->> '$.time',
           '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)')
         THEN TRY_CAST(obj ->> '$.time' AS TIMESTAMP) END AS "time",
    CASE WHEN json_type(obj, '$.order_completed') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(obj ->> '$.order_completed' AS INTEGER) END AS order_completed,
    obj IS NOT NULL AS is_obj,
    coalesce(json_type(obj, '$.id') = 'VARCHAR' AND length(obj ->> '$.id') > 0, false) AS has_id
  FROM confirmed_obj
), classified AS (
  SELECT *, has_id AND coalesce(length(username) <= 255, true) AND coalesce(length(email) <= 255, true)
            AND coalesce(length(food) <= 255, true) AND coalesce(length(size) <= 255, true) AS usable,
    CASE WHEN NOT coalesce(length(payload) > 0, false) THEN 'empty payload'
         WHEN NOT is_obj THEN 'not a JSON object'
         WHEN NOT has_id THEN 'missing or empty id'
         WHEN NOT (coalesce(length(username) <= 255, true) AND coalesce(length(email) <= 255, true)
                   AND coalesce(length(food) <= 255, true) AND coalesce(length(size) <= 255, true))
         THEN 'text longer than the store allows' END AS reason
  FROM confirmed
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rk
    FROM classified WHERE usable) WHERE rk = 1
)"""

COMPLETED_CTE = r"""
completed_raw AS (
  SELECT kafka_partition, kafka_offset, broker_ts, decode(value) AS payload
  FROM order_events WHERE topic = 'order_completed'
), completed_valid AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid_json FROM completed_raw
), completed_obj AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj
  FROM completed_valid
), completed_all AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload,
    obj ->> '$.order_id' AS order_id, obj ->> '$.email_id' AS email_id,
    coalesce(json_type(obj, '$.order_id') = 'VARCHAR' AND length(obj ->> '$.order_id') > 0, false)
      AS usable,
    CASE WHEN NOT coalesce(length(payload) > 0, false) THEN 'empty payload'
         WHEN obj IS NULL THEN 'not a JSON object'
         ELSE 'missing or empty order_id' END AS reason
  FROM completed_obj
), completions AS (
  SELECT * FROM completed_all WHERE usable
)"""

DECODE_ORDERS_SQL = f"""
WITH {CONFIRMED_CTE}
SELECT kafka_partition, kafka_offset, id, username, email, food, size, cost, "time", order_completed
FROM classified WHERE has_id
"""

DECODE_COMPLETIONS_SQL = f"""
WITH {COMPLETED_CTE}
SELECT kafka_partition, kafka_offset, order_id, email_id FROM completions
"""

DEDUPE_CONFIRMED_ORDERS_SQL = f"""
WITH {CONFIRMED_CTE}
SELECT id, username, email, food, size, cost, "time", order_completed, kafka_offset FROM firsts
"""

INGEST_ORDER_EVENTS_SQL = f"""
WITH {CONFIRMED_CTE}
SELECT id, username, email, food, size, cost, "time", order_completed FROM food_orders
UNION ALL
SELECT id, username, email, food, size, cost, "time", order_completed FROM firsts
WHERE id NOT IN (SELECT id FROM food_orders)
"""

CHECK_CONSTRAINTS_SQL = f"""
WITH {CONFIRMED_CTE}, msgs AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM classified
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY broker_ts, kafka_partition, kafka_offset) AS rk
  FROM msgs WHERE usable
)
SELECT r.kafka_partition, r.kafka_offset, r.id, r.rk = 1 AND s.id IS NULL AS accepted,
       CASE WHEN r.rk > 1 THEN 'id already seen earlier in the log'
            WHEN s.id IS NOT NULL THEN 'id already stored' END AS reject_reason
FROM ranked r LEFT JOIN food_orders s ON s.id = r.id
UNION ALL
SELECT kafka_partition, kafka_offset, CASE WHEN has_id THEN id END, false, reason
FROM msgs WHERE NOT usable
"""

QUARANTINE_ORDER_EVENTS_SQL = f"""
WITH {CONFIRMED_CTE}, {COMPLETED_CTE}
SELECT DISTINCT 'order_confirmed' AS topic, kafka_partition, kafka_offset, payload, reason
FROM classified WHERE NOT usable
UNION
SELECT DISTINCT 'order_completed', kafka_partition, kafka_offset, payload, reason
FROM completed_all WHERE NOT usable
"""

ROUTE_EVENTS_SQL = """
SELECT topic, kafka_partition, kafka_offset, broker_ts, value FROM order_events
WHERE topic = 'order_confirmed'
"""

MERGE_EVENTS_SQL = """
SELECT CASE topic WHEN 'order_confirmed' THEN 'confirmed' ELSE 'completed' END AS kind,
       kafka_partition, kafka_offset, broker_ts, decode(value) AS payload
FROM order_events WHERE topic IN ('order_confirmed', 'order_completed')
"""

READ_ORDER_EVENTS_SQL = """
SELECT kafka_partition, kafka_offset, broker_ts, decode(value) AS payload
FROM order_events WHERE topic = 'order_confirmed'
"""


def json_object_sql(pairs: list[tuple[str, str]]) -> str:
    """DuckDB text of a compact JSON object in Spark's ``to_json`` layout:
    strings escaped by ``to_json``, decimals written with their scale, nulls
    as ``null``."""
    parts = []
    for i, (key, expr) in enumerate(pairs):
        parts.append(f"'{'{' if i == 0 else ','}\"{key}\":' || coalesce({expr}, 'null')")
    return " || ".join(parts) + " || '}'"


def _text(c: str) -> str:
    return f"to_json({c})"


ORDER_JSON_SQL = json_object_sql([
    ("id", _text("id")), ("username", _text("username")), ("email", _text("email")),
    ("food", _text("food")), ("size", _text("size")), ("cost", "CAST(cost AS VARCHAR)"),
    ("time", _text("""strftime("time", '%Y-%m-%d %H:%M:%S')""")),
    ("order_completed", "CAST(order_completed AS VARCHAR)"),
])

ENCODE_CONFIRMED_ORDERS_SQL = f"""
SELECT id, 'order_confirmed' AS topic, {ORDER_JSON_SQL} AS value FROM food_orders
"""

ENCODE_COMPLETION_EVENTS_SQL = f"""
SELECT id, 'order_completed' AS topic,
       {json_object_sql([("order_id", _text("id")), ("email_id", _text("email"))])} AS value
FROM food_orders WHERE order_completed = 1
"""
