"""Order-form intake: validate, price and build orders, then encode them.

A submission is valid when name, email, phone number, food, size and city
are all present and non-empty; nothing is trimmed, so a single space is a
value.  Pricing looks up the lower-cased (food, size) in the price list and
charges 0 for pairs it does not list; the order keeps the text as submitted.
Repeated deliveries of one submission share a ``request_id`` and count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.buckets import truncate_to_second
from comanda.functions.payloads import encode_json, non_empty
from comanda.schema import CONFIRMED_TOPIC, MONEY, REQUEST_FIELDS


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``.

    Rows sharing a request id are re-delivered copies, equal in every column,
    so a plain ``distinct`` (a hash aggregate) drops them.
    """
    return requests.distinct()


def _missing(name: str) -> Column:
    return ~non_empty(F.col(name))


def validate_requests(requests: DataFrame) -> DataFrame:
    missing = reduce(lambda a, b: a + b,
                     [_missing(c).cast("int") for c in REQUEST_FIELDS])
    return (distinct_requests(requests)
            .select("request_id", (missing == 0).alias("is_valid"),
                    missing.alias("missing_fields")))


def quarantine_requests(requests: DataFrame) -> DataFrame:
    """Invalid submissions with the names of their missing fields, in form order."""
    missing = F.array_compact(F.array(*[F.when(_missing(c), F.lit(c))
                                         for c in REQUEST_FIELDS]))
    return (distinct_requests(requests)
            .select("request_id", missing.alias("missing"), *REQUEST_FIELDS)
            .filter(F.size("missing") > 0))


def valid_requests(requests: DataFrame) -> DataFrame:
    ok = reduce(lambda a, b: a & b, [non_empty(F.col(c)) for c in REQUEST_FIELDS])
    return distinct_requests(requests).filter(ok)


def double_submits(requests: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Valid forms sent again within ``gap_seconds`` of the same form, with the one to keep.

    Forms are the same when all their fields are.  Each is compared with the
    one just before it, so a chain of quick repeats has one kept form.
    """
    same_form = Window.partitionBy(*REQUEST_FIELDS).orderBy("submitted_at", "request_id")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    repeated = F.coalesce(
        F.col("submitted_at") <= F.lag("submitted_at").over(same_form) + gap, F.lit(False))
    kept = F.last(F.when(~F.col("repeated"), F.col("request_id")), ignorenulls=True)
    return (valid_requests(requests).withColumn("repeated", repeated)
            .withColumn("kept_request_id", kept.over(same_form))
            .where("repeated").select("request_id", "kept_request_id", "email"))


def price_lookup(prices: DataFrame) -> DataFrame:
    """The price list keyed by lower-cased (food, size), one price per key.

    A list that fails ``validate_price_list`` would otherwise multiply
    requests in the join; here a repeated key keeps its lowest price.
    """
    return (prices.groupBy(F.lower("food").alias("_food"), F.lower("size").alias("_size"))
            .agg(F.min("price").alias("_price")))


def _priced(requests: DataFrame, prices: DataFrame) -> DataFrame:
    lookup = price_lookup(prices)
    cond = ((F.lower(requests["food"]) == lookup["_food"])
            & (F.lower(requests["size"]) == lookup["_size"]))
    return (requests.join(lookup, cond, "left")
            .withColumn("cost", F.coalesce(F.col("_price"), F.lit(0)).cast(MONEY))
            .drop("_food", "_size", "_price"))


def price_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Every distinct submission priced, valid or not."""
    return (_priced(distinct_requests(requests), prices)
            .select("request_id", "food", "size", "cost"))


def stable_uuid(key: Column, namespace: str) -> Column:
    """A UUID-shaped id derived from ``key``: the same key always gives the
    same id, so a rerun of a job rebuilds identical orders."""
    h = F.sha2(F.concat(F.lit(namespace + ":"), key), 256)
    variant = F.lit("89ab").substr(
        (F.conv(h.substr(17, 1), 16, 10).cast("int") % 4) + 1, F.lit(1))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4),
                       F.concat(F.lit("4"), h.substr(14, 3)),
                       F.concat(variant, h.substr(18, 3)), h.substr(21, 12))


BUILT_ORDER_COLUMNS = ["request_id", "id", "username", "email", "phone_number", "food",
                       "size", "cost", "city", "time", "order_completed"]


def build_orders(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """One new active order per valid submission, time cut to whole seconds."""
    return (_priced(valid_requests(requests), prices)
            .select("request_id",
                    stable_uuid(F.col("request_id"), "order").alias("id"),
                    F.col("name").alias("username"), "email", "phone_number", "food",
                    "size", "cost", "city",
                    truncate_to_second(F.col("submitted_at")).alias("time"),
                    F.lit(0).alias("order_completed")))


def encode_intake(orders: DataFrame) -> DataFrame:
    """Built orders as ``order_confirmed`` messages with all ten payload keys."""
    return orders.select(
        "request_id", F.lit(CONFIRMED_TOPIC).alias("topic"),
        encode_json("id", "username", "email", "phone_number", "food", "size", "cost",
                    "city", "time", "order_completed").alias("value"))


def order_intake(requests: DataFrame, prices: DataFrame) -> DataFrame:
    return encode_intake(build_orders(requests, prices))


def validate_price_list(prices: DataFrame) -> DataFrame:
    """Lower-cased (food, size) pairs that appear twice or have a null part."""
    return (prices.groupBy(F.lower("food").alias("food"), F.lower("size").alias("size"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("price").isNull()).alias("n_null_price"))
            .filter((F.col("n_rows") > 1) | (F.col("n_null_price") > 0)
                    | F.col("food").isNull() | F.col("size").isNull()))


_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM order_requests)"
_OK = " AND ".join(f"coalesce(length({c}) > 0, false)" for c in REQUEST_FIELDS)
_MISSING = " + ".join(f"CAST(NOT coalesce(length({c}) > 0, false) AS INTEGER)"
                      for c in REQUEST_FIELDS)

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, {_OK} AS is_valid, {_MISSING} AS missing_fields FROM {_REQUESTS}
"""

QUARANTINE_REQUESTS_SQL = f"""
SELECT request_id,
  list_filter([{', '.join(f"CASE WHEN NOT coalesce(length({c}) > 0, false) THEN '{c}' END"
                          for c in REQUEST_FIELDS)}], lambda x: x IS NOT NULL) AS missing,
  {', '.join(REQUEST_FIELDS)}
FROM {_REQUESTS} WHERE NOT ({_OK})
"""

PRICE_REQUESTS_SQL = f"""
SELECT r.request_id, r.food, r.size, CAST(coalesce(p.price, 0) AS DECIMAL(18,2)) AS cost
FROM {_REQUESTS} r
LEFT JOIN (SELECT lower(food) AS food, lower(size) AS size, min(price) AS price
           FROM menu_prices GROUP BY 1, 2) p
  ON p.food = lower(r.food) AND p.size = lower(r.size)
"""

VALIDATE_PRICE_LIST_SQL = """
SELECT lower(food) AS food, lower(size) AS size, count(*) AS n_rows,
       count(*) FILTER (WHERE price IS NULL) AS n_null_price
FROM menu_prices GROUP BY 1, 2
HAVING count(*) > 1 OR count(*) FILTER (WHERE price IS NULL) > 0
    OR lower(food) IS NULL OR lower(size) IS NULL
"""

_HASH = "sha256('order:' || request_id)"
_UUID = (f"substr({_HASH}, 1, 8) || '-' || substr({_HASH}, 9, 4) || '-4' || substr({_HASH}, 14, 3)"
         f" || '-' || substr('89ab', CAST(('0x' || substr({_HASH}, 17, 1)) AS INTEGER) % 4 + 1, 1)"
         f" || substr({_HASH}, 18, 3) || '-' || substr({_HASH}, 21, 12)")

BUILD_ORDERS_SQL = f"""
SELECT r.request_id, {_UUID.replace('request_id', 'r.request_id')} AS id, r.name AS username,
       r.email, r.phone_number, r.food, r.size, CAST(coalesce(p.price, 0) AS DECIMAL(18,2)) AS cost,
       r.city, date_trunc('second', r.submitted_at) AS "time", 0 AS order_completed
FROM {_REQUESTS} r
LEFT JOIN (SELECT lower(food) AS food, lower(size) AS size, min(price) AS price
           FROM menu_prices GROUP BY 1, 2) p
  ON p.food = lower(r.food) AND p.size = lower(r.size)
WHERE {_OK.replace('coalesce(length(', 'coalesce(length(r.')}
"""


def _order_intake_sql() -> str:
    from comanda.operators.messages import json_object_sql
    text = [(c, f"to_json({c})") for c in ["id", "username", "email", "phone_number", "food", "size"]]
    value = json_object_sql(text + [
        ("cost", "CAST(cost AS VARCHAR)"), ("city", "to_json(city)"),
        ("time", """to_json(strftime("time", '%Y-%m-%d %H:%M:%S'))"""),
        ("order_completed", "CAST(order_completed AS VARCHAR)")])
    return f"""
SELECT request_id, 'order_confirmed' AS topic, {value} AS value FROM ({BUILD_ORDERS_SQL})
"""


ORDER_INTAKE_SQL = _order_intake_sql()


def price_mismatches(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders whose cost is not the list price of their lower-cased (food, size)
    (0 for pairs off the list), e.g. from a producer with a stale menu."""
    priced = _priced(orders.withColumnRenamed("cost", "charged"), prices)
    return (priced.filter(~F.col("charged").eqNullSafe(F.col("cost")))
            .select("id", "food", "size", F.col("charged").alias("cost"),
                    F.col("cost").alias("list_price")))


def _mismatch_sql() -> str:
    from comanda.operators.messages import CONFIRMED_CTE
    return f"""
WITH {CONFIRMED_CTE}
SELECT f.id, f.food, f.size, f.cost, CAST(coalesce(p.price, 0) AS DECIMAL(18,2)) AS list_price
FROM firsts f
LEFT JOIN (SELECT lower(food) AS food, lower(size) AS size, min(price) AS price
           FROM menu_prices GROUP BY 1, 2) p
  ON p.food = lower(f.food) AND p.size = lower(f.size)
WHERE f.cost IS DISTINCT FROM CAST(coalesce(p.price, 0) AS DECIMAL(18,2))
"""


PRICE_MISMATCHES_SQL = _mismatch_sql()
