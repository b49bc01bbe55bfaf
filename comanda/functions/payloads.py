"""Decoding and encoding the JSON payloads of the two order topics.

Payloads are parsed with ``from_json`` into a struct of VARIANT fields plus
a corrupt-record column.  A VARIANT keeps each value's JSON type, so the
rules can be exact: an id must be a JSON string, a cost a JSON number, a
status a JSON integer and a time a JSON string in one of the producers'
formats; anything else reads as null.  (Typing the fields inside
``from_json`` instead would turn one badly typed field into a corrupt record
with a partial row.)  A payload is a JSON object exactly when the struct is
not null and the corrupt-record column is empty: malformed or truncated text,
``null``, ``[]`` and bare values set that column, and empty or null payloads
give no struct at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comanda.schema import MAX_TEXT_LENGTH

CORRUPT = "_corrupt_record"

# Every key either producer writes.  The older producer writes ``user``
# instead of ``username``; phone number and city are not stored.
CONFIRMED_PAYLOAD_DDL = (
    "id VARIANT, username VARIANT, user VARIANT, email VARIANT, food VARIANT, "
    f"size VARIANT, cost VARIANT, time VARIANT, order_completed VARIANT, {CORRUPT} STRING"
)
COMPLETED_PAYLOAD_DDL = f"order_id VARIANT, email_id VARIANT, {CORRUPT} STRING"

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# VARIANT types of JSON numbers, and of JSON integers.
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# 'yyyy-MM-dd HH:mm:ss', or ISO 'yyyy-MM-ddTHH:mm:ss' with up to six fraction digits.
TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)$"
)

# Written form of order times in encoded messages.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ENCODE_OPTIONS = {"timestampNTZFormat": TIME_FORMAT, "ignoreNullFields": "false"}


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; null stays null, empty stays empty."""
    return value.cast("string")


def _one_value(text: Column) -> Column:
    """The text, or a broken one if anything follows its first JSON value.

    The parser stops after that value, so text with something after a brace
    is parsed again as the only item of a list.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    alone = F.coalesce(F.size(items) == 1, F.lit(False))
    return F.when(text.rlike(r"\}\s*\S") & ~alone, F.lit("{")).otherwise(text)


def parse_confirmed(text: Column) -> Column:
    return F.from_json(_one_value(text), CONFIRMED_PAYLOAD_DDL, _JSON_OPTIONS)


def parse_completed(text: Column) -> Column:
    return F.from_json(_one_value(text), COMPLETED_PAYLOAD_DDL, _JSON_OPTIONS)


def is_json_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def non_empty(c: Column) -> Column:
    """True for a non-null string of length above zero; never null."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def within_limit(c: Column) -> Column:
    """True when ``c`` is null or at most the store's text limit."""
    return F.coalesce(F.length(c) <= MAX_TEXT_LENGTH, F.lit(True))


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_text(v: Column) -> Column:
    """Any JSON value as text (a number as its digits); JSON null as null."""
    return F.try_variant_get(v, "$", "string")


def as_string(v: Column) -> Column:
    """A JSON string's text; any other JSON value null."""
    return F.when(json_type(v) == "STRING", as_text(v))


def as_money(v: Column) -> Column:
    """A JSON number as decimal(18,2) (12.5 gives 12.50); anything else null."""
    return F.when(json_type(v).rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "decimal(18,2)"))


def as_status(v: Column) -> Column:
    """A JSON integer as int; anything else, or out of range, null."""
    return F.when(json_type(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "int"))


def as_order_time(v: Column) -> Column:
    """Either producer's time format as a local timestamp; other forms null."""
    text = as_string(v)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def confirmed_fields(parsed: Column) -> dict[str, Column]:
    """Typed order columns of a parsed confirmed payload."""
    return {
        "id": as_string(parsed["id"]),
        "username": F.coalesce(as_text(parsed["username"]), as_text(parsed["user"])),
        "email": as_text(parsed["email"]),
        "food": as_text(parsed["food"]),
        "size": as_text(parsed["size"]),
        "cost": as_money(parsed["cost"]),
        "time": as_order_time(parsed["time"]),
        "order_completed": as_status(parsed["order_completed"]),
    }


def completion_fields(parsed: Column) -> dict[str, Column]:
    return {"order_id": as_string(parsed["order_id"]), "email_id": as_text(parsed["email_id"])}


def encode_json(*cols: Column | str) -> Column:
    """UTF-8 JSON text of an object of ``cols``; nulls are written as null."""
    return F.to_json(F.struct(*cols), ENCODE_OPTIONS)
