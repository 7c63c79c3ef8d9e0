"""Column expressions that decode change-message envelopes.

A message value is UTF-8 JSON ``{"payload": {"op", "before", "after",
"source", "ts_ms"}}``; an optional top-level ``schema`` block and unknown
fields are ignored.  A NULL value is a tombstone.  Bytes that are not valid
UTF-8, and text that is not a JSON object holding a ``payload`` object, are
corrupt.  Leaves are parsed as text and converted with ``try_cast`` so
quoted numbers decode and failures give NULL instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeline import schemas

TOMBSTONE, CORRUPT, OK = "tombstone", "corrupt", "ok"


def value_text(value: Column) -> Column:
    """The value as text, or NULL when it is NULL or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parsed_envelopes(value: Column) -> Column:
    """The value as an array of envelopes, parsed with the declared schema (all
    leaves text). Read as the inside of an array, text after the object fails to
    parse, and a second object makes a second element."""
    return F.from_json(F.concat(F.lit("["), value_text(value), F.lit("]")), T.ArrayType(schemas.ENVELOPE),
                       {"allowSingleQuotes": "false"})


def status(value: Column, envelope: Column) -> Column:
    return (F.when(value.isNull(), F.lit(TOMBSTONE))
            .when(envelope.isNull() | envelope["payload"].isNull(), F.lit(CORRUPT))
            .otherwise(F.lit(OK)))


def key_order_id(key: Column) -> Column:
    """``order_id`` from the message key JSON, NULL when the key does not parse."""
    return F.from_json(value_text(key), schemas.KEY_ENVELOPE)["order_id"].try_cast("bigint")


def row_fields(row: Column) -> dict[str, Column]:
    """Typed order fields of an ``after``/``before`` text struct."""
    return {
        "order_id": row["order_id"].try_cast("bigint"),
        "product_id": row["product_id"].try_cast("bigint"),
        "quantity": row["quantity"].try_cast("int"),
        "total_amount": row["total_amount"].try_cast("double"),
        "order_timestamp": F.timestamp_micros(row["order_timestamp"].try_cast("bigint")),
    }


def exact_amount(row: Column) -> Column:
    """``total_amount`` rounded half up to cents, converted from its text."""
    return row["total_amount"].try_cast("decimal(38,18)").try_cast("decimal(10,2)")
