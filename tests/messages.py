"""Small change topics built by the tests.  All orders, keys and values are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from surgeline import schemas

T0 = dt.datetime(2024, 1, 1, 14, 0, 0, tzinfo=dt.timezone.utc)


def envelope(op, after=None, before=None, lsn=None, schema_block=False):
    payload = {"before": before, "after": after, "source": {"lsn": lsn, "ts_ms": 1}, "op": op, "ts_ms": 2}
    doc = {"payload": payload}
    if schema_block:
        doc = {"schema": {"type": "struct", "fields": []}, **doc}
    return json.dumps(doc).encode()


def row(order_id, product_id, quantity, amount=1.0, ts=1712190189955961):
    return {"order_id": order_id, "product_id": product_id, "quantity": quantity, "total_amount": amount,
            "order_timestamp": ts}


def key(order_id):
    return json.dumps({"order_id": order_id}).encode()


def edge_case_topic():
    """Seconds after 14:00: a snapshot read, creates on both sides of a window
    boundary, an update, a delete and its tombstone, corrupt text, invalid
    UTF-8 and a create without product."""
    s = lambda sec: T0 + dt.timedelta(seconds=sec)
    return [
        (0, 0, s(0), key(1), envelope("r", row(1, 1, 2), lsn=10)),
        (0, 1, s(1), key(4), envelope("c", row(4, 1, 10), lsn=11)),
        (0, 2, s(5), key(6), envelope("c", row(6, 2, 15), lsn=12, schema_block=True)),
        (0, 3, s(9.999), key(5), envelope("c", {**row(5, "1", "11"), "total_amount": "3.5"}, lsn=13)),
        (0, 4, s(10), key(7), envelope("c", row(7, 1, 20), lsn=14)),
        (0, 5, s(11), key(4), envelope("u", row(4, 1, 99), lsn=15)),
        (0, 6, s(12), key(6), envelope("d", None, before=row(6, None, 0, 0.0, None), lsn=16)),
        (0, 7, s(12), key(6), None),
        # Deliberately corrupted values, made up for the test: truncated JSON
        # and bytes that are not valid UTF-8.
        (0, 8, s(13), key(9), b"{bad"),
        (0, 9, s(13), key(10), b"\xff\xfe{}"),
        (0, 10, s(14), key(8), envelope("c", row(8, None, 3), lsn=17)),
        (0, 10, s(14), key(8), envelope("c", row(8, None, 3), lsn=17)),
    ]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_CHANGES)
