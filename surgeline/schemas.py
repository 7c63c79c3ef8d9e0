"""Declared schemas of the inputs, the change envelope and the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_COLUMNS = ["order_id", "product_id", "quantity", "total_amount", "order_timestamp"]
ORDER_VALUE_COLUMNS = ["product_id", "quantity", "total_amount", "order_timestamp"]

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("base_price", T.DecimalType(10, 2)),
    T.StructField("category", T.StringType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_amount", T.DecimalType(10, 2)),
    T.StructField("order_timestamp", T.TimestampType()),
])

ORDER_SNAPSHOTS = T.StructType(ORDERS.fields + [T.StructField("_loaded_at", T.TimestampType())])

# Landed topic records: the columns a Kafka source exposes, minus topic metadata.
RAW_CHANGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Every leaf of the envelope is read as text and converted afterwards, so an
# older producer that quotes numbers ("quantity":"3") still decodes.
_ROW_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])
ENVELOPE = T.StructType([
    T.StructField("payload", T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
        T.StructField("before", _ROW_TEXT),
        T.StructField("after", _ROW_TEXT),
        T.StructField("source", T.StructType([
            T.StructField("lsn", T.StringType()),
            T.StructField("ts_ms", T.StringType()),
        ])),
    ])),
])
KEY_ENVELOPE = T.StructType([T.StructField("order_id", T.StringType())])

FEATURE_REQUESTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

DEMAND_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("avg_quantity", T.DoubleType()),
    T.StructField("hour_of_day", T.IntegerType()),
])

PRODUCT_STATS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_quantity", T.DoubleType()),
])

RUNS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_path", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])
