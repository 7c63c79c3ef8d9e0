"""Change-capture operators: decoding, filtering and inspecting the orders
change topic, rebuilding table state from it, and producing change events
from tables.

All functions take the raw topic columns (partition, offset, timestamp, key,
value) and work the same on a batch replay and on a stream micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeline import schemas
from surgeline.functions import envelope as env

POSITION = ["partition", "offset"]


def distinct_positions(raw: DataFrame) -> DataFrame:
    """One row per topic position.  Rows landed twice at one (partition,
    offset) are copies; redeliveries at other offsets are kept."""
    return raw.dropDuplicates(POSITION)


def per_position(raw: DataFrame, transform) -> DataFrame:
    """Apply a row-wise ``transform`` that keeps ``partition`` and ``offset`` and
    keep one row per topic position.

    Copies at one position are identical, so the transform comes first and the
    de-duplication shuffle carries its narrow rows instead of the JSON text.
    """
    return distinct_positions(transform(raw))


def decode_envelope(raw: DataFrame) -> DataFrame:
    """Decode every message into status, op, source times and typed order fields.

    ``status`` is 'tombstone', 'corrupt' or 'ok'.  For ok rows the order
    fields come from ``payload.after``, or from ``payload.before`` when
    ``after`` is NULL (deletes).  For tombstones and corrupt rows only
    ``order_id`` is filled, from the key JSON.  ``lsn`` is the log position
    of the change in the source database and ``commit_ms`` its commit time
    there, in epoch milliseconds.
    """
    # Exploding an array of one keeps later filters above the parse, which so runs once.
    parsed = (raw.withColumn("_all", F.explode(F.array(env.parsed_envelopes(F.col("value")))))
              .withColumn("_env", F.when(F.size("_all") == 1, F.col("_all")[0])))
    payload = F.col("_env.payload")
    ok = env.status(F.col("value"), F.col("_env")) == env.OK
    row = F.when(payload["after"].isNotNull(), payload["after"]).otherwise(payload["before"])
    fields = env.row_fields(row)
    out = parsed.select(
        "partition", "offset", "timestamp",
        env.status(F.col("value"), F.col("_env")).alias("status"),
        F.when(ok, payload["op"]).alias("op"),
        F.when(ok, payload["ts_ms"].try_cast("bigint")).alias("source_ts_ms"),
        F.when(ok, payload["source"]["lsn"].try_cast("bigint")).alias("lsn"),
        F.when(ok, payload["source"]["ts_ms"].try_cast("bigint")).alias("commit_ms"),
        F.when(ok, fields["order_id"]).otherwise(env.key_order_id(F.col("key"))).alias("order_id"),
        F.when(ok, fields["product_id"]).alias("product_id"),
        F.when(ok, fields["quantity"]).alias("quantity"),
        F.when(ok, fields["total_amount"]).alias("total_amount"),
        F.when(ok, fields["order_timestamp"]).alias("order_timestamp"),
        F.when(ok, env.exact_amount(row)).alias("total_amount_exact"),
    )
    return out


DECODED_COLUMNS = ["partition", "offset", "timestamp", "status", "op", "source_ts_ms", "order_id",
                   "product_id", "quantity", "total_amount", "order_timestamp"]


def filter_ops(decoded: DataFrame, ops: tuple[str, ...] = ("c",)) -> DataFrame:
    """Keep messages whose op is one of ``ops``; tombstones, corrupt messages
    and messages without op never match."""
    return decoded.where((F.col("status") == env.OK) & F.col("op").isin(*ops))


def order_fields(decoded: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """The typed insert view: four order fields plus the message clock as
    ``proc_time``.  ``order_timestamp`` is not carried."""
    return decoded.select("partition", "offset", "order_id", "product_id", "quantity", "total_amount",
                          F.col(time_col).alias("proc_time"))


def inspect_changes(raw: DataFrame) -> DataFrame:
    """Per message: status 'tombstone', 'corrupt', 'delete' (op d) or 'ok';
    op, order_id and quantity for ok and delete rows, NULL otherwise."""
    d = decode_envelope(raw)
    readable = d["status"] == env.OK
    status = F.when(readable & (F.col("op") == "d"), F.lit("delete")).otherwise(F.col("status"))
    return d.select("partition", "offset", status.alias("status"),
                    F.when(readable, F.col("op")).alias("op"),
                    F.when(readable, F.col("order_id")).alias("order_id"),
                    F.when(readable, F.col("quantity")).alias("quantity"))


def status_counts(decoded: DataFrame) -> DataFrame:
    """Message counts per (status, op), corrupt and tombstone rows included."""
    return decoded.groupBy("status", "op").agg(F.count(F.lit(1)).alias("n_messages"))


def capture_latency(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour of message time: readable messages with a source commit time,
    and the median, 99th percentile and maximum of the delay from the
    database commit to the topic record, in milliseconds.  Percentiles come
    from mergeable sketches, so an hour of any size is combined map-side."""
    delay = F.unix_millis(F.col("timestamp")) - F.col("commit_ms")
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (decoded.where((F.col("status") == "ok") & F.col("commit_ms").isNotNull())
            .groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("_q"), F.max(delay).alias("max_ms"))
            .select("hour_start", "n_messages", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"),
                    "max_ms"))


def message_label(decoded: DataFrame) -> Column:
    """payload.op when present, else 'tombstone', 'corrupt' or 'missing_op'."""
    return (F.when(F.col("status") == env.OK, F.coalesce(F.col("op"), F.lit("missing_op")))
            .otherwise(F.col("status")))


def message_digests(raw: DataFrame) -> DataFrame:
    """Per non-tombstone message: position, key, and a SHA-256 digest and the
    length of the value, which stand in for the value's bytes."""
    return (raw.where(F.col("value").isNotNull())
            .select("partition", "offset", "key", F.sha2(F.col("value"), 256).alias("_digest"),
                    F.length("value").alias("_len")))


def redeliveries(digests: DataFrame) -> DataFrame:
    """Messages delivered more than once at different positions.

    Copies have equal key bytes and value bytes.  Messages are grouped on
    their key and value digest, so the grouping shuffle carries 40 bytes per
    message instead of the envelope text.  ``digests`` comes from
    ``message_digests`` with one row per topic position.
    """
    return (digests.groupBy("key", "_digest", "_len")
            .agg(F.min(F.struct("partition", "offset")).alias("_first"),
                 F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2)
            .select(F.col("key").cast("string").alias("key"),
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), "n_copies"))


def with_newest_before(raw: DataFrame, block: int = 1 << 16) -> DataFrame:
    """One row per topic position with ``newest_before``: the greatest timestamp, in
    microseconds, among the messages of its partition with a smaller offset.

    A running maximum per Kafka partition would put a whole partition in
    one task.  Offsets are cut into blocks of ``block``; one shuffle places
    each (partition, block) in one task, where a window drops repeated
    positions and keeps the running maximum inside the block.  The block
    maxima form a small table whose prefix maximum per partition is joined
    back.
    """
    msgs = raw.withColumns({"_ts": F.unix_micros(F.col("timestamp")), "_block": F.floor(F.col("offset") / F.lit(block))})
    placed = msgs.repartition("partition", "_block")
    copy = Window.partitionBy("partition", "_block", "offset").orderBy("_ts")
    unique = placed.withColumn("_copy", F.row_number().over(copy)).where(F.col("_copy") == 1)
    inside = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = unique.withColumn("_in_block", F.max("_ts").over(inside))
    per_block = scanned.groupBy("partition", "_block").agg(F.max("_ts").alias("_block_max"))
    earlier = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("partition", "_block", F.max("_block_max").over(earlier).alias("_before_block"))
    return (scanned.join(prefix, ["partition", "_block"], "left")
            .select(*raw.columns, F.greatest(F.col("_in_block"), F.col("_before_block")).alias("newest_before")))


def late_messages(raw: DataFrame, slack_us: int = 10_000_000, block: int = 1 << 16) -> DataFrame:
    """Messages whose partition already held a message with a smaller offset
    and a timestamp more than ``slack_us`` later. Rows landed twice at one position
    count once."""
    behind = F.col("newest_before") - F.unix_micros(F.col("timestamp"))
    return (with_newest_before(raw.select("partition", "offset", "timestamp"), block).where(behind > F.lit(slack_us))
            .select("partition", "offset", "timestamp", behind.alias("lateness_us")))


def latest_states(decoded: DataFrame) -> DataFrame:
    """Per order, the deciding change: the readable r/c/u/d message with the
    greatest log position (ties: greatest offset).  Keeps deletes as rows with
    op 'd' so that merging later batches cannot resurrect a deleted order."""
    changes = decoded.where((F.col("status") == env.OK) & F.col("op").isin("r", "c", "u", "d")
                            & F.col("order_id").isNotNull())
    state = F.struct(
        F.col("lsn"), F.col("offset"), F.col("op"), F.col("product_id"), F.col("quantity"),
        F.col("total_amount_exact").alias("total_amount"), F.col("order_timestamp"))
    return (changes.groupBy("order_id")
            .agg(F.max_by(state, F.struct("lsn", "offset")).alias("_s"))
            .select("order_id", "_s.*"))


def order_versions(decoded: DataFrame) -> DataFrame:
    """One row per version of an order, with the time span in which it was valid.

    Messages of one order at one log position are one change; the greatest offset
    decides, which also settles copies of a message. A version ends where the next
    change of its order begins, deletes included. One shuffle by order serves both
    windows, and an order's history is short.
    """
    changes = decoded.where((F.col("status") == env.OK) & F.col("op").isin("r", "c", "u", "d")
                            & F.col("order_id").isNotNull() & F.col("lsn").isNotNull())
    rows = changes.select("order_id", "lsn", "op", "product_id", "quantity", F.col("total_amount_exact").alias("total_amount"),
                          "order_timestamp", F.timestamp_millis("commit_ms").alias("valid_from"), "offset").repartition("order_id")
    copies = Window.partitionBy("order_id", "lsn").orderBy(F.desc("offset"))
    single = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy", "offset")
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("lsn"))
    return single.withColumn("valid_to", following).where(F.col("op") != "d")


def current_orders(states: DataFrame) -> DataFrame:
    """Orders present after applying the deciding changes (deletes removed)."""
    return states.where(F.col("op") != "d").select(*schemas.ORDER_COLUMNS)


def _differs(left: str, right: str, col: str) -> Column:
    return ~F.col(f"{left}.{col}").eqNullSafe(F.col(f"{right}.{col}"))


def table_diff(new: DataFrame, old: DataFrame, key: str = "order_id",
               columns: list[str] = schemas.ORDER_VALUE_COLUMNS, carry_old: tuple[str, ...] = ()) -> DataFrame:
    """Full outer comparison by key: side flags plus the differing columns.
    ``carry_old`` names extra columns of ``old`` kept as ``old_<name>``."""
    n = new.select(key, *columns).alias("n")
    o = old.select(key, *columns, *carry_old).alias("o")
    joined = n.join(o, F.col(f"n.{key}") == F.col(f"o.{key}"), "full")
    mismatched = F.filter(F.array(*[F.when(_differs("n", "o", c), F.lit(c)) for c in columns]),
                          lambda x: x.isNotNull())
    return joined.select(
        F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key),
        F.col(f"n.{key}").isNotNull().alias("_in_new"),
        F.col(f"o.{key}").isNotNull().alias("_in_old"),
        mismatched.alias("mismatched"),
        *[F.col(f"n.{c}").alias(f"new_{c}") for c in columns],
        *[F.col(f"o.{c}").alias(f"old_{c}") for c in list(columns) + list(carry_old)],
    )


def to_change_events(new: DataFrame, old: DataFrame, key: str = "order_id") -> DataFrame:
    """Change events between two table states: 'c' only in ``new``, 'd' only in
    ``old``, 'u' when a value differs (NULL equals NULL).  Rows carry the new
    values for c and u and the old values for d."""
    cols = schemas.ORDER_VALUE_COLUMNS
    d = table_diff(new, old, key, cols)
    op = (F.when(~F.col("_in_old"), F.lit("c"))
          .when(~F.col("_in_new"), F.lit("d"))
          .when(F.size("mismatched") > 0, F.lit("u")))
    side = F.col("_in_new")
    return (d.withColumn("op", op).where(F.col("op").isNotNull())
            .select("op", key, *[F.when(side, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c)
                                 for c in cols]))


_AFTER_TYPE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_amount", T.DecimalType(10, 2)),
    T.StructField("order_timestamp", T.LongType()),
])


def _after(df: DataFrame) -> Column:
    return F.struct(F.col("order_id").cast("bigint").alias("order_id"),
                    F.col("product_id").cast("bigint").alias("product_id"),
                    F.col("quantity").cast("int").alias("quantity"),
                    F.col("total_amount").cast("decimal(10,2)").alias("total_amount"),
                    F.unix_micros(F.col("order_timestamp")).alias("order_timestamp"))


def envelope_json(op: Column, before: Column, after: Column, ts_ms: Column | None = None) -> Column:
    """A change envelope as JSON text; NULL fields are written as JSON null.
    Decimals are written as JSON numbers with their exact digits."""
    payload = F.struct(before.alias("before"), after.alias("after"), op.alias("op"),
                       (ts_ms if ts_ms is not None else F.lit(None).cast("bigint")).alias("ts_ms"))
    return F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})


def snapshot_read_events(orders: DataFrame, ts_ms: Column | None = None) -> DataFrame:
    """Snapshot-read ('r') events for every row of the orders table, as the
    capture emits when it starts: message key and value JSON per order."""
    value = envelope_json(F.lit("r"), F.lit(None).cast(_AFTER_TYPE), _after(orders), ts_ms)
    key = F.to_json(F.struct(F.col("order_id").cast("bigint").alias("order_id")))
    return orders.select(F.col("order_id").cast("bigint").alias("order_id"), key.alias("key"),
                         value.alias("value"))


def change_event_envelopes(events: DataFrame) -> DataFrame:
    """Message key and JSON envelope of each change event. Deletes carry their row
    as ``before``, all others as ``after``."""
    row, is_delete = _after(events), F.col("op") == "d"
    value = envelope_json(F.col("op"), F.when(is_delete, row), F.when(~is_delete, row))
    key = F.to_json(F.struct(F.col("order_id").cast("bigint").alias("order_id")))
    return events.select("order_id", "op", key.alias("key"), value.alias("value"))
