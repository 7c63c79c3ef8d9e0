"""Jobs over the orders change topic: decoding, inspection, statistics and
rebuilding the orders table from the log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import cdc, delivery, windows
from surgeline.session import cut_lineage, job
from surgeline.sources import changes as topic
from surgeline.sources import tables
from surgeline.sources.sinks import KeyedTable

log = logging.getLogger(__name__)

STATS_KEYS = ["product_id", "window_start"]
STATS_COLUMNS = ["product_id", "window_start", "window_end", "avg_quantity"]


@job
def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic, earliest to latest offset, as landed (copies included)."""
    return topic.replay_changes(spark, topic.landed_topic(tables_dir))


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic position, raw columns."""
    return cdc.distinct_positions(topic_records(spark, tables_dir))


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic position decoded."""
    return cdc.per_position(topic_records(spark, tables_dir), cdc.decode_envelope)


def insert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed inserted orders, one per topic position."""
    return cdc.per_position(topic_records(spark, tables_dir),
                        lambda raw: cdc.order_fields(cdc.filter_ops(cdc.decode_envelope(raw), ("c",))))


@job
def change_envelope_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded into status, op, source time and typed fields."""
    return decoded_messages(spark, tables_dir).select(*cdc.DECODED_COLUMNS)


@job
def order_insert_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed inserted orders with the message clock."""
    return insert_messages(spark, tables_dir)


@job
def change_topic_inspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-message status, op, order id and quantity; bad messages are reported,
    never fatal.  The replay reads from the earliest offset and commits
    nothing; the total message count is logged."""
    inspected = cut_lineage(cdc.per_position(topic_records(spark, tables_dir), cdc.inspect_changes))
    report_message_count(inspected)
    return inspected


def report_message_count(inspected: DataFrame) -> int:
    """Total number of inspected messages, logged for the operator."""
    total = inspected.count()
    log.info("inspected %d change messages", total)
    return total


@job
def change_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.status_counts(decoded_messages(spark, tables_dir))


@job
def change_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.redeliveries(cdc.per_position(topic_records(spark, tables_dir), cdc.message_digests))


@job
def capture_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly delay from the database commit of a change to its topic record."""
    return cdc.capture_latency(decoded_messages(spark, tables_dir))


@job
def late_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.late_messages(topic_records(spark, tables_dir))


@job
def window_stats(spark: SparkSession, tables_dir: str, integer_avg: bool = True) -> DataFrame:
    """Per-product 10-second statistics over inserted orders of the whole topic,
    windowed on the message timestamp."""
    return windows.product_stats(insert_messages(spark, tables_dir), "proc_time", "10 seconds", integer_avg)


def stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed statistics table, partitioned by window date so that a merge
    rewrites only the days it touches."""
    return KeyedTable(spark, path, STATS_KEYS, partition_by=["window_date"])


def with_window_date(stats: DataFrame) -> DataFrame:
    return stats.withColumn("window_date", F.to_date("window_start"))


@job
def product_window_stats_replay(spark: SparkSession, tables_dir: str, stats_path: str | None = None) -> DataFrame:
    """Bounded replay: compute the statistics of the whole topic in one batch,
    upsert them into the keyed statistics table and return the table."""
    table = stats_table(spark, stats_path or session.scratch_path(spark, "product_stats"))
    table.merge(with_window_date(window_stats(spark, tables_dir)), check_unique=False)
    return table.read().select(*STATS_COLUMNS)


@job
def product_window_stats_exact_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_stats(spark, tables_dir, integer_avg=False)


@job
def flash_sale_windows(spark: SparkSession, tables_dir: str, min_orders: int = 20) -> DataFrame:
    return windows.flash_sale_windows(insert_messages(spark, tables_dir), min_orders)


@job
def heavy_hitter_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return windows.heavy_hitters(insert_messages(spark, tables_dir), k)


@job
def order_state_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table rebuilt from the log in one batch."""
    return cdc.current_orders(cdc.latest_states(decoded_messages(spark, tables_dir)))


@job
def change_table_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders where the state rebuilt from the log and the current table disagree."""
    rebuilt = order_state_batch(spark, tables_dir)
    current = tables.read_table(spark, tables_dir, "shop_orders")
    d = cdc.table_diff(rebuilt, current)
    kind = (F.when(~F.col("_in_new"), F.lit("missing_in_changes"))
            .when(~F.col("_in_old"), F.lit("missing_in_table"))
            .when(F.size("mismatched") > 0, F.lit("value_mismatch")))
    empty = F.array().cast("array<string>")
    return (d.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("order_id", "kind",
                    F.when(F.col("kind") == "value_mismatch", F.col("mismatched")).otherwise(empty)
                    .alias("mismatched")))


@job
def initial_snapshot_events(spark: SparkSession, tables_dir: str, sink_path: str | None = None) -> DataFrame:
    """Snapshot-read events for every order, written as message key and value."""
    events = cdc.snapshot_read_events(tables.read_table(spark, tables_dir, "shop_orders"))
    path = sink_path or session.scratch_path(spark, "initial_snapshot_events")
    (events.select("order_id", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path).select("order_id", F.col("value").cast("string").alias("value"))


def changes_since_first_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events between the first full extract and the current table."""
    snaps = tables.read_table(spark, tables_dir, "order_snapshots")
    first = snaps.agg(F.min("_loaded_at")).first()[0]
    old = snaps.where(F.col("_loaded_at") == F.lit(first)).dropDuplicates(["order_id", "_loaded_at"])
    return cdc.to_change_events(tables.read_table(spark, tables_dir, "shop_orders"), old)


@job
def snapshot_change_events(spark: SparkSession, tables_dir: str, sink_path: str | None = None) -> DataFrame:
    """Change events from diffing the first full extract with the current table;
    the events are also written as JSON envelopes."""
    events = cut_lineage(changes_since_first_extract(spark, tables_dir))
    path = sink_path or session.scratch_path(spark, "snapshot_change_events")
    cdc.change_event_envelopes(events).write.mode("errorifexists").parquet(path)
    return events


@job
def snapshot_change_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same change events as messages: key and JSON envelope, as on the topic."""
    return cdc.change_event_envelopes(changes_since_first_extract(spark, tables_dir))


@job
def order_version_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every version of every order with the time span in which it was valid,
    written as a history table."""
    path = out_path or session.scratch_path(spark, "order_version_history")
    versions = cdc.order_versions(cdc.decode_envelope(topic_records(spark, tables_dir)))
    versions.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@job
def undelivered_change_ranges(spark: SparkSession, tables_dir: str, replay_path: str | None = None) -> DataFrame:
    """Ranges of offsets that the consumer behind ``change_receipts`` never confirmed.
    Messages of which no copy arrived either are written to ``replay_path`` as they were."""
    raw = topic_records(spark, tables_dir)
    missing = cut_lineage(delivery.missing_messages(
        delivery.delivered_positions(raw, tables.read_table(spark, tables_dir, "change_receipts"))))
    lost = missing.where("lost").select(*cdc.POSITION)
    cdc.distinct_positions(raw.join(lost, cdc.POSITION, "left_semi")).write.mode("errorifexists").parquet(
        replay_path or session.scratch_path(spark, "lost_changes"))
    return delivery.missing_ranges(missing)
