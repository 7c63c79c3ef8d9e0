"""Feature-store jobs over the order extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import features
from surgeline.operators.asof import newest_before
from surgeline.plans import changes
from surgeline.session import job
from surgeline.sources import tables
from surgeline.sources.sinks import KeyedTable, publish_bucketed, read_bucketed

VIEW = features.ORDER_FEATURES
ONLINE_START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
ONLINE_END = dt.datetime(2024, 5, 29, tzinfo=dt.timezone.utc)
ONLINE_COLUMNS = ["order_id", "event_timestamp", "created_timestamp", "product_id", "quantity", "total_amount"]


@job
def order_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_rows(VIEW, tables.read_table(spark, tables_dir, "order_snapshots"))


@job
def order_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order feature view (time-to-live kept in column metadata)."""
    return order_feature_rows(spark, tables_dir)


@job
def historical_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = tables.read_table(spark, tables_dir, "feature_requests")
    return features.historical_features(VIEW, requests, order_feature_rows(spark, tables_dir))


@job
def order_demand_features(spark: SparkSession, tables_dir: str, source: features.FeatureSource | None = None) -> DataFrame:
    """Every order with the demand its product showed just before: the newest
    statistics row that ended at most a day earlier, and never one that ended later.

    ``source`` names the statistics and their time column; without it they are
    computed from the change topic and saved first.
    """
    if source is None:
        source = features.FeatureSource(session.scratch_path(spark, "demand_statistics"), "window_end")
        changes.window_stats(spark, tables_dir).write.mode("errorifexists").parquet(source.path)
    ended = source.timestamp_field
    stats = source.read(spark, "product_id").select("product_id", F.col(ended).alias("ended"), "window_start", "avg_quantity")
    orders = tables.read_table(spark, tables_dir, "shop_orders").select("order_id", "product_id", "order_timestamp")
    known = newest_before(orders, stats, "product_id", "order_timestamp", "ended")
    fresh = F.when(F.col("newest.ended") >= F.col("order_timestamp") - F.expr("INTERVAL 1 DAY"), F.col("newest"))
    return known.select("order_id", "product_id", "order_timestamp", fresh["window_start"].alias("window_start"),
                        fresh["avg_quantity"].alias("avg_quantity"), F.hour(fresh["window_start"]).alias("hour_of_day"))


ID_RANGE = 1_000_000


def online_table(spark: SparkSession, path: str) -> KeyedTable:
    """The online table, partitioned by ranges of ``order_id`` so that a
    materialization rewrites only the ranges holding newer rows."""
    return KeyedTable(spark, path, ["order_id"], partition_by=["id_range"])


@job
def materialize_online(spark: SparkSession, tables_dir: str, path: str,
                       start: dt.datetime = ONLINE_START, end: dt.datetime = ONLINE_END) -> KeyedTable:
    """Merge the newest features per order within [start, end) into the online
    table; a stored row is replaced only by a newer event time."""
    table = online_table(spark, path)
    latest = features.latest_features(VIEW, order_feature_rows(spark, tables_dir), start, end)
    rows = latest.select(*ONLINE_COLUMNS).withColumn("id_range", F.floor(F.col("order_id") / F.lit(ID_RANGE)))
    table.merge(rows, newer_than=["event_timestamp"], check_unique=False)
    return table


@job
def online_feature_materialization(spark: SparkSession, tables_dir: str, path: str | None = None,
                                   start: dt.datetime = ONLINE_START, end: dt.datetime = ONLINE_END) -> DataFrame:
    table = materialize_online(spark, tables_dir, path or session.scratch_path(spark, "online_features"),
                               start, end)
    return table.read().select(*ONLINE_COLUMNS)


@job
def online_feature_lookup(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    table = materialize_online(spark, tables_dir, path or session.scratch_path(spark, "online_features"))
    requests = tables.read_table(spark, tables_dir, "feature_requests")
    return features.lookup_features(VIEW, requests, table.read())


@job
def publish_online(spark: SparkSession, table: KeyedTable, path: str, buckets: int = 200) -> None:
    """Copy the online table to ``path`` in buckets by order, for lookups that do not move it.

    Choose ``buckets`` so that one holds at most a few hundred MB, and no fewer than
    the shuffle partitions of the lookups, which else move the table after all.
    """
    publish_bucketed(table.read().select(*ONLINE_COLUMNS), path, VIEW.entity, buckets)


@job
def online_feature_lookup_bucketed(spark: SparkSession, tables_dir: str, path: str | None = None,
                                   buckets: int = 200) -> DataFrame:
    """The lookup of ``online_feature_lookup`` on a bucketed copy of the online table: only
    the requests are shuffled. ``path`` names a published copy; without it one is made."""
    if path is None:
        path = session.scratch_path(spark, "online_buckets")
        publish_online(spark, materialize_online(spark, tables_dir, session.scratch_path(spark, "online_features")), path, buckets)
    requests = tables.read_table(spark, tables_dir, "feature_requests")
    return features.lookup_features(VIEW, requests, read_bucketed(spark, path))
