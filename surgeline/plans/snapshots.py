"""Jobs over the orders table and its daily extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import staging, windows
from surgeline.plans import changes
from surgeline.session import job
from surgeline.sources import jdbc, sinks, tables

AS_OF = dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)
BACKFILL_FROM = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
BACKFILL_TO = dt.datetime(2024, 5, 29, tzinfo=dt.timezone.utc)


@job
def read_orders(spark: SparkSession, tables_dir: str | None = None, url: str | None = None,
                user: str | None = None, password: str | None = None,
                num_partitions: int = 64) -> DataFrame:
    """The orders table: from a database in parallel ranges of ``order_id``
    when ``url`` is given (credentials from the caller), else from Parquet."""
    if url:
        return jdbc.read_table(spark, url, "orders", partition_column="order_id",
                               num_partitions=num_partitions, user=user, password=password)
    return tables.read_table(spark, tables_dir, "shop_orders")


@job
def bronze_order_snapshot(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None,
                          view: str = "bronze_orders", url: str | None = None, user: str | None = None,
                          password: str | None = None) -> DataFrame:
    """Stage the orders table with one load time, write it as a new snapshot
    version, switch the pointer and expose it as a view."""
    loaded_at = dt.datetime.now(dt.timezone.utc)
    staged = staging.stage_orders(read_orders(spark, tables_dir, url, user, password), loaded_at)
    path = snapshot_path or session.scratch_path(spark, "bronze_orders")
    return sinks.materialize(staged, path, view)


@job
def order_snapshot_dedup(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Extracts without exact repeats, written partitioned by load date."""
    clean = staging.dedup_extracts(tables.read_table(spark, tables_dir, "order_snapshots"))
    path = out_path or session.scratch_path(spark, "order_snapshots_clean")
    (clean.withColumn("load_date", F.to_date("_loaded_at")).hint("rebalance", "load_date")
     .write.mode("errorifexists").partitionBy("load_date").parquet(path))
    return spark.read.parquet(path).drop("load_date")


@job
def snapshot_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.snapshot_load_summary(tables.read_table(spark, tables_dir, "order_snapshots"))


@job
def order_state_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return staging.order_state_as_of(tables.read_table(spark, tables_dir, "order_snapshots"), as_of)


@job
def snapshot_vs_table_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.snapshot_vs_table(tables.read_table(spark, tables_dir, "order_snapshots"),
                                     tables.read_table(spark, tables_dir, "shop_orders"))


@job
def order_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.constraint_violations(tables.read_table(spark, tables_dir, "shop_orders"),
                                         tables.read_table(spark, tables_dir, "products"))


@job
def product_window_stats_backfill(spark: SparkSession, tables_dir: str, start: dt.datetime = BACKFILL_FROM,
                                  end: dt.datetime = BACKFILL_TO, stats_path: str | None = None) -> DataFrame:
    """Statistics from the current orders table by order time for [start, end),
    upserted into the keyed statistics table.  Only current order states
    exist here: updated orders count with their final quantity, deleted
    orders not at all."""
    orders = (tables.read_table(spark, tables_dir, "shop_orders")
              .where(F.col("order_timestamp").isNotNull()
                     & (F.col("order_timestamp") >= F.lit(start).cast("timestamp"))
                     & (F.col("order_timestamp") < F.lit(end).cast("timestamp"))))
    stats = windows.product_stats(orders, "order_timestamp", "10 seconds")
    table = changes.stats_table(spark, stats_path or session.scratch_path(spark, "product_stats_backfill"))
    table.merge(changes.with_window_date(stats), check_unique=False)
    return table.read().select(*changes.STATS_COLUMNS)


@job
def extract_overlap(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """How many orders any two extracts share. The summary of each extract is saved, so a
    new extract is compared with all earlier ones without reading them again."""
    path = summary_path or session.scratch_path(spark, "extract_summaries")
    staging.extract_summaries(tables.read_table(spark, tables_dir, "order_snapshots")).write.mode("errorifexists").parquet(path)
    return staging.summary_overlap(spark.read.parquet(path))
