"""Streaming jobs run over a folder of tables: each reads its table as a
stream, processes everything available, stops, and returns its output table.
Tables and checkpoints go below the session's checkpoint folder unless
paths are given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import session
from surgeline.plans import features as feature_jobs
from surgeline.plans import model as model_jobs
from surgeline.session import job
from surgeline.sources import changes as topic
from surgeline.sources import tables
from surgeline.streaming import jobs

STATS_COLUMNS = jobs.STATS_COLUMNS


@job
def product_window_stats_stream(spark: SparkSession, tables_dir: str, stats_path: str | None = None,
                                checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuous statistics job run over the landed topic until it is drained.
    How many messages the statistics cannot use is kept for each batch."""
    run = jobs.run_product_stats(spark, topic.landed_topic(tables_dir),
                                 stats_path or session.scratch_path(spark, "product_stats"), checkpoint,
                                 max_files_per_trigger=max_files_per_trigger)
    return run.table.read().select(*STATS_COLUMNS)


@job
def product_window_stats_stream_quality(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """How many messages of the topic the statistics job could not use: corrupt
    ones, tombstones and creates without a product. Always three rows."""
    run = jobs.run_product_stats(spark, topic.landed_topic(tables_dir), session.scratch_path(spark, "product_stats"),
                                 checkpoint, max_files_per_trigger=max_files_per_trigger)
    counts = jobs.message_issues(spark, run.path).groupBy("issue").agg(F.sum("n_messages").alias("n_messages"))
    issues = spark.createDataFrame([(i,) for i in jobs.ISSUES], "issue string")
    return issues.join(counts, "issue", "left").select("issue", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"))


@job
def product_window_stats_final(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                               late_path: str | None = None, checkpoint: str | None = None,
                               lateness: dt.timedelta = dt.timedelta(minutes=10),
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Statistics written once, when a window can no longer change. Creates that
    arrive later than ``lateness`` are set aside in a table of their own."""
    run = jobs.run_final_product_stats(
        spark, topic.landed_topic(tables_dir), out_path or session.scratch_path(spark, "final_product_stats"),
        late_path or session.scratch_path(spark, "late_creates"), checkpoint, lateness=lateness,
        max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(run.path).select(*STATS_COLUMNS)


@job
def product_window_stats_proctime(spark: SparkSession, tables_dir: str, stats_path: str | None = None) -> DataFrame:
    """The statistics windowed on arrival time, as the original job ran."""
    run = jobs.run_product_stats(spark, topic.landed_topic(tables_dir),
                                 stats_path or session.scratch_path(spark, "product_stats_proctime"),
                                 clock="processing")
    return run.table.read().select(*STATS_COLUMNS)


@job
def product_window_stats_watermarked(spark: SparkSession, tables_dir: str, delay: str = "1 minute",
                                     stats_path: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Statistics that ignore messages arriving more than ``delay`` behind the
    newest message time seen, so state of finished windows can be dropped."""
    run = jobs.run_product_stats(spark, topic.landed_topic(tables_dir),
                                 stats_path or session.scratch_path(spark, "product_stats_watermarked"),
                                 watermark=delay, max_files_per_trigger=max_files_per_trigger)
    return run.table.read().select(*STATS_COLUMNS)


@job
def change_dedup_stream(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    path = out_path or session.scratch_path(spark, "changes_dedup")
    jobs.run_change_dedup(spark, topic.landed_topic(tables_dir), path)
    return spark.read.parquet(path).select("partition", "offset", "timestamp", "key", "value")


@job
def change_counts_per_minute_stream(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    run = jobs.run_change_counts_per_minute(spark, topic.landed_topic(tables_dir),
                                            table_path or session.scratch_path(spark, "change_counts"))
    return run.table.read().select("window_start", "label", "n_messages")


@job
def order_state_from_changes(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    run = jobs.run_order_state(spark, topic.landed_topic(tables_dir),
                               table_path or session.scratch_path(spark, "orders_from_changes"))
    return jobs.read_order_state(run.table)


@job
def live_price_signals_stream(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    model = model_jobs.serving_model(spark, tables_dir, store_path)
    run = jobs.run_live_price_signals(spark, topic.landed_topic(tables_dir), model,
                                      session.scratch_path(spark, "product_stats"),
                                      session.scratch_path(spark, "price_signals"))
    return run.table.read().select("product_id", "window_start", "avg_quantity", "hour_of_day", "high_demand",
                                   "confidence", "recommended_price_multiplier")


@job
def price_recommendation_stream(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    model = model_jobs.serving_model(spark, tables_dir, store_path)
    requests = tables.stream_table(spark, tables_dir, "demand_requests", max_files_per_trigger)
    out = session.scratch_path(spark, "price_recommendations")
    jobs.run_price_recommendations(spark, requests, model, out, session.scratch_path(spark, "rejected_requests"))
    return spark.read.parquet(out).select("request_id", "received_at", "high_demand", "confidence",
                                          "recommended_price_multiplier")


@job
def online_feature_lookup_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    online = feature_jobs.materialize_online(spark, tables_dir, session.scratch_path(spark, "online_features")).read()
    requests = tables.stream_table(spark, tables_dir, "feature_requests", max_files_per_trigger)
    out = session.scratch_path(spark, "feature_lookups")
    jobs.run_feature_lookup(spark, requests.select("order_id", "event_timestamp"),
                            online.select("order_id", "product_id", "quantity", "total_amount"), out)
    return spark.read.parquet(out).select("order_id", "event_timestamp", "product_id", "quantity", "total_amount")
