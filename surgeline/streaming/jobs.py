"""Streaming jobs of the pricing workload.

Stateful jobs use Spark's state store (RocksDB where configured) in update
mode and upsert every updated row into a keyed table from ``foreachBatch``.
An upsert of absolute values is idempotent, so a micro-batch replayed after
a failure leaves the same table, and the checkpoint makes restarts resume
without loss or double counting.  Append-style outputs write one folder per
micro-batch id, which a replay overwrites instead of duplicating.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgeline import fs
from surgeline.functions import envelope as env
from surgeline.operators import cdc, features, model as m, windows
from surgeline.session import cut_lineage
from surgeline.sources import changes as topic
from surgeline.sources.jdbc import DatabaseTable
from surgeline.sources.sinks import KeyedTable
from surgeline.streaming import runner
from surgeline.streaming.positions import SeenPositions

STATS_KEYS = ["product_id", "window_start"]
STATS_COLUMNS = ["product_id", "window_start", "window_end", "avg_quantity"]


@dataclass
class StreamRun:
    query: StreamingQuery
    table: KeyedTable | None = None
    path: str | None = None


ISSUES = ("corrupt", "tombstone", "create_without_product")


def stats_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STATS_KEYS, partition_by=["window_date"])


def _each_message_once(spark: SparkSession, state_path: str, use):
    """A batch function that decodes the messages of a batch and hands ``use`` those
    whose topic position no earlier batch held."""
    seen = SeenPositions(spark, f"{state_path}/seen")

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = cut_lineage(seen.first_deliveries(cdc.per_position(batch, cdc.decode_envelope), batch_id))
        use(fresh, batch_id)
        seen.remember(fresh, batch_id)

    return run


def _creates(decoded: DataFrame) -> DataFrame:
    return cdc.filter_ops(decoded, ("c",)).where(F.col("product_id").isNotNull())


def _window_sums(creates: DataFrame, clock_time: Column) -> DataFrame:
    """Sum and count of quantity per product and 10-second window, for a table that adds them up."""
    return windows.window_partials(creates.withColumn("proc_time", clock_time)).select(
        "product_id", F.col("window.start").alias("window_start"), "quantity_sum", "quantity_count",
        F.to_date("window.start").alias("window_date"))


def _window_stats(sums: DataFrame, integer_avg: bool = True) -> DataFrame:
    start = F.col("window_start")
    window = F.struct(start.alias("start"), (start + F.expr("interval 10 seconds")).alias("end"))
    return windows.finish_stats(sums.withColumn("window", window), integer_avg)


SUMS = {"quantity_sum": "sum", "quantity_count": "sum"}


def _statistics(spark: SparkSession, state_path: str, clock: str, integer_avg: bool, use):
    """A batch function that adds the creates of a batch to the sums of their windows
    and hands ``use`` the statistics of all windows that changed.

    The sums are a table partitioned by day, of which a batch reads and writes only
    the days it touches. How many messages the statistics cannot use is written
    under the batch id. A replayed batch has the effect of one.
    """
    sums = KeyedTable(spark, f"{state_path}/windows", STATS_KEYS, partition_by=["window_date"])

    def run(fresh: DataFrame, batch_id: int) -> None:
        no_product = (F.col("status") == env.OK) & (F.col("op") == "c") & F.col("product_id").isNull()
        counts = [F.count_if(F.col("status") == issue).alias(issue) for issue in ISSUES[:2]]
        (fresh.agg(*counts, F.count_if(no_product).alias(ISSUES[2])).unpivot([], list(ISSUES), "issue", "n_messages")
         .coalesce(1).write.mode("overwrite").parquet(f"{state_path}/issues/batch={batch_id}"))
        clock_time = F.col("timestamp") if clock == "message" else _arrival(spark, f"{state_path}/arrivals/{batch_id}")
        touched = sums.accumulate(_window_sums(_creates(fresh), clock_time), batch_id, SUMS)
        use(_window_stats(touched, integer_avg).withColumn("window_date", F.to_date("window_start")), batch_id)

    return _each_message_once(spark, state_path, run)


def _arrival(spark: SparkSession, path: str) -> Column:
    """The time at which a batch arrived, kept so that a replay has the same one."""
    known = fs.read_text(spark, path)
    if known is None:
        known = str(time.time_ns() // 1000)
        fs.write_text(spark, path, known)
    return F.timestamp_micros(F.lit(int(known)))


def message_issues(spark: SparkSession, state_path: str) -> DataFrame:
    """(batch, issue, n_messages): messages that the statistics could not use, each
    counted in the first batch that delivered it. Three rows for each batch."""
    return spark.read.schema("issue string, n_messages bigint, batch bigint").parquet(f"{state_path}/issues")


def run_product_stats(spark: SparkSession, source: topic.ChangeSource, stats_path: str,
                      checkpoint: str | None = None, trigger: dict | None = None, clock: str = "message",
                      watermark: str | None = None, integer_avg: bool = True,
                      max_files_per_trigger: int | None = None, state_path: str | None = None,
                      database: DatabaseTable | None = None) -> StreamRun:
    """Maintain per-product 10-second statistics from the change stream.

    ``clock='message'`` windows on the message timestamp; ``'processing'``
    on the arrival time of each micro-batch, as the original job did. The sums of all
    windows are kept at ``state_path``, which must stay with the checkpoint, and every
    late message updates its window. With ``database`` the statistics are written to
    that table too, each batch once.

    With ``watermark`` (a delay such as ``'10 minutes'``) windows and seen
    positions live in the stream's state instead. Both are dropped once the
    watermark has passed them, and messages behind it are ignored.
    """
    table = stats_table(spark, stats_path)
    checkpoint = runner.checkpoint_for(spark, "product_stats", checkpoint)
    raw = topic.read_changes(spark, source, "earliest", max_files_per_trigger)
    if watermark:
        distinct = raw.withWatermark("timestamp", watermark).dropDuplicates([*cdc.POSITION, "timestamp"])
        inserts = cdc.order_fields(cdc.filter_ops(cdc.decode_envelope(distinct), ("c",)))
        partials = windows.window_partials(inserts, "proc_time", "10 seconds")

        def upsert(batch: DataFrame, batch_id: int) -> None:
            stats = windows.finish_stats(batch, integer_avg).withColumn("window_date", F.to_date("window_start"))
            table.merge(stats, check_unique=False)

        writer = partials.writeStream.outputMode("update").foreachBatch(upsert)
        return StreamRun(runner.start(writer, checkpoint, trigger), table)
    state_path = state_path or f"{checkpoint}-state"

    def write(stats: DataFrame, batch_id: int) -> None:
        table.merge(stats, check_unique=False)
        if database is not None:
            database.merge(stats.select(*STATS_COLUMNS), writer=checkpoint, batch_id=batch_id)

    writer = raw.writeStream.foreachBatch(_statistics(spark, state_path, clock, integer_avg, write))
    return StreamRun(runner.start(writer, checkpoint, trigger), table, path=state_path)


def run_final_product_stats(spark: SparkSession, source: topic.ChangeSource, out_path: str, late_path: str,
                            checkpoint: str | None = None, trigger: dict | None = None,
                            lateness: dt.timedelta = dt.timedelta(minutes=10), partitions: tuple[int, ...] = (0, 1, 2),
                            max_files_per_trigger: int | None = None) -> StreamRun:
    """Write the statistics of each product and window once, when the window is final.

    A message closes the windows of its topic partition that ended ``lateness`` or
    more before its timestamp. Creates behind that point are late: they go to
    ``late_path`` and count in no average. A window is final once all ``partitions`` have
    closed it. Which creates are late follows from offsets and timestamps alone, so the
    result does not depend on how the stream is cut into batches, as long as each
    partition arrives in offset order. Each batch writes a folder of its own, which a
    replay overwrites with the same rows.
    """
    checkpoint = runner.checkpoint_for(spark, "final_product_stats", checkpoint)
    state_path = f"{checkpoint}-state"
    newest = KeyedTable(spark, f"{state_path}/newest", ["partition"])
    sums = KeyedTable(spark, f"{state_path}/windows", STATS_KEYS, partition_by=["window_date"])
    closes_after = int((lateness + dt.timedelta(seconds=10)).total_seconds() * 1_000_000)
    closing = F.unix_micros("window_start") + closes_after

    def run(fresh: DataFrame, batch_id: int) -> None:
        own = fresh.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("newest"))
        newest.accumulate(own, batch_id, {"newest": "max"})
        state = newest.read().select("partition", "newest", F.when(F.col("batch") == batch_id, F.col("before_newest"))
                                     .otherwise(F.col("newest")).alias("before"))
        times = {r.partition: (r.before, r.newest) for r in state.where(F.col("partition").isin(*partitions)).collect()}
        creates = (_creates(cdc.with_newest_before(fresh)).join(F.broadcast(state.select("partition", "before")), "partition")
                   .withColumn("window_start", F.window("timestamp", "10 seconds").start)
                   .withColumn("late", F.coalesce(F.greatest("newest_before", "before") >= closing, F.lit(False))))
        creates = cut_lineage(creates)
        (creates.where("late").select("partition", "offset", "order_id", "product_id", "quantity", "timestamp", "window_start")
         .write.mode("overwrite").parquet(f"{late_path}/batch={batch_id}"))
        sums.accumulate(_window_sums(creates.where("not late"), F.col("timestamp")), batch_id, SUMS)
        known = [times.get(p, (None, None)) for p in partitions]
        was, now = (None if None in side else min(side) for side in zip(*known))
        final = closing <= F.lit(now).cast("long")
        if was is not None:
            final &= closing > F.lit(was)
            final &= F.col("window_date") >= F.to_date(F.timestamp_micros(F.lit(was - closes_after)))
        (_window_stats(sums.read().where(final)).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}"))

    raw = topic.read_changes(spark, source, "earliest", max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(_each_message_once(spark, state_path, run))
    return StreamRun(runner.start(writer, checkpoint, trigger), path=out_path)


def run_change_dedup(spark: SparkSession, source: topic.ChangeSource, out_path: str,
                     checkpoint: str | None = None, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamRun:
    """Append each topic position once to a Parquet table; the file sink's
    commit log and the de-duplication state live in the checkpoint."""
    raw = topic.read_changes(spark, source, "earliest", max_files_per_trigger)
    writer = cdc.distinct_positions(raw).writeStream.outputMode("append").format("parquet").option("path", out_path)
    query = runner.start(writer, runner.checkpoint_for(spark, "change_dedup", checkpoint), trigger)
    return StreamRun(query, path=out_path)


def run_change_counts_per_minute(spark: SparkSession, source: topic.ChangeSource, table_path: str,
                                 checkpoint: str | None = None, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamRun:
    """Message counts per minute of message time and label, added up by
    (window_start, label); late messages update their own minute. The topic positions
    seen so far are kept as bitmaps beside the checkpoint."""
    checkpoint = runner.checkpoint_for(spark, "change_counts", checkpoint)
    table = KeyedTable(spark, table_path, ["window_start", "label"], partition_by=["window_date"])

    def count(fresh: DataFrame, batch_id: int) -> None:
        minute = F.window("timestamp", "1 minute").start
        counts = (fresh.groupBy(minute.alias("window_start"), cdc.message_label(fresh).alias("label"))
                  .agg(F.count(F.lit(1)).alias("n_messages")).withColumn("window_date", F.to_date("window_start")))
        table.accumulate(counts, batch_id, {"n_messages": "sum"})

    raw = topic.read_changes(spark, source, "earliest", max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(_each_message_once(spark, f"{checkpoint}-state", count))
    return StreamRun(runner.start(writer, checkpoint, trigger), table)


def order_state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["order_id"], partition_by=["id_range"])


def run_order_state(spark: SparkSession, source: topic.ChangeSource, table_path: str,
                    checkpoint: str | None = None, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None, id_range: int = 1_000_000) -> StreamRun:
    """Apply snapshot reads, inserts, updates and deletes to a keyed orders
    table.  Each micro-batch drops repeated topic positions, is reduced to
    its deciding change per order and
    merged keeping the greatest log position, with deletes kept as markers,
    so merges are idempotent and order-independent and a restart from the
    checkpoint applies every message once.  Orders are partitioned by id
    range so a batch rewrites only the ranges it touches."""
    table = order_state_table(spark, table_path)
    raw = topic.read_changes(spark, source, "earliest", max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        states = cdc.latest_states(cdc.per_position(batch, cdc.decode_envelope))
        states = states.withColumn("id_range", F.floor(F.col("order_id") / F.lit(id_range)))
        table.merge(states, newer_than=["lsn", "offset"], check_unique=False)

    writer = raw.writeStream.foreachBatch(merge)
    query = runner.start(writer, runner.checkpoint_for(spark, "order_state", checkpoint), trigger)
    return StreamRun(query, table)


def read_order_state(table: KeyedTable) -> DataFrame:
    return cdc.current_orders(table.read())


def run_live_price_signals(spark: SparkSession, source: topic.ChangeSource, model: PipelineModel,
                           stats_path: str, signals_path: str, checkpoint: str | None = None,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamRun:
    """Maintain the statistics and, for every updated window with an average,
    the demand flag and price multiplier from ``model`` (loaded once by the
    caller before the stream starts), upserted by (product_id, window_start)."""
    stats = stats_table(spark, stats_path)
    signals = KeyedTable(spark, signals_path, STATS_KEYS, partition_by=["window_date"])
    checkpoint = runner.checkpoint_for(spark, "live_price_signals", checkpoint)
    raw = topic.read_changes(spark, source, "earliest", max_files_per_trigger)

    def upsert(rows: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(rows)
        stats.merge(rows, check_unique=False)
        scored = m.recommend_price(m.predict_demand(
            model, m.demand_features(rows.where(F.col("avg_quantity").isNotNull()))))
        signals.merge(scored.withColumn("window_date", F.to_date("window_start")), check_unique=False)

    writer = raw.writeStream.foreachBatch(_statistics(spark, f"{checkpoint}-state", "message", True, upsert))
    query = runner.start(writer, checkpoint, trigger)
    return StreamRun(query, signals)


def run_price_recommendations(spark: SparkSession, requests: DataFrame, model: PipelineModel, out_path: str,
                              rejects_path: str, checkpoint: str | None = None,
                              trigger: dict | None = None) -> StreamRun:
    """Score a stream of pricing requests with ``model`` (loaded once before
    the stream starts).  Valid requests and rejected ones (with a reason) go
    to one folder per micro-batch each, so a replayed batch overwrites its own
    output instead of duplicating it."""

    def score(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = m.split_requests(batch)
        priced = m.recommend_price(m.predict_demand(model, valid))
        priced.select("request_id", "received_at", "high_demand", "confidence",
                      "recommended_price_multiplier").write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")

    writer = requests.writeStream.foreachBatch(score)
    query = runner.start(writer, runner.checkpoint_for(spark, "price_recommendations", checkpoint), trigger)
    return StreamRun(query, path=out_path)


def run_feature_lookup(spark: SparkSession, requests: DataFrame, online: DataFrame, out_path: str,
                       view: features.FeatureView = features.ORDER_FEATURES, checkpoint: str | None = None,
                       trigger: dict | None = None) -> StreamRun:
    """Enrich streamed feature requests with the online table (a stream-static
    left join) and append the answers to a Parquet table."""
    enriched = features.lookup_features(view, requests, online, extra=["event_timestamp"])
    writer = enriched.writeStream.outputMode("append").format("parquet").option("path", out_path)
    query = runner.start(writer, runner.checkpoint_for(spark, "feature_lookup", checkpoint), trigger)
    return StreamRun(query, path=out_path)
