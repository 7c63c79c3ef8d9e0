"""Streams over a topic landed as several files equal the batch result,
however the input is split into micro-batches and across a restart."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import cdc, windows
from surgeline.sources.changes import ChangeSource
from surgeline.streaming import jobs
from tests.compare import assert_same


def _land(spark, df, folder, n_files):
    """Write rows in offset order as ``n_files`` files, one per write."""
    ordered = df.withColumn("_slot", F.ntile(n_files).over(Window.orderBy("partition", "offset")))
    for slot in range(1, n_files + 1):
        ordered.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.mode("append").parquet(folder)


def _batch_stats(raw):
    inserts = cdc.order_fields(cdc.filter_ops(cdc.decode_envelope(cdc.distinct_positions(raw)), ("c",)))
    return windows.product_stats(inserts)


def test_stats_stream_equals_batch_across_batches_and_restart(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/order_changes.parquet")
    first, second = raw.where(F.col("offset") % 2 == 0), raw.where(F.col("offset") % 2 == 1)
    landing = session.scratch_path(spark, "test_landing")
    checkpoint = session.scratch_path(spark, "test_checkpoint")
    table_path = session.scratch_path(spark, "test_stats")
    _land(spark, first, landing, 3)
    source = ChangeSource(kind="files", path=landing)
    run = jobs.run_product_stats(spark, source, table_path, checkpoint, max_files_per_trigger=1)
    assert len(run.query.recentProgress) >= 3
    _land(spark, second, landing, 2)
    run = jobs.run_product_stats(spark, source, table_path, checkpoint, max_files_per_trigger=1)
    got = run.table.read().select("product_id", "window_start", "window_end", "avg_quantity").toPandas()
    want = _batch_stats(raw).toPandas()
    assert_same(got, want, ["product_id", "window_start"])


def test_order_state_stream_equals_batch(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/order_changes.parquet")
    landing = session.scratch_path(spark, "test_landing")
    _land(spark, raw, landing, 4)
    run = jobs.run_order_state(spark, ChangeSource(kind="files", path=landing),
                               session.scratch_path(spark, "test_orders"), max_files_per_trigger=1)
    got = jobs.read_order_state(run.table).toPandas()
    want = cdc.current_orders(cdc.latest_states(cdc.decode_envelope(cdc.distinct_positions(raw)))).toPandas()
    assert_same(got, want, ["order_id"])


def test_dedup_stream_keeps_each_position_once(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/order_changes.parquet")
    landing = session.scratch_path(spark, "test_landing")
    _land(spark, raw, landing, 3)
    out = session.scratch_path(spark, "test_dedup")
    jobs.run_change_dedup(spark, ChangeSource(kind="files", path=landing), out, max_files_per_trigger=1)
    got = spark.read.parquet(out)
    assert got.count() == raw.dropDuplicates(["partition", "offset"]).count()
    assert got.groupBy("partition", "offset").count().where("count > 1").count() == 0


def test_watermark_drops_messages_behind_it(spark):
    from tests.messages import T0, envelope, frame, key, row
    s = lambda sec: T0 + dt.timedelta(seconds=sec)
    early = [(0, 0, s(0), key(1), envelope("c", row(1, 1, 4))), (0, 1, s(600), key(2), envelope("c", row(2, 1, 6)))]
    late = [(0, 2, s(1), key(3), envelope("c", row(3, 1, 100)))]
    landing = session.scratch_path(spark, "test_landing")
    frame(spark, early).coalesce(1).write.parquet(landing)
    source = ChangeSource(kind="files", path=landing)
    checkpoint = session.scratch_path(spark, "test_checkpoint")
    path = session.scratch_path(spark, "test_stats")
    jobs.run_product_stats(spark, source, path, checkpoint, watermark="1 minute", max_files_per_trigger=1)
    frame(spark, late).coalesce(1).write.mode("append").parquet(landing)
    run = jobs.run_product_stats(spark, source, path, checkpoint, watermark="1 minute", max_files_per_trigger=1)
    got = {(r.window_start, r.avg_quantity) for r in run.table.read().collect()}
    assert (T0.replace(tzinfo=None), 4.0) in got


def test_stats_stream_sets_aside_and_counts_bad_messages(spark):
    from tests.messages import edge_case_topic, frame
    landing = session.scratch_path(spark, "test_landing")
    topic = edge_case_topic()
    for rows in (topic[:8], topic[8:], topic[6:]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    run = jobs.run_product_stats(spark, ChangeSource(kind="files", path=landing),
                                 session.scratch_path(spark, "test_stats"), max_files_per_trigger=1)
    counts = jobs.message_issues(spark, run.path).groupBy("issue").agg(F.sum("n_messages").alias("n")).collect()
    assert {r.issue: r.n for r in counts} == {"corrupt": 2, "tombstone": 1, "create_without_product": 1}
    assert run.table.read().agg(F.count("*")).first()[0] == 3


def test_stats_stream_may_start_with_a_batch_without_creates(spark):
    from tests.messages import edge_case_topic, frame
    landing = session.scratch_path(spark, "test_landing")
    topic = edge_case_topic()
    for rows in (topic[:1], topic[1:]):
        frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    run = jobs.run_product_stats(spark, ChangeSource(kind="files", path=landing),
                                 session.scratch_path(spark, "test_stats"), max_files_per_trigger=1)
    assert run.table.read().count() == 3


def test_streams_read_tables_stored_as_folders(spark, sf0001):
    from surgeline.plans import streams
    folder = session.scratch_path(spark, "test_tables")
    for name in ("order_changes", "feature_requests", "shop_orders", "order_snapshots"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.product_window_stats_stream, streams.change_dedup_stream, streams.order_state_from_changes,
                streams.online_feature_lookup_stream, streams.product_window_stats_stream_quality):
        got, want = job(spark, folder), job(spark, sf0001)
        assert want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_price_stream_equals_batch_scoring(spark, sf0001):
    from surgeline.operators import model as m
    from surgeline.plans import model as model_jobs
    model = m.train_demand_model(model_jobs.training_frame(spark, sf0001))
    requests = spark.read.parquet(f"{sf0001}/demand_requests.parquet")
    landing = session.scratch_path(spark, "test_requests")
    slots = requests.withColumn("_slot", F.ntile(3).over(Window.orderBy("received_at", "request_id")))
    for slot in (1, 2, 3):
        slots.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", "1").parquet(landing)
    out, rejects = session.scratch_path(spark, "test_prices"), session.scratch_path(spark, "test_rejects")
    run = jobs.run_price_recommendations(spark, stream, model, out, rejects)
    assert len(run.query.recentProgress) >= 3
    valid, rejected = m.split_requests(requests)
    want = m.recommend_price(m.predict_demand(model, valid)).select(
        "request_id", "received_at", "high_demand", "confidence", "recommended_price_multiplier")
    got = spark.read.parquet(out).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(rejects).count() == rejected.count()


def _final_windows(rows, lateness_s=600):
    """Final windows and late offsets of made-up (partition, offset, timestamp, product, quantity) rows, one by one."""
    start = lambda t: t.replace(second=t.second // 10 * 10, microsecond=0)
    closes = lambda t: start(t) + dt.timedelta(seconds=10 + lateness_s)
    newest, sums, late = {}, {}, set()
    for p, o, t, product, quantity in sorted(rows, key=lambda r: r[:2]):
        if product is not None:
            if p in newest and newest[p] >= closes(t):
                late.add((p, o))
            else:
                sums.setdefault((product, start(t)), []).append(quantity)
        newest[p] = max(t, newest.get(p, t))
    done = min(newest.values()) if len(newest) == 3 else None
    return {(*k, float(sum(q) // len(q))) for k, q in sums.items() if done and closes(k[1]) <= done}, late


def test_final_statistics_are_written_once_however_the_stream_is_cut(spark):
    import random

    from tests.messages import T0, envelope, frame, key, row
    chance = random.Random(6)
    rows = []
    for p in range(3):
        for o in range(120):
            late = chance.choice([0, 0, 0, 590, 610, 1500])
            t = (T0 + dt.timedelta(seconds=o * 20 - late + chance.random())).replace(microsecond=0)
            rows.append((p, o, t, chance.choice([1, 2, None]), chance.randrange(20)))
    want, late = _final_windows(rows)
    assert want and late
    messages = [(p, o, t, key(o), envelope("c", row(o, product, q)) if product else None) for p, o, t, product, q in rows]
    for cuts in ([0, 120], [0, 13, 14, 70, 120]):
        landing, out, late_path, checkpoint = (session.scratch_path(spark, f"test_{n}") for n in ("landing", "final", "late", "checkpoint"))
        written = {}
        for a, b in zip(cuts, cuts[1:]):
            part = [m for m in messages if a <= m[1] < b] + [m for m in messages if a <= m[1] + 5 < a + 5]
            frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
            run = jobs.run_final_product_stats(spark, ChangeSource(kind="files", path=landing), out, late_path, checkpoint)
            now = {(r.product_id, r.window_start): r.avg_quantity for r in spark.read.parquet(run.path).collect()}
            assert written.items() <= now.items()
            written = now
        got = [(r.product_id, r.window_start.replace(tzinfo=dt.timezone.utc), r.avg_quantity)
               for r in spark.read.parquet(out).collect()]
        assert len(got) == len(want) and set(got) == want
        assert {(r.partition, r.offset) for r in spark.read.parquet(late_path).collect()} == late


def test_counts_per_minute_equal_the_batch_count_across_copies_and_a_restart(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/order_changes.parquet")
    landing, table, checkpoint = (session.scratch_path(spark, f"test_{n}") for n in ("landing", "counts", "checkpoint"))
    for part in (raw.where("offset % 3 <> 0"), raw.where("offset % 3 <> 1")):
        _land(spark, part, landing, 2)
        run = jobs.run_change_counts_per_minute(spark, ChangeSource(kind="files", path=landing), table, checkpoint,
                                                max_files_per_trigger=1)
    decoded = cdc.decode_envelope(cdc.distinct_positions(raw))
    want = (decoded.groupBy(F.window("timestamp", "1 minute").start.alias("window_start"), cdc.message_label(decoded).alias("label"))
            .agg(F.count("*").alias("n_messages")))
    assert_same(run.table.read().select(*want.columns).toPandas(), want.toPandas(), ["window_start", "label"])


def test_a_position_counts_in_one_arrival_window(spark):
    from tests.messages import T0, envelope, frame, key, row
    landing, table, checkpoint = (session.scratch_path(spark, f"test_{n}") for n in ("landing", "stats", "checkpoint"))
    for _ in range(2):
        frame(spark, [(0, 5, T0, key(1), envelope("c", row(1, 1, 4)))]).write.mode("append").parquet(landing)
        run = jobs.run_product_stats(spark, ChangeSource(kind="files", path=landing), table, checkpoint, clock="processing")
    assert [r.avg_quantity for r in run.table.read().collect()] == [4.0]
    assert jobs.message_issues(spark, run.path).where("n_messages = 0").count() == 6


def test_a_batch_applied_again_counts_once(spark):
    from surgeline.sources.sinks import KeyedTable
    table = KeyedTable(spark, session.scratch_path(spark, "test_sums"), ["k"])
    add = lambda rows, batch: table.accumulate(spark.createDataFrame(rows, "k int, v long"), batch, {"v": "sum"})
    add([(1, 5)], 0)
    for _ in range(2):
        assert sorted(map(tuple, add([(1, 2), (2, 1)], 1).collect())) == [(1, 7), (2, 1)]
    add([(2, 4)], 2)
    assert {r.k: r.v for r in table.read().collect()} == {1: 7, 2: 5}
