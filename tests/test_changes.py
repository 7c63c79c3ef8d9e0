import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from surgeline.operators import cdc, windows
from tests.messages import T0, edge_case_topic, frame


def _stats(spark, integer_avg=True):
    raw = cdc.distinct_positions(frame(spark, edge_case_topic()))
    inserts = cdc.order_fields(cdc.filter_ops(cdc.decode_envelope(raw), ("c",)))
    out = windows.product_stats(inserts, integer_avg=integer_avg).collect()
    return sorted((r.product_id, int((r.window_start - T0.replace(tzinfo=None)).total_seconds()), r.avg_quantity)
                  for r in out)


def test_only_creates_count_with_integer_average(spark):
    assert _stats(spark) == [(1, 0, 10.0), (1, 10, 20.0), (2, 0, 15.0)]


def test_exact_average(spark):
    assert _stats(spark, integer_avg=False) == [(1, 0, 10.5), (1, 10, 20.0), (2, 0, 15.0)]


def test_statuses_and_fields(spark):
    decoded = {(r.offset): r for r in cdc.decode_envelope(
        cdc.distinct_positions(frame(spark, edge_case_topic()))).collect()}
    assert len(decoded) == 11
    assert decoded[7].status == "tombstone" and decoded[7].order_id == 6
    assert decoded[8].status == "corrupt" and decoded[8].order_id == 9
    assert decoded[9].status == "corrupt" and decoded[9].op is None
    quoted = decoded[3]
    assert (quoted.product_id, quoted.quantity, quoted.total_amount) == (1, 11, 3.5)
    delete = decoded[6]
    assert delete.status == "ok" and delete.op == "d" and delete.order_id == 6 and delete.product_id is None
    assert decoded[0].order_timestamp == dt.datetime(2024, 4, 4, 0, 23, 9, 955961)


def test_inspection_never_fails(spark):
    rows = {r.offset: r for r in cdc.inspect_changes(frame(spark, edge_case_topic())).collect()}
    assert rows[6].status == "delete" and rows[6].order_id == 6
    assert rows[7].status == "tombstone" and rows[7].order_id is None
    assert rows[8].status == "corrupt"
    assert rows[1].status == "ok" and rows[1].quantity == 10


def test_latest_state_applies_deletes(spark):
    states = cdc.current_orders(cdc.latest_states(cdc.decode_envelope(frame(spark, edge_case_topic()))))
    got = {r.order_id: r.quantity for r in states.collect()}
    assert got == {1: 2, 4: 99, 5: 11, 7: 20, 8: 3}


def test_late_messages_use_blocks(spark):
    s = lambda sec: T0 + dt.timedelta(seconds=sec)
    rows = [(0, 0, s(100), None, None), (0, 1, s(50), None, None), (0, 2, s(95), None, None),
            (0, 3, s(200), None, None), (1, 0, s(10), None, None), (1, 1, s(5), None, None)]
    late = cdc.late_messages(frame(spark, rows), block=2).collect()
    assert sorted((r.partition, r.offset, r.lateness_us) for r in late) == [(0, 1, 50_000_000)]


def test_snapshot_read_events_round_trip(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    events = cdc.snapshot_read_events(orders)
    raw = events.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp"), F.col("key").cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value"))
    decoded = cdc.decode_envelope(raw)
    rebuilt = decoded.select("order_id", "product_id", "quantity", F.col("total_amount_exact").alias("total_amount"),
                             "order_timestamp")
    assert decoded.where(F.col("op") != "r").count() == 0
    assert rebuilt.exceptAll(orders).count() == 0 and orders.exceptAll(rebuilt).count() == 0


def test_change_events_from_diff(spark):
    cols = "order_id bigint, product_id bigint, quantity int, total_amount decimal(10,2), order_timestamp timestamp"
    d = Decimal
    old = spark.createDataFrame([(1, 1, 2, d("5"), None), (2, None, 1, d("3"), None), (3, 3, 1, d("1"), None)], cols)
    new = spark.createDataFrame([(1, 1, 2, d("5"), None), (2, None, 4, d("3"), None), (4, 4, 1, d("1"), None)], cols)
    got = sorted((r.op, r.order_id, r.quantity) for r in cdc.to_change_events(new, old).collect())
    assert got == [("c", 4, 1), ("d", 3, 1), ("u", 2, 4)]
    envelopes = cdc.change_event_envelopes(cdc.to_change_events(new, old)).collect()
    assert all('"op"' in r.value and '"after"' in r.value for r in envelopes)


def test_capture_latency_matches_brute_force(spark, sf001):
    import numpy as np

    from surgeline.plans import changes
    got = {r.hour_start: r for r in changes.capture_latency_hourly(spark, sf001).collect()}
    decoded = changes.decoded_messages(spark, sf001).where("status = 'ok' AND commit_ms IS NOT NULL")
    rows = decoded.select(F.date_trunc("hour", "timestamp").alias("h"),
                          (F.unix_millis("timestamp") - F.col("commit_ms")).alias("d")).toPandas()
    assert set(got) == set(rows.h.dt.to_pydatetime())
    for hour, group in rows.groupby("h"):
        r = got[hour.to_pydatetime()]
        values = np.sort(group.d.to_numpy())
        n = len(values)
        assert r.n_messages == n and r.max_ms == values[-1]
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            target = int(np.ceil(q * n))
            assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)


def test_change_event_envelopes_decode_back(spark, sf0001):
    snaps = spark.read.parquet(f"{sf0001}/order_snapshots.parquet")
    first = snaps.agg(F.min("_loaded_at")).first()[0]
    old = snaps.where(F.col("_loaded_at") == first).dropDuplicates(["order_id", "_loaded_at"])
    new = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    events = cdc.to_change_events(new, old)
    envelopes = cdc.change_event_envelopes(events)
    raw = envelopes.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                           F.current_timestamp().alias("timestamp"), F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))
    decoded = cdc.decode_envelope(raw).select(
        "op", "order_id", "product_id", "quantity", F.col("total_amount_exact").alias("total_amount"),
        "order_timestamp")
    assert events.count() > 0 and set(r.op for r in events.select("op").distinct().collect()) <= {"c", "u", "d"}
    assert decoded.exceptAll(events).count() == 0 and events.exceptAll(decoded).count() == 0


def test_text_around_the_envelope_is_corrupt(spark):
    from tests.messages import T0, envelope, frame, key, row
    good = envelope("c", row(1, 2, 3))
    # Deliberately malformed texts, made up for the test.
    values = [good, good + b" trailing", good + b"," + good, good.replace(b'"', b"'"), b"[]", b"", b" " + good + b" ", b"[" + good + b"]"]
    decoded = cdc.decode_envelope(frame(spark, [(0, i, T0, key(1), v) for i, v in enumerate(values)]))
    assert [r.status for r in decoded.orderBy("offset").collect()] == ["ok"] + ["corrupt"] * 5 + ["ok", "corrupt"]
