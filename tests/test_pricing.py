"""Looking back at recommended prices and forecasts, against plain recounts."""

import datetime as dt
from bisect import bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import cdc, confidence, demand
from surgeline.operators.asof import newest_before
from surgeline.plans import changes, model, pricing
from surgeline.sources.tables import read_table


@pytest.fixture(scope="module")
def store(spark):
    return session.scratch_path(spark, "pricing_store")


@pytest.fixture(scope="module")
def scored(spark, sf001, store):
    rows = pricing.scored_windows(spark, sf001, store).collect()
    assert all(r.prediction == (r.avg_quantity > 10) for r in rows if not 9 < r.avg_quantity < 12)
    return rows


def test_newest_before(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1 + h // 24, h % 24, m)
    rows = [(1, 7, at(5)), (2, 7, at(5)), (3, 7, at(4, 59)), (4, 7, at(40)), (5, 8, at(9)), (6, None, at(9)), (7, 7, None)]
    source = [(7, at(5), 50), (7, at(5, 1), 51), (7, at(20), 200), (None, at(1), 1), (8, at(10), 100), (7, at(4, 58), 48)]
    got = newest_before(spark.createDataFrame(rows, "id int, k int, t timestamp"),
                        spark.createDataFrame(source, "k int, s timestamp, v int"), "k", "t", "s", block="hour")
    assert {r.id: r.newest and r.newest.v for r in got.collect()} == {1: 50, 2: 50, 3: 48, 4: 200, 5: None, 6: None, 7: None}
    assert got.count() == len(rows)


def test_price_history(spark, sf001, store, scored):
    base = {r.product_id: r.base_price for r in read_table(spark, sf001, "products").collect()}
    days = defaultdict(list)
    for r in scored:
        if r.product_id in base:
            price = base[r.product_id] * (Decimal("1.2") if r.prediction else 1)
            days[r.product_id, r.window_start.date()].append((price.quantize(Decimal("0.01"), ROUND_HALF_UP), r.prediction))
    want = {k: (len(v), sum(p for _, p in v), min(v)[0], max(v)[0]) for k, v in days.items()}
    got = pricing.recommended_price_history(spark, sf001, store).collect()
    assert {(r.product_id, r.price_date): (r.n_windows, r.n_priced_up, r.min_price, r.max_price) for r in got} == want


def test_repriced_revenue(spark, sf001, store, scored):
    ends = defaultdict(list)
    for r in scored:
        ends[r.product_id].append((r.window_end, r.prediction))
    for v in ends.values():
        v.sort()
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for o in demand.dated_orders(read_table(spark, sf001, "shop_orders")).collect():
        at = bisect_right(ends[o.product_id], (o.order_timestamp, 2))
        up = ends[o.product_id][at - 1][1] if at else 0
        day = want[o.product_id, o.order_timestamp.date()]
        day[:] = day[0] + 1, day[1] + o.total_amount, day[2] + up, day[3] + o.total_amount * (Decimal("1.2") if up else 1)
    got = pricing.repricing_revenue_backtest(spark, sf001, store).collect()
    assert {(r.product_id, r.order_date): [r.n_orders, r.revenue, r.n_priced_up, r.repriced_revenue] for r in got} == want


def test_forecast_backtest_by_week(spark, sf001, store):
    path = session.scratch_path(spark, "saved_statistics")
    changes.window_stats(spark, sf001).write.parquet(path)
    got = pricing.demand_forecast_backtest(spark, sf001, stats_path=path, store_path=store).collect()
    rows = [r for r in spark.read.parquet(path).collect() if r.avg_quantity is not None]
    high = {(r.product_id, r.window_start) for r in rows if r.avg_quantity > 10}
    weeks = [dt.datetime(2024, 5, 1) + i * pricing.WEEK for i in range(1, 4)]
    assert [(r.week_start, r.n_train, r.n_test, r.n_high) for r in got] == [
        (w, sum(r.window_end < w for r in rows), sum(w <= r.window_start < w + pricing.WEEK for r in rows),
         sum(w <= r.window_start < w + pricing.WEEK and (r.product_id, r.window_end) in high for r in rows)) for w in weeks]
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in got)


def test_measured_confidence(spark, sf001, store, scored):
    got = {r.high_demand: r for r in pricing.measured_prediction_confidence(spark, sf001, store).collect()}
    held_out = {(r.product_id, r.window_start) for r in model.demand_split(spark, sf001).where("is_test").collect()}
    high = {(r.product_id, r.window_start) for r in scored if r.avg_quantity > 10}
    for predicted, constant in ((True, 0.95), (False, 0.80)):
        rows = [r for r in scored if (r.product_id, r.window_start) in held_out and r.prediction == predicted]
        right = sum(((r.product_id, r.window_start) in high) == predicted for r in rows)
        right_next = sum(((r.product_id, r.window_end) in high) == predicted for r in rows)
        assert tuple(got[predicted]) == (predicted, constant, len(rows), right, right / len(rows), right_next, right_next / len(rows))
    plain = model.price_recommendation_batch(spark, sf001, store)
    measured = model.price_recommendation_batch(spark, sf001, store, measured=True)
    rows = measured.collect()
    assert sorted(map(tuple, plain.collect())) == sorted(tuple(r[c] for c in plain.columns) for r in rows)
    assert rows and all(0.9 <= r.measured_confidence <= 1 for r in rows)


def test_measured_confidence_without_statistics(spark, sf001):
    none = changes.window_stats(spark, sf001).limit(0)
    assert pricing.measured_prediction_confidence(spark, "/no/such/tables", stats=none).count() == 0


def test_confidence_rises_with_the_distance_from_the_limit(spark):
    """Made-up counts: score 0.7 did worse than 0.6, so both share one value."""
    rows = [(0.1, 0, 10, 10), (0.4, 0, 10, 6), (0.6, 1, 10, 8), (0.7, 1, 30, 20), (0.9, 1, 10, 10)]
    by_score = spark.createDataFrame(rows, "score double, prediction int, n long, n_right long")
    curve = confidence.confidence_by_score(by_score, {"share": "n_right"})
    assert {r.score: round(r.share, 6) for r in curve.collect()} == {0.1: 1.0, 0.4: 0.6, 0.6: 0.7, 0.7: 0.7, 0.9: 1.0}
    asked = spark.createDataFrame([(s,) for s in (0.0, 0.39, 0.4, 0.65, 0.95)], "score double")
    found = asked.select(confidence.confidence_at(curve, "share", F.col("score"))).collect()
    assert [round(r[0], 6) for r in found] == [1.0, 1.0, 0.6, 0.7, 1.0]
    assert asked.select(confidence.confidence_at(curve.limit(0), "share", F.col("score"))).first()[0] is None


def test_envelopes_decode_back_to_the_events(spark, sf001):
    messages = changes.snapshot_change_envelopes(spark, sf001).select(
        F.lit(0).alias("partition"), F.col("order_id").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    columns = ["op", "order_id", "product_id", "quantity", "total_amount", "order_timestamp"]
    decoded = cdc.decode_envelope(messages).drop("total_amount").withColumnRenamed("total_amount_exact", "total_amount")
    events = changes.snapshot_change_events(spark, sf001).select(*columns)
    assert events.count() == decoded.count() > 0
    assert events.exceptAll(decoded.select(*columns)).isEmpty()
