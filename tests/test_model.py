import math

import pytest
from pyspark.sql import functions as F

from surgeline.operators import model as m
from surgeline.operators import runs
from surgeline.plans import model as jobs
from surgeline import session


def test_labels(spark):
    df = spark.createDataFrame([(10.0,), (10.5,), (11.0,), (None,), (float("nan"),)], "avg_quantity double")
    assert [r.high_demand for r in m.label_high_demand(df).collect()] == [0, 1, 1, 0, 0]


def test_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 1001).select(F.col("id").alias("product_id"), (F.col("id") * 7).alias("window_start"))
    a = {r.product_id for r in m.split_flags(df.repartition(1), ["product_id", "window_start"]).collect() if r.is_test}
    b = {r.product_id for r in m.split_flags(df.repartition(7), ["product_id", "window_start"]).collect() if r.is_test}
    assert a == b and len(a) == math.ceil(0.2 * 1001)
    c = {r.product_id for r in m.split_flags(df, ["product_id", "window_start"], seed=7).collect() if r.is_test}
    assert c != a
    for bits in (4, 10):
        split = m.split_flags(df, ["product_id", "window_start"], bucket_bits=bits).where("is_test")
        assert {r.product_id for r in split.collect()} == a


@pytest.fixture(scope="module")
def trained(spark, sf001):
    store = runs.RunStore(spark, session.scratch_path(spark, "test_store"))
    result = jobs.train_and_log(spark, jobs.training_frame(spark, sf001), store)
    return store, result


def test_training_records_and_predicts(spark, trained):
    store, result = trained
    assert result.accuracy >= 0.95
    states = store.runs().collect()
    assert [r.status for r in states] == ["FINISHED"]
    model = store.load_model(result.run_id)
    req = spark.createDataFrame([(15.5, 14), (11.0, 14), (10.0, 14), (2.0, 10)], "avg_quantity double, hour_of_day int")
    priced = m.recommend_price(m.predict_demand(model, req)).collect()
    assert [(r.high_demand, r.confidence, r.recommended_price_multiplier) for r in priced] == [
        (True, 0.95, 1.2), (True, 0.95, 1.2), (False, 0.80, 1.0), (False, 0.80, 1.0)]


def test_single_class_training_predicts_zero(spark):
    rows = spark.createDataFrame([(float(v), 10, 0) for v in range(1, 9)], "avg_quantity double, hour_of_day int, high_demand int")
    model = m.train_demand_model(rows)
    req = spark.createDataFrame([(15.5, 14), (2.0, 10)], "avg_quantity double, hour_of_day int")
    assert [r.prediction for r in m.predict_demand(model, req).collect()] == [0, 0]


def test_rejects_unscorable_requests(spark):
    req = spark.createDataFrame([("a", 1.0, 3), ("b", None, 3), ("c", float("nan"), 3), ("d", float("inf"), 3),
                                 ("e", 2.0, None), ("f", 2.0, 24), ("g", 2.0, -1)],
                                "request_id string, avg_quantity double, hour_of_day int")
    valid, rejected = m.split_requests(req)
    assert [r.request_id for r in valid.collect()] == ["a"]
    assert rejected.where(F.col("reason").isNull()).count() == 0 and rejected.count() == 6


def test_latest_run_rules(spark):
    # Run records made up for the test.
    cols = "experiment string, run_id string, status string, start_time timestamp, model_path string"
    import datetime as dt
    t = dt.datetime(2024, 5, 1)
    df = spark.createDataFrame([("x", "b", "FAILED", t, None), ("x", "a", "RUNNING", t, None),
                                ("x", "c", "FINISHED", t - dt.timedelta(days=1), "p"), ("X ", "z", "FINISHED", t, "q")], cols)
    assert runs.latest_run(df, "x").first().run_id == "a"
    assert runs.latest_run(df, "x", finished_only=True).first().run_id == "c"
    with pytest.raises(runs.NoRunError):
        runs.latest_run(df, "missing")


def test_run_summary(spark):
    import datetime as dt
    t = dt.datetime(2024, 5, 1)
    run_rows = spark.createDataFrame([("r1", "x", "FINISHED", t), ("r2", "x", "FAILED", t)],
                                     "run_id string, experiment string, status string, start_time timestamp")
    params = spark.createDataFrame([("r1", "n_estimators", " 10"), ("r1", "max_depth", "x3"), ("r1", "n_estimators", " 10")],
                                   "run_id string, key string, value string")
    metrics = spark.createDataFrame([("r1", "accuracy", 0.5, 1, t), ("r1", "accuracy", float("nan"), 2, t)],
                                    "run_id string, key string, value double, step long, logged_at timestamp")
    got = {r.run_id: r for r in runs.run_summary(run_rows, params, metrics).collect()}
    assert got["r1"].n_estimators == 10 and got["r1"].max_depth is None and math.isnan(got["r1"].accuracy)
    assert got["r2"].accuracy is None


def test_training_and_drift_take_statistics_from_a_table(spark, sf0001):
    """Made-up statistics, as they might come from a database."""
    import datetime as dt

    from surgeline import session
    from surgeline.plans import drift, model as jobs
    stats = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, h), dt.datetime(2024, 5, 1, h, 0, 10), float(h)) for h in range(20)],
                                  "product_id long, window_start timestamp, window_end timestamp, avg_quantity double")
    run = jobs.demand_model_training(spark, sf0001, session.scratch_path(spark, "test_runs"), stats).first()
    assert run.n_train + run.n_test == 20
    assert drift.drift_monitoring_report(spark, sf0001, stats=stats.limit(0)).count() == 0
