import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline.operators import features

VIEW = features.ORDER_FEATURES
ROWS = "order_id bigint, event_timestamp timestamp, created_timestamp timestamp, product_id int, quantity int, total_amount float"
REQ = "order_id bigint, event_timestamp timestamp"


def d(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


def _rows(spark):
    # Three made-up extract rows of order 1: two loads of one event, then a newer event.
    return spark.createDataFrame([(1, d(1, 10), d(1, 11), 1, 2, 1.0), (1, d(1, 10), d(1, 12), 1, 3, 1.0),
                                  (1, d(3, 10), d(3, 11), 1, 5, 1.0)], ROWS)


def test_point_in_time_edges(spark):
    requests = [(1, d(1, 9, 59, 59)), (1, d(1, 10)), (1, d(2, 10)), (1, d(2, 10, 0, 1)), (1, d(3, 10)),
                (9, d(1, 10)), (None, d(1, 10)), (1, d(1, 10))]
    got = features.historical_features(VIEW, spark.createDataFrame(requests, REQ), _rows(spark)).collect()
    assert len(got) == len(requests)
    answers = sorted(((r.order_id or -1), r.event_timestamp, r.quantity) for r in got)
    assert answers == sorted([(1, d(1, 9, 59, 59), None), (1, d(1, 10), 3), (1, d(1, 10), 3), (1, d(2, 10), 3),
                              (1, d(2, 10, 0, 1), None), (1, d(3, 10), 5), (9, d(1, 10), None),
                              (-1, d(1, 10), None)])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 72)), min_size=1, max_size=12),
       st.lists(st.tuples(st.integers(1, 4), st.integers(0, 96)), min_size=1, max_size=12))
def test_never_returns_a_future_row(spark, rows, requests):
    base = dt.datetime(2024, 1, 1)
    feats = spark.createDataFrame(
        [(o, base + dt.timedelta(hours=h), base + dt.timedelta(hours=h, minutes=i), 1, h, 1.0)
         for i, (o, h) in enumerate(rows)], ROWS)
    req = spark.createDataFrame([(o, base + dt.timedelta(hours=h)) for o, h in requests], REQ)
    got = features.historical_features(VIEW, req, feats).collect()
    assert len(got) == len(requests)
    for r in got:
        hours = (r.event_timestamp - base).total_seconds() / 3600
        candidates = [h for o, h in rows if o == r.order_id and hours - 24 <= h <= hours]
        assert r.quantity == (max(candidates) if candidates else None)


def test_latest_and_lookup(spark):
    latest = features.latest_features(VIEW, _rows(spark), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3))
    assert [(r.order_id, r.quantity) for r in latest.collect()] == [(1, 3)]
    req = spark.createDataFrame([(1,), (1,), (2,), (None,)], "order_id bigint")
    got = sorted(((r.order_id or -1), r.quantity or -1) for r in features.lookup_features(VIEW, req, latest).collect())
    assert got == [(-1, -1), (1, 3), (1, 3), (2, -1)]


def test_feature_view_keeps_ttl(spark, sf0001):
    from surgeline.plans import features as jobs
    view = jobs.order_feature_view(spark, sf0001)
    assert view.schema["event_timestamp"].metadata["ttl"] == "1 day"
    assert dict(view.dtypes)["total_amount"] == "float"


def test_materialization_is_repeatable_and_only_moves_forward(spark, sf0001):
    from surgeline import session
    from surgeline.plans import features as jobs
    path = session.scratch_path(spark, "test_online")
    early = (dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 10))
    jobs.materialize_online(spark, sf0001, path, *early)
    first = {r.order_id: r.event_timestamp for r in jobs.online_table(spark, path).read().collect()}
    jobs.materialize_online(spark, sf0001, path, *early)
    assert {r.order_id: r.event_timestamp for r in jobs.online_table(spark, path).read().collect()} == first
    jobs.materialize_online(spark, sf0001, path, dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 29))
    after = {r.order_id: r.event_timestamp for r in jobs.online_table(spark, path).read().collect()}
    assert set(first) <= set(after)
    assert all(after[k] >= v for k, v in first.items())


def test_bucketed_lookup_moves_only_the_requests(spark, sf001):
    from surgeline import session
    from surgeline.plans import features as jobs
    path = session.scratch_path(spark, "test_buckets")
    table = jobs.materialize_online(spark, sf001, session.scratch_path(spark, "test_online"))
    jobs.publish_online(spark, table, path, buckets=16)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):
            found = jobs.online_feature_lookup_bucketed(spark, sf001, path)
            plan = found._jdf.queryExecution().executedPlan().toString()
            join = plan[plan.index("SortMergeJoin"):plan.index("SelectedBucketsCount")]
            assert join.count("Exchange hashpartitioning") == 1 and "SelectedBucketsCount: 16 out of 16" in plan
            want = jobs.online_feature_lookup(spark, sf001).collect()
            assert sorted(map(str, found.collect())) == sorted(map(str, want))
            for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]:
                spark.sql(f"DROP TABLE {name}")  # as in a new session: the files stay
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
