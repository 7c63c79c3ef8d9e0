import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from surgeline.operators import staging

ORDERS = "order_id bigint, product_id bigint, quantity int, total_amount decimal(10,2), order_timestamp timestamp"
PRODUCTS = "product_id bigint, name string, base_price decimal(10,2), category string"


def test_constraint_violations(spark):
    # Made-up catalog and orders, each row breaking one rule.
    products = spark.createDataFrame([
        (1, "ok", Decimal("1.00"), "a"), (2, None, Decimal("1.00"), None), (2, "dup", Decimal("1.00"), None),
        (3, "é" * 255, Decimal("1.00"), "b"), (4, "x" * 256, None, "c" * 101), (None, "n", Decimal("1.00"), None)],
        PRODUCTS)
    orders = spark.createDataFrame([
        (10, 1, 1, Decimal("1.00"), None), (11, None, 1, Decimal("1.00"), None), (12, 99, 1, Decimal("1.00"), None),
        (13, 1, None, None, None), (13, 1, 1, Decimal("1.00"), None), (None, 1, 1, Decimal("1.00"), None)], ORDERS)
    got = {(r.table_name, r.row_key, r.rule) for r in staging.constraint_violations(orders, products).collect()}
    assert got == {
        ("products", 2, "not_null:name"), ("products", 2, "unique:product_id"),
        ("products", 4, "length:name"), ("products", 4, "not_null:base_price"), ("products", 4, "length:category"),
        ("products", None, "not_null:product_id"),
        ("shop_orders", 12, "foreign_key:product_id"), ("shop_orders", 13, "not_null:quantity"),
        ("shop_orders", 13, "not_null:total_amount"), ("shop_orders", 13, "unique:order_id"),
        ("shop_orders", None, "not_null:order_id")}


def test_load_summary_and_time_travel(spark):
    t = [dt.datetime(2024, 5, d, 1, 30) for d in (2, 3, 4)]
    one = Decimal("1.00")
    rows = [(1, 1, 1, one, None, t[0]), (2, 1, 1, one, None, t[0]), (1, 1, 2, one, None, t[1]),
            (1, 1, 2, one, None, t[1]), (3, None, 1, one, None, t[1]), (2, 1, 1, one, None, t[2])]
    snaps = spark.createDataFrame(rows, ORDERS + ", _loaded_at timestamp")
    got = {r._loaded_at: (r.n_rows, r.n_orders, r.n_new, r.n_changed) for r in staging.snapshot_load_summary(snaps).collect()}
    assert got == {t[0]: (2, 2, 2, 0), t[1]: (2, 2, 1, 1), t[2]: (1, 1, 0, 0)}
    as_of = {r.order_id: (r.quantity, r._loaded_at) for r in staging.order_state_as_of(snaps, t[1]).collect()}
    assert as_of == {1: (2, t[1]), 2: (1, t[0]), 3: (1, t[1])}


def test_stage_orders_has_one_load_time(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    staged = staging.stage_orders(orders)
    assert staged.count() == orders.count()
    assert staged.select("_loaded_at").distinct().count() == 1


def test_bronze_snapshot_versions_and_view(spark, sf0001):
    from surgeline import fs, session
    from surgeline.plans import snapshots
    from surgeline.sources import sinks
    path = session.scratch_path(spark, "test_bronze")
    first = snapshots.bronze_order_snapshot(spark, sf0001, path, view="bronze_orders_test")
    first_version = fs.read_text(spark, f"{path}/_LATEST").strip()
    n = spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()
    assert first.count() == n and first.select("_loaded_at").distinct().count() == 1
    second = snapshots.bronze_order_snapshot(spark, sf0001, path, view="bronze_orders_test")
    assert fs.read_text(spark, f"{path}/_LATEST").strip() != first_version
    assert spark.read.parquet(f"{path}/{first_version}").count() == n
    assert sinks.read_materialized(spark, path).count() == n == spark.table("bronze_orders_test").count()
    assert second.select("_loaded_at").first()[0] >= first.select("_loaded_at").first()[0]


def test_extract_overlap_is_exact_for_small_extracts_and_close_for_large_ones(spark):
    loads = [dt.datetime(2024, 5, day) for day in (2, 3, 4)]
    rows = [(i, loads[0]) for i in range(50)] * 2 + [(i, loads[1]) for i in range(30, 70)] + [(i, loads[2]) for i in range(90, 95)]
    got = staging.summary_overlap(staging.extract_summaries(spark.createDataFrame(rows, "order_id long, _loaded_at timestamp")))
    assert {(r[0].day, r[1].day): tuple(r)[2:] for r in got.collect()} == {(2, 3): (20, 30, 20), (2, 4): (0, 50, 5), (3, 4): (0, 40, 5)}
    ids = spark.range(400_000).withColumnRenamed("id", "order_id")
    large = ids.where("order_id < 300000").withColumn("_loaded_at", F.lit(loads[0])).unionByName(
        ids.where("order_id >= 200000").withColumn("_loaded_at", F.lit(loads[1])))
    row = staging.summary_overlap(staging.extract_summaries(large)).first()
    assert all(abs(got - want) <= 4000 for got, want in zip(tuple(row)[2:], (100_000, 200_000, 100_000)))
