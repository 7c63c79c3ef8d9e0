"""Demand reports over the current orders table.

Each report first aggregates orders to one row per (product, day) or
(product, hour) with partial aggregation, so a product holding a large share
of the orders is combined on the map side before any shuffle, and only then
joins the product catalog or ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dated_orders(orders: DataFrame) -> DataFrame:
    """Orders with a product and a timestamp; dates and hours in UTC."""
    return orders.where(F.col("product_id").isNotNull() & F.col("order_timestamp").isNotNull())


def product_daily_demand(orders: DataFrame) -> DataFrame:
    """Orders, units and exact revenue per product and order date."""
    return (dated_orders(orders)
            .groupBy("product_id", F.to_date("order_timestamp").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
                 F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))


def hourly_demand_profile(orders: DataFrame) -> DataFrame:
    """Order count and mean quantity per product and hour of day."""
    return (dated_orders(orders)
            .groupBy("product_id", F.hour("order_timestamp").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("quantity").alias("avg_quantity")))


def normalized_category(category) -> F.Column:
    """Category with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(category))


def category_daily_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per normalized category and order date.

    Orders are reduced to (product, date) first; the join to the catalog then
    moves one row per product and day, and orders of unknown products drop
    out in the inner join.
    """
    daily = product_daily_demand(orders)
    catalog = products.select("product_id", normalized_category(F.col("category")).alias("category"))
    return (daily.join(catalog, "product_id", "inner")
            .groupBy("category", "order_date")
            .agg(F.sum("n_orders").alias("n_orders"),
                 F.sum("total_quantity").alias("total_quantity"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def top_products_daily(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most units per order date.

    ``row_number() <= k`` over (date) lets Spark insert a partial group limit
    before the shuffle, so each task ships at most ``k`` rows per date.
    """
    daily = (dated_orders(orders)
             .groupBy(F.to_date("order_timestamp").alias("order_date"), "product_id")
             .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity")))
    w = Window.partitionBy("order_date").orderBy(F.desc("total_quantity"), F.asc("product_id"))
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("order_date", "rank", "product_id", "total_quantity"))


def quantity_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per product.

    ``percentile_approx`` keeps a mergeable sketch per product; with
    ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (orders.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
            .select("product_id", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_distinct_orders(snapshots: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct orders per product over all extracts. A
    sketch grows with what it has seen, so rare products ship only a few bytes."""
    sketch = F.hll_sketch_agg("order_id", F.lit(log2_buckets))
    return (snapshots.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_orders")))
