"""Demand reports over the orders table, the catalog and the daily extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgeline.operators import demand
from surgeline.session import job
from surgeline.sources import tables


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "shop_orders")


@job
def product_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.product_daily_demand(_orders(spark, tables_dir))


@job
def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.hourly_demand_profile(_orders(spark, tables_dir))


@job
def category_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.category_daily_demand(_orders(spark, tables_dir),
                                        tables.read_table(spark, tables_dir, "products"))


@job
def top_products_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return demand.top_products_daily(_orders(spark, tables_dir), k)


@job
def quantity_quantiles_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.quantity_quantiles(_orders(spark, tables_dir))


@job
def approx_distinct_orders_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.approx_distinct_orders(tables.read_table(spark, tables_dir, "order_snapshots"))
