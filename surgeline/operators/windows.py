"""Windowed per-product statistics over inserted orders.

The average quantity is by default the integer average of the streaming
engine the pipeline was written for: ``sum div count``, truncated toward
zero, then widened to DOUBLE.  ``integer_avg=False`` gives the true mean.
The aggregation is a two-phase hash aggregate (partial sums on the map side),
so a hot product or a flash-sale burst never reaches the shuffle as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.session import cut_lineage


def tumble(time_col: str | Column, size: str = "10 seconds") -> Column:
    """Epoch-aligned tumbling window: start inclusive, end exclusive."""
    return F.window(time_col, size)


def window_partials(orders: DataFrame, time_col: str = "proc_time", size: str = "10 seconds") -> DataFrame:
    """Sum and count of non-NULL quantity per product and window.

    Rows with NULL ``product_id`` are set aside: the statistics key has no
    place for them.
    """
    return (orders.where(F.col("product_id").isNotNull())
            .groupBy("product_id", tumble(time_col, size).alias("window"))
            .agg(F.sum("quantity").alias("quantity_sum"), F.count("quantity").alias("quantity_count")))


def finish_stats(partials: DataFrame, integer_avg: bool = True) -> DataFrame:
    """Turn (sum, count) per product and window into the statistics row."""
    total, count = F.col("quantity_sum"), F.col("quantity_count")
    if integer_avg:
        avg = F.when(count > 0, F.expr("quantity_sum div quantity_count").cast("double"))
    else:
        avg = F.when(count > 0, total.cast("double") / count)
    return partials.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        avg.alias("avg_quantity"))


def product_stats(orders: DataFrame, time_col: str = "proc_time", size: str = "10 seconds",
                  integer_avg: bool = True) -> DataFrame:
    """Average quantity per product per tumbling window."""
    return finish_stats(window_partials(orders, time_col, size), integer_avg)


def flash_sale_windows(inserts: DataFrame, min_orders: int = 20, time_col: str = "proc_time",
                       size: str = "10 seconds") -> DataFrame:
    """Product windows that received at least ``min_orders`` inserted orders."""
    return (inserts.where(F.col("product_id").isNotNull())
            .groupBy("product_id", tumble(time_col, size).alias("window"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("quantity").alias("total_quantity"))
            .where(F.col("n_orders") >= min_orders)
            .select("product_id", F.col("window.start").alias("window_start"), "n_orders",
                    F.col("total_quantity").cast("bigint").alias("total_quantity")))


def heavy_hitters(inserts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most inserted orders, with their share.

    Counting is a partial aggregate to one row per product; the ranking is a
    global top-k over those rows (``TakeOrderedAndProject``), and the share's
    denominator is one scalar aggregate over the same counts.
    """
    counts = cut_lineage(inserts.where(F.col("product_id").isNotNull())
                         .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders")))
    total = counts.agg(F.sum("n_orders")).first()[0] or 0
    top = counts.orderBy(F.desc("n_orders"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("n_orders"), F.asc("product_id"))
    share = F.col("n_orders") / F.lit(total) if total else F.lit(None).cast("double")
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "n_orders",
                      share.cast("double").alias("share"))
