"""Snapshots of the orders table: staging, de-duplication, time travel,
load summaries, reconciliation and constraint checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline import schemas
from surgeline.operators import cdc

EXTRACT_KEY = ["order_id", "_loaded_at"]


def stage_orders(orders: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The five order columns unchanged plus ``_loaded_at``, one timestamp for
    the whole run taken when the run starts.  No filter, no de-duplication."""
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    return orders.select(*schemas.ORDER_COLUMNS, F.lit(stamp).cast("timestamp").alias("_loaded_at"))


def dedup_extracts(snapshots: DataFrame) -> DataFrame:
    """One row per (order_id, _loaded_at): rows sharing both are copies."""
    return snapshots.dropDuplicates(EXTRACT_KEY)


def order_state_as_of(snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each order's row from the latest extract loaded at or before ``as_of``."""
    cols = schemas.ORDER_VALUE_COLUMNS + ["_loaded_at"]
    return (snapshots.where(F.col("_loaded_at") <= F.lit(as_of).cast("timestamp"))
            .groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.col("_loaded_at")).alias("_r"))
            .select("order_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def latest_extract_rows(snapshots: DataFrame) -> DataFrame:
    """Per order, its row with the greatest ``_loaded_at``."""
    cols = schemas.ORDER_VALUE_COLUMNS + ["_loaded_at"]
    return (snapshots.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.col("_loaded_at")).alias("_r"))
            .select("order_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def snapshot_load_summary(snapshots: DataFrame) -> DataFrame:
    """Per extract: rows, distinct orders, orders first seen, and orders whose
    values changed since the latest earlier extract holding them.

    The comparison with the previous row is a window per order; an order's
    history is one row per extract, so every window is small.
    """
    rows = dedup_extracts(snapshots)
    values = F.struct(*schemas.ORDER_VALUE_COLUMNS)
    w = Window.partitionBy("order_id").orderBy("_loaded_at")
    flagged = rows.select(
        "order_id", "_loaded_at",
        F.lag(values).over(w).alias("_prev"),
        (F.row_number().over(w) == 1).alias("_first"),
        values.alias("_cur"))
    changed = F.col("_prev").isNotNull() & ~F.col("_prev").eqNullSafe(F.col("_cur"))
    return (flagged.groupBy("_loaded_at")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.count_if(F.col("_first")).alias("n_new"),
                 F.count_if(changed).alias("n_changed")))


def snapshot_vs_table(snapshots: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose latest extract disagrees with the current table."""
    latest = latest_extract_rows(snapshots)
    d = cdc.table_diff(orders, latest, carry_old=("_loaded_at",))
    kind = (F.when(~F.col("_in_old"), F.lit("only_in_table"))
            .when(~F.col("_in_new"), F.lit("only_in_snapshots"))
            .when(F.size("mismatched") > 0, F.lit("value_mismatch")))
    return (d.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("order_id", "kind", F.col("old__loaded_at").alias("_loaded_at")))


def _broken(df: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
    """The rules that each row breaks, found in one pass."""
    broken = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                     F.explode(broken).alias("rule"))


def _unique(df: DataFrame, table: str, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                    F.lit(f"unique:{key}").alias("rule")))


def constraint_violations(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rows the source database would reject: key, not-null, length and
    reference rules of the products and orders tables.  Lengths count
    Unicode characters; a NULL ``product_id`` on an order is valid."""
    p, o = "products", "shop_orders"
    parts = [
        _broken(products, p, "product_id", {
            "not_null:product_id": F.col("product_id").isNull(), "not_null:name": F.col("name").isNull(),
            "length:name": F.char_length("name") > 255, "not_null:base_price": F.col("base_price").isNull(),
            "length:category": F.char_length("category") > 100}),
        _unique(products, p, "product_id"),
        _broken(orders, o, "order_id", {
            "not_null:order_id": F.col("order_id").isNull(), "not_null:quantity": F.col("quantity").isNull(),
            "not_null:total_amount": F.col("total_amount").isNull()}),
        _unique(orders, o, "order_id"),
    ]
    # Reduce orders to their distinct product ids before the anti-join, so a
    # product holding a large share of orders never lands in one join task;
    # only orders of the (few) unknown products are then picked out.
    used = orders.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    unknown = used.join(products.select("product_id"), "product_id", "left_anti")
    orphans = orders.join(unknown, "product_id", "left_semi")
    parts.append(_broken(orphans, o, "order_id", {"foreign_key:product_id": F.lit(True)}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def extract_summaries(extracts: DataFrame, log2_entries: int = 16) -> DataFrame:
    """(loaded_at, orders): a theta sketch of the order ids of each extract. Up to
    2 ** ``log2_entries`` ids are held exactly; beyond, numbers are off by about 0.4 %."""
    return extracts.groupBy(F.col("_loaded_at").alias("loaded_at")).agg(
        F.theta_sketch_agg("order_id", log2_entries).alias("orders"))


def summary_overlap(summaries: DataFrame) -> DataFrame:
    """Orders that each two extracts share, from their summaries alone. The result has a
    row for every pair, so the small table of summaries is joined with itself."""
    earlier = summaries.select(F.col("loaded_at").alias("earlier_load"), F.col("orders").alias("a"))
    later = summaries.select(F.col("loaded_at").alias("later_load"), F.col("orders").alias("b"))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    only = lambda x, y: F.theta_sketch_estimate(F.theta_difference(x, y))
    return earlier.join(later, F.col("earlier_load") < F.col("later_load")).select(
        "earlier_load", "later_load", both.alias("n_shared"), only("a", "b").alias("n_only_earlier"),
        only("b", "a").alias("n_only_later"))
