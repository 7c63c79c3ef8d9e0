"""Parquet tables of the pricing workload, read from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgeline import fs

TABLES = (
    "products", "shop_orders", "order_changes", "change_receipts", "order_snapshots", "feature_requests",
    "demand_requests", "drift_baseline", "model_runs", "run_params", "run_metrics",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one Parquet table of the folder as a file stream.

    A file stream source watches a folder. A table stored as a folder of part
    files is watched itself; for a table in a single file it is the folder of
    tables, where a file-name filter keeps the other tables out.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
