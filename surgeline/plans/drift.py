"""Drift jobs: the baseline sample against served requests, against live
statistics, and one period of statistics against another."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import session
from surgeline.operators import drift, drift_sketches
from surgeline.plans import model
from surgeline.session import cut_lineage, job
from surgeline.sources import tables
from surgeline.sources.sinks import KeyedTable

log = logging.getLogger(__name__)
UTC = dt.timezone.utc


def _samples(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (tables.read_table(spark, tables_dir, "drift_baseline"),
            tables.read_table(spark, tables_dir, "demand_requests"))


@job
def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    baseline, current = _samples(spark, tables_dir)
    rows = []
    for column in drift.COLUMNS:
        r = drift.ks_test(drift.value_counts(baseline, current, column))
        rows.append((column, r.n_baseline, r.n_current, r.statistic, r.p_value, r.drifted))
    return spark.createDataFrame(rows, "column_name string, n_baseline bigint, n_current bigint, "
                                       "statistic double, p_value double, drifted boolean")


@job
def drift_wasserstein(spark: SparkSession, tables_dir: str) -> DataFrame:
    baseline, current = _samples(spark, tables_dir)
    rows = []
    for column in drift.COLUMNS:
        distance, norm = drift.wasserstein(drift.value_counts(baseline, current, column),
                                           drift.baseline_std(baseline, column))
        rows.append((column, distance, norm, bool(norm >= drift.DISTANCE_THRESHOLD)))
    return spark.createDataFrame(rows, "column_name string, distance double, normalized double, drifted boolean")


@job
def drift_chi_square(spark: SparkSession, tables_dir: str, column: str = "hour_of_day") -> DataFrame:
    baseline, current = _samples(spark, tables_dir)
    k, stat, p = drift.chi_square(drift.value_counts(baseline, current, column))
    return spark.createDataFrame([(column, k, stat, p, bool(p < drift.KS_THRESHOLD))],
                                 "column_name string, categories int, statistic double, p_value double, "
                                 "drifted boolean")


@job
def drift_z_test(spark: SparkSession, tables_dir: str, column: str = "avg_quantity",
                 threshold: float = 10.0) -> DataFrame:
    baseline, current = _samples(spark, tables_dir)
    r = drift.z_test(*drift.binary_counts(baseline, current, column, F.col("value") > F.lit(threshold)))
    return spark.createDataFrame([(column, r.baseline_share, r.current_share, r.z, r.p_value,
                                   bool(r.p_value < drift.KS_THRESHOLD))],
                                 "column_name string, baseline_share double, current_share double, z double, "
                                 "p_value double, drifted boolean")


@job
def drift_jensen_shannon(spark: SparkSession, tables_dir: str) -> DataFrame:
    baseline, current = _samples(spark, tables_dir)
    rows = []
    for column in drift.COLUMNS:
        js = drift.jensen_shannon(drift.value_counts(baseline, current, column))
        rows.append((column, js, bool(js >= drift.DISTANCE_THRESHOLD)))
    return spark.createDataFrame(rows, "column_name string, distance double, drifted boolean")


COLUMN_SCHEMA = "column_name string, method string, score double, threshold double, drifted boolean"


def column_results(baseline: DataFrame, current: DataFrame) -> list[drift.ColumnDrift]:
    return [drift.column_drift(baseline, current, c) for c in drift.COLUMNS]


def _column_frame(spark: SparkSession, results: list[drift.ColumnDrift]) -> DataFrame:
    return spark.createDataFrame([(r.column_name, r.method, r.score, r.threshold, r.drifted) for r in results],
                                 COLUMN_SCHEMA)


@job
def column_drift_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _column_frame(spark, column_results(*_samples(spark, tables_dir)))


@job
def dataset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, drifted, share, verdict = drift.dataset_drift(column_results(*_samples(spark, tables_dir)))
    return spark.createDataFrame([(n, drifted, share, verdict)],
                                 "n_columns int, n_drifted int, share double, dataset_drift boolean")


def histogram_frame(baseline: DataFrame, current: DataFrame) -> DataFrame:
    parts = [drift.histograms(baseline, current, c) for c in drift.COLUMNS]
    return parts[0].unionByName(parts[1])


@job
def drift_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram_frame(*_samples(spark, tables_dir))


@job
def drift_monitoring_report(spark: SparkSession, tables_dir: str, report_path: str | None = None,
                            stats: DataFrame | None = None) -> DataFrame:
    """Compare the live statistics with the baseline per column and for the
    dataset, and save per-column results and histograms as report tables.
    Stops without a report, returning no rows, when there are no statistics."""
    baseline = tables.read_table(spark, tables_dir, "drift_baseline")
    current = cut_lineage(model.demand_features(spark, tables_dir, stats).select("avg_quantity", "hour_of_day"))
    if current.isEmpty():
        log.warning("no statistics rows yet; no drift report written")
        return spark.createDataFrame([], COLUMN_SCHEMA + ", dataset_drift boolean")
    results = column_results(baseline, current)
    _, _, _, verdict = drift.dataset_drift(results)
    report = _column_frame(spark, results).withColumn("dataset_drift", F.lit(verdict))
    path = report_path or session.scratch_path(spark, "drift_report")
    report.write.mode("errorifexists").parquet(f"{path}/columns")
    histogram_frame(baseline, current).write.mode("errorifexists").parquet(f"{path}/histograms")
    return spark.read.parquet(f"{path}/columns")


@job
def drift_by_period(spark: SparkSession, tables_dir: str,
                    baseline_range: tuple[dt.datetime, dt.datetime] = (dt.datetime(2024, 5, 1, tzinfo=UTC),
                                                                      dt.datetime(2024, 5, 15, tzinfo=UTC)),
                    current_range: tuple[dt.datetime, dt.datetime] = (dt.datetime(2024, 5, 15, tzinfo=UTC),
                                                                     dt.datetime(2024, 5, 29, tzinfo=UTC))) -> DataFrame:
    """Statistics of one period against another, per column."""
    stats = cut_lineage(model.demand_features(spark, tables_dir).select("window_start", "avg_quantity", "hour_of_day"))

    def period(bounds):
        lo, hi = bounds
        return stats.where((F.col("window_start") >= F.lit(lo).cast("timestamp"))
                           & (F.col("window_start") < F.lit(hi).cast("timestamp")))

    return _column_frame(spark, column_results(period(baseline_range), period(current_range)))


def _sketch_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["day", "column_name"], partition_by=["month"])


@job
def save_daily_sketches(spark: SparkSession, tables_dir: str, sketch_path: str, stats: DataFrame | None = None) -> DataFrame:
    """Summarize the statistics of each day in the table at ``sketch_path``; days that are
    summarized again are replaced, and other days stay."""
    table = _sketch_table(spark, sketch_path)
    table.merge(drift_sketches.daily_sketches(model.demand_features(spark, tables_dir, stats)), check_unique=False)
    return table.read()


@job
def drift_from_sketches(spark: SparkSession, tables_dir: str, sketch_path: str | None = None,
                        baseline: tuple[dt.date, dt.date] = (dt.date(2024, 5, 1), dt.date(2024, 5, 15)),
                        current: tuple[dt.date, dt.date] = (dt.date(2024, 5, 15), dt.date(2024, 5, 29))) -> DataFrame:
    """One period of statistics against another from saved daily sketches, which are
    made first where there are none."""
    path = sketch_path or session.scratch_path(spark, "drift_sketches")
    saved = _sketch_table(spark, path).read()
    if saved is None:
        saved = save_daily_sketches(spark, tables_dir, path)
    return drift_sketches.drift_between(saved, baseline, current)
