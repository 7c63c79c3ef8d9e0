"""Drift from saved sketches against the exact tests on the same rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgeline.operators import drift, drift_sketches
from surgeline.plans import drift as drift_jobs
from surgeline.plans import model

MAY = [dt.date(2024, 5, d) for d in (1, 15, 29)]


def exact(stats, column):
    """(n_baseline, n_current, statistic, distance, range of values), worked out in one piece."""
    rows = stats.select(F.to_date("window_start").alias("day"), F.col(column).cast("double").alias("v")).dropna().toPandas()
    a, b = (np.sort(rows.v[(rows.day >= lo) & (rows.day < hi)]) for lo, hi in zip(MAY, MAY[1:]))
    grid = np.union1d(a, b)
    gap = np.abs(np.searchsorted(a, grid, side="right") / len(a) - np.searchsorted(b, grid, side="right") / len(b))
    return len(a), len(b), gap.max(), np.sum(gap[:-1] * np.diff(grid)), grid[-1] - grid[0]


def assert_close(result, stats):
    for r in result.collect():
        n_b, n_c, statistic, distance, width = exact(stats, r.column_name)
        assert (r.n_baseline, r.n_current) == (n_b, n_c)
        assert r.statistic == pytest.approx(statistic, abs=0.01)
        assert r.distance == pytest.approx(distance, abs=0.01 * width)


def test_sketches_agree_with_the_exact_tests(spark, sf001, tmp_path):
    path = str(tmp_path / "sketches")
    first = drift_jobs.drift_from_sketches(spark, sf001, path)
    assert_close(first, model.demand_features(spark, sf001))
    again = drift_jobs.drift_from_sketches(spark, "/no/such/tables", path)  # reads the sketches only
    assert_close(again, model.demand_features(spark, sf001))


def test_many_values_a_day_and_a_shift(spark):
    hour = F.expr("timestamp'2024-05-01' + make_interval(0, 0, 0, int(id % 28), int(id % 24))")
    noise = F.randn(3) * 4 + F.when(F.col("id") % 28 >= 14, 1.0).otherwise(0.0)
    stats = spark.range(400_000).select(hour.alias("window_start"), noise.alias("avg_quantity"), F.hour(hour).alias("hour_of_day"))
    result = drift_sketches.drift_between(drift_sketches.daily_sketches(stats), MAY[:2], MAY[1:])
    assert_close(result, stats)
    assert {r.column_name: r.drifted for r in result.collect()}["avg_quantity"]


def test_odd_values_and_empty_periods(spark):
    rows = [(dt.datetime(2024, 5, 2), v, 1) for v in (1.0, None, float("nan"), float("inf"))] + [(None, 2.0, 3)]
    stats = spark.createDataFrame(rows, "window_start timestamp, avg_quantity double, hour_of_day int")
    sketches = drift_sketches.daily_sketches(stats)
    assert {r.column_name: r.n for r in sketches.collect()} == {"avg_quantity": 1, "hour_of_day": 4}
    for r in drift_sketches.drift_between(sketches, MAY[:2], MAY[1:]).collect():
        assert r.n_baseline > 0 and r.n_current == 0 and np.isnan(r.statistic) and not r.drifted
    same = drift_sketches.drift_between(sketches, MAY[:2], MAY[:2]).collect()
    assert [(r.statistic, r.distance, r.drifted) for r in same] == [(0.0, 0.0, False)] * len(drift.COLUMNS)
