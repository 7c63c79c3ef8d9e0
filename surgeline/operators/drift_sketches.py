"""Drift between any two periods from one small quantile sketch per day.

The statistics are read once, when their day is summarized. After that a
comparison merges the sketches of each period, which takes a few kilobytes a
day however many statistics there were.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from surgeline.functions import stattests as st
from surgeline.operators.drift import COLUMNS, DISTANCE_THRESHOLD, KS_THRESHOLD, SMALL_BASELINE
from surgeline.session import cut_lineage

#: Values a sketch keeps per level; ranks are off by about 0.0025 at this size.
SKETCH_SIZE = 2000
#: Steps of the distributions that are compared.
STEPS = 1000

DRIFT_SCHEMA = ("column_name string, n_baseline bigint, n_current bigint, statistic double, p_value double, "
                "distance double, normalized double, drifted boolean")


def daily_sketches(stats: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """One row per UTC day of ``window_start`` and column: (day, month, column_name, n,
    total, squares, sketch). NULL, NaN and infinite values and rows without a
    window are left out."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    v = F.col("value")
    return (stats.select(F.to_date("window_start").alias("day"), values.alias("v")).select("day", "v.*")
            .where(F.col("day").isNotNull() & v.isNotNull() & ~F.isnan(v) & ~v.isin(float("inf"), float("-inf")))
            .groupBy("day", "column_name")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("total"), F.sum(v * v).alias("squares"),
                 F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias("sketch"))
            .withColumn("month", F.trunc("day", "month")))


def drift_between(sketches: DataFrame, baseline: tuple[dt.date, dt.date], current: tuple[dt.date, dt.date],
                  columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Kolmogorov-Smirnov statistic and Wasserstein distance of each column between
    two periods, each from its first day up to but without its last.

    The statistic is within 0.01 of the exact one, the distance within 0.01 of the
    range of the values; merging drops values at random, so repeated comparisons differ
    within that. A baseline of up to 1,000 values drifts by the p-value, a larger
    one by the distance over its standard deviation. A period without values gives NaN.
    """
    days = [(F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)) for lo, hi in (baseline, current)]
    periods = F.filter(F.array(*[F.when(inside, F.lit(i)) for i, inside in enumerate(days)]), lambda i: i.isNotNull())
    merged = cut_lineage(sketches.where(days[0] | days[1]).withColumn("period", F.explode(periods))
                         .groupBy("column_name", "period")
                         .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
                              F.kll_merge_agg_double("sketch").alias("sketch")))
    steps = F.lit([i / STEPS for i in range(STEPS + 1)])
    found = {(r.column_name, r.period): r for r in merged.select(
        "column_name", "period", "n", "total", "squares", F.kll_sketch_get_quantile_double("sketch", steps).alias("values")).collect()}
    return sketches.sparkSession.createDataFrame(
        [_compared(merged, c, found.get((c, 0)), found.get((c, 1))) for c in columns], DRIFT_SCHEMA)


def _compared(merged: DataFrame, column: str, b: Row | None, c: Row | None) -> tuple:
    if b is None or c is None:
        nan = float("nan")
        return column, b.n if b else 0, c.n if c else 0, nan, nan, nan, nan, False
    grid = sorted({*b["values"], *c["values"]})
    ranks = {r.period: r.ranks for r in merged.where(F.col("column_name") == column).select(
        "period", F.kll_sketch_get_rank_double("sketch", F.lit(grid)).alias("ranks")).collect()}
    gaps = [abs(x - y) for x, y in zip(ranks[0], ranks[1])]
    statistic = max(gaps)
    distance = sum((gap * (after - at) for gap, at, after in zip(gaps, grid, grid[1:])), 0.0)
    std = math.sqrt(max(b.squares / b.n - (b.total / b.n) ** 2, 0.0))
    p, normalized = st.ks_pvalue(b.n, c.n, statistic), distance / max(std, 0.001)
    drifted = p <= KS_THRESHOLD if b.n <= SMALL_BASELINE else normalized >= DISTANCE_THRESHOLD
    return column, b.n, c.n, statistic, p, distance, normalized, bool(drifted)
