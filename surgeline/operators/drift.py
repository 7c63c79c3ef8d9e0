"""Drift between a baseline sample and a current sample of model inputs.

Every test starts from the same reduction: one row per distinct value with
its count in each sample (a partial aggregate, so raw rows never cross the
shuffle).  Tests that need cumulative distributions scan that value table in
range-partitioned blocks: block totals are a handful of numbers whose prefix
sums are broadcast back, and the running sum inside each block is a window
over one block.  No step gathers a whole sample in one task; only scalar
results reach the driver, where the p-values are computed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions import stattests as st
from surgeline.session import cut_lineage

COLUMNS = ("avg_quantity", "hour_of_day")
KS_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_BASELINE = 1000


def drift_baseline(spark, rows_or_df, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """A baseline sample from a DataFrame, or from literal rows of the model
    inputs (a few reference rows written by hand)."""
    if isinstance(rows_or_df, DataFrame):
        return rows_or_df
    return spark.createDataFrame(list(rows_or_df), ", ".join(f"{c} double" for c in columns))


def clean_values(sample: DataFrame, column: str) -> DataFrame:
    """The column as DOUBLE ``value`` with NULL, NaN and infinite values dropped."""
    v = F.col(column).cast("double")
    return sample.select(v.alias("value")).where(
        v.isNotNull() & ~F.isnan(v) & ~v.isin(float("inf"), float("-inf")))


def value_counts(baseline: DataFrame, current: DataFrame, column: str) -> DataFrame:
    """One row per distinct value: ``n_b`` and ``n_c``, its counts per sample."""
    both = (clean_values(baseline, column).withColumn("_cur", F.lit(False))
            .unionByName(clean_values(current, column).withColumn("_cur", F.lit(True))))
    return both.groupBy("value").agg(F.count_if(~F.col("_cur")).alias("n_b"),
                                      F.count_if(F.col("_cur")).alias("n_c"))


@dataclass
class Totals:
    n_b: int
    n_c: int
    k: int


def totals(vc: DataFrame) -> Totals:
    row = vc.agg(F.sum("n_b").alias("b"), F.sum("n_c").alias("c"), F.count(F.lit(1)).alias("k")).first()
    return Totals(int(row["b"] or 0), int(row["c"] or 0), int(row["k"] or 0))


def cumulative(vc: DataFrame, blocks: int | None = None) -> DataFrame:
    """Sorted distinct values with cumulative counts ``cum_b``, ``cum_c`` and the
    next larger value ``next_value`` (NULL for the largest)."""
    spark = vc.sparkSession
    p = blocks or max(1, spark.sparkContext.defaultParallelism)
    ranged = cut_lineage(vc.repartitionByRange(p, "value").withColumn("_blk", F.spark_partition_id()))
    per_block = sorted((r["_blk"], r["b"], r["c"], r["lo"]) for r in ranged.groupBy("_blk").agg(
        F.sum("n_b").alias("b"), F.sum("n_c").alias("c"), F.min("value").alias("lo")).collect())
    offsets, run_b, run_c = [], 0, 0
    for idx, (blk, b, c, _) in enumerate(per_block):
        following = per_block[idx + 1][3] if idx + 1 < len(per_block) else None
        offsets.append((blk, run_b, run_c, following))
        run_b += b
        run_c += c
    off = spark.createDataFrame(offsets, "_blk int, _off_b long, _off_c long, _next_lo double")
    w = Window.partitionBy("_blk").orderBy("value")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(off), "_blk")
            .select("value", "n_b", "n_c",
                    (F.sum("n_b").over(running) + F.col("_off_b")).alias("cum_b"),
                    (F.sum("n_c").over(running) + F.col("_off_c")).alias("cum_c"),
                    F.coalesce(F.lead("value").over(w), F.col("_next_lo")).alias("next_value")))


@dataclass
class KsResult:
    n_baseline: int
    n_current: int
    statistic: float
    p_value: float

    @property
    def drifted(self) -> bool:
        return bool(self.p_value <= KS_THRESHOLD)


def ks_test(vc: DataFrame, t: Totals | None = None) -> KsResult:
    """Two-sample Kolmogorov-Smirnov test from the value table."""
    t = t or totals(vc)
    if t.n_b == 0 or t.n_c == 0:
        return KsResult(t.n_b, t.n_c, float("nan"), float("nan"))
    cum = cumulative(vc)
    gap = F.abs(F.col("cum_b") / F.lit(t.n_b) - F.col("cum_c") / F.lit(t.n_c))
    d = float(cum.agg(F.max(gap)).first()[0])
    return KsResult(t.n_b, t.n_c, d, st.ks_pvalue(t.n_b, t.n_c, d))


def wasserstein(vc: DataFrame, baseline_std: float, t: Totals | None = None) -> tuple[float, float]:
    """First Wasserstein distance and the distance over max(baseline std, 0.001)."""
    t = t or totals(vc)
    if t.n_b == 0 or t.n_c == 0:
        return float("nan"), float("nan")
    cum = cumulative(vc)
    area = F.abs(F.col("cum_b") / F.lit(t.n_b) - F.col("cum_c") / F.lit(t.n_c)) * (
        F.col("next_value") - F.col("value"))
    distance = float(cum.agg(F.coalesce(F.sum(area), F.lit(0.0))).first()[0])
    return distance, distance / max(baseline_std, 0.001)


def baseline_std(baseline: DataFrame, column: str) -> float:
    v = clean_values(baseline, column).agg(F.stddev_pop("value")).first()[0]
    return 0.0 if v is None else float(v)


def chi_square(vc: DataFrame, t: Totals | None = None) -> tuple[int, float, float]:
    """(categories, statistic, p-value) of current counts against baseline
    shares scaled to the current size; a value unseen in the baseline gives
    an infinite statistic and p-value 0."""
    t = t or totals(vc)
    if t.n_b == 0 or t.n_c == 0:
        return t.k, float("nan"), float("nan")
    expected = F.col("n_b") / F.lit(t.n_b) * F.lit(t.n_c)
    row = vc.agg(F.count_if((F.col("n_b") == 0) & (F.col("n_c") > 0)).alias("unseen"),
                 F.sum(F.when(F.col("n_b") > 0, F.pow(F.col("n_c") - expected, 2) / expected)).alias("stat")).first()
    if row["unseen"]:
        return t.k, float("inf"), 0.0
    stat = float(row["stat"] or 0.0)
    return t.k, stat, st.chi2_sf(stat, t.k - 1)


def jensen_shannon(vc: DataFrame, t: Totals | None = None) -> float:
    """Jensen-Shannon distance of the value shares, natural logarithm."""
    t = t or totals(vc)
    if t.n_b == 0 or t.n_c == 0:
        return float("nan")
    p = F.col("n_b") / F.lit(t.n_b)
    q = F.col("n_c") / F.lit(t.n_c)
    mid = (p + q) / 2
    term = (F.when(p > 0, p * F.log(p / mid)).otherwise(0.0) + F.when(q > 0, q * F.log(q / mid)).otherwise(0.0))
    total = float(vc.agg(F.sum(term)).first()[0] or 0.0)
    return math.sqrt(max(total, 0.0) / 2)


@dataclass
class ZResult:
    baseline_share: float
    current_share: float
    z: float
    p_value: float


def z_test(baseline_true: int, n1: int, current_true: int, n2: int) -> ZResult:
    """Pooled two-proportion z-test; z is 0 when the pooled share is 0 or 1."""
    if n1 == 0 or n2 == 0:
        return ZResult(float("nan"), float("nan"), float("nan"), float("nan"))
    p1, p2 = baseline_true / n1, current_true / n2
    pooled = (baseline_true + current_true) / (n1 + n2)
    if pooled in (0.0, 1.0):
        z = 0.0
    else:
        z = (p1 - p2) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    return ZResult(p1, p2, z, st.two_sided_normal_pvalue(z))


def binary_counts(baseline: DataFrame, current: DataFrame, column: str, truth) -> tuple[int, int, int, int]:
    """(true in baseline, baseline size, true in current, current size) where
    ``truth`` maps the cleaned ``value`` column to a boolean."""
    def count(sample):
        row = clean_values(sample, column).agg(F.count_if(truth).alias("t"), F.count(F.lit(1)).alias("n")).first()
        return int(row["t"] or 0), int(row["n"] or 0)
    b_true, n1 = count(baseline)
    c_true, n2 = count(current)
    return b_true, n1, c_true, n2


@dataclass
class ColumnDrift:
    column_name: str
    method: str
    score: float
    threshold: float
    drifted: bool


def choose_method(t: Totals) -> str:
    """The test for a column: by distinct values over both samples and
    whether the baseline keeps at most 1,000 values."""
    small = t.n_b <= SMALL_BASELINE
    if t.k > 5:
        return "ks" if small else "wasserstein"
    if t.k >= 3:
        return "chisquare" if small else "jensenshannon"
    return "z" if small else "jensenshannon"


def column_drift(baseline: DataFrame, current: DataFrame, column: str, method: str = "auto") -> ColumnDrift:
    """Run one drift test on a column: the one ``choose_method`` picks, or
    ``method`` when given ('ks', 'wasserstein', 'chisquare', 'z',
    'jensenshannon')."""
    vc = cut_lineage(value_counts(baseline, current, column))
    t = totals(vc)
    method = choose_method(t) if method == "auto" else method
    if method == "ks":
        r = ks_test(vc, t)
        return ColumnDrift(column, "ks", r.p_value, KS_THRESHOLD, r.drifted)
    if method == "wasserstein":
        _, norm = wasserstein(vc, baseline_std(baseline, column), t)
        return ColumnDrift(column, "wasserstein", norm, DISTANCE_THRESHOLD, bool(norm >= DISTANCE_THRESHOLD))
    if method == "chisquare":
        _, _, p = chi_square(vc, t)
        return ColumnDrift(column, "chisquare", p, KS_THRESHOLD, bool(p < KS_THRESHOLD))
    if method == "z":
        top = vc.agg(F.max("value")).first()[0]
        r = z_test(*binary_counts(baseline, current, column, F.col("value") == F.lit(top)))
        return ColumnDrift(column, "z", r.p_value, KS_THRESHOLD, bool(r.p_value < KS_THRESHOLD))
    js = jensen_shannon(vc, t)
    return ColumnDrift(column, "jensenshannon", js, DISTANCE_THRESHOLD, bool(js >= DISTANCE_THRESHOLD))


def dataset_drift(results: list[ColumnDrift], share: float = 0.5) -> tuple[int, int, float, bool]:
    """(columns, drifted columns, drifted share, verdict share >= ``share``)."""
    n = len(results)
    drifted = sum(1 for r in results if r.drifted)
    frac = drifted / n if n else 0.0
    return n, drifted, frac, bool(n and frac >= share)


def histograms(baseline: DataFrame, current: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over the range of both samples, empty bins included,
    with counts and shares per sample; the last bin holds the maximum."""
    spark = baseline.sparkSession
    vc = value_counts(baseline, current, column)
    row = vc.agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                 F.sum("n_b").alias("b"), F.sum("n_c").alias("c")).first()
    schema = ("column_name string, bin int, lower double, upper double, baseline_count bigint, "
              "current_count bigint, baseline_share double, current_share double")
    if row["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi, nb, nc = float(row["lo"]), float(row["hi"]), int(row["b"]), int(row["c"])
    if lo == hi:
        edges = [(1, lo, hi)]
        bin_of = F.lit(1)
    else:
        width = (hi - lo) / bins
        edges = [(i, lo + (i - 1) * width, hi if i == bins else lo + i * width) for i in range(1, bins + 1)]
        bin_of = F.least(F.floor((F.col("value") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counted = vc.groupBy(bin_of.alias("bin")).agg(F.sum("n_b").alias("baseline_count"),
                                                  F.sum("n_c").alias("current_count"))
    frame = spark.createDataFrame(edges, "bin int, lower double, upper double")
    joined = frame.join(counted, "bin", "left").fillna(0, ["baseline_count", "current_count"])
    return joined.select(
        F.lit(column).alias("column_name"), "bin", "lower", "upper",
        F.col("baseline_count").cast("bigint").alias("baseline_count"),
        F.col("current_count").cast("bigint").alias("current_count"),
        (F.col("baseline_count") / F.lit(nb) if nb else F.lit(None)).cast("double").alias("baseline_share"),
        (F.col("current_count") / F.lit(nc) if nc else F.lit(None)).cast("double").alias("current_share")
    ).orderBy("bin")
