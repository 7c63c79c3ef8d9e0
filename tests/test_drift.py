import math

import numpy as np
import pytest

from surgeline.functions import stattests as st
from surgeline.operators import drift

BASE = [2.0, 5.0, 1.0, 15.0, 20.0, 8.0, 12.0]
HOURS = [10, 14, 9, 18, 19, 12, 15]


def _df(spark, values, name="avg_quantity"):
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


@pytest.mark.parametrize("current,stat,p,w,norm", [
    (BASE, 0.0, 1.0, 0.0, 0.0),
    ([3, 6, 9, 13, 16, 22, 25], 0.285714, 0.962704, 4.428571, 0.681031),
    (list(range(21, 28)), 1.0, 0.000582751, 15.0, 2.306718),
])
def test_ks_and_wasserstein_fixtures(spark, current, stat, p, w, norm):
    vc = drift.value_counts(_df(spark, BASE), _df(spark, current), "avg_quantity")
    r = drift.ks_test(vc)
    assert r.statistic == pytest.approx(stat, abs=1e-6) and r.p_value == pytest.approx(p, rel=1e-5)
    dist, normalized = drift.wasserstein(vc, drift.baseline_std(_df(spark, BASE), "avg_quantity"))
    assert dist == pytest.approx(w, abs=1e-6) and normalized == pytest.approx(norm, abs=1e-6)


def test_hour_fixture(spark):
    vc = drift.value_counts(_df(spark, HOURS, "h"), _df(spark, range(0, 7), "h"), "h")
    r = drift.ks_test(vc)
    assert r.statistic == 1.0 and r.p_value == pytest.approx(0.000582751, rel=1e-5)
    dist, norm = drift.wasserstein(vc, drift.baseline_std(_df(spark, HOURS, "h"), "h"))
    assert dist == pytest.approx(10.857143, abs=1e-6) and norm == pytest.approx(3.082207, abs=1e-6)


def test_chi_square_and_jensen_shannon_from_counts(spark):
    base = [1] * 50 + [2] * 30 + [3] * 20
    cur = [1] * 30 + [2] * 30 + [3] * 40
    vc = drift.value_counts(_df(spark, base), _df(spark, cur), "avg_quantity")
    k, stat, p = drift.chi_square(vc)
    assert k == 3 and stat == pytest.approx(28.0) and p == pytest.approx(8.315287e-07, rel=1e-5)
    assert drift.jensen_shannon(vc) == pytest.approx(0.172115, abs=1e-6)


def test_unseen_category_is_infinite(spark):
    vc = drift.value_counts(_df(spark, [1, 2, 3]), _df(spark, [1, 4]), "avg_quantity")
    assert drift.chi_square(vc)[1:] == (float("inf"), 0.0)


def test_z_test_fixture():
    r = drift.z_test(50, 100, 70, 100)
    assert r.z == pytest.approx(-2.886751, abs=1e-6) and r.p_value == pytest.approx(0.003892, abs=1e-6)
    assert drift.z_test(0, 10, 0, 10).z == 0.0


def test_ks_statistic_matches_brute_force(spark, sf001):
    base = spark.read.parquet(f"{sf001}/drift_baseline.parquet")
    cur = spark.read.parquet(f"{sf001}/demand_requests.parquet")
    for col in drift.COLUMNS:
        a = np.array([r.value for r in drift.clean_values(base, col).collect()])
        b = np.array([r.value for r in drift.clean_values(cur, col).collect()])
        grid = np.union1d(a, b)
        fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
        fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
        r = drift.ks_test(drift.value_counts(base, cur, col))
        assert r.statistic == pytest.approx(np.abs(fa - fb).max(), abs=1e-12)
        area = np.sum(np.abs(fa - fb)[:-1] * np.diff(grid))
        dist, _ = drift.wasserstein(drift.value_counts(base, cur, col), drift.baseline_std(base, col))
        assert dist == pytest.approx(area, rel=1e-9)


def test_sample_does_not_drift_from_itself(spark, sf001):
    base = spark.read.parquet(f"{sf001}/drift_baseline.parquet")
    for r in [drift.column_drift(base, base, c) for c in drift.COLUMNS]:
        assert not r.drifted


def test_histograms_cover_both_samples(spark):
    h = drift.histograms(_df(spark, BASE), _df(spark, [1.0, 20.0, 20.0]), "avg_quantity").collect()
    assert [r.bin for r in h] == list(range(1, 11))
    assert sum(r.baseline_count for r in h) == 7 and sum(r.current_count for r in h) == 3
    assert h[-1].current_count == 2 and h[-1].upper == 20.0
    one = drift.histograms(_df(spark, [5.0]), _df(spark, [5.0]), "avg_quantity").collect()
    assert len(one) == 1 and one[0].lower == one[0].upper == 5.0


def test_asymptotic_tail_is_continuous_at_switch():
    assert st.kolmogorov_sf(1.1799) == pytest.approx(st.kolmogorov_sf(1.1801), abs=1e-3)
    assert math.isclose(st.ks_pvalue(20000, 20000, 0.0), 1.0)


@pytest.mark.parametrize("n_b,k,method", [(1000, 6, "ks"), (1001, 6, "wasserstein"), (10, 5, "chisquare"),
                                          (10, 3, "chisquare"), (2000, 4, "jensenshannon"), (10, 2, "z"),
                                          (5000, 2, "jensenshannon"), (10, 1, "z")])
def test_method_choice(n_b, k, method):
    assert drift.choose_method(drift.Totals(n_b, 10, k)) == method


def test_large_baseline_uses_distances(spark):
    base = _df(spark, [float(i % 40) for i in range(1500)])
    cur = _df(spark, [float(i % 40) + 0.5 for i in range(300)])
    r = drift.column_drift(base, cur, "avg_quantity")
    a = np.array([float(i % 40) for i in range(1500)])
    b = np.array([float(i % 40) + 0.5 for i in range(300)])
    grid = np.union1d(a, b)
    gap = np.abs(np.searchsorted(np.sort(a), grid, side="right") / len(a)
                 - np.searchsorted(np.sort(b), grid, side="right") / len(b))
    expected = np.sum(gap[:-1] * np.diff(grid)) / max(np.std(a), 0.001)
    assert r.method == "wasserstein" and r.score == pytest.approx(expected, rel=1e-9)
    binary = drift.column_drift(_df(spark, [1.0, 2.0] * 800), _df(spark, [1.0] * 10), "avg_quantity")
    assert binary.method == "jensenshannon" and binary.drifted
    z = drift.column_drift(_df(spark, [1.0, 2.0] * 5), _df(spark, [2.0] * 10), "avg_quantity")
    assert z.method == "z"
