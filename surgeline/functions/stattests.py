"""Tail probabilities of the drift tests, computed on the driver from a few
aggregated numbers (sample sizes and a statistic)."""

from __future__ import annotations

import math

import numpy as np


def ks_exact_pvalue(n: int, m: int, d_steps: int) -> float:
    """P(D >= d) for the two-sample Kolmogorov-Smirnov statistic of samples of
    sizes ``n`` and ``m`` drawn from one continuous distribution, where
    ``d = d_steps / (n * m)``.

    Counts the monotone lattice paths from (0, 0) to (n, m) that stay strictly
    inside ``|i*m - j*n| < d_steps`` (Hodges 1958).  Inside one row the
    admissible cells form an interval, so a row is a cumulative sum of the
    previous one; rows are rescaled to stay in floating-point range.
    """
    if n == 0 or m == 0 or d_steps <= 0:
        return 1.0
    if n > m:
        n, m = m, n
    prev = np.zeros(m + 1)
    log_scale = 0.0
    for i in range(n + 1):
        lo = max(0, (i * m - d_steps) // n + 1)
        hi = min(m, -((-(i * m + d_steps)) // n) - 1)
        row = np.zeros(m + 1)
        if lo <= hi:
            if i == 0:
                row[lo:hi + 1] = 1.0 if lo == 0 else 0.0
            else:
                row[lo:hi + 1] = np.cumsum(prev[lo:hi + 1])
        peak = row.max()
        if peak <= 0:
            return 1.0
        row /= peak
        log_scale += math.log(peak)
        prev = row
    if prev[m] <= 0:
        return 1.0
    log_paths = math.log(prev[m]) + log_scale
    log_total = math.lgamma(n + m + 1) - math.lgamma(n + 1) - math.lgamma(m + 1)
    inside = math.exp(min(0.0, log_paths - log_total))
    return min(1.0, max(0.0, 1.0 - inside))


def kolmogorov_sf(x: float) -> float:
    """Upper tail of the Kolmogorov distribution, Q(x) = P(K > x)."""
    if x <= 0:
        return 1.0
    if x < 1.18:
        y = math.exp(-(math.pi ** 2) / (8 * x * x))
        total = sum(y ** ((2 * k - 1) ** 2) for k in range(1, 50))
        return min(1.0, max(0.0, 1.0 - math.sqrt(2 * math.pi) / x * total))
    total = 0.0
    for k in range(1, 101):
        term = math.exp(-2 * k * k * x * x)
        total += term if k % 2 else -term
        if term < 1e-300:
            break
    return min(1.0, max(0.0, 2 * total))


def ks_pvalue(n: int, m: int, statistic: float, exact_limit: int = 10_000) -> float:
    """Two-sided p-value: exact up to ``exact_limit`` values per sample,
    asymptotic beyond."""
    if n == 0 or m == 0:
        return float("nan")
    if n <= exact_limit and m <= exact_limit:
        return ks_exact_pvalue(n, m, int(round(statistic * n * m)))
    return kolmogorov_sf(math.sqrt(n * m / (n + m)) * statistic)


def _gamma_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(10_000):
        ap += 1
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-15:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_continued_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    if math.isinf(statistic):
        return 0.0
    if dof <= 0 or math.isnan(statistic):
        return float("nan")
    if statistic <= 0:
        return 1.0
    a, x = dof / 2.0, statistic / 2.0
    if x < a + 1:
        return max(0.0, 1.0 - _gamma_series(a, x))
    return min(1.0, _gamma_continued_fraction(a, x))


def two_sided_normal_pvalue(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
