"""Tail probabilities of the normal, Student t, F and chi-square laws.

Spark has no CDF functions, so the upper tails are computed here: the
normal through ``erfc``, t and F through the regularised incomplete beta
function and chi-square through the regularised incomplete gamma function,
both from expansions in the Digital Library of Mathematical Functions (DLMF). The
``*_udf`` wrappers run them on executors over the few rows of aggregated
statistics that a test produces.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

def _ok(*values) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in values)


def norm_sf(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    """Standard normal quantile."""
    return NormalDist().inv_cdf(p)


def _settled(value_of: Callable[[int], float]) -> float:
    """The value that an expansion reaches as its number of terms is doubled."""
    terms, value = 32, value_of(32)
    while terms < 1 << 20:
        terms *= 2
        last, value = value, value_of(terms)
        if abs(value - last) <= 1e-15 * abs(value):
            break
    return value


def _nested(parts: np.ndarray) -> float:
    """``1 / (1 + p1 / (1 + p2 / (1 + ...)))``, from the innermost fraction outwards."""
    inner = 1.0
    for part in parts[::-1].tolist():
        inner = 1.0 + part / inner
    return 1.0 / inner


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b), by the continued
    fraction whose parts alternate between two forms (DLMF 8.17.22)."""
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    if x * (a + b + 2.0) > a + 1.0:  # the fraction settles quickly below the mean only
        return 1.0 - betainc(b, a, 1.0 - x)

    def fraction(terms: int) -> float:
        m = np.arange(terms // 2, dtype=float)
        odd = -(a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) / ((a + 2 * m + 1) * (a + 2 * m + 2))
        return _nested(x * np.stack([odd, even], axis=1).ravel())

    size = math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(size) * _settled(fraction)


def gammaincc(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x): below the mean one
    minus the power series (DLMF 8.11.4), above it the continued fraction (8.9.2)."""
    if x <= 0.0:
        return 1.0
    size = a * math.log(x) - x

    def series(terms: int) -> float:
        return 1.0 + float(np.cumprod(x / (a + np.arange(1, terms))).sum())

    def fraction(terms: int) -> float:
        m = np.arange(1, terms // 2 + 1, dtype=float)
        return _nested(np.stack([m - a, m], axis=1).ravel() / x)

    if x < a + 1.0:
        return max(0.0, 1.0 - math.exp(size - math.lgamma(a + 1)) * _settled(series))
    return math.exp(size - math.lgamma(a)) / x * _settled(fraction)


def t_sf(t: float, df: float) -> float:
    """P(T > t) for Student's t with ``df`` degrees of freedom."""
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t >= 0 else 1.0 - tail


def t_two_sided(t: float, df: float) -> float:
    return min(1.0, betainc(df / 2.0, 0.5, df / (df + t * t)))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F law with (d1, d2) degrees of freedom."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, k: float) -> float:
    """P(X > x) for chi-square with ``k`` degrees of freedom."""
    return gammaincc(k / 2.0, x / 2.0)


def chi2_power_noncentrality(alpha: float = 0.05, power: float = 0.8) -> float:
    """Noncentrality at which a 1-df chi-square test at ``alpha`` has ``power``,
    under the normal form power = Phi(sqrt(l) - z) + Phi(-sqrt(l) - z)."""
    z = norm_ppf(1.0 - alpha / 2.0)
    lo, hi = 0.0, 1000.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        r = math.sqrt(mid)
        if norm_cdf(r - z) + norm_cdf(-r - z) < power:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        values = [None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) for v in values]
        out.append(fn(*values) if _ok(*values) else None)
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(lambda a, b: t_two_sided(a, b) if b > 0 else None, t, df)


@pandas_udf(DoubleType())
def _t_greater_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(lambda a, b: t_sf(a, b) if b > 0 else None, t, df)


@pandas_udf(DoubleType())
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _apply(lambda a, b, c: f_sf(a, b, c) if b > 0 and c > 0 else None, f, d1, d2)


@pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, k: pd.Series) -> pd.Series:
    return _apply(lambda a, b: chi2_sf(a, b) if b > 0 else None, x, k)


def t_two_sided_p(t: Column, df: Column) -> Column:
    return _t_two_sided_udf(t.cast("double"), df.cast("double"))


def t_greater_p(t: Column, df: Column) -> Column:
    return _t_greater_udf(t.cast("double"), df.cast("double"))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    return _f_sf_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))


def chi2_upper_p(x: Column, k: Column) -> Column:
    return _chi2_sf_udf(x.cast("double"), k.cast("double"))


@pandas_udf(DoubleType())
def _norm_cdf_udf(z: pd.Series) -> pd.Series:
    return _apply(norm_cdf, z)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value, ``erfc(|z| / sqrt 2)``."""
    return F.lit(2.0) * _norm_cdf_udf(-F.abs(z.cast("double")))


def normal_cdf_col(z: Column) -> Column:
    """Standard normal CDF as a column."""
    return _norm_cdf_udf(z.cast("double"))
