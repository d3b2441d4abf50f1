"""Distribution tail probabilities as vectorised pandas UDFs.

Neither Spark SQL nor its ML library offers Student-t, normal or chi-square
tail functions, so the p-value steps of the tests are small Arrow-batched
UDFs.  They run on the one-row results of the test statistics.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship these functions to Python workers by value, so executors need no copy
# of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def chi_square_upper(x: float, df: float) -> float:
    """P(X >= x) for a chi-square distributed X: the upper regularised gamma function at (df / 2, x / 2)."""
    if math.isnan(x) or math.isnan(df) or df <= 0:
        return float("nan")
    a, x = df / 2.0, x / 2.0
    if x <= 0.0:
        return 1.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1.0:  # the lower part converges fast here
        term = total = 1.0 / a
        n = a
        while abs(term) > _EPS * abs(total):
            n += 1.0
            term *= x / n
            total += term
        return max(0.0, 1.0 - front * total)
    b = x + 1.0 - a
    c, d = 1.0 / _TINY, 1.0 / b
    h = d
    for i in range(1, 100_000):
        step = -i * (i - a)
        b += 2.0
        d = 1.0 / (step * d + b)
        c = b + step / c
        h *= d * c
        if abs(d * c - 1.0) < _EPS:
            break
    return front * h


def normal_two_sided(z: float) -> float:
    """P(|Z| >= z) for a standard normal Z and z >= 0, capped at 1."""
    if z is None or math.isnan(z):
        return float("nan")
    return min(1.0, math.erfc(z / math.sqrt(2.0)))


@F.pandas_udf(DoubleType())
def t_test_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student-t p-value per row; null where t or df is null."""
    out = [None if (pd.isna(a) or pd.isna(b)) else student_t_two_sided(float(a), float(b))
           for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def normal_p_value(z: pd.Series) -> pd.Series:
    """Two-sided normal p-value of a non-negative z per row; null where z is null."""
    out = [None if pd.isna(v) else normal_two_sided(float(v)) for v in z]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def chi_square_p_value(x: pd.Series, df: pd.Series) -> pd.Series:
    """Upper-tail chi-square p-value per row; null where statistic or df is null."""
    out = [None if (pd.isna(a) or pd.isna(b)) else chi_square_upper(float(a), float(b)) for a, b in zip(x, df)]
    return pd.Series(out, dtype="float64")
