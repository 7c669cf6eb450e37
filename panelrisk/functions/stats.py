"""Statistical formulas as Column expressions, and small exact helpers on aggregated numbers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def erfc(x: Column) -> Column:
    """Complementary error function, evaluated in the JVM by Commons Math."""
    return F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                           x.cast("double")).cast("double")


def adjusted_skew(g1: Column, n: Column) -> Column:
    """Sample skewness G1 from the population skewness g1 (Spark's ``skewness``); n > 2."""
    nd = n.cast("double")
    return F.when(n > 2, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))


def adjusted_kurtosis(g2: Column, n: Column) -> Column:
    """Sample excess kurtosis G2 from the population excess kurtosis g2; n > 3."""
    nd = n.cast("double")
    return F.when(n > 3, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))


def skew_of(c: str | Column) -> Column:
    """Aggregate: adjusted skewness of a column, null for fewer than 3 values or constant data."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.stddev_pop(col) > 0, adjusted_skew(F.skewness(col), F.count(col)))


def kurtosis_of(c: str | Column) -> Column:
    """Aggregate: adjusted excess kurtosis, null for fewer than 4 values or constant data."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.stddev_pop(col) > 0, adjusted_kurtosis(F.kurtosis(col), F.count(col)))


def f_beta(tp: Column, fp: Column, fn: Column, beta: float = 2.0) -> Column:
    """F-beta from confusion counts; 0 when the divisor is 0."""
    b2 = beta * beta
    num = (1 + b2) * tp.cast("double")
    den = num + b2 * fn.cast("double") + fp.cast("double")
    return F.coalesce(F.try_divide(num, F.when(den != 0, den)), F.lit(0.0))


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den as a double; ``default`` (0 unless given) for a zero divisor."""
    out = F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
    return out if default is None else F.coalesce(out, F.lit(default))


def mann_whitney_exact_p(u1: float, n1: int, n2: int) -> float:
    """Two-sided exact p of the Mann-Whitney U test without ties: 2 P(U >= max(U1, U2)).

    The null distribution of U counts the arrangements of two samples of sizes
    m and n, the coefficients of the Gaussian binomial [m+n choose m]_q, built
    as the product of (1 - q^(n+i)) / (1 - q^i) for i = 1..m. It is symmetric, so
    the upper tail is summed as the lower one: only coefficients up to the tail's
    end are built, and small tails lose nothing to larger numbers.
    """
    m, n = (n1, n2) if n1 <= n2 else (n2, n1)
    u = max(u1, n1 * n2 - u1)
    last = m * n - int(math.ceil(u - 1e-9))
    if last < 0:
        return 0.0
    c = np.zeros(last + 1)
    c[0] = 1.0
    for i in range(1, m + 1):
        shift = n + i
        if shift <= last:
            c[shift:] = c[shift:] - c[: last + 1 - shift].copy()
        for start in range(min(i, last + 1)):
            c[start::i] = np.cumsum(c[start::i])
    return float(min(1.0, 2.0 * float(c.sum()) / math.comb(m + n, m)))
