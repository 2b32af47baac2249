"""Rate and tolerance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile.
Z95 = 1.959963984540054


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields null, not an error, for a zero or null denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rate_interval(
    successes: Column | str, trials: Column | str, method: str = "wide", z: float = Z95
) -> tuple[Column, Column]:
    """95% score interval for a binomial rate, clipped to [0, 1]; null when trials is 0.

    With p = k/n, d = 1 + z^2/n and v = p(1-p)/n + z^2/(4n^2), the centre is
    (p + z^2/(2n)) / d.  ``method="wide"`` uses the half-width z*sqrt(v/d), which is
    the interval the shipping reports publish (3 of 11 gives 0.0596 to 0.6035);
    ``method="wilson"`` uses the textbook half-width z*sqrt(v)/d (0.0975 to 0.5656).
    """
    k = _col(successes).cast("double")
    n = _col(trials).cast("double")
    z2 = z * z
    p = k / n
    d = 1.0 + z2 / n
    v = p * (1.0 - p) / n + z2 / (4.0 * n * n)
    centre = (p + z2 / (2.0 * n)) / d
    if method == "wide":
        half = z * F.sqrt(v / d)
    elif method == "wilson":
        half = z * F.sqrt(v) / d
    else:
        raise ValueError(f"unknown interval method {method!r}")
    valid = n > 0
    low = F.when(valid, F.greatest(F.lit(0.0), centre - half))
    high = F.when(valid, F.least(F.lit(1.0), centre + half))
    return low, high


def is_close(a: Column | str, b: Column | str, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """NumPy-style tolerance test: |a - b| <= atol + rtol * |b|."""
    a, b = _col(a), _col(b)
    return F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b)


def within(actual: float, expected: float, rtol: float = 1e-5, atol: float = 1e-8) -> bool:
    """The test of ``is_close`` for two numbers."""
    return abs(actual - expected) <= atol + rtol * abs(expected)
