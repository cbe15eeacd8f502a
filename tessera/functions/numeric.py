"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col


def safe_ratio(num: Column | str, den: Column | str, default: float = 0.0) -> Column:
    """``num / den`` when the divisor is positive, else ``default`` (also for a null divisor)."""
    n, d = as_col(num), as_col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(default))


def round_half_up(col: Column | str, digits: int = 0) -> Column:
    """Half-up rounding. Doubles go through decimal first, so 1.005 rounds to 1.01 as written."""
    c = as_col(col)
    return F.round(c.cast("decimal(38,10)"), digits)


def python_mod(a: Column | str, b: Column | str) -> Column:
    """Modulo with the sign of the divisor, as Python's ``%``."""
    divisor = as_col(b)
    return (as_col(a) % divisor + divisor) % divisor


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation that gives null (instead of failing) for a constant column or n < 2."""
    xc, yc = as_col(x).cast("double"), as_col(y).cast("double")
    den = F.stddev_samp(xc) * F.stddev_samp(yc)
    return F.when(den > 0, F.covar_samp(xc, yc) / den)
