"""Bivariate aggregates that return null on zero variance, instead of floating-point noise or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, var_pop, when

from wickwire.functions.columns import clamp


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation coefficient."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        _has_variance(x) & _has_variance(y) & (stddev_product > 0),
        clamp(try_divide(covar_pop(x, y), stddev_product), 1.0),
    )


def slope(x: str, y: str) -> Column:
    """Compute the least-squares regression slope of y on x."""
    return when(_has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))
