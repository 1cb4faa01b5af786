"""Standard normal distribution as JVM-side expressions.

Spark has no built-in normal quantile, so the error function of Apache
Commons Math (shipped with Spark) is called through ``reflect``.  Spark
treats ``reflect`` as non-deterministic, so project these columns before
using them inside an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF_CLASS = "org.apache.commons.math3.special.Erf"


def _col(c: Column | str | float) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return c


def normal_quantile(p: Column | str | float) -> Column:
    """Inverse standard normal CDF: ``sqrt(2) * erfInv(2p - 1)``."""
    x = 2.0 * _col(p) - 1.0
    return math.sqrt(2.0) * F.reflect(F.lit(_ERF_CLASS), F.lit("erfInv"), x.cast("double")).cast("double")


def normal_cdf(z: Column | str | float) -> Column:
    """Standard normal CDF ``Φ(z) = erfc(-z / sqrt 2) / 2``."""
    x = -_col(z) / math.sqrt(2.0)
    return 0.5 * F.reflect(F.lit(_ERF_CLASS), F.lit("erfc"), x.cast("double")).cast("double")


def upper_tail(z: Column | str | float) -> Column:
    """``1 - Φ(z)`` computed without cancellation: ``erfc(z / sqrt 2) / 2``."""
    x = _col(z) / math.sqrt(2.0)
    return 0.5 * F.reflect(F.lit(_ERF_CLASS), F.lit("erfc"), x.cast("double")).cast("double")
