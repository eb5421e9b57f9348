"""Exact aggregate helpers.

Means are taken on whole microseconds, summed as decimals (a bigint sum can
overflow on very large logs), and scaled once at the end, so results do not
depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(20,0)"))


def scaled_mean(sum_col: Column, n_col: Column, scale: float) -> Column:
    """``(sum / n) / scale`` as a double, null when ``n`` is 0."""
    return F.when(n_col > 0, (sum_col.cast("double") / n_col.cast("double")) / F.lit(scale))


def scaled(sum_col: Column, scale: float) -> Column:
    return sum_col.cast("double") / F.lit(scale)
