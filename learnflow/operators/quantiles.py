"""Exact quantiles computed without collecting a group's values in a single task.

Count the rows per distinct value as ``n``, compute cumulative counts with ``running.sum_before``,
and aggregate the result with the expressions below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of rows at or below it."""
    meets_threshold = (col("n_before") + col("n")) * 100 >= col("n_total") * percent
    return F.min(when((col("n") > 0) & meets_threshold, col(value_col)))


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Return the linearly interpolated value at sorted position ``quantile * (n_total - 1)``."""

    def value_at_rank(rank: Column) -> Column:
        return F.max(when((col("n") > 0) & (col("n_before") <= rank), col(value_col)))

    position = (col("n_total") - 1) * quantile
    lower = value_at_rank(floor(position))
    upper = value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
