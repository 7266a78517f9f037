"""Ratios, percentages and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    exp,
    format_number,
    lit,
    log,
    rint,
    try_divide,
)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0, e.g. for unmatched rows of an outer join."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return or_zero(try_divide(numerator, denominator))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as an integer percentage such as ``1,250%``, rounded half to even.

    Returns ``0%`` if the denominator is 0 or null.
    """
    return concat(
        format_number(rint(ratio_or_zero(numerator, denominator) * 100), 0), lit("%")
    )


def logistic(log_odds: Column) -> Column:
    """Convert natural log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def logit(probability: Column) -> Column:
    """Convert a probability strictly between 0 and 1 to natural log-odds."""
    return log(probability / (1 - probability))
