"""Optimiser barriers and caching that avoid recomputing expensive work, especially parsing.

The optimiser inlines an expression into every filter that references it, and specialises a sub-plan
for each branch that reads it. Neither rewrite crosses a generator, so ``computed_once`` and
``shared`` pass their values through a generator that yields exactly one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def computed_once(**columns: Column) -> Column:
    """Wrap columns for ``select`` so each is evaluated once per row, however often it is used."""
    return inline(array(struct(*[expr.alias(name) for name, expr in columns.items()])))


def shared(df: DataFrame) -> DataFrame:
    """Add an optimiser barrier so query branches reuse one shuffle instead of rescanning."""
    return df.select(inline(array(struct("*"))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
