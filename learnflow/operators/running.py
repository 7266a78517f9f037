"""Running sums and maxima that stay parallel on skewed keys.

A window partitioned only by key sorts each key in a single task. Instead, the caller supplies a
``chunk`` expression that is non-decreasing in sort order and has a bounded number of rows per
value. Windows run within chunks, and one row per chunk supplies the aggregate of earlier chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id

from learnflow.functions.rates import or_zero
from learnflow.operators.reuse import cached, shared
from learnflow.storage.workspace import materialised


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    *columns: str,
) -> DataFrame:
    """Add per-key sums: ``<column>_before`` over preceding rows, ``<column>_total`` over all rows.

    ``df`` is read twice, so it should be materialised or end in a shuffle, which is then reused.
    """
    return _scan(
        df, keys, order_by, chunk, columns, F.sum, lambda a, b: or_zero(a) + or_zero(b)
    )


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    *columns: str,
) -> DataFrame:
    """Like ``sum_before``, but with maxima; ``<column>_before`` is null in a key's first row."""
    return _scan(df, keys, order_by, chunk, columns, F.max, greatest)


def with_balanced_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``chunk`` from sampled, roughly equal range partitions when there is no natural one.

    The result is materialised so that range boundaries are stable across reads and retries.
    """
    with cached(df):
        partitioned = df.repartitionByRange(*keys, *order_by)
        return materialised(partitioned.withColumn("chunk", spark_partition_id()))


def preceding_rows_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    chunk_key = [*keys, "_chunk"]
    chunked = shared(df.withColumn("_chunk", chunk))
    chunk_aggs = chunked.groupBy(*chunk_key).agg(
        *[aggregate(name).alias(name) for name in columns]
    )

    def aggregate_over(window: WindowSpec, suffix: str) -> list[Column]:
        return [
            aggregate(name).over(window).alias(f"{name}_{suffix}") for name in columns
        ]

    across_chunks = chunk_aggs.select(
        *chunk_key,
        *aggregate_over(preceding_rows_window(keys, "_chunk"), "carried"),
        *aggregate_over(Window.partitionBy(*keys), "total"),
    )
    within_chunk = chunked.select(
        "*", *aggregate_over(preceding_rows_window(chunk_key, *order_by), "local")
    )
    before_cols = [
        combine(col(f"{name}_carried"), col(f"{name}_local")).alias(f"{name}_before")
        for name in columns
    ]
    total_cols = [f"{name}_total" for name in columns]
    return within_chunk.join(across_chunks, chunk_key).select(
        *df.columns, *before_cols, *total_cols
    )
