"""Labelled unions, size-based broadcast joins and skew-aware joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from learnflow.operators.reuse import shared

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by name, prepending a ``label_col`` column with each DataFrame's key."""
    labelled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a flat DataFrame's in-memory size: 8 bytes per value plus string/binary lengths."""
    fields = df.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError("only rows without nested columns can be measured")
    varlen_cols = [
        f.name for f in fields if isinstance(f.dataType, StringType | BinaryType)
    ]
    fixed_size = lit(8 * (len(fields) + 1)).cast("bigint")
    row_size = sum(
        (coalesce(octet_length(name), lit(0)) for name in varlen_cols), fixed_size
    )
    return df.agg(F.sum(row_size)).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most ``max_bytes``.

    Otherwise hint a sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return broadcast(df) if estimate_size_bytes(df) <= max_bytes else df.hint("merge")


def dimension_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table, broadcasting the latter if small.

    AQE does not split skewed partitions while downstream operators rely on the join's output
    partitioning, so that partitioning is hidden from the optimiser.
    """
    return shared(fact_df.join(broadcast_if_small(dim_df, max_bytes), list(keys)))


def skew_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per join key.

    AQE splits skewed partitions only if both sides come directly from a shuffle, so the
    aggregate's existing partitioning is hidden from the optimiser.
    """
    return df.join(shared(agg_df), list(keys), how)
