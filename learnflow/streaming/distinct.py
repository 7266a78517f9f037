"""Exact streaming distinct counts without storing a set of values in a single state row.

Structured Streaming does not support ``count_distinct``. Deduplicating and then counting gives the
same result with one small state row per distinct value, distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from learnflow.schemas import POSITION_KEY


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles every row, sending all duplicates of a hot key to one
    task. Each Arrow batch is deduplicated before the shuffle to reduce this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct_rows = table.group_by(
                table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct_rows.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def build_member_and_count_rows(
    stream_df: DataFrame, key: Sequence[str], member_col: str, **count_exprs: Column
) -> DataFrame:
    """Build member rows and partial count rows per ``key`` in one pass, for ``dropDuplicates``.

    Member rows hold a ``member_col`` value and survive deduplication once each. Count rows hold the
    sums of ``count_exprs`` within an Arrow batch. Their ``tally`` column is a hash derived from the
    records' positions, so they are not dropped as duplicates.
    """
    count_cols = [expr.cast("bigint").alias(name) for name, expr in count_exprs.items()]
    projected_df = stream_df.select(
        *key, member_col, xxhash64(*POSITION_KEY).alias("tally"), *count_cols
    )
    aggregations = [("tally", "min"), *((name, "sum") for name in count_exprs)]
    rename_map = {f"{name}_{agg_func}": name for name, agg_func in aggregations}

    def pre_aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            partial_counts = table.group_by(list(key), use_threads=False).aggregate(
                aggregations
            )
            members = (
                table.group_by([*key, member_col], use_threads=False)
                .aggregate([])
                .drop_null()
            )
            output_tables = [partial_counts.rename_columns(rename_map), members]
            combined = pa.concat_tables(output_tables, promote_options="default")
            yield from combined.select(batch.column_names).to_batches()

    return projected_df.mapInArrow(
        pre_aggregate_batches, projected_df.schema.toNullable()
    )
