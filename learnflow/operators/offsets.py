"""Consumer offset tracking: filter unread records and compute the offsets to resume from."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from learnflow.functions.lookups import map_lookup
from learnflow.schemas import OFFSET_KEY

# The next offset to read, by partition.
Positions = Mapping[int, int]


def filter_offsets(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Filter the offset table to one consumer group and topic."""
    return offsets.filter((col("groupid") == group) & (col("topic") == topic))


def collect_positions(offsets: DataFrame, group: str, topic: str) -> Positions:
    """Collect a consumer group's committed offsets for a topic, at most one per partition."""
    return dict(
        filter_offsets(offsets, group, topic)
        .select("partition_id", "until_offset")
        .collect()
    )


def filter_unread(records: DataFrame, positions: Positions) -> DataFrame:
    """Keep records at or after the committed offset; partitions without one are kept in full."""
    if not positions:
        return records
    partition = col("partition_id")
    offset = col("msg_offset")
    is_unread = coalesce(offset >= map_lookup(positions, partition), lit(True))
    # Add a looser predicate that can be pushed down to Parquet to skip consumed row groups.
    first_missing = next(
        partition_id for partition_id in count() if partition_id not in positions
    )
    may_be_unread = (offset >= min(positions.values())) | ~partition.between(
        0, first_missing - 1
    )
    return records.filter(may_be_unread & is_unread)


def next_offsets(records: DataFrame, group: str, topic: str) -> DataFrame:
    """Map each record to the offset row to commit after consuming it."""
    until_offset = (col("msg_offset") + 1).alias("until_offset")
    consumer_cols = lit(group).alias("groupid"), lit(topic).alias("topic")
    return records.select(*consumer_cols, "partition_id", until_offset)


def advance_offsets(
    offsets: DataFrame, new_offsets: DataFrame, *aggregates: Column
) -> DataFrame:
    """Take the maximum of the stored and new offsets per key, so offsets never decrease."""
    merged = offsets.unionByName(new_offsets, allowMissingColumns=True)
    return merged.groupBy(*OFFSET_KEY).agg(
        F.max("until_offset").alias("until_offset"), *aggregates
    )
