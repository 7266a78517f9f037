"""Store a consumer group's offsets alongside the tables it updates.

A committed offset implies that all earlier records have been applied. A folder topic can deliver
files out of order, so the offset table also counts applied records, and that count is validated
before a job resumes from the offsets alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from learnflow.functions.lookups import map_lookup
from learnflow.operators.offsets import (
    Positions,
    advance_offsets,
    next_offsets,
    filter_offsets,
    collect_positions,
    filter_unread,
)
from learnflow.state.tables import COUNTED_OFFSETS, OFFSETS, START_OFFSETS
from learnflow.storage.store import Snapshot, Store, Transaction


class UnappliedRecordsError(RuntimeError):
    """Raised when resuming from the stored offsets would skip records that were never applied."""


def stored_positions(snapshot: Snapshot, group: str, topic: str) -> Positions:
    """Return the group's next offset to read for each partition with a stored offset."""
    return collect_positions(snapshot.read(OFFSETS), group, topic)


def start_positions(
    store: Store, stream_id: str, group: str, topic: str, unordered_df: DataFrame | None
) -> Positions:
    """Return a stream's starting offsets. Earlier records were applied by other writers.

    These are the offsets last committed by another writer: an import, a batch catch-up or a stream
    with a different checkpoint. From there on, the stream's own checkpoint tracks progress.
    ``unordered_df`` holds the topic's records if it does not deliver them in offset order.
    """
    if not store.was_last_written_by(stream_id):
        with store.transaction() as txn:
            if unordered_df is not None:
                _validated_positions(txn, unordered_df, group, topic)
            txn.copy(OFFSETS, START_OFFSETS)
    return collect_positions(store.read(START_OFFSETS), group, topic)


def store_offsets(
    txn: Transaction, applied_df: DataFrame, group: str, topic: str
) -> None:
    """Advance the group's offsets past the records in ``applied_df``.

    The table has only one row per partition, so it is overwritten in full.
    """
    new_offsets_df = next_offsets(applied_df, group, topic).withColumn(
        "n_applied", lit(1)
    )
    counted_from = expr(
        "max(if(n_applied IS NULL, until_offset, counted_from)) AS counted_from"
    )
    count_aggs = counted_from, F.sum("n_applied").alias("n_applied")
    txn.replace(
        COUNTED_OFFSETS,
        advance_offsets(txn.read(COUNTED_OFFSETS), new_offsets_df, *count_aggs),
    )


@contextmanager
def backlog(
    store: Store, records: DataFrame, group: str, topic: str
) -> Iterator[tuple[Transaction, DataFrame]]:
    """Yield a transaction and the records that ``group`` has not yet consumed.

    The caller's writes and the new offsets are committed atomically, so reprocessing the same
    records is a no-op.
    """
    with store.transaction() as txn:
        batch_df = filter_unread(
            records, _validated_positions(txn, records, group, topic)
        )
        yield txn, batch_df
        store_offsets(txn, batch_df, group, topic)


def _validated_positions(
    snapshot: Snapshot, records: DataFrame, group: str, topic: str
) -> Positions:
    """Return the stored offsets, raising if more records precede them than were applied."""
    rows = filter_offsets(snapshot.read(COUNTED_OFFSETS), group, topic).collect()
    positions, lower_bounds, applied_counts = (
        {row.partition_id: row[name] for row in rows if row[name] is not None}
        for name in ("until_offset", "counted_from", "n_applied")
    )
    if applied_counts:
        is_committed = col("msg_offset") < map_lookup(positions, col("partition_id"))
        counts_df = (
            filter_unread(records, lower_bounds)
            .filter(is_committed)
            .groupBy("partition_id")
            .count()
        )
        for partition, n_committed in counts_df.collect():
            if n_committed > applied_counts.get(partition, n_committed):
                raise UnappliedRecordsError(
                    f"{n_committed - applied_counts[partition]} records below offset {positions[partition]} "
                    f"of {topic} partition {partition} were never applied; let the job that wrote "
                    "these tables finish from its own checkpoint"
                )
    return positions
