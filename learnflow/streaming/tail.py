"""Tail a live topic by sampling the first few messages in each three-second time slot.

The job uses its own checkpoint and commits no offsets, so it does not affect any consumer group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from learnflow.functions.times import time_bucket_start
from learnflow.operators.ranking import top_per_group
from learnflow.operators.reuse import cached
from learnflow.schemas import POSITION_KEY
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table, Transaction
from learnflow.streaming.runner import (
    BATCH_SECONDS,
    JobSettings,
    StreamJob,
    build_backfill_settings,
)

MAX_RECORDS_PER_SLOT = 10

TAIL = Table(
    "topic_tail",
    "batch_start timestamp_ntz, place int, partition_id bigint, msg_offset bigint, "
    "msg_value string",
    ("batch_start", "place"),
)


def start_tail(records: DataFrame, settings: JobSettings) -> StreamJob:
    """Start a job that upserts the first records of each arrival time slot into a table."""

    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            existing = txn.lookup(TAIL, batch.select("batch_start")).drop("place")
            txn.upsert(
                TAIL, _limit_per_slot(batch.unionByName(existing), MAX_RECORDS_PER_SLOT)
            )

    return StreamJob(_assign_time_slots(records), upsert_batch, settings)


def start_console_tail(
    records: DataFrame, settings: JobSettings, per_slot: int = MAX_RECORDS_PER_SLOT
) -> StreamJob:
    """Start a job that prints each micro-batch's first records per slot, in time order.

    No messages are persisted, and rows are fetched to the driver one partition at a time.
    """

    def print_batch(_: Transaction, batch: DataFrame) -> None:
        sample = _limit_per_slot(batch, per_slot).select(*TAIL.schema.names)
        for row in sample.orderBy(*TAIL.key).toLocalIterator():
            print(*row, sep="\t", flush=True)

    return StreamJob(_assign_time_slots(records), print_batch, settings)


def _assign_time_slots(records: DataFrame) -> DataFrame:
    slot_start = time_bucket_start(col("arrived_at"), BATCH_SECONDS).alias(
        "batch_start"
    )
    return records.select(slot_start, *POSITION_KEY, "msg_value")


def _limit_per_slot(records: DataFrame, per_slot: int) -> DataFrame:
    return top_per_group(records, ["batch_start"], POSITION_KEY, per_slot)


def topic_debug_tail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the exercise log and return the sampled records for each time slot.

    The sample is the first ten records, by partition and offset, in each three-second arrival time
    slot, including invalid records.
    """
    job = start_tail(
        stream_table(spark, data_dir, "qz_log"),
        build_backfill_settings(spark, TAIL.name, output),
    )
    return job.wait().read(TAIL)
