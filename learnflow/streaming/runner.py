"""Write a stream to a store, applying each micro-batch exactly once.

After a restart, Spark replays an unfinished batch from its checkpoint with the same batch ID. The
store commits that ID atomically with the batch's writes, and already committed batches are skipped.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from learnflow.functions.times import wall_clock
from learnflow.operators.reuse import cached
from learnflow.schemas import POSITION_KEY
from learnflow.session import session_defaults
from learnflow.sources.database import Database
from learnflow.sources.topics import Topic
from learnflow.state.mirror import mirror_batch
from learnflow.state.offsets import start_positions, store_offsets
from learnflow.storage.files import Files, unique_name
from learnflow.storage.store import (
    BatchId,
    Snapshot,
    Store,
    Table,
    Transaction,
    WriteListener,
)
from learnflow.storage.workspace import resolve_job_dir, short_lived_intermediates

BATCH_SECONDS = 3
RATE_CAP = 100

# Initial state is much larger in memory than on disk; small files spread it across more tasks.
_SEED_ROWS_PER_FILE = 10_000

# Default Spark configuration for streams; values set on the session take precedence.
_STREAM_DEFAULTS = {
    # Batches are cached only for seconds, and small batches should not produce many small files.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Question ID sets are small, so a task can hold many before needing sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # State grows with the number of learners, so keep it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchUpdate = Callable[[Transaction, DataFrame], None]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a streaming job.

    Attributes:
        folder: Directory for the job's tables.
        batch_seconds: Micro-batch trigger interval. A slow batch delays the next one without
            queuing further batches, which provides backpressure.
        rate_cap: Maximum records per second per partition, or ``None`` for no limit.
        drain: Process all currently available data without waiting between batches, then stop.
        checkpoint: Checkpoint location; defaults to a subdirectory of ``folder``.
        clock: Returns the timestamp written to updated rows.
        on_write: Callback invoked with the name of each table a batch has written.
        database: SQL database to which a consumer group's job also mirrors its tables.
    """

    folder: str
    batch_seconds: float = BATCH_SECONDS
    rate_cap: int | None = RATE_CAP
    drain: bool = False
    checkpoint: str | None = None
    clock: Callable[[], str] = wall_clock
    on_write: WriteListener | None = None
    database: Database | None = None

    def __post_init__(self) -> None:
        if self.batch_seconds <= 0 or (
            self.rate_cap is not None and self.rate_cap <= 0
        ):
            raise ValueError("the batch interval and the rate cap must be positive")

    @property
    def batch_cap(self) -> int | None:
        """Maximum records per partition in one micro-batch."""
        return (
            None
            if self.rate_cap is None
            else max(1, int(self.rate_cap * self.batch_seconds))
        )

    @property
    def checkpoint_folder(self) -> str:
        """The job's resolved checkpoint directory."""
        return self.checkpoint or f"{self.folder}/_checkpoint"


def build_backfill_settings(
    spark: SparkSession, job: str, output: str | None = None
) -> JobSettings:
    """Return settings that process all available data with no rate limit."""
    return JobSettings(resolve_job_dir(spark, job, output), rate_cap=None, drain=True)


class _StopRequested(Exception):
    """Raised to abort a batch that starts after a stop request."""


class StreamJob:
    """A running query that applies ``update`` to ``store`` in one transaction per micro-batch."""

    def __init__(
        self,
        stream: DataFrame,
        update: BatchUpdate,
        settings: JobSettings,
        output_mode: str = "append",
    ) -> None:
        spark = stream.sparkSession
        self.store = Store(spark, settings.folder, settings.on_write)
        self._update = update
        self._stream_id = _stream_id(spark, settings)
        self._in_batch = threading.Lock()
        self._stopping = False
        self._failure: Exception | None = None
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(self._apply)
        if settings.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{settings.batch_seconds} seconds")
        with session_defaults(spark, _STREAM_DEFAULTS):
            self.query = writer.start(
                checkpointLocation=f"{settings.checkpoint_folder}/spark"
            )

    def wait(self) -> Store:
        """Block until the job terminates and return its store, or re-raise the batch failure."""
        try:
            self.query.awaitTermination()
        except StreamingQueryException:
            if self._failure is not None:
                raise self._failure from None
            if not self._stopping:
                raise
        return self.store

    def stop(self) -> None:
        """Stop gracefully, waiting for the in-flight batch to commit."""
        self._stopping = True
        with self._in_batch:
            pass
        self.query.stop()

    def _apply(self, rows: DataFrame, epoch_id: int) -> None:
        batch_id = BatchId(self._stream_id, epoch_id)
        with self._in_batch:
            if self._stopping:
                raise _StopRequested
            if self.store.has_applied(batch_id):
                # Stateful operators must still process the rows to update their state stores.
                rows.write.format("noop").mode("append").save()
                return
            start_time = time.monotonic()
            try:
                with short_lived_intermediates(), self.store.transaction(
                    batch_id
                ) as txn:
                    self._update(txn, rows)
            except Exception as exc:
                self._failure = exc
                raise
            elapsed = time.monotonic() - start_time
            _log.info(
                "committed batch %d to %s in %.1f s",
                epoch_id,
                self.store.folder,
                elapsed,
            )


def wait_for_all(jobs: Iterable[StreamJob]) -> None:
    """Wait for every job to terminate, even if one fails, so that none is left running."""
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.wait)


def upsert_changes(
    aggregated: DataFrame, table: Table, settings: JobSettings
) -> StreamJob:
    """Start a job that upserts the changed rows of a streaming aggregation into a table."""

    def upsert_batch(txn: Transaction, rows: DataFrame) -> None:
        txn.upsert(table, rows)

    return StreamJob(aggregated, upsert_batch, settings, output_mode="update")


def consume(
    spark: SparkSession,
    topic: Topic,
    group: str,
    settings: JobSettings,
    update: BatchUpdate,
) -> StreamJob:
    """Start a job that reads a topic as a consumer group and commits the group's offsets.

    Each partition resumes from its stored offset, or from the earliest record if it has none.
    Offsets are written after all writes made by ``update``.
    """

    def update_then_store_offsets(txn: Transaction, records: DataFrame) -> None:
        update(txn, records)
        _finish_batch(txn, records, group, topic, settings)

    return StreamJob(
        _stream_unread_records(spark, topic, group, settings),
        update_then_store_offsets,
        settings,
    )


def consume_with_state(
    spark: SparkSession,
    topic: Topic,
    group: str,
    settings: JobSettings,
    seed: Callable[[Snapshot], DataFrame],
    aggregate: Callable[[DataFrame, DataFrame], DataFrame],
    update: BatchUpdate,
) -> StreamJob:
    """Like ``consume``, but for a job that keeps its aggregates in Spark's state store.

    ``aggregate`` receives the record stream and a one-time stream of the initial state that
    ``seed`` loads from the stored tables; ``update`` receives the changed aggregate rows. The state
    is valid only while this stream is the tables' last writer. Otherwise a new checkpoint
    generation is bootstrapped.
    """
    store = Store(spark, settings.folder)
    generations_dir = f"{settings.checkpoint_folder}/generations"
    latest = max(
        map(int, Files(spark, generations_dir).names(generations_dir)), default=0
    )
    settings = replace(settings, checkpoint=f"{generations_dir}/{latest}")
    is_state_valid = latest and store.was_last_written_by(_stream_id(spark, settings))
    if not is_state_valid:
        settings = replace(settings, checkpoint=f"{generations_dir}/{latest + 1}")
    records = _stream_unread_records(spark, topic, group, settings)
    initial_state = seed(store.snapshot())
    seed_dir = f"{settings.checkpoint}/seed"
    if not is_state_valid:
        initial_state.write.option("maxRecordsPerFile", _SEED_ROWS_PER_FILE).parquet(
            seed_dir
        )
    aggregated = aggregate(
        records, spark.readStream.schema(initial_state.schema).parquet(seed_dir)
    )
    offsets = records.select(struct(*POSITION_KEY).alias("position"))

    def update_then_store_offsets(txn: Transaction, rows: DataFrame) -> None:
        with cached(rows):
            # Materialize the cache before the concurrent writes read from it.
            rows.count()
            update(txn, rows.filter("position IS NULL").drop("position"))
            processed_offsets = rows.filter("position IS NOT NULL").select("position.*")
            _finish_batch(txn, processed_offsets, group, topic, settings)

    combined = aggregated.unionByName(offsets, allowMissingColumns=True)
    return StreamJob(
        combined, update_then_store_offsets, settings, output_mode="update"
    )


def _stream_unread_records(
    spark: SparkSession, topic: Topic, group: str, settings: JobSettings
) -> DataFrame:
    store = Store(spark, settings.folder)
    stream_id = _stream_id(spark, settings)
    unordered_records = None if topic.is_ordered else topic.read(spark)
    starting_offsets = start_positions(
        store, stream_id, group, topic.name, unordered_records
    )
    return topic.stream(spark, starting_offsets, settings.batch_cap, group)


def _finish_batch(
    txn: Transaction,
    processed: DataFrame,
    group: str,
    topic: Topic,
    settings: JobSettings,
) -> None:
    store_offsets(txn, processed, group, topic.name)
    if settings.database:
        mirror_batch(txn, settings.database, group, topic.name)


def _stream_id(spark: SparkSession, settings: JobSettings) -> str:
    """Return the checkpoint's stream ID, generated on first use and stable across restarts."""
    path = f"{settings.checkpoint_folder}/stream.json"
    fs = Files(spark, path)
    if not fs.exists(path):
        fs.write_json(path, unique_name())
    return fs.read_json(path)
