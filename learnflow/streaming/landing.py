"""Landing job that appends a topic's raw lines to the date-partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from learnflow.functions.times import timestamp_literal
from learnflow.schemas import LANDING_GROUP, TOPIC_TABLES
from learnflow.sources.topics import Topic, table_topic
from learnflow.state.tables import OFFSETS, resume_from
from learnflow.storage.archive import Archive, to_archive_lines, read_archives
from learnflow.storage.store import BatchId, Transaction
from learnflow.storage.workspace import resolve_job_dir
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    consume,
    wait_for_all,
)

LANDING_RATE_CAP = 20


def start_landing(
    spark: SparkSession,
    topic: Topic,
    base: str,
    settings: JobSettings,
    group: str = LANDING_GROUP,
    by_arrival: bool = True,
) -> StreamJob:
    """Start appending a topic's values, unparsed and without their keys, to the archive.

    Lines are partitioned by arrival date, or by processing date (from the job's clock) if
    ``by_arrival`` is false.
    """
    archive = Archive(spark, base, topic.name)
    # A batch archived just before a crash is replayed, and must then only commit its offsets.
    archived_batches = {
        BatchId(*metadata) for metadata in archive.finish_appends() if metadata
    }

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if txn.batch in archived_batches:
            return
        partition_time = (
            col("arrived_at") if by_arrival else timestamp_literal(settings.clock())
        )
        lines_df = to_archive_lines(batch_df, partition_time)
        if settings.rate_cap is not None:
            # Rate-limited batches are small, so writing one file per day is worth a shuffle.
            lines_df = lines_df.hint("rebalance", "dt")
        archive.append(lines_df, note=txn.batch)

    return consume(spark, topic, group, settings, process_batch)


def raw_landing_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the exercise and page records that the landing consumer group has not yet read.

    Returns the full archive as ``topic``, ``dt`` (arrival date) and ``line``. Every value is
    written exactly once and unchanged, even if it cannot be parsed. Null values are skipped.
    """
    job_dir = resolve_job_dir(spark, "landing", output)
    archive_dir = f"{job_dir}/archive"

    def start_topic_job(topic: str) -> StreamJob:
        settings = build_backfill_settings(spark, topic, job_dir)
        resume_from(spark, settings.folder, data_dir, OFFSETS)
        return start_landing(spark, table_topic(data_dir, topic), archive_dir, settings)

    wait_for_all(map(start_topic_job, TOPIC_TABLES))
    return read_archives(spark, archive_dir, TOPIC_TABLES)
