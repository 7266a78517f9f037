"""Crash recovery tests: cold-start a job, inject a failure mid-batch, and restart it.

Each test uses an isolated copy of the log and its own tables. The result must match the batch
computation over the same log, verifying that the cluster's storage supports exactly-once runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from learnflow.schemas import EXERCISE_TOPIC, PAGE_TOPIC, TOPIC_TABLES
from learnflow.sources.tables import read_table
from learnflow.sources.topics import BULK_RECORDS_PER_FILE, FolderTopic
from learnflow.state.tables import DETAIL, PAGES
from learnflow.storage.store import Snapshot, Table, WriteListener
from learnflow.storage.workspace import resolve_job_dir
from learnflow.streaming.mastery import build_mastery_overview, start_mastery
from learnflow.streaming.pages import build_page_overview, start_pages
from learnflow.streaming.runner import JobSettings, StreamJob

RECOVERY_TEST_BATCHES = 3

_MIN_RECORDS_PER_TASK = 20_000


class InjectedCrash(Exception):
    """Raised to simulate a crash during a recovery test."""


def crash_after(table: Table, writes: int) -> WriteListener:
    """Return a listener that fails the job once ``table`` has been written ``writes`` times."""
    write_counter = count(1)

    def on_write(table_name: str) -> None:
        if table_name == table.name and next(write_counter) == writes:
            raise InjectedCrash(f"planned crash after write {writes} of {table_name}")

    return on_write


def mastery_cold_start_job(
    spark: SparkSession, data_dir: str, num_batches: int = RECOVERY_TEST_BATCHES
) -> DataFrame:
    """Cold-start the mastery job, crashing once between the table writes and the offset commit."""

    def start_job(topic: FolderTopic, settings: JobSettings) -> StreamJob:
        return start_mastery(spark, topic, settings)

    snapshot = _drill(spark, data_dir, EXERCISE_TOPIC, num_batches, start_job, DETAIL)
    return build_mastery_overview(snapshot).drop("createtime")


def page_cold_start_job(
    spark: SparkSession, data_dir: str, num_batches: int = RECOVERY_TEST_BATCHES
) -> DataFrame:
    """Cold-start the page job, crashing once between the page and province table writes."""

    def start_job(topic: FolderTopic, settings: JobSettings) -> StreamJob:
        return start_pages(
            spark, topic, read_table(spark, data_dir, "ip_range"), settings
        )

    return build_page_overview(
        _drill(spark, data_dir, PAGE_TOPIC, num_batches, start_job, PAGES)
    )


def _drill(
    spark: SparkSession,
    data_dir: str,
    topic_name: str,
    num_batches: int,
    start_job: Callable[[FolderTopic, JobSettings], StreamJob],
    crash_table: Table,
) -> Snapshot:
    job_dir = resolve_job_dir(spark, f"{topic_name}-drill")
    records = read_table(spark, data_dir, TOPIC_TABLES[topic_name])
    topic = FolderTopic(
        topic_name, f"{job_dir}/topic", records_per_file=BULK_RECORDS_PER_FILE
    )
    files_per_batch = _estimate_file_count(records.count() / num_batches, topic, spark)
    partitioned = records.repartitionByRange(
        num_batches * files_per_batch, "msg_offset"
    )
    topic.append(partitioned.sortWithinPartitions("msg_offset"))

    topic = replace(topic, only_own_files=True)
    rate_cap = math.ceil(files_per_batch * topic.records_per_file / topic.partitions)
    settings = JobSettings(
        f"{job_dir}/tables", batch_seconds=1, rate_cap=rate_cap, drain=True
    )
    crash_listener = crash_after(crash_table, writes=math.ceil(num_batches / 2))
    with suppress(InjectedCrash):
        start_job(topic, replace(settings, on_write=crash_listener)).wait()
    return start_job(topic, settings).wait().snapshot()


def _estimate_file_count(
    num_records: float, topic: FolderTopic, spark: SparkSession
) -> int:
    """Choose a file count for parallelism, keeping files at most half full to avoid overflow."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_records / _MIN_RECORDS_PER_TASK
    )
    return math.ceil(max(1, parallelism, 2 * num_records / topic.records_per_file))
