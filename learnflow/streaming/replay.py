"""Replay log files into their topics and ingest those topics into the archive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from learnflow.functions.rates import or_zero
from learnflow.operators.joins import union_with_label
from learnflow.operators.lines import compute_line_stats
from learnflow.schemas import (
    EXERCISE_TOPIC,
    PAGE_TOPIC,
    REGISTRATION_TOPIC,
    VIDEO_TOPIC,
)
from learnflow.session import run_concurrently
from learnflow.sources.text_files import read_lines
from learnflow.sources.topics import ALL_REPLICAS, LEADER_ONLY, Topic
from learnflow.storage.archive import read_archives
from learnflow.streaming.landing import start_landing
from learnflow.streaming.runner import StreamJob, build_backfill_settings, wait_for_all

# Producer acks setting for each log topic.
ACKS = {
    EXERCISE_TOPIC: ALL_REPLICAS,
    PAGE_TOPIC: LEADER_ONLY,
    VIDEO_TOPIC: ALL_REPLICAS,
    REGISTRATION_TOPIC: LEADER_ONLY,
}


@dataclass(frozen=True)
class LogReplay:
    """A log's source text files and target topic; ``acks`` defaults to the per-topic setting."""

    path: str
    topic: Topic
    acks: str | None = None


def publish_logs(spark: SparkSession, replays: Sequence[LogReplay]) -> None:
    """Publish each raw line as one message. Blocks until all are delivered; raises on failure."""

    def publish_to_topic(topic_name: str) -> None:
        for replay in replays:
            if replay.topic.name == topic_name:
                acks = replay.acks or ACKS.get(topic_name, ALL_REPLICAS)
                replay.topic.publish(read_lines(spark, replay.path), acks)

    topic_names = {replay.topic.name for replay in replays}
    run_concurrently(spark, *[partial(publish_to_topic, name) for name in topic_names])


def read_published_messages(
    spark: SparkSession, replays: Sequence[LogReplay]
) -> DataFrame:
    """Return ``topic``, ``msg_key`` and ``msg_value`` for every message in the target topics."""
    messages = union_with_label(
        "topic", {replay.topic.name: replay.topic.read(spark) for replay in replays}
    )
    return messages.select("topic", "msg_key", "msg_value")


def land_topics(
    spark: SparkSession,
    topics: Sequence[Topic],
    archive_dir: str,
    state_dir: str,
    now: str,
) -> None:
    """Archive pending messages under the date of ``now``, storing offsets in ``state_dir``."""

    def start_job(topic: Topic) -> StreamJob:
        settings = replace(
            build_backfill_settings(spark, topic.name, state_dir), clock=lambda: now
        )
        return start_landing(spark, topic, archive_dir, settings, by_arrival=False)

    wait_for_all(map(start_job, topics))


def reconcile(
    spark: SparkSession, replays: Sequence[LogReplay], archive_dir: str
) -> DataFrame:
    """Compare archived line counts per topic and date with the source files' line counts.

    A log with no archived lines appears with a null ``dt`` so that the data loss is visible.
    """
    source_lines = union_with_label(
        "topic", {replay.topic.name: spark.read.text(replay.path) for replay in replays}
    )
    source_counts = source_lines.groupBy("topic").agg(count("*").alias("n_source"))
    archived = read_archives(
        spark, archive_dir, [replay.topic.name for replay in replays]
    )
    archive_stats = compute_line_stats(archived, ["topic", "dt"])
    return source_counts.join(archive_stats, "topic", "full").select(
        "topic",
        "dt",
        or_zero("n_source").alias("n_source"),
        or_zero("n_lines").alias("n_landed"),
        or_zero("n_distinct").alias("n_distinct"),
        or_zero("n_bytes").alias("n_bytes"),
    )


def replay_to_archive(
    spark: SparkSession, replays: Sequence[LogReplay], output_dir: str, now: str
) -> DataFrame:
    """Replay logs through their topics into ``<output_dir>/archive`` and reconcile line counts.

    Ingestion runs twice, so the reconciliation also shows that restarts are idempotent.
    """
    archive_dir = f"{output_dir}/archive"
    topics = [replay.topic for replay in replays]
    publish_logs(spark, replays)
    for _ in range(2):
        land_topics(spark, topics, archive_dir, f"{output_dir}/landing", now)
    return reconcile(spark, replays, archive_dir)
