"""Streaming job that maintains each learner's question history and mastery metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnflow.operators.mastery import METRIC_COLUMNS, QUESTIONS_PER_POINT
from learnflow.schemas import EXERCISE_TOPIC, LEARNER_POINT_KEY, MASTERY_GROUP
from learnflow.sources.topics import Topic, table_topic
from learnflow.state.live_mastery import running_totals, seed_rows, write_totals
from learnflow.state.tables import DETAIL, HISTORY, OFFSETS, resume_from
from learnflow.storage.store import Snapshot, Transaction
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    consume_with_state,
)

STORED_TABLES = (HISTORY, DETAIL, OFFSETS)


def start_mastery(
    spark: SparkSession,
    topic: Topic,
    settings: JobSettings,
    group: str = MASTERY_GROUP,
    questions_per_point: int = QUESTIONS_PER_POINT,
) -> StreamJob:
    """Start merging attempts into the history and detail tables, quarantining invalid records."""

    def process_batch(txn: Transaction, totals_df: DataFrame) -> None:
        write_totals(txn, totals_df, settings.clock(), questions_per_point)

    return consume_with_state(
        spark, topic, group, settings, seed_rows, running_totals, process_batch
    )


def build_mastery_overview(snapshot: Snapshot) -> DataFrame:
    """Return every detail row with its question IDs from the history table, or null if absent."""
    history_df = snapshot.read(HISTORY, by_key=True).select(
        *LEARNER_POINT_KEY, "questionids"
    )
    joined_df = snapshot.read(DETAIL, by_key=True).join(
        history_df, list(LEARNER_POINT_KEY), "left"
    )
    return joined_df.select(
        *LEARNER_POINT_KEY, *METRIC_COLUMNS, "questionids", "createtime"
    )


def mastery_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the mastery job from the stored offsets and totals and run it to the end of the log.

    Returns every row of the detail table with its question list. Keys without new attempts keep
    their stored values, and invalid records are written to the quarantine table.
    """
    settings = build_backfill_settings(spark, "mastery", output)
    resume_from(spark, settings.folder, data_dir, *STORED_TABLES)
    job = start_mastery(spark, table_topic(data_dir, EXERCISE_TOPIC), settings)
    return build_mastery_overview(job.wait().snapshot())
