"""Streaming activity per course and event-time hour, updated when offline answers arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from learnflow.functions.times import time_bucket_start
from learnflow.operators import parsing
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table
from learnflow.streaming.distinct import build_member_and_count_rows
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    upsert_changes,
)

HOURLY_ACTIVITY = Table(
    "hourly_course_activity",
    "hour_start timestamp_ntz, courseid bigint, n_attempts bigint, n_correct bigint, "
    "n_learners bigint, correct_rate double",
    ("hour_start", "courseid"),
)


def start_hourly_activity(exercises: DataFrame, settings: JobSettings) -> StreamJob:
    """Start the hourly activity job on a stream of exercise records.

    No watermark is set: event time comes from device clocks, and one clock set to a future year
    would advance the watermark past all other answers.
    """
    key_cols = HOURLY_ACTIVITY.key
    attempts_df = parsing.filter_timed(parsing.parse_attempts(exercises))
    attempts_df = attempts_df.withColumn(
        "hour_start", time_bucket_start(col("answered_at"), 3600)
    )
    activity_df = (
        build_member_and_count_rows(
            attempts_df,
            key_cols,
            "userid",
            n_attempts=lit(1),
            n_correct=col("is_correct"),
        )
        .dropDuplicates()
        .groupBy(*key_cols)
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_correct").alias("n_correct"),
            count("userid").alias("n_learners"),
        )
        .withColumn("correct_rate", try_divide("n_correct", "n_attempts"))
    )
    return upsert_changes(activity_df, HOURLY_ACTIVITY, settings)


def stream_hourly_course_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the exercise log into attempts, learners and correct rate per course and hour.

    Answers are bucketed by device time, so late-arriving offline answers update past hours.
    Distinct learner counts are exact.
    """
    settings = build_backfill_settings(spark, HOURLY_ACTIVITY.name, output)
    job = start_hourly_activity(stream_table(spark, data_dir, "qz_log"), settings)
    return job.wait().read(HOURLY_ACTIVITY)
