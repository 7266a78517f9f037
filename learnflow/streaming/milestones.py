"""Track when each learner has attempted 10, 20 and 30 distinct questions of a knowledge point."""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, struct, timestamp_micros

from learnflow.functions.times import epoch_micros, timestamp_to_ntz
from learnflow.operators import parsing
from learnflow.schemas import LEARNER_POINT_KEY, LEARNER_POINT_DDL
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table
from learnflow.streaming.keyed_state import Items, reduce_state_by_key
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    upsert_changes,
)

MILESTONE_COUNTS = (10, 20, 30)

MILESTONES = Table(
    "mastery_milestones",
    f"{LEARNER_POINT_DDL}, milestone int, reached_at timestamp_ntz",
    (*LEARNER_POINT_KEY, "milestone"),
)


def start_milestones(
    exercises: DataFrame,
    settings: JobSettings,
    counts: Sequence[int] = MILESTONE_COUNTS,
) -> StreamJob:
    """Start the milestones job on a stream of exercise records.

    State holds only the earliest ``max(counts)`` distinct questions per key. Results remain exact:
    an evicted question becomes relevant again only through a record with an earlier timestamp.
    """

    def get_earliest_questions(attempts: Items) -> Items:
        first_attempts = {}
        for attempt in sorted(attempts, key=itemgetter("at", "questionid")):
            first_attempts.setdefault(attempt["questionid"], attempt)
        return list(first_attempts.values())[: max(counts)]

    attempt_struct = struct(epoch_micros(col("arrived_at")).alias("at"), "questionid")
    attempts_df = parsing.parse_attempts(exercises)
    changes_df = reduce_state_by_key(
        attempts_df, LEARNER_POINT_KEY, attempt_struct, get_earliest_questions
    )
    milestones_df = changes_df.select(
        *LEARNER_POINT_KEY, posexplode("items.at").alias("place", "at")
    ).select(
        *LEARNER_POINT_KEY,
        (col("place") + 1).alias("milestone"),
        timestamp_to_ntz(timestamp_micros("at")).alias("reached_at"),
    )
    return upsert_changes(
        milestones_df.filter(col("milestone").isin(*counts)), MILESTONES, settings
    )


def stream_mastery_milestones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the exercise log into the learner milestones used to award badges.

    Returns one row per learner, knowledge point and milestone. ``reached_at`` is based on arrival
    time, so a record that is processed late may move it earlier.
    """
    settings = build_backfill_settings(spark, MILESTONES.name, output)
    job = start_milestones(stream_table(spark, data_dir, "qz_log"), settings)
    return job.wait().read(MILESTONES)
