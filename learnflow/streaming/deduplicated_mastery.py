"""Streaming mastery metrics with resent answers deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from learnflow.operators import parsing
from learnflow.operators.mastery import QUESTIONS_PER_POINT, mastery_rates
from learnflow.schemas import LEARNER_POINT_KEY, LEARNER_POINT_DDL, MASTERY_DDL
from learnflow.sources.topics import stream_table
from learnflow.storage.store import Table
from learnflow.streaming.distinct import deduplicate_stream
from learnflow.streaming.runner import (
    JobSettings,
    StreamJob,
    build_backfill_settings,
    upsert_changes,
)

MASTERY = Table(
    "deduplicated_mastery", f"{LEARNER_POINT_DDL}, {MASTERY_DDL}", LEARNER_POINT_KEY
)


def start_deduplicated_mastery(
    exercises: DataFrame,
    settings: JobSettings,
    questions_per_point: int = QUESTIONS_PER_POINT,
) -> StreamJob:
    """Start the deduplicated mastery job on a stream of exercise records.

    Each attempt is expanded into a full row and a question-only row, so one deduplication yields
    both distinct answers and distinct questions. Duplicates can arrive at any time, so state is
    never evicted.
    """
    attempts_df = parsing.parse_attempts(exercises)
    answer_and_null = array(struct("istrue", "createtime", "is_correct"), lit(None))
    expanded_df = attempts_df.select(
        *LEARNER_POINT_KEY, "questionid", inline(answer_and_null)
    )
    counts_df = (
        deduplicate_stream(expanded_df)
        .groupBy(*LEARNER_POINT_KEY)
        .agg(
            count("is_correct").alias("qz_sum"),
            count_if(isnull("is_correct")).alias("qz_count"),
            count_if("is_correct").alias("qz_istrue"),
        )
    )
    return upsert_changes(
        counts_df.withColumns(mastery_rates(questions_per_point)), MASTERY, settings
    )


def stream_mastery_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the exercise log into mastery metrics, counting resent answers only once.

    Duplicates match on all six fields and are detected across batches, partitions and restarts.
    """
    settings = build_backfill_settings(spark, MASTERY.name, output)
    job = start_deduplicated_mastery(stream_table(spark, data_dir, "qz_log"), settings)
    return job.wait().read(MASTERY)
