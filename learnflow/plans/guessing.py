"""Rapid-guessing detection: answers submitted too quickly for the question to have been read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from learnflow.functions.times import epoch_seconds
from learnflow.operators import parsing
from learnflow.operators.joins import skew_join
from learnflow.operators.reuse import shared
from learnflow.operators.running import max_before
from learnflow.schemas import LEARNER_POINT_KEY
from learnflow.sources.tables import read_attempts
from learnflow.storage.workspace import materialised

# Sort distinct answers per learner and knowledge point in chunks of 2**12 seconds (about an hour).
_CHUNK_BITS = 12


def rapid_guessing_runs(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 3, min_questions: int = 5
) -> DataFrame:
    """Detect runs of rapid guesses, which inflate a learner's completion rate.

    A run is a sequence of a learner's answers on one knowledge point, ordered by device time, with
    no gap above ``max_gap_seconds``. Resent answers are deduplicated. Returns one row per run with
    at least ``min_questions`` distinct questions. ``n_only_rushed`` counts the questions that the
    learner never answered outside such runs.
    """
    run_key = [*LEARNER_POINT_KEY, "run"]
    question_key = [*LEARNER_POINT_KEY, "questionid"]
    attempts = parsing.filter_timed(read_attempts(spark, data_dir))
    deduplicated = attempts.select(
        *question_key, "istrue", "is_correct", "answered_at"
    ).distinct()
    answers = shared(deduplicated).withColumn(
        "second", epoch_seconds(col("answered_at"))
    )
    answer_counts = answers.groupBy(question_key).agg(count("*").alias("n_answered"))
    candidates = _filter_run_candidates(
        answers.drop("istrue"), max_gap_seconds, min_questions
    )
    candidates_with_counts = materialised(
        skew_join(candidates, answer_counts, question_key, "inner")
    )
    run_questions = (
        _assign_run_ids(candidates_with_counts, max_gap_seconds)
        .groupBy(*run_key, "questionid", "n_answered")
        .agg(
            F.min("answered_at").alias("started_at"),
            F.max("answered_at").alias("ended_at"),
            count("*").alias("n_attempts"),
            count_if("is_correct").alias("n_correct"),
        )
        .withColumn("n_questions", count("*").over(Window.partitionBy(run_key)))
    )
    guessed_questions = shared(
        run_questions.filter(col("n_questions") >= min_questions)
    )
    guess_counts = guessed_questions.groupBy(question_key).agg(
        F.sum("n_attempts").alias("n_rushed")
    )
    runs = (
        skew_join(guessed_questions, guess_counts, question_key, "inner")
        .groupBy(run_key)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_correct").alias("n_correct"),
            count("*").alias("n_questions"),
            count_if(col("n_rushed") == col("n_answered")).alias("n_only_rushed"),
        )
    )
    return runs.drop("run")


def _filter_run_candidates(
    answers: DataFrame, max_gap: int, min_answers: int
) -> DataFrame:
    """Drop answers that are too far from their neighbours to be in a run of ``min_answers``.

    Every answer in a qualifying run has at least half of the others on one side, so those runs are
    preserved and shorter runs can only shrink. The chunk boundary is used as a conservative bound
    for neighbours outside the chunk.
    """
    second, chunk = col("second"), col("chunk")
    row_offset = max(min_answers // 2, 0)
    window = Window.partitionBy(*LEARNER_POINT_KEY, chunk).orderBy(second)
    lag_second = coalesce(
        lag(second, row_offset).over(window), shiftleft(chunk, _CHUNK_BITS)
    )
    lead_second = coalesce(
        lead(second, row_offset).over(window), shiftleft(chunk + 1, _CHUNK_BITS)
    )
    return (
        answers.withColumn("chunk", shiftright(second, _CHUNK_BITS))
        .withColumn("distance", least(second - lag_second, lead_second - second))
        .filter(col("distance") <= row_offset * max(max_gap, 0))
        .select(answers.columns)
    )


def _assign_run_ids(answers: DataFrame, max_gap: int) -> DataFrame:
    """Add a ``run`` ID, the run's first epoch second. Time chunks limit skew from busy accounts."""
    second = col("second")
    chunk = shiftright("second", _CHUNK_BITS)
    with_prev_second = max_before(
        answers, LEARNER_POINT_KEY, ["second"], chunk, "second"
    )
    continues_run = coalesce(second - col("second_before") <= max_gap, lit(False))
    boundary_cols = continues_run.alias("follows"), when(~continues_run, second).alias(
        "run"
    )
    with_boundaries = materialised(
        with_prev_second.select(*answers.columns, *boundary_cols)
    )
    # Among answers in the same second, the one that starts the run must sort first.
    with_prev_run = max_before(
        with_boundaries, LEARNER_POINT_KEY, ["second", "follows"], chunk, "run"
    )
    return with_prev_run.select(
        *answers.columns, coalesce("run", "run_before").alias("run")
    )
