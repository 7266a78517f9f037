"""Reports based on the order of learners' answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    try_divide,
    when,
)

from learnflow.operators import parsing
from learnflow.operators.joins import skew_join
from learnflow.operators.reuse import shared
from learnflow.operators.sequences import answer_sequences, sortable_answer
from learnflow.schemas import QUESTION_KEY
from learnflow.sources.tables import read_attempts


def question_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute difficulty and discrimination statistics for each question.

    A learner's rest score is their first-attempt correct rate on all other questions. A question
    discriminates well if learners whose first attempt is correct have a higher mean rest score.
    """
    first_try_correct = col("right_at_once")
    attempt_stats = shared(
        parsing.filter_timed(read_attempts(spark, data_dir))
        .groupBy("userid", *QUESTION_KEY)
        .agg(
            count("*").alias("n_attempts"),
            count_if("is_correct").alias("n_correct"),
            F.min(sortable_answer())["is_correct"].alias("right_at_once"),
        )
    )
    learner_totals = attempt_stats.groupBy("userid").agg(
        count("*").alias("tried"), count_if(first_try_correct).alias("solved")
    )
    rest_score = try_divide(
        col("solved") - first_try_correct.cast("int"), col("tried") - 1
    )
    return (
        skew_join(attempt_stats, learner_totals, ["userid"], "inner")
        .groupBy(*QUESTION_KEY)
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            count("*").alias("n_learners"),
            (F.sum("n_correct") / F.sum("n_attempts")).alias("correct_rate"),
            (count_if(first_try_correct) / count("*")).alias("first_try_rate"),
            avg(when(first_try_correct, rest_score)).alias("rest_if_right"),
            avg(when(~first_try_correct, rest_score)).alias("rest_if_wrong"),
        )
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correct rate by course and attempt-number bucket.

    A learner's attempts on a point are numbered by device time and grouped into power-of-two
    buckets: 1, 2-3, 4-7 and so on. ``band_start`` is the bucket's inclusive lower bound.
    """
    attempt_number = col("answers_before") + 1
    exponent = length(F.bin(attempt_number)) - 1
    band_start = call_function("shiftleft", lit(1).cast("bigint"), exponent)
    return (
        answer_sequences(parsing.filter_timed(read_attempts(spark, data_dir)))
        .groupBy("courseid", band_start.alias("band_start"))
        .agg(
            count("*").alias("n_attempts"),
            count_distinct("userid").alias("n_learners"),
            (count_if("is_correct") / count("*")).alias("correct_rate"),
        )
    )


def open_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's questions whose latest answer is incorrect, for revision.

    Answers are ordered by device time, so a late-arriving older answer never overrides a newer one.
    """
    return (
        parsing.filter_timed(read_attempts(spark, data_dir))
        .groupBy("userid", *QUESTION_KEY)
        .agg(
            count("*").alias("n_attempts"),
            count_if(~col("is_correct")).alias("n_wrong"),
            F.max("answered_at").cast("string").alias("last_time"),
            F.max(sortable_answer())["is_correct"].alias("is_settled"),
        )
        .filter(~col("is_settled"))
        .drop("is_settled")
    )
