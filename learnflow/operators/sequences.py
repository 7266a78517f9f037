"""Ordered answer sequences per learner and knowledge point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from learnflow.operators.running import with_balanced_chunks, sum_before
from learnflow.schemas import LEARNER_POINT_KEY, POSITION_KEY

ANSWER_ORDER = ("answered_at", *POSITION_KEY)


def sortable_answer() -> Column:
    """Return a struct of a timed attempt's sort keys and ``is_correct``, for ``min``/``max``."""
    return struct(*ANSWER_ORDER, "is_correct")


def answer_sequences(timed_attempts: DataFrame) -> DataFrame:
    """Add running and total answer counts per learner and point to each attempt.

    ``answers_before`` and ``correct_before`` cover preceding attempts; ``answers_total`` and
    ``correct_total`` cover the whole sequence. Long sequences are split across tasks.
    """
    answers = timed_attempts.select(*LEARNER_POINT_KEY, *ANSWER_ORDER, "is_correct")
    chunked = with_balanced_chunks(
        answers, LEARNER_POINT_KEY, ANSWER_ORDER
    ).withColumns({"answers": lit(1), "correct": col("is_correct").cast("int")})
    counts = sum_before(
        chunked, LEARNER_POINT_KEY, ANSWER_ORDER, col("chunk"), "answers", "correct"
    )
    return counts.drop("chunk", "answers", "correct")
