"""Mastery metrics per learner and knowledge point, computed in full or incrementally.

``qz_sum`` counts attempts, ``qz_istrue`` correct attempts and ``qz_count`` distinct questions
attempted. Mastery is the fraction of the point's questions attempted, times the correct rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from learnflow.functions.rates import or_zero
from learnflow.schemas import LEARNER_POINT_KEY

QUESTIONS_PER_POINT = 30
METRIC_COLUMNS = ("qz_sum", "qz_count", "qz_istrue", "correct_rate", "mastery_rate")

_RATE_TOLERANCE = 1e-9


def mastery_rates(questions_per_point: int = QUESTIONS_PER_POINT) -> dict[str, Column]:
    """Derive ``correct_rate`` and ``mastery_rate`` from the counts; mastery is not capped at 1."""
    correct_rate = try_divide("qz_istrue", "qz_sum")
    completion_rate = col("qz_count") / questions_per_point
    return {
        "correct_rate": correct_rate,
        "mastery_rate": completion_rate * correct_rate,
    }


def has_invalid_rates() -> Column:
    """Flag stored rows that have no attempts or a rate inconsistent with their counts."""
    errors = [F.abs(col(name) - expected) for name, expected in mastery_rates().items()]
    return (col("qz_sum") <= 0) | (greatest(*errors) > _RATE_TOLERANCE)


def compute_mastery_metrics(
    attempts: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT
) -> DataFrame:
    """Compute the mastery metrics and earliest ``createtime`` per learner and point.

    Pre-aggregating by question spreads a hot key across tasks and avoids collecting question ids.
    """
    question_totals = attempts.groupBy(*LEARNER_POINT_KEY, "questionid").agg(
        *_attempt_aggregates()
    )
    point_totals = question_totals.groupBy(*LEARNER_POINT_KEY).agg(
        F.sum("qz_sum").alias("qz_sum"),
        count("*").alias("qz_count"),
        F.sum("qz_istrue").alias("qz_istrue"),
        F.min("createtime").alias("createtime"),
    )
    metrics = point_totals.withColumns(mastery_rates(questions_per_point))
    return metrics.select(*LEARNER_POINT_KEY, *METRIC_COLUMNS, "createtime")


def batch_totals(attempts: DataFrame) -> DataFrame:
    """Aggregate a batch per learner and point, collecting its distinct ``questions``.

    The history table stores this set in one row. It is deduplicated before the shuffle, so its
    size depends on the number of questions in a point rather than the number of attempts.
    """
    questions = collect_set("questionid").alias("questions")
    return attempts.groupBy(*LEARNER_POINT_KEY).agg(*_attempt_aggregates(), questions)


def parse_question_ids(question_ids: Column) -> Column:
    """Split a comma-separated list into distinct ids; an empty string counts as an id."""
    return array_distinct(split(question_ids, ","))


def stored_question_ids() -> Column:
    """Return the distinct question ids of a history row."""
    return coalesce("exact_ids", parse_question_ids(col("questionids")))


def with_history(totals: DataFrame, history: DataFrame) -> DataFrame:
    """Merge previously attempted questions into the batch's ``questions`` and sort them.

    ``known_since`` is the ``createtime`` of the key's history row, or null for a new key.
    """
    stored = history.select(
        *LEARNER_POINT_KEY,
        stored_question_ids().alias("earlier"),
        col("createtime").alias("known_since"),
    )
    questions = sort_array(array_union("questions", coalesce("earlier", array())))
    joined = totals.join(stored, list(LEARNER_POINT_KEY), "left")
    return joined.withColumn("questions", questions).drop("earlier")


def build_history_rows(merged: DataFrame, now: str) -> DataFrame:
    """Build updated history rows from ``merged``, the output of ``with_history``.

    An id containing a comma would be split on the next read, so lists with such ids are also
    stored as an array in ``exact_ids``.
    """
    is_new = col("known_since").isNull()
    return merged.select(
        *LEARNER_POINT_KEY,
        array_join("questions", ",").alias("questionids"),
        coalesce("known_since", "createtime").alias("createtime"),
        when(is_new, col("createtime")).otherwise(now).alias("updatetime"),
        when(array_join("questions", "").contains(","), col("questions")).alias(
            "exact_ids"
        ),
    )


def build_detail_rows(
    merged: DataFrame,
    detail: DataFrame,
    now: str,
    questions_per_point: int = QUESTIONS_PER_POINT,
) -> DataFrame:
    """Build updated detail rows from ``merged``, preserving any stored ``createtime``."""
    stored = detail.select(
        *LEARNER_POINT_KEY, struct("qz_sum", "qz_istrue", "createtime").alias("stored")
    )
    counts = merged.join(stored, list(LEARNER_POINT_KEY), "left").select(
        *LEARNER_POINT_KEY,
        (col("qz_sum") + or_zero("stored.qz_sum")).alias("qz_sum"),
        size("questions").cast("bigint").alias("qz_count"),
        (col("qz_istrue") + or_zero("stored.qz_istrue")).alias("qz_istrue"),
        coalesce("stored.createtime", "createtime").alias("createtime"),
        lit(now).alias("updatetime"),
    )
    return counts.withColumns(mastery_rates(questions_per_point))


def _attempt_aggregates() -> list[Column]:
    return [
        count("*").alias("qz_sum"),
        count_if("is_correct").alias("qz_istrue"),
        F.min("createtime").alias("createtime"),
    ]
