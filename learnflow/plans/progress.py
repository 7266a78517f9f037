"""Learner and teacher reports built on the mastery metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from learnflow.functions.addresses import UNKNOWN_PLACE
from learnflow.operators import geo, parsing
from learnflow.operators.mastery import QUESTIONS_PER_POINT, compute_mastery_metrics
from learnflow.operators.quantiles import interpolated_quantile
from learnflow.operators.ranking import first_per_group, top_per_group
from learnflow.operators.running import sum_before
from learnflow.schemas import POINT_KEY
from learnflow.sources.tables import read_attempts, read_located_views


def course_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mastery to one row per learner and course for the progress page.

    Only attempted knowledge points are included. A point is completed once the learner has
    attempted the required number of distinct questions.
    """
    return _course_totals(spark, data_dir).select(
        "userid",
        "courseid",
        "n_points",
        "n_completed",
        "qz_sum",
        "qz_istrue",
        (col("qz_istrue") / col("qz_sum")).alias("correct_rate"),
        (col("score") / col("n_points")).alias("mean_mastery"),
    )


def course_leaderboard(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` learners in each course, ranked by score.

    ``score`` is the sum of the learner's mastery rates in the course. Ties are broken by ascending
    ``userid``.
    """
    order_by = [_round_for_ranking("score").desc(), "userid"]
    leaders = top_per_group(
        _course_totals(spark, data_dir), ["courseid"], order_by, top_n
    )
    return leaders.select("courseid", "place", "userid", "n_points", "score")


def weakest_points(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each learner's ``top_n`` attempted points with the lowest mastery, for revision.

    Points are ranked across all courses. Ties are broken by ascending course ID, then point ID.
    """
    metrics = compute_mastery_metrics(read_attempts(spark, data_dir))
    weakest = top_per_group(
        metrics, ["userid"], [_round_for_ranking("mastery_rate"), *POINT_KEY], top_n
    )
    return weakest.select("userid", "place", *POINT_KEY, "qz_sum", "mastery_rate")


def point_mastery_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of learner mastery rates for each knowledge point.

    Returns one row per point, with the mean and the exact, interpolated quartiles.
    """
    rate = col("mastery_rate")
    counts = (
        compute_mastery_metrics(read_attempts(spark, data_dir))
        .groupBy(*POINT_KEY, rate)
        .agg(count("*").alias("n"), _count_completed())
    )
    cumulative_counts = sum_before(
        counts, POINT_KEY, ["mastery_rate"], floor(rate * 64), "n"
    )
    return cumulative_counts.groupBy(*POINT_KEY).agg(
        F.sum("n").alias("n_learners"),
        F.sum("n_completed").alias("n_completed"),
        (F.sum(rate * col("n")) / F.sum("n")).alias("mean_mastery"),
        *[
            interpolated_quantile("mastery_rate", q / 100).alias(f"p{q}")
            for q in (25, 50, 75)
        ],
    )


def mastery_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mastery by course and learner home province.

    The home province is the known province with the most page views for that learner, or ``'0'``
    if there is none.
    """
    views = parsing.filter_signed_in(read_located_views(spark, data_dir, ["uid"]))
    view_counts = (
        views.filter(col("province") != UNKNOWN_PLACE)
        .groupBy("userid", "province")
        .agg(count("*").alias("num"))
    )
    home_provinces = first_per_group(view_counts, ["userid"], geo.busiest_first()).drop(
        "num"
    )
    return (
        _course_totals(spark, data_dir)
        .join(home_provinces, "userid", "left")
        .fillna({"province": UNKNOWN_PLACE})
        .groupBy("province", "courseid")
        .agg(
            count("*").alias("n_learners"),
            F.sum("qz_sum").alias("qz_sum"),
            (F.sum("qz_istrue") / F.sum("qz_sum")).alias("correct_rate"),
            (F.sum("score") / F.sum("n_points")).alias("mean_mastery"),
        )
    )


def _course_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = compute_mastery_metrics(read_attempts(spark, data_dir))
    return metrics.groupBy("userid", "courseid").agg(
        count("*").alias("n_points"),
        _count_completed(),
        F.sum("qz_sum").alias("qz_sum"),
        F.sum("qz_istrue").alias("qz_istrue"),
        F.sum("mastery_rate").alias("score"),
    )


def _count_completed() -> Column:
    return count_if(col("qz_count") >= QUESTIONS_PER_POINT).alias("n_completed")


def _round_for_ranking(col_name: str) -> Column:
    """Round a column so that floating-point error does not break ties between equal values."""
    return F.round(col_name, 9)
