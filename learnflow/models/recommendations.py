"""Recommendations for the knowledge points a learner should attempt next.

The model learns transition probabilities between points within a course. Candidates are scored by
a recency-weighted sum of the transition probabilities from the learner's attempted points.
Candidates with no such transition rank lower, ordered by popularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    rank,
    sequence,
    when,
)

from learnflow.models import training
from learnflow.operators.joins import skew_join, union_with_label
from learnflow.operators.ranking import top_per_group
from learnflow.operators.reuse import cached
from learnflow.operators.running import sum_before
from learnflow.schemas import LEARNER_POINT_KEY, POINT_KEY
from learnflow.sources.tables import read_attempts
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir, materialised

DEFAULT_CUTOFF = "2024-03-18"
TOP_K = 5

# A point's weight decays by this factor for each point the learner attempted more recently.
_DECAY_FACTOR = 0.7

RECOMMENDATIONS = Table(
    "recommendations",
    "userid bigint, place int, courseid bigint, pointid bigint, score double",
    ("userid", "place"),
)


def point_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on attempts before ``cutoff`` and write the top five unattempted points per learner.

    The quality table counts the learners who later attempted a recommended point, for both the
    model and a popularity baseline.
    """
    train_timestamp = when(training.arrived_before(cutoff), col("arrived_at"))
    pairs = materialised(
        read_attempts(spark, data_dir)
        .groupBy(*LEARNER_POINT_KEY)
        .agg(
            F.min(train_timestamp).alias("first_at"),
            F.max(train_timestamp).alias("last_at"),
        )
    )
    attempted = pairs.filter(isnotnull("first_at"))
    holdout = pairs.filter(isnull("first_at"))
    store = Store(spark, resolve_job_dir(spark, "point_recommendations", output))
    with cached(
        recommend_by_popularity(attempted)
    ) as popular, store.transaction() as txn:
        scores = _score_successors(attempted).unionByName(popular.drop("place"))
        max_scores = scores.groupBy(*LEARNER_POINT_KEY).agg(
            F.max("score").alias("score")
        )
        txn.replace(RECOMMENDATIONS, _top_k_per_learner(max_scores))

        rankings = {"hits": txn.read(RECOMMENDATIONS), "baseline_hits": popular}
        hits = union_with_label("list", rankings).join(
            holdout, list(LEARNER_POINT_KEY), "left_semi"
        )
        hit_counts = [
            count_distinct(when(col("list") == name, col("userid"))).alias(name)
            for name in rankings
        ]
        training.write_quality_metrics(txn, hits.agg(*hit_counts))
    return store.read(RECOMMENDATIONS)


def recommend_by_popularity(attempted: DataFrame) -> DataFrame:
    """Return each learner's most popular unattempted points, scored by negated overall rank.

    Popularity is the number of learners. A learner with k attempted points needs only the top
    k + 5 as candidates, which avoids a cross join of learners and points.
    """
    points = attempted.groupBy(*POINT_KEY).agg(
        (-count("*")).alias("fewest"), lit(1).alias("points")
    )
    ranked = sum_before(points, [], POINT_KEY, col("fewest"), "points")
    ranks = sequence(lit(0), count("*") + TOP_K - 1)
    candidates = (
        attempted.groupBy("userid")
        .agg(ranks.alias("ranks"))
        .select("userid", explode("ranks").alias("points_before"))
        .join(ranked, "points_before")
        .select(*LEARNER_POINT_KEY, (-1.0 - col("points_before")).alias("score"))
    )
    return _top_k_per_learner(_exclude_attempted(candidates, attempted))


def _score_successors(attempted: DataFrame) -> DataFrame:
    course_window = Window.partitionBy("userid", "courseid").orderBy(
        "first_at", "pointid"
    )
    total_transitions = F.sum("count").over(Window.partitionBy(*POINT_KEY))
    successors = (
        attempted.select(
            *POINT_KEY, lead("pointid").over(course_window).alias("successor")
        )
        .dropna()
        .groupBy(*POINT_KEY, "successor")
        .count()
        .withColumn("chance", col("count") / (total_transitions + 1))
    )
    recency_rank = (
        rank().over(Window.partitionBy("userid").orderBy(desc("last_at"))) - 1
    )
    weighted_points = attempted.withColumn(
        "weight", F.pow(lit(_DECAY_FACTOR), recency_rank)
    )
    scores = (
        skew_join(weighted_points, successors, POINT_KEY, "inner")
        .groupBy("userid", "courseid", col("successor").alias("pointid"))
        .agg(F.round(F.sum(col("weight") * col("chance")), 12).alias("score"))
    )
    return _exclude_attempted(scores, attempted)


def _exclude_attempted(candidates: DataFrame, attempted: DataFrame) -> DataFrame:
    return candidates.join(attempted, list(LEARNER_POINT_KEY), "left_anti")


def _top_k_per_learner(scores: DataFrame) -> DataFrame:
    return top_per_group(scores, ["userid"], [desc("score"), *POINT_KEY], TOP_K)
