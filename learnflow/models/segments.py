"""Learner segmentation by practice volume, regularity and skill."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from learnflow.functions.times import date_from_timestamp
from learnflow.sources.tables import read_attempts
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir, materialised

SEGMENT_COUNT = 5

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2)
_FEATURES = ("volume", "regularity", "skill")

MEMBERS = Table(
    "members",
    "userid bigint, n_attempts bigint, n_days bigint, correct_rate double, segment int",
    ("userid",),
)
SEGMENTS = Table(
    "segments",
    "segment int, n_learners bigint, volume double, regularity double, skill double",
    ("segment",),
)


def learner_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each learner to one of five segments so similar learners can be targeted together.

    The features are log attempts, log active days and correct rate, all standardised. The
    ``segments`` table stores each segment's size and feature means. Segment labels are unordered.
    """
    learners = materialised(
        read_attempts(spark, data_dir)
        .groupBy("userid")
        .agg(
            count("*").alias("n_attempts"),
            count_distinct(date_from_timestamp("arrived_at")).alias("n_days"),
            (count_if("is_correct") / count("*")).alias("correct_rate"),
        )
    )
    features = (log("n_attempts"), log("n_days"), col("correct_rate"))
    members = _assign_clusters(
        _standardise_features(learners, dict(zip(_FEATURES, features, strict=True)))
    )
    segments = members.groupBy("segment").agg(
        count("*").alias("n_learners"), *[avg(name).alias(name) for name in _FEATURES]
    )
    store = Store(spark, resolve_job_dir(spark, "learner_segments", output))
    with store.transaction() as txn:
        txn.replace(MEMBERS, members)
        txn.replace(SEGMENTS, segments)
    return store.read(MEMBERS)


def _standardise_features(
    learners: DataFrame, features: dict[str, Column]
) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Constant features become 0."""
    moments = learners.agg(
        *[
            struct(avg(feature), stddev_pop(feature)).alias(name)
            for name, feature in features.items()
        ]
    ).first()

    def standardise(feature: Column, mean: float, stddev: float) -> Column:
        return (feature - mean) / stddev if (stddev or 0) > 1e-12 else lit(0.0)

    return learners.withColumns(
        {name: standardise(features[name], *moments[name]) for name in features}
    )


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    features = array(*_FEATURES)
    distinct_sample = sorted(
        row[0] for row in profiles.select(features).distinct().take(SEGMENT_COUNT + 1)
    )
    if len(distinct_sample) <= SEGMENT_COUNT:
        centroids = lit(distinct_sample).cast("array<array<double>>")
        return profiles.withColumn("segment", array_position(centroids, features) - 1)
    vectors = profiles.withColumn("features", array_to_vector(features))
    kmeans = KMeans(k=SEGMENT_COUNT, predictionCol="segment", maxIter=100, tol=0.01)
    models = [kmeans.setSeed(seed).fit(vectors) for seed in _SEEDS]
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
