"""Predict whether a learner will answer a question correctly.

A logistic regression uses historical correct rates per learner, point, question and learner-point
pair as features. Each rate is smoothed toward the overall rate, so unseen keys fall back to that
prior.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint

from learnflow.functions.rates import logit, or_zero
from learnflow.models import training
from learnflow.schemas import (
    LEARNER_POINT_KEY,
    LEARNER_POINT_DDL,
    POINT_KEY,
    POSITION_KEY,
    QUESTION_KEY,
)
from learnflow.session import run_concurrently
from learnflow.sources.tables import read_attempts
from learnflow.storage.store import Snapshot, Store, Table, Transaction
from learnflow.storage.workspace import resolve_job_dir, materialised

DEFAULT_CUTOFF = "2024-03-25"
FEATURE_STEP = 0.1

_PRIOR_ATTEMPTS = 10
_COUNTS_DDL = "tried bigint, solved bigint"
_POINT_STATS = Table(
    "point_record", f"courseid bigint, pointid bigint, {_COUNTS_DDL}", POINT_KEY
)

ATTEMPT_STATS_TABLES = (
    _POINT_STATS,
    Table(
        "question_record",
        f"courseid bigint, pointid bigint, questionid string, {_COUNTS_DDL}",
        QUESTION_KEY,
    ),
    Table("learner_record", f"userid bigint, {_COUNTS_DDL}", ("userid",)),
    Table(
        "learner_point_record", f"{LEARNER_POINT_DDL}, {_COUNTS_DDL}", LEARNER_POINT_KEY
    ),
)
PREDICTIONS = Table(
    "predictions",
    "partition_id bigint, msg_offset bigint, userid bigint, is_correct boolean, p_correct double",
    POSITION_KEY,
)


def train(
    txn: Transaction, attempts: DataFrame, feature_step: float = FEATURE_STEP
) -> None:
    """Compute attempt statistics, fit the logistic regression on ``attempts``, and save both.

    All attempts are used, but aggregated into counts per feature combination, with log-odds rounded
    to multiples of ``feature_step``, so the cost per iteration does not grow with the log size.
    """
    n_examples = col("n_examples")
    grouped_attempts = attempts.groupBy("userid", *QUESTION_KEY, "is_correct")
    answer_counts = materialised(grouped_attempts.agg(count("*").alias("n_examples")))

    def write_attempt_stats(table: Table) -> None:
        n_attempts = F.sum(n_examples).alias("tried")
        n_correct = F.sum(n_examples * col("is_correct").cast("int")).alias("solved")
        txn.replace(table, answer_counts.groupBy(*table.key).agg(n_attempts, n_correct))

    run_concurrently(
        txn.spark,
        *[partial(write_attempt_stats, table) for table in ATTEMPT_STATS_TABLES],
    )
    features = [table.name for table in ATTEMPT_STATS_TABLES]
    binned_features = [
        (rint(col(name) / feature_step) * feature_step).alias(name) for name in features
    ]
    examples = (
        _with_features(answer_counts, txn, leave_own_out=True)
        .groupBy("is_correct", *binned_features)
        .agg(F.sum(n_examples).alias("n_examples"))
    )
    training.fit_logistic(txn, examples, features, "is_correct", penalty=1e-3)


def predict(model: Snapshot, attempts: DataFrame) -> DataFrame:
    """Add ``p_correct`` from a saved model, without using the labels in ``attempts``."""
    features_df = _with_features(attempts, model, leave_own_out=False)
    return features_df.withColumn("p_correct", training.predict_probability(model))


def answer_correctness_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    feature_step: float = FEATURE_STEP,
) -> DataFrame:
    """Train on the attempts that arrived before ``cutoff`` and predict all later ones.

    ``p_correct`` helps to pick questions of the right difficulty. Predictions come from the saved
    model; the quality table compares them with a baseline that predicts the overall correct rate.
    """
    attempts = read_attempts(spark, data_dir)
    is_before_cutoff = training.arrived_before(cutoff)
    store = Store(spark, resolve_job_dir(spark, "answer_correctness", output_dir))
    with store.transaction() as txn:
        train(txn, attempts.filter(is_before_cutoff), feature_step)
        txn.replace(PREDICTIONS, predict(txn, attempts.filter(~is_before_cutoff)))
        scored = txn.read(PREDICTIONS)
        losses = scored.agg(
            training.log_loss(col("p_correct"), "is_correct").alias("log_loss"),
            training.log_loss(_overall_correct_rate(txn), "is_correct").alias(
                "baseline_log_loss"
            ),
        )
        auc = training.compute_auc(scored, "p_correct", "is_correct")
        training.write_quality_metrics(txn, losses, auc)
    return store.read(PREDICTIONS)


def _with_features(
    attempts: DataFrame, model: Snapshot, leave_own_out: bool
) -> DataFrame:
    """Add the smoothed correct rates as log-odds features.

    In training, ``leave_own_out`` excludes each attempt's own label to prevent target leakage.
    """
    overall_rate = _overall_correct_rate(model)
    n_attempts = or_zero("tried")
    n_correct = or_zero("solved")
    if leave_own_out:
        n_attempts = n_attempts - 1
        n_correct = n_correct - col("is_correct").cast("int")
    smoothed_rate = (n_correct + _PRIOR_ATTEMPTS * overall_rate) / (
        n_attempts + _PRIOR_ATTEMPTS
    )
    for table in ATTEMPT_STATS_TABLES:
        joined = attempts.join(model.read(table), list(table.key), "left")
        attempts = joined.withColumn(table.name, logit(smoothed_rate)).drop(
            "tried", "solved"
        )
    return attempts


def _overall_correct_rate(model: Snapshot) -> Column:
    rate = (or_zero(F.sum("solved")) + 1) / (or_zero(F.sum("tried")) + 2)
    return lit(model.read(_POINT_STATS).agg(rate).first()[0])
