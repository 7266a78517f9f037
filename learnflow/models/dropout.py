"""Predict which learners will attempt no exercises in the next two weeks.

Training features are computed as of two weeks before the cutoff, and labels come from activity in
those two weeks. Data on or after the cutoff is excluded from training.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from learnflow.functions.rates import or_zero
from learnflow.functions.times import date_from_timestamp
from learnflow.models import training
from learnflow.operators import parsing
from learnflow.operators.reuse import cached
from learnflow.sources.tables import read_attempts, read_views
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import resolve_job_dir

DEFAULT_CUTOFF = "2024-03-18"
HORIZON_DAYS = 14

RISKS = Table(
    "risks",
    "userid bigint, n_attempts bigint, dropped boolean, risk double",
    ("userid",),
)

_FEATURES = (
    "idle_days",
    "unseen_days",
    "recent_practice",
    "recent_browsing",
    "correct_rate",
)


def dropout_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score each learner's risk of attempting no exercises for two weeks, so tutors can intervene.

    Returns one row per learner who practised before the ``cutoff`` date, with the observed label
    ``dropped``. Risk scores come from the saved model, and evaluation metrics go to the quality table.
    """
    cutoff_date = date.fromisoformat(cutoff)
    store = Store(spark, resolve_job_dir(spark, "dropout_risk", output_dir))
    with cached(
        _read_daily_activity(spark, data_dir)
    ) as daily_activity, store.transaction() as txn:
        history = daily_activity.filter(col("dt") < cutoff_date)
        learners = _build_examples_as_of(
            history, cutoff_date - timedelta(days=HORIZON_DAYS)
        )
        examples = learners.withColumn("n_examples", lit(1))
        training.fit_logistic(txn, examples, _FEATURES, "dropped", penalty=0.01)

        # Round off floating-point noise caused by non-deterministic summation order.
        risk = F.round(training.predict_probability(txn), 8)
        txn.replace(
            RISKS,
            _build_examples_as_of(daily_activity, cutoff_date).withColumn("risk", risk),
        )
        scored = txn.read(RISKS)
        metrics = scored.agg(
            training.log_loss(col("risk"), "dropped").alias("log_loss"),
            avg("risk").alias("mean_risk"),
            avg(col("dropped").cast("int")).alias("dropped_share"),
        )
        auc = training.compute_auc(scored, "risk", "dropped")
        training.write_quality_metrics(txn, metrics, auc)
    return store.read(RISKS)


def _read_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = read_attempts(spark, data_dir).select(
        "userid", "arrived_at", "is_correct"
    )
    views = parsing.filter_signed_in(read_views(spark, data_dir, ["uid"])).select(
        "userid", "arrived_at"
    )
    return (
        attempts.unionByName(views, allowMissingColumns=True)
        .groupBy("userid", date_from_timestamp("arrived_at").alias("dt"))
        .agg(
            count("is_correct").alias("attempts"),
            count_if("is_correct").alias("correct"),
            count_if(isnull("is_correct")).alias("views"),
        )
    )


def _build_examples_as_of(daily_activity: DataFrame, as_of_date: date) -> DataFrame:
    """Build one example per learner who practised before ``as_of_date``.

    Features use only earlier activity; the ``dropped`` label covers the horizon starting that day.
    """
    age_days = datediff(lit(as_of_date), "dt")
    has_attempts = col("attempts") > 0
    has_views = col("views") > 0

    def mask_future(value: Column) -> Column:
        return when(age_days > 0, value)

    def compute_decayed_activity(is_active: Column) -> Column:
        return log1p(
            or_zero(F.sum(mask_future(when(is_active, exp(-age_days / HORIZON_DAYS)))))
        )

    n_attempts = F.sum(mask_future(col("attempts")))
    learners = daily_activity.groupBy("userid").agg(
        n_attempts.alias("n_attempts"),
        (~bool_or(has_attempts & age_days.between(1 - HORIZON_DAYS, 0))).alias(
            "dropped"
        ),
        log(F.min(mask_future(when(has_attempts, age_days)))).alias("idle_days"),
        log(F.min(mask_future(age_days))).alias("unseen_days"),
        compute_decayed_activity(has_attempts).alias("recent_practice"),
        compute_decayed_activity(has_views).alias("recent_browsing"),
        ((F.sum(mask_future(col("correct"))) + 1) / (n_attempts + 2)).alias(
            "correct_rate"
        ),
    )
    return learners.filter(col("n_attempts") > 0)
