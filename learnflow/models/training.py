"""Shared helpers for model jobs: time-based splits, model persistence and quality metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    shiftright,
    try_divide,
    when,
)

from learnflow.functions.rates import logistic, or_zero
from learnflow.functions.times import timestamp_literal
from learnflow.operators.reuse import cached
from learnflow.operators.running import sum_before
from learnflow.storage.store import Snapshot, Table, Transaction

COEFFICIENTS = Table("coefficients", "feature string, weight double", ("feature",))
QUALITY = Table("quality", "metric string, value double", ("metric",))

_INTERCEPT = "intercept"
_MAX_LOG_ODDS = 15


def arrived_before(cutoff: str) -> Column:
    """Return a predicate for records that arrived before the ``cutoff`` date or timestamp."""
    return col("arrived_at") < timestamp_literal(cutoff)


def fit_logistic(
    txn: Transaction,
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float,
) -> None:
    """Fit a logistic regression weighted by ``n_examples`` and save its coefficients.

    If there are fewer than two classes, save only an intercept for the smoothed base rate.
    """
    vector = array_to_vector(
        array(*[col(name).cast("double") for name in feature_cols])
    )
    training_cols = (
        vector.alias("features"),
        col(label_col).cast("double").alias("label"),
        "n_examples",
    )
    with cached(examples.select(*training_cols)) as vectors:
        sums = F.sum("n_examples"), F.sum(col("n_examples") * col("label"))
        n_total, n_positive = vectors.agg(*map(or_zero, sums)).first()
        weights = {_INTERCEPT: math.log((n_positive + 1) / (n_total - n_positive + 1))}
        if 0 < n_positive < n_total:
            model = LogisticRegression(weightCol="n_examples", regParam=penalty).fit(
                vectors
            )
            weights = dict(zip(feature_cols, model.coefficients, strict=True))
            weights[_INTERCEPT] = model.intercept
    weight_cols = [lit(float(weight)).alias(name) for name, weight in weights.items()]
    txn.replace(
        COEFFICIENTS,
        _unpivot_row(txn.spark.range(1).select(*weight_cols), COEFFICIENTS),
    )


def predict_probability(model: Snapshot) -> Column:
    """Return the saved model's predicted probability as an expression, strictly between 0 and 1."""
    weights = dict(model.read(COEFFICIENTS).collect())
    intercept = lit(weights.pop(_INTERCEPT))
    log_odds = sum((col(name) * weights[name] for name in sorted(weights)), intercept)
    return logistic(least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS)))


def write_quality_metrics(txn: Transaction, *metric_dfs: DataFrame) -> None:
    """Overwrite the quality table with one metric per column of the given single-row DataFrames."""
    txn.replace(
        QUALITY,
        reduce(DataFrame.union, [_unpivot_row(df, QUALITY) for df in metric_dfs]),
    )


def compute_auc(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with ``auc``, the area under the ROC curve of scores rounded to six decimals."""
    bucket = F.round(col(score_col) * 1_000_000).cast("bigint").alias("level")
    bucket_counts = scored.groupBy(bucket).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    ranked = sum_before(bucket_counts, [], ["level"], shiftright("level", 12), "misses")
    concordant_pairs = col("hits") * (col("misses_before") + col("misses") / 2)
    total_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return ranked.agg(try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"))


def log_loss(probability: Column, label_col: str) -> Column:
    """Return the mean negative log-likelihood of the labels."""
    return avg(-log(when(col(label_col), probability).otherwise(1 - probability)))


def _unpivot_row(df: DataFrame, table: Table) -> DataFrame:
    numeric_df = df.select(*[col(name).cast("double") for name in df.columns])
    return numeric_df.unpivot([], None, *table.schema.names)
