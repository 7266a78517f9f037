"""Bayesian knowledge tracing (Corbett and Anderson, 1994), fitted per course.

A learner has mastered a point initially with probability ``p_initial``, or masters it after any
answer with probability ``p_learn``, and never forgets it. Before mastery, an answer is correct with
probability ``p_guess``; after mastery, it is incorrect with probability ``p_slip``.

Each answer sequence therefore has one latent variable: the number of answers before mastery. Each
possible *split* is a row whose likelihood depends on only four counts. Expectation-maximisation
reduces to aggregation over those rows, so no task has to iterate over a whole sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from learnflow.operators import parsing
from learnflow.operators.joins import dimension_join
from learnflow.operators.ranking import top_per_group
from learnflow.operators.sequences import answer_sequences
from learnflow.schemas import LEARNER_POINT_KEY, LEARNER_POINT_DDL
from learnflow.sources.tables import read_attempts
from learnflow.storage.store import Store, Table
from learnflow.storage.workspace import (
    resolve_job_dir,
    materialised,
    materialise_with_metrics,
    release,
)

# Initial parameter values, and the shrinkage target for courses with few answers.
PRIOR = {"p_initial": 0.4, "p_learn": 0.05, "p_guess": 0.3, "p_slip": 0.2}
PRIOR_WEIGHT = 10
# Cap guess and slip so that mastery always makes a correct answer more likely.
MAX_GUESS_OR_SLIP = 0.49

MAX_ITERATIONS = 500
MIN_GAIN_PER_ANSWER = 1e-4

COURSE_PARAMETERS = Table(
    "course_parameters",
    "courseid bigint, p_initial double, p_learn double, p_guess double, p_slip double, "
    "n_attempts bigint, log_likelihood double",
    ("courseid",),
)
KNOWLEDGE = Table(
    "knowledge",
    f"{LEARNER_POINT_DDL}, n_attempts bigint, n_correct bigint, "
    "p_known double, p_next_correct double",
    LEARNER_POINT_KEY,
)

_BAND_WIDTH = 512
_SEQUENCE_COLUMNS = (*LEARNER_POINT_KEY, "n_attempts", "n_correct")
_EXPECTATION_COLUMNS = ("knew_at_start", "learned", "unknowing", "guessed")


def knowledge_tracing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the probabilities of mastery and of a correct next answer per learner and point."""
    splits = materialised(
        enumerate_splits(parsing.filter_timed(read_attempts(spark, data_dir)))
    )
    store = Store(spark, resolve_job_dir(spark, "knowledge_tracing", output))
    with store.transaction() as txn:
        txn.replace(COURSE_PARAMETERS, fit_parameters(splits))
        txn.replace(KNOWLEDGE, trace_knowledge(splits, txn.read(COURSE_PARAMETERS)))
    return store.read(KNOWLEDGE)


def enumerate_splits(timed_attempts: DataFrame) -> DataFrame:
    """Return one row per split: ``unknowing`` pre-mastery answers, ``guessed`` of them correct."""
    prefix_split = struct(
        col("answers_before").alias("unknowing"), col("correct_before").alias("guessed")
    )
    unmastered_split = struct(
        col("n_attempts").alias("unknowing"), col("n_correct").alias("guessed")
    )
    row_splits = when(col("answers_before") == 0, array(prefix_split, unmastered_split))
    return (
        answer_sequences(timed_attempts)
        .withColumnsRenamed(
            {"answers_total": "n_attempts", "correct_total": "n_correct"}
        )
        .select(*_SEQUENCE_COLUMNS, inline(row_splits.otherwise(array(prefix_split))))
    )


def fit_parameters(splits: DataFrame) -> DataFrame:
    """Fit each course's parameters by expectation-maximisation until the likelihood converges.

    Raises:
        ArithmeticError: If the likelihood has not converged after ``MAX_ITERATIONS``.
    """
    initial_values = {name: lit(value) for name, value in PRIOR.items()}
    parameters = materialised(
        splits.select("courseid").distinct().withColumns(initial_values)
    )
    prev_log_likelihood = float("-inf")
    for _ in range(MAX_ITERATIONS):
        prev_parameters = parameters
        updated = _maximisation_step(_expectation_step(splits, parameters))
        parameters, (log_likelihood,) = materialise_with_metrics(
            updated, "sum(log_likelihood) / sum(n_attempts)"
        )
        release(prev_parameters)
        if (
            log_likelihood is None
            or log_likelihood - prev_log_likelihood < MIN_GAIN_PER_ANSWER
        ):
            return parameters
        prev_log_likelihood = log_likelihood
    raise ArithmeticError(
        f"the likelihood still rises after {MAX_ITERATIONS} iterations"
    )


def trace_knowledge(splits: DataFrame, parameters: DataFrame) -> DataFrame:
    """Compute ``p_known`` and ``p_next_correct`` after the last answer of each sequence."""
    posterior = col("knew_at_start") + col("learned")
    p_known = least(posterior + (1 - posterior) * col("p_learn"), lit(1.0))
    p_next_correct = p_known * (1 - col("p_slip")) + (1 - p_known) * col("p_guess")
    return (
        _expectation_step(splits, parameters)
        .join(parameters.select("courseid", *PRIOR), "courseid")
        .select(
            *_SEQUENCE_COLUMNS,
            p_known.alias("p_known"),
            p_next_correct.alias("p_next_correct"),
        )
    )


def _expectation_step(splits: DataFrame, parameters: DataFrame) -> DataFrame:
    """Compute each sequence's log-likelihood and the posterior mean of each split statistic.

    The likelihoods of a long sequence underflow a double, so they are summed within bands of
    log-likelihood, relative to the band's ``floor``. Only a sequence's top two bands are kept, as
    lower bands contribute less than the rounding error of the sum.
    """
    log_likelihood = col("log_likelihood")
    floor = col("floor")
    weight = col("weight")
    bands = (
        _with_log_likelihood(splits, parameters)
        .withColumn("floor", F.floor(log_likelihood / _BAND_WIDTH) * _BAND_WIDTH)
        .withColumn("weight", exp(log_likelihood - floor))
        .groupBy(*_SEQUENCE_COLUMNS, "floor")
        .agg(
            F.sum(weight).alias("weight"),
            *[F.sum(weight * col(name)).alias(name) for name in _EXPECTATION_COLUMNS],
        )
    )
    top_bands = top_per_group(bands, _SEQUENCE_COLUMNS, [floor.desc()], 2)
    scale = exp(floor - F.max(floor).over(Window.partitionBy(*_SEQUENCE_COLUMNS)))

    def scaled_sum(name: str) -> Column:
        return F.sum(col("scale") * col(name))

    return (
        top_bands.withColumn("scale", scale)
        .groupBy(*_SEQUENCE_COLUMNS)
        .agg(
            (F.max(floor) + log(scaled_sum("weight"))).alias("log_likelihood"),
            *[
                (scaled_sum(name) / scaled_sum("weight")).alias(name)
                for name in _EXPECTATION_COLUMNS
            ],
        )
    )


def _with_log_likelihood(splits: DataFrame, parameters: DataFrame) -> DataFrame:
    course_log_probs = parameters.select(
        "courseid",
        *[log(name).alias(f"{name}_hit") for name in PRIOR],
        *[log1p(-col(name)).alias(f"{name}_miss") for name in PRIOR],
    )
    n_pre_mastery = col("unknowing")
    flagged_splits = splits.withColumns(
        {
            "knew_at_start": (n_pre_mastery == 0).cast("int"),
            "learned": ((n_pre_mastery > 0) & (n_pre_mastery < col("n_attempts"))).cast(
                "int"
            ),
        }
    )
    log_likelihood = sum(
        successes * col(f"{name}_hit") + (trials - successes) * col(f"{name}_miss")
        for name, (successes, trials) in _successes_and_trials().items()
    )
    joined = dimension_join(flagged_splits, course_log_probs, ["courseid"])
    return joined.withColumn("log_likelihood", log_likelihood)


def _maximisation_step(sequences: DataFrame) -> DataFrame:
    def estimate(name: str, successes: Column, trials: Column) -> Column:
        rate = (F.sum(successes) + PRIOR_WEIGHT * PRIOR[name]) / (
            F.sum(trials) + PRIOR_WEIGHT
        )
        limit = MAX_GUESS_OR_SLIP if name in ("p_guess", "p_slip") else 1.0
        return least(rate, lit(limit)).alias(name)

    return sequences.groupBy("courseid").agg(
        *[estimate(name, *counts) for name, counts in _successes_and_trials().items()],
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("log_likelihood").alias("log_likelihood"),
    )


def _successes_and_trials() -> dict[str, tuple[Column, Column]]:
    """Return expressions for each parameter's Bernoulli success and trial counts in a split."""
    initially_mastered, learned, n_pre_mastery, n_guessed = (
        col(name) for name in _EXPECTATION_COLUMNS
    )
    never_mastered = 1 - initially_mastered - learned
    n_post_mastery = col("n_attempts") - n_pre_mastery
    return {
        "p_initial": (initially_mastered, lit(1)),
        "p_learn": (learned, n_pre_mastery - never_mastered),
        "p_guess": (n_guessed, n_pre_mastery),
        "p_slip": (n_post_mastery - (col("n_correct") - n_guessed), n_post_mastery),
    }
