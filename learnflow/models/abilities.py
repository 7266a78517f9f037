"""Estimate learner ability and question difficulty using a Rasch model with a standard normal prior.

A learner of ability ``a`` solves a question of difficulty ``b`` with probability
``logistic(a - b)``. Given the difficulties, each ability depends only on that learner's results.
Difficulties are therefore *global* parameters (``is_searched``) fitted by the outer optimiser.
Abilities are *local* parameters, refitted per block of learners on every pass and warm-started from
the previous one. Results stay partitioned by block; only parameter values are shuffled.

A learner with too many distinct questions for one block is salted across all blocks. That ability
becomes a global parameter, optimised like a difficulty from the blocks' partial sums.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from learnflow.operators.joins import union_with_label
from learnflow.operators.minimise import OBJECTIVE_COLUMNS, minimise
from learnflow.operators.reuse import cached
from learnflow.schemas import QUESTION_KEY
from learnflow.session import pickle_module_by_value
from learnflow.sources.tables import read_attempts
from learnflow.storage.workspace import materialised, materialise_with_metrics, release

# With the prior, the gradient's max norm bounds each parameter's distance from its optimum.
TOLERANCE = 1e-6
RESULTS_PER_BLOCK = 100_000

_MAX_NEWTON_STEPS = 200
_COUNT_COLUMNS = ("n_attempts", "n_correct")
_KINDS = ("learner", "question")

pickle_module_by_value(__name__)


def ability_difficulty_fit(
    spark: SparkSession, data_dir: str, results_per_block: int = RESULTS_PER_BLOCK
) -> DataFrame:
    """Rate learners and questions on one scale, making results comparable across difficulties.

    Returns one row per ``kind`` and ``item`` (a userid, or a question's ids joined by colons).
    ``strength`` is exp(ability) or exp(difficulty), so higher means more able or harder. The prior
    keeps it finite when answers are all right or all wrong. The job fails if the fit does not converge.
    """
    learner = col("userid").cast("string")
    question = concat_ws(":", *QUESTION_KEY)
    results, (n_results,) = materialise_with_metrics(
        read_attempts(spark, data_dir)
        .groupBy(learner.alias("learner"), question.alias("question"))
        .agg(count("*").alias("n_attempts"), count_if("is_correct").alias("n_correct")),
        "count(*)",
    )
    is_global = (col("kind") == "question") | (count("*") > results_per_block)
    items = materialised(
        union_with_label(
            "kind", {kind: results.withColumn("item", col(kind)) for kind in _KINDS}
        )
        .groupBy("kind", "item")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            is_global.alias("is_searched"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    for kind in _KINDS:
        node_struct = struct("node", "is_searched").alias("end")
        node_lookup = items.filter(col("kind") == kind).select(
            col("item").alias(kind), node_struct
        )
        results = (
            results.join(node_lookup, kind).drop(kind).withColumnRenamed("end", kind)
        )

    blocks = _ResultBlocks(results, math.ceil(n_results / results_per_block) or 1)
    with cached(blocks.results):
        initial_params = items.filter("is_searched").selectExpr("node", "0D AS value")
        fitted_params = minimise(initial_params, blocks.evaluate, TOLERANCE).union(
            blocks.abilities()
        )
    strength = exp("value").alias("strength")
    return items.join(fitted_params, "node").select(
        "kind", "item", *_COUNT_COLUMNS, strength
    )


class _ResultBlocks:
    """Results partitioned into blocks, with the latest parameter value of each node in a block."""

    def __init__(self, results: DataFrame, n_blocks: int) -> None:
        self._tasks = min(
            n_blocks, results.sparkSession.sparkContext.defaultParallelism
        )
        salt = when(col("learner.is_searched"), col("question.node"))
        bucketed = results.withColumn(
            "block", pmod(F.hash("learner.node", salt), lit(n_blocks))
        )
        node_cols = [col(f"{kind}.node").alias(kind) for kind in _KINDS]
        self.results = self._by_block(
            bucketed.select("block", *node_cols, *_COUNT_COLUMNS)
        )
        members = bucketed.select("block", inline(array(*_KINDS))).distinct()
        self._members = materialised(members.withColumn("value", lit(0.0)))

    def evaluate(self, global_params: DataFrame) -> DataFrame:
        """Refit local abilities and sum each global node's objective terms over blocks and prior."""
        members = self._members.join(
            global_params.toDF("node", "tried"), "node", "left"
        ).selectExpr("block", "node", "is_searched", "coalesce(tried, value) AS value")
        cogrouped = self.results.groupBy("block").cogroup(
            self._by_block(members).groupBy("block")
        )
        objective_ddl = ", ".join(f"{name} double" for name in OBJECTIVE_COLUMNS)
        fitted = materialised(
            cogrouped.applyInArrow(
                _fit_block, f"{members.schema.toDDL()}, {objective_ddl}"
            )
        )
        release(self._members)
        self._members = fitted
        prior = global_params.selectExpr(
            "node", "value * value / 2", "value", "1D", "1D"
        )
        contributions = (
            fitted.filter("is_searched").select("node", *OBJECTIVE_COLUMNS).union(prior)
        )
        return contributions.groupBy("node").agg(
            *[F.sum(name).alias(name) for name in OBJECTIVE_COLUMNS]
        )

    def abilities(self) -> DataFrame:
        """Return the local abilities from the most recent evaluation."""
        return self._members.filter("NOT is_searched").select("node", "value")

    def _by_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._tasks, "block").sortWithinPartitions("block")


def _fit_block(results: pa.Table, members: pa.Table) -> pa.Table:
    members = members.sort_by("node")
    fit = _BlockFit(results, members)
    member_columns = {name: members[name] for name in members.column_names}
    return pa.table(member_columns | {"value": fit.values} | fit.figures())


class _BlockFit:
    """Fit one block's local abilities by Newton's method, holding the global parameters fixed."""

    def __init__(self, results: pa.Table, members: pa.Table) -> None:
        nodes = members["node"].to_numpy()
        self._learner, self._question = (
            nodes.searchsorted(results[kind].to_numpy()) for kind in _KINDS
        )
        n_attempts, self._right = (
            results[name].to_numpy().astype(float) for name in _COUNT_COLUMNS
        )
        self._wrong = n_attempts - self._right
        self._is_own = ~members["is_searched"].to_numpy()
        self.values = members["value"].to_numpy().copy()
        update, max_step = 0.0, 2.0
        for _ in range(_MAX_NEWTON_STEPS):
            self._differentiate()
            if abs(self._step).max() < 1e-10:
                return
            # Newton steps can oscillate, so halve the maximum step size on each sign change.
            max_step = np.where(self._step * update < 0, max_step / 2, max_step)
            update = self._step.clip(-max_step, max_step)
            self.values += update
        raise ArithmeticError(f"abilities still move after {_MAX_NEWTON_STEPS} steps")

    def figures(self) -> dict[str, np.ndarray]:
        """Return each global node's objective terms, with the local abilities profiled out."""
        learner = self._learner
        variance = self._variance
        is_local = self._is_own[self._learner]
        prior = is_local * self.values[learner] ** 2 / 2 / np.bincount(learner)[learner]
        log_likelihood = self._right * np.log(self._success) + self._wrong * np.log(
            self._failure
        )
        sensitivity = is_local * variance / self._stiffness[learner]
        contributions = {
            "loss": prior - log_likelihood,
            "gradient": self._surplus - variance * self._step[learner],
            "curvature": variance * (1 - sensitivity),
            "shift_turn": sensitivity,
        }
        objective_terms = {
            name: self._sums(self._question, contributions[name])
            for name in OBJECTIVE_COLUMNS
        }
        objective_terms["gradient"] -= self._sums(learner, self._surplus)
        objective_terms["curvature"] += self._sums(learner, variance)
        return objective_terms

    def _differentiate(self) -> None:
        odds = np.exp(
            (self.values[self._learner] - self.values[self._question]).clip(-700, 700)
        )
        self._success, self._failure = odds / (1 + odds), 1 / (1 + odds)
        self._surplus = self._right * self._failure - self._wrong * self._success
        self._variance = (self._right + self._wrong) * self._success * self._failure
        self._stiffness = 1 + self._sums(self._learner, self._variance)
        gradient = self._sums(self._learner, self._surplus) - self.values
        self._step = self._is_own * gradient / self._stiffness

    def _sums(self, node_indices: np.ndarray, contributions: np.ndarray) -> np.ndarray:
        return np.bincount(node_indices, contributions, len(self.values))
