"""Fixed-point iteration of a linear update over a DataFrame of values."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from learnflow.storage.workspace import materialise_with_metrics, release

MAX_ITERATIONS = 1000

_HISTORY_SIZE = 8


def solve_fixed_point(
    start: DataFrame, step: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Apply ``step`` until no node's ``value`` changes by more than ``tolerance``.

    ``step`` maps ``node`` and ``value`` to the next values and must be linear in the values. The
    tolerance is relative for magnitudes above 1.

    Each iteration continues from the combination of recent results that minimises the residual
    (Anderson acceleration; Walker and Ni, 2011). This reduces thousands of iterations to dozens on
    ill-conditioned problems, and only residual statistics are collected to the driver.

    Raises:
        ArithmeticError: If the values have not converged after ``MAX_ITERATIONS``.
    """
    state = checkpoint = start.select("node", "value")
    history_len = 0
    for _ in range(MAX_ITERATIONS):
        updated = step(state.select("node", "value")).withColumnRenamed(
            "value", "result"
        )
        residuals = updated.join(state, "node").selectExpr(
            "*", "result - value AS change"
        )
        previous, (checkpoint, max_residual, gram) = (
            checkpoint,
            _materialise_with_stats(residuals, history_len),
        )
        release(previous)
        if max_residual <= tolerance:
            return checkpoint.selectExpr("node", "result AS value")
        history_len = min(history_len + 1, _HISTORY_SIZE)
        state = _mix_iterates(checkpoint, _fit_mixing_coefficients(gram), history_len)
    raise ArithmeticError(
        f"values still move by {max_residual} after {MAX_ITERATIONS} iterations"
    )


def _materialise_with_stats(
    state: DataFrame, history_len: int
) -> tuple[DataFrame, float, np.ndarray]:
    """Return the materialised state, its maximum residual and the Gram matrix used for mixing."""
    vectors = ["change", *(f"(change - change_{lag})" for lag in range(history_len))]
    upper = np.triu_indices(len(vectors))
    product_exprs = [
        f"sum({vectors[i]} * {vectors[j]})" for i, j in zip(*upper, strict=True)
    ]
    residual_expr = "coalesce(max(abs(change) / greatest(abs(result), 1)), 0)"
    state, (max_residual, *products) = materialise_with_metrics(
        state, residual_expr, *product_exprs
    )
    gram = np.zeros((len(vectors), len(vectors)))
    gram[upper] = gram.T[upper] = products
    return state, max_residual, gram


def _fit_mixing_coefficients(gram: np.ndarray) -> np.ndarray:
    """Regress the first vector on the others by least squares, using their Gram matrix."""
    if len(gram) == 1:
        return np.empty(0)
    scale = 1 / np.sqrt(np.maximum(np.diag(gram)[1:], np.finfo(float).tiny))
    scaled = gram[1:, 1:] * scale[:, None] * scale
    return np.linalg.lstsq(scaled, gram[0, 1:] * scale, rcond=1e-12)[0] * scale


def _mix_iterates(
    state: DataFrame, coefficients: np.ndarray, history_len: int
) -> DataFrame:
    """Return the next ``value`` with the recent results and residuals, indexed by lag."""
    corrections = (
        f" - {coef:.17e}D * (result - result_{lag})"
        for lag, coef in enumerate(coefficients)
    )
    return state.selectExpr(
        "node",
        f"result{''.join(corrections)} AS value",
        "result AS result_0",
        "change AS change_0",
        *(f"result_{lag - 1} AS result_{lag}" for lag in range(1, history_len)),
        *(f"change_{lag - 1} AS change_{lag}" for lag in range(1, history_len)),
    )
