"""Distributed minimisation of a smooth, strictly convex function.

Implements vector-free L-BFGS (Chen, Wang and Zhou, 2014). The parameters, their recent steps
(``move_*``) and the corresponding gradient differences (``turn_*``) are columns of one DataFrame.
Only the inner products of those columns are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from learnflow.storage.workspace import materialise_with_metrics, release

MAX_PASSES = 300

# Per-node outputs of the objective: its loss contribution, the first and second partial
# derivatives with respect to its value, and the change in its gradient when all values rise by 1.
OBJECTIVE_COLUMNS = ("loss", "gradient", "curvature", "shift_turn")

_HISTORY_SIZE = 3
# Relative tolerance for rounding error in long floating-point sums.
_NOISE_TOLERANCE = 1e-12


class _Iterate(NamedTuple):
    """An evaluated iterate and its driver-side statistics."""

    rows: DataFrame
    remembered: int
    loss: float
    steepest: float
    products: np.ndarray


def minimise(
    start: DataFrame, objective: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Find the ``value`` of each ``node`` at which no gradient component exceeds ``tolerance``.

    ``objective`` maps ``node`` and ``value`` to ``node`` and the ``OBJECTIVE_COLUMNS``. If a step
    increases the loss, the line search backtracks to a quarter of the step size.

    Raises:
        ArithmeticError: If the solver does not converge within ``MAX_PASSES`` evaluations.
    """
    search_state = best = start.selectExpr("node", "value", "0D AS move_0")
    history_len = 0
    best_loss = math.inf
    step_size = 1.0
    for _ in range(MAX_PASSES):
        step = col("move_0") * step_size
        candidate = search_state.withColumns(
            {"move_0": step, "value": col("value") + step}
        )
        point = _evaluate_iterate(candidate, objective, history_len)
        if point.steepest <= tolerance:
            release(best)
            return point.rows.select("node", "value")
        if point.loss - best_loss > _NOISE_TOLERANCE * abs(point.loss):
            step_size /= 4
            release(point.rows)
        else:
            release(best)
            best = point.rows
            history_len = min(history_len + 1, _HISTORY_SIZE)
            search_state = _with_search_direction(point, history_len)
            best_loss = point.loss
            step_size = 1.0
    raise ArithmeticError(
        f"the gradient is still {point.steepest} after {MAX_PASSES} passes"
    )


def _history_columns(history_len: int) -> tuple[list[str], list[str]]:
    """Return step and gradient-difference columns, newest first, ending with the uniform shift."""
    steps, grad_diffs = (
        [f"{kind}_{lag}" for lag in range(history_len)] for kind in ("move", "turn")
    )
    return [*steps, "1"], [*grad_diffs, "shift_turn"]


def _evaluate_iterate(
    candidate: DataFrame, objective: Callable[[DataFrame], DataFrame], history_len: int
) -> _Iterate:
    df = objective(candidate.select("node", "value")).join(candidate, "node")
    if history_len:
        df = df.selectExpr("*", "gradient - gradient_before AS turn_0")
    steps, grad_diffs = _history_columns(history_len)
    left = [*steps, *(f"{diff} / curvature" for diff in grad_diffs)]
    right = ["gradient", *grad_diffs]
    df, (loss, max_gradient, *products) = materialise_with_metrics(
        df,
        "sum(loss)",
        f"coalesce(max(abs(gradient) - {_NOISE_TOLERANCE} * curvature), 0)",
        *(f"sum({a} * {b})" for a in left for b in right),
    )
    return _Iterate(
        df, history_len, loss, max_gradient, np.reshape(products, (2, -1, len(right)))
    )


def _with_search_direction(point: _Iterate, history_len: int) -> DataFrame:
    steps, grad_diffs = _history_columns(point.remembered)
    step_coeffs, grad_coeffs = _two_loop_recursion(*point.products)
    scaled_gradient = (
        f"(gradient + {_linear_combination_sql(grad_coeffs, grad_diffs)}) / curvature"
    )
    return point.rows.selectExpr(
        "node",
        "value",
        "gradient AS gradient_before",
        f"-({scaled_gradient} + {_linear_combination_sql(step_coeffs, steps)}) AS move_0",
        *(f"move_{lag - 1} AS move_{lag}" for lag in range(1, history_len)),
        *(f"turn_{lag - 1} AS turn_{lag}" for lag in range(1, history_len)),
    )


def _two_loop_recursion(
    step_dots: np.ndarray, diff_dots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the coefficient of each step and gradient difference in the next search direction.

    Each input row holds the inner products of a step (``step_dots``), or of a gradient difference
    divided by the curvature (``diff_dots``), with the gradient and then each gradient difference.
    """
    lags = range(len(step_dots))
    grad_coeffs = np.eye(len(lags) + 1)[0]
    step_coeffs = np.zeros(len(lags))
    for lag in lags:
        grad_coeffs[lag + 1] = -(step_dots[lag] @ grad_coeffs) / step_dots[lag, lag + 1]
    for lag in reversed(lags):
        projection = diff_dots[lag] @ grad_coeffs + step_coeffs @ step_dots[:, lag + 1]
        step_coeffs[lag] = -grad_coeffs[lag + 1] - projection / step_dots[lag, lag + 1]
    return step_coeffs, grad_coeffs[1:]


def _linear_combination_sql(coeffs: np.ndarray, columns: list[str]) -> str:
    terms = zip(coeffs, columns, strict=True)
    return " + ".join(f"{coeff:.17e}D * {column}" for coeff, column in terms)
