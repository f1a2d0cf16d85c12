"""Risk parity weights, which give every symbol in a watch list an equal risk contribution.

The volatility-scaled positions ``y`` solve ``y * (R @ y) = 1``, where ``R`` is the correlation matrix
with shrinkage applied to its off-diagonal entries. The solution minimizes a strictly convex function
(Spinu, "An Algorithm for Computing Risk Parity Weights", 2013) and is found by Newton's method with
conjugate gradients. The solver is matrix-free, so for a list of any length a task only needs memory
for the returns: eight bytes per code per day.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.panel import (
    filter_valid_runs,
    build_watch_list_panel,
    with_forward_filled_marks,
)

MIN_DAYS = 21
# Multiplier for off-diagonal correlations. Keeping it below 1 guarantees that a unique solution exists.
CORRELATION_SHRINKAGE_FACTOR = 0.9
# The solver converges once every risk contribution is within this relative tolerance of the target.
TOLERANCE = 1e-9
MAX_STEPS = 200

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MatrixVectorProduct = Callable[[np.ndarray], np.ndarray]


def risk_parity_weights(
    runs: DataFrame, bars: DataFrame, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Compute ``volatility`` and ``weight`` for each run's distinct codes, excluding zero-volatility ones.

    A watch list that does not converge within ``max_steps`` gets null weights. Other lists are unaffected.
    """

    def solve_weights(assets: pa.Table) -> pa.Table:
        assets = assets.sort_by("code")
        returns = (
            assets["returns"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(assets), -1)
        )
        volatility = returns.std(axis=1, ddof=1)
        raw_weights = _equal_risk_positions(returns, max_steps) / volatility
        weights = pa.array(raw_weights / raw_weights.sum(), from_pandas=True)
        result_columns = {"volatility": volatility, "weight": weights}
        return pa.table(
            {"run_id": assets["run_id"], "code": assets["code"], **result_columns}
        )

    watch_lists = filter_valid_runs(runs).withColumn("codes", F.array_distinct("codes"))
    by_run = _daily_returns(watch_lists, bars).groupBy("run_id")
    return by_run.applyInArrow(
        solve_weights, "run_id long, code string, volatility double, weight double"
    )


def _daily_returns(runs: DataFrame, bars: DataFrame) -> DataFrame:
    returns_sql = "transform(slice(marks, 2, size(marks)), (mark, i) -> coalesce(mark / marks[i] - 1, 0))"
    # explode() blocks predicate pushdown, which would otherwise compute the returns three times.
    return (
        with_forward_filled_marks(
            build_watch_list_panel(runs, bars).where(f"size(days) >= {MIN_DAYS}")
        )
        .selectExpr("run_id", "code", f"explode(array({returns_sql})) AS returns")
        .where("array_min(returns) < array_max(returns)")
    )


def _equal_risk_positions(returns: np.ndarray, max_steps: int) -> np.ndarray:
    """Solve for one watch list's positions ``y``, returning NaNs if not converged within ``max_steps``."""
    normed = returns - returns.mean(axis=1, keepdims=True)
    normed /= np.linalg.norm(normed, axis=1, keepdims=True)

    def corr_matvec(positions: np.ndarray) -> np.ndarray:
        return (
            CORRELATION_SHRINKAGE_FACTOR * (normed @ (positions @ normed))
            + (1 - CORRELATION_SHRINKAGE_FACTOR) * positions
        )

    def objective(positions: np.ndarray) -> float:
        return positions @ corr_matvec(positions) / 2 - np.log(positions).sum()

    positions = np.ones(len(normed))
    positions /= np.sqrt(corr_matvec(positions).mean())
    for _ in range(max_steps):
        gradient = corr_matvec(positions) - 1 / positions
        if np.abs(positions * gradient).max() < TOLERANCE:
            return positions
        step = _conjugate_gradients(corr_matvec, positions**-2, gradient)
        # Backtrack no further than the damped step, which guarantees positive positions and a lower objective.
        damped_size = 1 / (1 + np.sqrt(gradient @ step))
        step_size = 1.0
        while step_size > damped_size and (
            (step_size * step >= positions).any()
            or objective(positions - step_size * step) > objective(positions)
        ):
            step_size /= 2
        positions = positions - max(step_size, damped_size) * step
    return np.full(len(normed), np.nan)


def _conjugate_gradients(
    matvec: MatrixVectorProduct, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) + diagonal * x = rhs``; ``matvec`` applies a unit-diagonal matrix."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / (1 + diagonal)
    error = initial_error = residual @ direction
    for _ in range(len(rhs)):
        product = matvec(direction) + diagonal * direction
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        preconditioned = residual / (1 + diagonal)
        error, prev_error = residual @ preconditioned, error
        if error <= 1e-6 * initial_error:
            break
        direction = preconditioned + error / prev_error * direction
    return solution
