"""Distributed solver for large linear systems with one unknown per DataFrame row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimloom.scratch import materialize_with_metrics, release

MAX_STEPS = 2000


class ConvergenceError(RuntimeError):
    """Raised when an iterative solver fails to converge to the required tolerance."""


def conjugate_gradient(
    equations: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve A x = b for a symmetric positive definite A, adding x to `equations` as `solution`.

    `equations` has one row per `key`, with b as `right_side` and A's `diagonal` as the preconditioner.
    `matvec` takes a vector as (`key`, `value`) rows and returns A times that vector as (`key`, `product`).
    Iteration stops once the residual norm is at most `tolerance`. Uses the Chronopoulos and Gear
    (1989) variant, which needs one pass and collects three scalars per iteration.
    """
    residual = col("residual")
    value = col("value")
    product = col("product")
    zero = lit(0.0)
    state = equations.withColumns(
        {
            "solution": zero,
            "residual": col("right_side"),
            "direction": zero,
            "image": zero,
        }
    )
    prev_rho = prev_curvature = 0.0
    to_release = []
    for _ in range(MAX_STEPS):
        state = state.withColumn("value", residual / col("diagonal"))
        state, metrics = materialize_with_metrics(
            state.join(matvec(state.select(key, "value")), key),
            error=F.sum(residual * residual),
            fit=F.sum(residual * value),
            curvature=F.sum(product * value),
        )
        release(*to_release)
        to_release = [state]
        if (metrics["error"] or 0.0) <= tolerance**2:
            return state.select(*equations.columns, "solution")

        beta = metrics["fit"] / prev_rho if prev_rho else 0.0
        prev_rho = metrics["fit"]
        prev_curvature = metrics["curvature"] - beta**2 * prev_curvature
        alpha = prev_rho / prev_curvature
        direction = value + beta * col("direction")
        direction_product = product + beta * col("image")
        state = state.select(
            *equations.columns,
            (col("solution") + alpha * direction).alias("solution"),
            (residual - alpha * direction_product).alias("residual"),
            direction.alias("direction"),
            direction_product.alias("image"),
        )
    raise ConvergenceError(
        f"the residual is still above {tolerance} after {MAX_STEPS} steps"
    )
