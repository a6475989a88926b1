"""Newton's method for linear models whose loss and derivatives are computed in a single Spark aggregation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from cohortloom.errors import ConvergenceError

Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    tolerance: float = 1e-9,
    max_passes: int = 100,
) -> np.ndarray:
    """Minimise a convex ``objective`` that returns its value, gradient and Hessian; each call is a pass over the data.

    The step is halved if the loss increases. Converges once the squared Newton decrement is at most ``tolerance``.
    """
    best_params = initial_params
    best_loss = np.inf
    step = np.zeros_like(initial_params)
    for _ in range(max_passes):
        with np.errstate(all="ignore"):
            loss, gradient, hessian = objective(best_params + step)
        if not (
            np.isfinite(loss) and np.isfinite(hessian).all()
        ) or loss > best_loss + 1e-12 * abs(best_loss):
            step = step / 2
            continue
        best_params, best_loss = best_params + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if -gradient @ step <= tolerance:
            return best_params + step
    raise ConvergenceError(f"The fit did not settle in {max_passes} passes")


def linear_score(terms: Sequence[str], coefficients: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"{term} * {weight:.17e}" for term, weight in zip(terms, coefficients)
        )
    )


def outer_product_sums(weight: str, terms: Sequence[str]) -> Column:
    """Return an aggregate for the upper triangle of the weighted sum of each row's outer product with itself."""
    sum_exprs = [
        f"sum({weight} * {terms[row]} * {terms[col]})"
        for row, col in zip(*np.triu_indices(len(terms)))
    ]
    return expr(f"array({', '.join(sum_exprs)})")


def symmetric_from_upper(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    """Build symmetric matrices from the flattened upper triangles along the last axis."""
    rows, cols = np.triu_indices(size)
    matrices = np.empty((*upper_triangles.shape[:-1], size, size))
    matrices[..., rows, cols] = matrices[..., cols, rows] = upper_triangles
    return matrices
