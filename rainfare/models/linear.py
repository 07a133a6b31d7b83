"""Ordinary and regularized least squares, solved from moments aggregated by Spark.

The label is the last column of the moments. Coefficients are the intercept, which is never penalized, followed by one
weight per feature. Constant features get a weight of 0.
"""

from collections.abc import Collection

import numpy as np

from rainfare.models.moments import Moments

# Directions whose variance, relative to the largest, is below this cutoff are treated as exactly collinear.
COLLINEAR_BELOW = 1e-12

# Relative tolerance for rounding error in the optimality (KKT) conditions of a regularized fit.
OPTIMALITY_TOLERANCE = 1e-13
# A feature enters or leaves the active set a few times at most. Far more iterations indicate that the solver is cycling.
STEPS_PER_FEATURE = 100


def fit_least_squares(moments: Moments, exclude: Collection[int] = ()) -> np.ndarray:
    """Return the minimum-norm least-squares solution, omitting the features at the indices in ``exclude``."""
    included = [i for i in np.flatnonzero(moments.varies[:-1]) if i not in exclude]
    weights = np.zeros(len(moments.mean) - 1)
    weights[included] = _solve_normal_equations(
        moments.covariance[np.ix_(included, included)], moments.covariance[included, -1]
    )
    return _prepend_intercept(moments, weights)


def ridge(moments: Moments, alpha: float) -> np.ndarray:
    """Minimize ``RSS + alpha * sum(w^2)``."""
    if alpha == 0:
        return fit_least_squares(moments)
    penalty = alpha / moments.n * np.eye(len(moments.mean) - 1)
    return _prepend_intercept(
        moments,
        _solve_normal_equations(
            moments.covariance[:-1, :-1] + penalty, moments.covariance[:-1, -1]
        ),
    )


def lasso(moments: Moments, alpha: float) -> np.ndarray:
    """Minimize ``MSE / 2 + alpha * sum(|w|)``."""
    return elastic_net(moments, alpha, l1_ratio=1.0)


def elastic_net(moments: Moments, alpha: float, l1_ratio: float = 0.5) -> np.ndarray:
    """Minimize ``MSE / 2 + alpha * (l1_ratio * sum(|w|) + (1 - l1_ratio) * sum(w^2) / 2)``.

    The weights satisfy the optimality conditions even when the features are highly collinear.

    Raises:
        ArithmeticError: If the solver does not converge.
    """
    if alpha == 0:
        return fit_least_squares(moments)
    gram = moments.covariance[:-1, :-1] + alpha * (1 - l1_ratio) * np.eye(
        len(moments.mean) - 1
    )
    return _prepend_intercept(
        moments, _solve_active_set(gram, moments.covariance[:-1, -1], alpha * l1_ratio)
    )


def _solve_active_set(
    gram: np.ndarray, target: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Solve the L1-regularized problem with an active-set method (Osborne et al., 2000).

    With the signs of the weights fixed, the minimum solves a linear system. A step towards it is truncated where a
    weight reaches zero, and that feature leaves the active set. At the minimum, the inactive feature with the largest
    KKT violation enters. Coordinate descent is avoided because it converges slowly on collinear features.
    """
    weights = np.zeros(len(target))
    signs = np.zeros(len(target))
    for _ in range(STEPS_PER_FEATURE * (len(target) + 1)):
        neg_gradient = target - gram @ weights
        is_active = signs != 0
        violation = np.where(
            is_active,
            np.abs(neg_gradient - l1_penalty * signs),
            np.abs(neg_gradient) - l1_penalty,
        )
        is_violated = ~(
            violation
            <= OPTIMALITY_TOLERANCE * (np.abs(target) + np.abs(gram) @ np.abs(weights))
        )
        if not is_violated.any():
            return weights
        if not is_violated[is_active].any():
            entering = np.argmax(violation * is_violated)
            signs[entering] = np.sign(neg_gradient[entering])

        active_set = np.flatnonzero(signs)
        active_gram = gram[np.ix_(active_set, active_set)]
        step = np.linalg.solve(
            active_gram + COLLINEAR_BELOW * np.diag(np.diag(active_gram)),
            (neg_gradient - l1_penalty * signs)[active_set],
        )
        zero_crossings = np.divide(
            -weights[active_set],
            step,
            out=np.full(len(active_set), np.inf),
            where=step * signs[active_set] < 0,
        )
        step_size = min(1.0, zero_crossings.min())
        weights[active_set] += step_size * step
        weights[active_set[zero_crossings <= step_size]] = signs[
            active_set[zero_crossings <= step_size]
        ] = 0
    raise ArithmeticError("The penalized fit does not meet its optimality conditions")


def mean_squared_error(
    moments: Moments | None, coefficients: np.ndarray
) -> float | None:
    """Return the MSE of ``coefficients`` on the rows summarized by ``moments``, or ``None`` if there are no rows."""
    if moments is None:
        return None
    residual_weights = np.append(-coefficients[1:], 1.0)
    bias = residual_weights @ moments.mean - coefficients[0]
    return float(
        max(residual_weights @ moments.covariance @ residual_weights, 0.0) + bias**2
    )


def root_mean_squared_error(
    moments: Moments | None, coefficients: np.ndarray
) -> float | None:
    return None if moments is None else mean_squared_error(moments, coefficients) ** 0.5


def auxiliary_r_squared(moments: Moments, column: int) -> float | None:
    """Return the R² of one column regressed on all the others, or ``None`` if the column is constant."""
    if not moments.varies[column]:
        return None
    others = [i for i in range(len(moments.mean)) if i != column]
    correlations = moments.correlation[others, column]
    return float(
        np.clip(
            correlations
            @ _solve_normal_equations(
                moments.correlation[np.ix_(others, others)], correlations
            ),
            0.0,
            1.0,
        )
    )


def _solve_normal_equations(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(gram, target, rcond=COLLINEAR_BELOW)[0]


def _prepend_intercept(moments: Moments, weights: np.ndarray) -> np.ndarray:
    return np.append(moments.mean[-1] - weights @ moments.mean[:-1], weights)
