"""Ordinary least squares with an intercept, using minimum-norm slopes for rank-deficient inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfline.learners.base import FitResult, FitProblem

# Variation below this fraction of a column's mean, or of the largest eigenvalue, is rounding error.
_TOLERANCE = 1e-12


def solve_from_moments(means: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Solve for the intercept and slopes from means and covariance (features first, target last).

    Collinearity is detected on the correlation matrix, so it does not depend on feature scale.
    The norm of the slopes is minimized in the features' original units.
    """
    std = np.sqrt(np.diag(covariance)[:-1])
    nonconstant = np.flatnonzero(std > _TOLERANCE * np.abs(means[:-1]))
    slopes = np.zeros(len(std))
    if len(nonconstant):
        scale = std[nonconstant]
        eigvals, eigvecs = np.linalg.eigh(
            covariance[np.ix_(nonconstant, nonconstant)] / np.outer(scale, scale)
        )
        eigvecs /= scale[:, None]
        nonzero = eigvals > _TOLERANCE * eigvals[-1]
        solution = eigvecs[:, nonzero] @ (
            eigvecs[:, nonzero].T @ covariance[nonconstant, -1] / eigvals[nonzero]
        )
        null_basis = np.linalg.qr(eigvecs[:, ~nonzero])[0]
        slopes[nonconstant] = solution - null_basis @ (null_basis.T @ solution)
    return np.concatenate([[means[-1] - means[:-1] @ slopes], slopes])


def solve_from_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Solve for the intercept and slopes from in-memory features and targets."""
    data = np.column_stack([x, y])
    means = data.mean(axis=0)
    centered = data - means
    return solve_from_moments(means, centered.T @ centered / len(data))


@dataclass(frozen=True)
class LeastSquares:
    """Fits one unregularized linear model per problem."""

    def fit_predict(self, problems: Sequence[FitProblem]) -> list[FitResult]:
        """Fit each problem and return its predictions and coefficients."""
        results = []
        for problem in problems:
            coefficients = solve_from_rows(problem.train_x, problem.train_y)
            results.append(
                FitResult(
                    coefficients[0] + problem.test_x @ coefficients[1:], coefficients
                )
            )
        return results


def forecast_recursively(
    values: np.ndarray, lags: Sequence[int], horizon: int
) -> np.ndarray:
    """Fit an autoregressive model to a gap-free series and recursively forecast ``horizon`` steps."""
    lag_offsets = np.array(lags)
    train_days = np.arange(max(lags), len(values))
    coefficients = solve_from_rows(
        values[train_days[:, None] - lag_offsets], values[train_days]
    )
    extended = np.concatenate([values, np.zeros(horizon)])
    for day in range(len(values), len(extended)):
        extended[day] = coefficients[0] + extended[day - lag_offsets] @ coefficients[1:]
    return extended[len(values) :]
