"""The learner interface and its input and output types."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

import numpy as np


class FitProblem(NamedTuple):
    """Date-ordered data for one model. Missing features are NaN; test labels are never passed."""

    train_x: np.ndarray
    train_y: np.ndarray
    test_x: np.ndarray


class FitResult(NamedTuple):
    """Test set predictions and, for linear models, the intercept and slopes."""

    pred: np.ndarray
    coefficients: np.ndarray | None = None


class Learner(Protocol):
    """Fits one independent model per problem. Problems are batched to allow vectorization."""

    def fit_predict(self, problems: Sequence[FitProblem]) -> list[FitResult]:
        """Return one result per problem, in input order."""


@dataclass(frozen=True)
class ExternalEstimator:
    """Adapts any estimator with ``fit(x, y)`` and ``predict(x)`` that the executors can import."""

    build: Callable[[], Any]

    def fit_predict(self, problems: Sequence[FitProblem]) -> list[FitResult]:
        """Fit a new estimator for each problem and predict on its test set."""
        results = []
        for problem in problems:
            estimator = self.build()
            estimator.fit(problem.train_x, problem.train_y)
            results.append(
                FitResult(np.asarray(estimator.predict(problem.test_x), dtype=float))
            )
        return results
