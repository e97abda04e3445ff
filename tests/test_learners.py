"""Test executor-side learners against naive reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import strategies as st
from shelfline.learners.base import FitProblem
from shelfline.learners.least_squares import solve_from_rows
from tests.helpers import fit_min_norm_least_squares


def make_regression_problem(seed, n_rows=150, n_distinct=12):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, n_distinct, (n_rows, 4)).astype(float)
    return FitProblem(
        x, 3 * (x[:, 0] > 5) + x[:, 1] * x[:, 2] / 20 + rng.normal(size=n_rows), x
    )


def fit_tree_brute_force(x, residual, limits):
    """Grow a regression tree best-first by exhaustive split search and return fitted values."""
    leaves = [(np.arange(len(x)), 0)]
    while len(leaves) < (limits.max_leaves or len(x)):
        candidate_splits = [
            (
                sum(residual[child].sum() ** 2 / len(child) for child in children)
                - parent_score,
                index,
                children,
            )
            for index, (rows, depth) in enumerate(leaves)
            if depth != limits.max_depth
            for parent_score in [residual[rows].sum() ** 2 / len(rows)]
            for column in x[rows].T
            for threshold in np.unique(column)
            for children in [(rows[column <= threshold], rows[column > threshold])]
            if min(map(len, children)) >= limits.min_leaf_rows
        ]
        if not candidate_splits:
            break
        _, index, children = max(candidate_splits, key=lambda split: split[0])
        depth = leaves.pop(index)[1]
        leaves += [(child, depth + 1) for child in children]
    fitted = np.empty(len(x))
    for rows, _ in leaves:
        fitted[rows] = residual[rows].mean()
    return fitted


FEATURE_STRATEGY = st.one_of(st.integers(-3, 3), st.just(np.nan), st.floats(-1e9, 1e9))
SALES_STRATEGY = st.one_of(st.integers(-3, 9), st.just(999_999_999))
TABLE_STRATEGY = st.lists(
    st.tuples(FEATURE_STRATEGY, FEATURE_STRATEGY, SALES_STRATEGY),
    min_size=2,
    max_size=40,
).map(np.float64)


@pytest.mark.parametrize("rows", [1, 2, 3, 50])
def test_least_squares_returns_minimum_norm_solution(rows):
    x, y, _ = make_regression_problem(4, rows)
    x = np.column_stack([x[:, :2], 1000 * x[:, 0], np.full(rows, 0.1)])
    np.testing.assert_allclose(
        solve_from_rows(x, y), fit_min_norm_least_squares(x, y), atol=1e-8
    )


def compute_arima_residuals(values, phi, theta):
    seasonal_diffs, residuals = [0.0] * 7, [0.0] * 7
    for t in range(7, len(values)):
        seasonal_diffs.append(values[t] - values[t - 7])
        residuals.append(
            seasonal_diffs[t] - phi * seasonal_diffs[t - 1] - theta * residuals[t - 7]
        )
    return np.array(residuals[7:])
