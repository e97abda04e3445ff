"""Per-series boosted tree models, serialized as table rows for later inference."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.learners.trees import BoostedTrees, TreeTables
from shelfline.operators.fitting import (
    fit_with_error_isolation,
    repartition_for_fitting,
)

# The feature vector starts with the sales features: lags, then rolling means, measured in rows.
_LAG_ROWS, _MEAN_ROWS = (7, 14, 28), (7, 28, 56)
SALES_FEATURES = (*(f"lag_{n}" for n in _LAG_ROWS), *(f"roll_{n}" for n in _MEAN_ROWS))
RECENT_ROWS = max(_MEAN_ROWS)

_MODEL_SCHEMA = (
    "start double, feature array<array<int>>, threshold array<array<double>>, "
    "value array<array<double>>, error string"
)


def fit_tree_tables(
    examples: DataFrame, learner: BoostedTrees, expected_fits: int, dealt: bool = False
) -> DataFrame:
    """Replace each row's non-empty ``history`` with its fitted ``trees`` or an ``error``."""
    if learner.max_depth is None:
        raise ValueError("Only trees with a depth limit can be stored")

    @F.pandas_udf(_MODEL_SCHEMA)
    def fit(features: pd.Series, targets: pd.Series) -> pd.DataFrame:
        datasets = [(x.reshape(len(y), -1), y) for x, y in zip(features, targets)]
        rows = [
            (
                (None, None, None, None, result)
                if isinstance(result, str)
                else (*result.lists(), None)
            )
            for result in fit_with_error_isolation(learner.fit_tables, datasets)
        ]
        return pd.DataFrame(rows, columns=[*TreeTables._fields, "error"])

    sales = F.col("history.sales").cast("array<double>")
    trees = fit.asNondeterministic()(F.flatten("history.x"), sales)
    fitted = (
        repartition_for_fitting(examples, expected_fits, dealt)
        .withColumn("trees", trees)
        .drop("history")
    )
    valid_trees = F.when(
        F.col("trees.error").isNull(), F.col("trees").dropFields("error")
    )
    return fitted.withColumns({"error": F.col("trees.error"), "trees": valid_trees})


def _predict_recursively(
    trees: TreeTables, recent_sales: np.ndarray, future_features: np.ndarray
) -> np.ndarray:
    sales = np.concatenate([recent_sales, np.zeros(len(future_features))])
    for t, features in enumerate(future_features, len(recent_sales)):
        lags = [sales[t - lag] for lag in _LAG_ROWS]
        means = [sales[t - window : t].sum() / window for window in _MEAN_ROWS]
        sales[t] = trees.predict(np.array([*lags, *means, *features]))
    return sales[len(recent_sales) :]


def recursive_forecast(
    trees: Column, recent_sales: Column, future_features: Column
) -> Column:
    """Forecast one step per ``future_features`` entry, feeding predictions back in as sales.

    ``recent_sales`` holds the last ``RECENT_ROWS`` sales values. Each ``future_features`` entry
    holds the features that follow ``SALES_FEATURES``. The result is null if ``trees`` is null.
    """

    @F.pandas_udf("array<double>")
    def predict(
        models: pd.DataFrame, sales: pd.Series, features: pd.Series
    ) -> pd.Series:
        rows = zip(models.itertuples(index=False), sales, features)
        return pd.Series(
            [
                (
                    None
                    if model.feature is None
                    else _predict_recursively(TreeTables.from_lists(*model), *inputs)
                )
                for model, *inputs in rows
            ],
            dtype=object,
        )

    return predict.asNondeterministic()(trees, recent_sales, future_features)
