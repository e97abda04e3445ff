"""Fit many small, independent models: one per series, model and fold.

Features, splits and scores are Spark expressions. Only the fit itself runs in Python, on one row
per model that holds its examples. Each row has at most one example per calendar day, so it stays
small regardless of panel size.
"""

import math
import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.metrics import array_metric
from shelfline.learners.base import FitResult, Learner, FitProblem

TOO_SHORT = "too_short"

# Limits the work lost on an executor failure to a few minutes.
_FITS_PER_TASK = 500
# At or above this threshold, hash partitioning by series balances fits almost evenly across cores.
_EVEN_FITS_PER_CORE = 100

_FIT_OUTPUT_TYPES = {
    "preds": "array<double>",
    "coefficients": "array<double>",
    "error": "string",
    "started": "double",
    "ended": "double",
}


class ModelSpec(NamedTuple):
    """A model's learner, feature columns, and filter condition for usable daily rows."""

    learner: Learner
    features: Sequence[str]
    usable: Column


def gather_examples(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, ModelSpec]
) -> DataFrame:
    """Collect the usable rows of each series and ``model`` into a date-sorted ``history`` array.

    Each element has ``date``, ``sales`` and the feature array ``x``. A series without usable rows
    is kept, so that it is reported as too short instead of being silently dropped.
    """

    def build_example(name: str, spec: ModelSpec) -> Column:
        x = F.array(*spec.features).cast("array<double>").alias("x")
        example = F.when(spec.usable, F.struct("date", "sales", x))
        return F.struct(F.lit(name).alias("model"), example.alias("example"))

    examples = df.select(
        *keys, F.inline(F.array(*(build_example(*item) for item in specs.items())))
    )
    history = F.sort_array(F.collect_list("example")).alias("history")
    return examples.groupBy(*keys, "model").agg(history)


def fit_with_error_isolation(fit_fn: Callable[[list], list], problems: list) -> list:
    """Fit all problems as one batch. On error, bisect recursively to isolate the failing ones.

    The result for a failing problem is its error message.
    """
    try:
        return fit_fn(problems)
    except Exception as error:
        if len(problems) == 1:
            return [f"{type(error).__name__}: {error}"]
        halves = problems[: len(problems) // 2], problems[len(problems) // 2 :]
        return [
            result
            for half in halves
            for result in fit_with_error_isolation(fit_fn, half)
        ]


def _fit_and_validate(learner: Learner, problems: list[FitProblem]) -> list[FitResult]:
    fits = learner.fit_predict(problems)
    for fit, problem in zip(fits, problems, strict=True):
        if fit.pred.shape != (len(problem.test_x),) or not np.isfinite(fit.pred).all():
            raise ValueError(
                "the model did not give one finite prediction per test row"
            )
    return fits


def estimate_fit_partitions(spark: SparkSession, expected_fits: int) -> int:
    """Return the number of partitions to use for ``expected_fits`` model fits.

    Spark sizes partitions by bytes, which would assign hours of fitting to a single task.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(expected_fits / (cores * _FITS_PER_TASK))
    return max(1, min(expected_fits, waves * cores))


def repartition_for_fitting(
    df: DataFrame, expected_fits: int, dealt: bool = False
) -> DataFrame:
    """Repartition a DataFrame with one row per fit to balance the work across the cluster.

    Examples are much larger than their source sales. Set ``dealt`` if the series already use
    ``estimate_fit_partitions`` partitions; they are then shuffled only if too few to be balanced.
    """
    spark = df.sparkSession
    if (
        dealt
        and expected_fits >= _EVEN_FITS_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(estimate_fit_partitions(spark, expected_fits))


def _fit_batch(learners: Mapping[str, Learner], batch: pd.DataFrame) -> pd.DataFrame:
    now = time.time()
    results = [(None, None, TOO_SHORT, now, now)] * len(batch)
    has_examples = (batch.train_y.map(len) > 0) & (batch.test_x.map(len) > 0)
    for model, group in batch[has_examples].groupby("model"):
        problems = []
        for train_x, train_y, test_x in zip(group.train_x, group.train_y, group.test_x):
            n_features = len(train_x) // len(train_y)
            problems.append(
                FitProblem(
                    train_x.reshape(-1, n_features),
                    train_y,
                    test_x.reshape(-1, n_features),
                )
            )
        start_time = time.time()
        fits = fit_with_error_isolation(
            partial(_fit_and_validate, learners[model]), problems
        )
        # Split the elapsed time equally among the models fitted together.
        end_time = start_time + (time.time() - start_time) / len(fits)
        for index, fit in zip(group.index, fits):
            result = (None, None, fit) if isinstance(fit, str) else (*fit, None)
            results[index] = (*result, start_time, end_time)
    return pd.DataFrame(results, columns=list(_FIT_OUTPUT_TYPES))


def fit_models(
    splits: DataFrame,
    specs: Mapping[str, ModelSpec],
    expected_fits: int,
    dealt: bool = False,
) -> DataFrame:
    """Fit each row's ``model`` on its ``train`` examples and predict its ``test`` examples.

    The two arrays are replaced by ``train_rows``, ``test_rows``, ``predictions`` (``date``,
    ``sales``, ``pred``), ``coefficients``, ``start_time``, ``end_time`` and ``error``. A failed
    fit has an error and no predictions, and does not affect other fits.

    ``expected_fits`` and ``dealt`` only control partitioning; see ``repartition_for_fitting``.
    """
    learners = {name: spec.learner for name, spec in specs.items()}

    @F.pandas_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _FIT_OUTPUT_TYPES.items()
        )
    )
    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        return _fit_batch(learners, batch)

    inputs = F.struct(
        "model",
        F.flatten("train.x").alias("train_x"),
        F.col("train.sales").cast("array<double>").alias("train_y"),
        F.flatten("test.x").alias("test_x"),
    )
    predictions = F.zip_with(
        "test",
        "fit.preds",
        lambda example, pred: F.struct(
            example.date.alias("date"), example.sales.alias("sales"), pred.alias("pred")
        ),
    )
    id_cols = splits.drop("train", "test", "train_rows", "test_rows").columns
    return (
        repartition_for_fitting(
            splits.select(*id_cols, "train", "test"), expected_fits, dealt
        )
        .withColumn("fit", fit.asNondeterministic()(inputs))
        .select(
            *id_cols,
            F.size("train").cast("bigint").alias("train_rows"),
            F.size("test").cast("bigint").alias("test_rows"),
            predictions.alias("predictions"),
            "fit.coefficients",
            F.timestamp_seconds("fit.started").alias("start_time"),
            F.timestamp_seconds("fit.ended").alias("end_time"),
            "fit.error",
        )
    )


def explode_predictions(fits: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Explode ``fit_models`` output into rows of ``id_cols``, ``date``, ``sales`` and ``pred``."""
    return fits.select(*id_cols, F.inline("predictions"))


def coefficient_columns(features: Sequence[str]) -> list[Column]:
    """Expand linear model ``coefficients`` into ``intercept`` and ``coef_<feature>`` columns."""
    names = ["intercept", *(f"coef_{feature}" for feature in features)]
    return [
        F.get("coefficients", index).alias(name) for index, name in enumerate(names)
    ]


def score_fits(fits: DataFrame, metrics: Sequence[str] = ("rmse", "mae")) -> DataFrame:
    """Replace each fit's predictions with their scores, which are null for a failed fit."""
    scored = fits.withColumns(
        {name: array_metric(name, "predictions") for name in metrics}
    )
    return scored.drop("predictions")
