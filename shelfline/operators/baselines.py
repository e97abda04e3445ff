"""Baseline forecasts for benchmarking trained models.

Series, folds, models and steps are all represented as rows, so backtesting a whole panel is a
single Spark plan with no shuffle beyond the one that grouped the series.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.columns import HORIZON, SERIES_KEYS
from shelfline.functions.arrays import array_mean, element_from_end, last_n
from shelfline.functions.constants import one_based_sequence
from shelfline.functions.metrics import STANDARD_METRICS, score_sort_order, scores
from shelfline.operators.series import last_date
from shelfline.operators.splits import holdout_slice, train_slice, with_fold_dates


@dataclass(frozen=True)
class Baseline:
    """A forecast that repeats a ``pattern`` derived from the last ``lookback`` observations."""

    name: str
    lookback: int
    pattern: Callable[[Column], Column]


def naive() -> Baseline:
    """Repeat the last value, even if it is null."""
    return Baseline("naive", 1, lambda recent: F.array(element_from_end(recent, 1)))


def moving_average(window: int = 7) -> Baseline:
    """Repeat the mean of the non-null values in up to the last ``window`` rows."""
    return Baseline(
        f"moving_avg_{window}",
        window,
        lambda recent: F.array(array_mean(F.array_compact(recent))),
    )


def seasonal_naive(period: int = 7) -> Baseline:
    """Repeat the last ``period`` values, oldest first. A shorter history gives a null forecast."""
    return Baseline(
        f"seasonal_naive_{period}",
        period,
        lambda recent: F.when(F.size(recent) == period, recent),
    )


STANDARD_BASELINES = (naive(), moving_average(), seasonal_naive())


def _with_patterns(folds: DataFrame, baselines: Sequence[Baseline]) -> DataFrame:
    """Return one row per fold and ``model``, with the ``pattern`` from the training split."""
    lookback = max(baseline.lookback for baseline in baselines)
    patterns = (
        F.struct(
            F.lit(baseline.name).alias("model"),
            baseline.pattern(last_n(F.col("recent"), baseline.lookback)).alias(
                "pattern"
            ),
        )
        for baseline in baselines
    )
    recent = folds.withColumn(
        "recent", train_slice(lookback).sales.cast("array<double>")
    )
    return recent.select("*", F.inline(F.array(*patterns))).drop("history", "recent")


def _pattern_at(index: Column) -> Column:
    return F.get("pattern", index % F.array_size("pattern"))


def forecast_ahead(
    series: DataFrame,
    horizon: int = HORIZON,
    baselines: Sequence[Baseline] = STANDARD_BASELINES,
) -> DataFrame:
    """Forecast the days after each ``history``: adds ``model``, ``step``, ``date`` and ``pred``."""
    train = series.select("*", F.size("history").alias("train_rows"), last_date())
    steps = _with_patterns(train, baselines).withColumn(
        "step", F.explode(one_based_sequence(horizon))
    )
    return steps.withColumns(
        {
            "date": F.date_add("last_date", "step"),
            "pred": _pattern_at(F.col("step") - 1),
        }
    ).drop("train_rows", "last_date", "pattern")


def forecast_folds(
    folds: DataFrame, baselines: Sequence[Baseline] = STANDARD_BASELINES
) -> DataFrame:
    """Forecast each fold's test rows: adds ``model``, ``date``, actual ``sales`` and ``pred``."""
    models = _with_patterns(folds.withColumn("held_out", holdout_slice()), baselines)
    test = models.select("*", F.posexplode("held_out").alias("index", "day"))
    forecasts = test.select(
        "*", "day.date", "day.sales", _pattern_at(F.col("index")).alias("pred")
    )
    return forecasts.drop("held_out", "pattern", "index", "day")


def backtest(
    folds: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    baselines: Sequence[Baseline] = STANDARD_BASELINES,
) -> DataFrame:
    """Score each baseline on each fold. ``fold_start`` and ``fold_end`` bound the training data."""
    renames = {"train_start": "fold_start", "train_end": "fold_end"}
    forecasts = forecast_folds(
        with_fold_dates(folds).withColumnsRenamed(renames), baselines
    )
    scored = forecasts.groupBy(*keys, "fold", "model", *renames.values()).agg(
        *scores(*STANDARD_METRICS)
    )
    return scored.select(*keys, "fold", "model", *STANDARD_METRICS, *renames.values())


def rank_models(
    fold_scores: DataFrame, metrics: Sequence[str] = STANDARD_METRICS
) -> DataFrame:
    """Rank models by the unweighted mean of their fold scores, not by pooled RMSE."""
    means = fold_scores.groupBy("model").agg(
        F.count("rmse").cast("int").alias("folds"),
        *(F.avg(name).alias(name) for name in metrics),
    )
    rank = F.row_number().over(Window.orderBy(score_sort_order(), "model"))
    return means.select("model", rank.alias("rank"), "folds", *metrics)
