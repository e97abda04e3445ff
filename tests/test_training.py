"""Tests for fit correctness and holdout accuracy of per-series, per-export and daily total models."""

import os
import signal

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from shelfline.config import FeedConfig
from shelfline.learners.base import ExternalEstimator
from shelfline.learners.least_squares import LeastSquares
from shelfline.operators.features import FEATURE_SETS
from shelfline.plans import comparisons, stored_models
from shelfline.plans.features_sql import ALL_EXPORT_FEATURES
from shelfline.plans.steps import models
from shelfline.sources.csv_files import create_csv_writer
from shelfline.sources.panel import read_sales_panel, write_panel
from shelfline.sources.tables import read_table
from tests.helpers import (
    collect_column_by_date,
    read_single_csv,
    load_panel_series,
    root_mean_square,
    collect_sorted_rows,
    fit_min_norm_least_squares,
    write_csv_file,
)
from tests.sample_data import (
    WEEKLY_SEASONALITY,
    day,
    make_timestamp,
    run,
    series,
    update,
    generate_seasonal_sales,
)
from tests.sql_check import run_sql

PRICE_FEATURE_COLUMNS = ["lag_7", "roll_7", "sell_price", "day_of_week", "is_weekend"]


def flat_rmse(sales):
    """Return the holdout RMSE of a training-mean baseline for a series with no gaps."""
    return root_mean_square(sales[-28:] - np.mean(sales[56:-28]))


@pytest.fixture(scope="module")
def panel_path(spark, weekly_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "panel")
    write_panel(read_sales_panel(spark, weekly_dir), path)
    return path


def test_stored_models_forecast_updated_sales_without_refitting(
    spark, make_dir, tmp_path
):
    panel = series("weekly", generate_seasonal_sales(200, 224, seed=1)) + series(
        "flat", [4] * 60
    )
    panel += series("holed", range(80)) + series("gone", [1])
    updates = [
        update(1, "flat", 60, 900),
        update(2, "holed", 79),
        update(3, "fresh", 5, 6),
    ]
    updates += [update(4, "gone", 0, delete=True)]
    source = make_dir(sales_panel=panel, panel_updates=updates)
    result = stored_models.forecast_with_stored_models(spark, source, str(tmp_path))
    assert collect_sorted_rows(
        result.where("step = 28 AND id != 'weekly'").drop("step")
    ) == [
        ("flat", day(88), "boosted", 4, 4.0),
        ("fresh", day(33), "moving_avg_7", 0, 6.0),
        ("holed", day(107), "moving_avg_7", 24, 75.5),
    ]
    weekly_predictions = collect_column_by_date(result.where("id = 'weekly'"), "pred")
    assert weekly_predictions == pytest.approx(
        200 * np.tile(WEEKLY_SEASONALITY, 4), rel=0.2
    )
    reloaded_result = stored_models.forecast_from_series_models(
        spark, source, str(tmp_path), updates_path=f"{source}/panel_updates.parquet"
    )
    assert collect_sorted_rows(reloaded_result) == collect_sorted_rows(result)


def test_estimator_failures_are_isolated_per_series(spark, weekly_dir):
    class FailingEstimator:
        def fit(self, x, y):
            if y.mean() > 250:
                raise ArithmeticError("too large")
            self.level = y.mean() if y.std() else np.nan

        def predict(self, x):
            return np.full(len(x), self.level)

    result = models.fit_per_series(
        spark, weekly_dir, ExternalEstimator(FailingEstimator)
    ).toPandas()
    result = result.set_index("id")
    assert result.error["s300"] == "ArithmeticError: too large"
    assert "finite" in result.error["constant"] and result.rmse.count() == 9
    assert result.rmse["s060"] == pytest.approx(
        flat_rmse(load_panel_series(weekly_dir)["s060"])
    )


def test_fit_is_retried_after_worker_crash(spark, weekly_dir):
    class CrashOnceLearner:
        def fit_predict(self, problems):
            if TaskContext.get().attemptNumber() == 0:
                os.kill(os.getpid(), signal.SIGKILL)
            return LeastSquares().fit_predict(problems)

    retried_df = models.fit_per_series(spark, weekly_dir, CrashOnceLearner())
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(
        models.fit_per_series(spark, weekly_dir)
    )


def get_linear_price_model_metrics(features):
    """Fit the linear price model and return train/test row counts, coefficients and test errors."""
    is_test = features.groupby("export_name").date.rank(ascending=False) <= 28
    train, test = (
        split.dropna(subset=PRICE_FEATURE_COLUMNS)
        for split in (features[~is_test], features[is_test])
    )
    coefs = fit_min_norm_least_squares(train[PRICE_FEATURE_COLUMNS], train.sales)
    return (
        len(train),
        len(test),
        coefs,
        coefs[0] + test[PRICE_FEATURE_COLUMNS] @ coefs[1:] - test.sales,
    )


def test_pooled_price_model_matches_reference(spark, awkward_dir):
    *counts, coefs, errors = get_linear_price_model_metrics(
        run_sql(ALL_EXPORT_FEATURES, awkward_dir).to_pandas()
    )
    (result,) = comparisons.price_linear_pooled(spark, awkward_dir).collect()
    expected = [*counts, *coefs, root_mean_square(errors), errors.abs().mean()]
    assert list(result) == pytest.approx(expected)


def test_per_export_linear_models_match_reference(spark, awkward_dir):
    result = {
        row.export_name: row[1:]
        for row in models.fit_linear(spark, awkward_dir).collect()
    }
    exports = run_sql(ALL_EXPORT_FEATURES, awkward_dir).to_pandas()
    for name in ("plain", "a b+c%20/é="):
        train_rows, _, coefs, _ = get_linear_price_model_metrics(
            exports[exports.export_name == name]
        )
        assert list(result.pop(name)) == pytest.approx([train_rows, *coefs], abs=1e-9)
    assert set(result.values()) == {(0, *[None] * 6)}


def test_price_models_filter_rows_by_required_features(spark, awkward_dir, tmp_path):
    exports_dir = str(tmp_path / "exports")
    writer = create_csv_writer(
        read_table(spark, awkward_dir, "price_export")
    ).partitionBy("export_name")
    writer.save(exports_dir, compression="gzip")
    result = comparisons.price_model(
        spark, exports_dir, str(tmp_path / "out")
    ).toPandas()
    result = result.set_index(["export_name", "model"]).sort_index()
    unpriced_counts = result.loc["unpriced", ["train_rows", "test_rows"]]
    assert unpriced_counts.values.tolist() == [[42, 28], [0, 0], [0, 0]]
    assert list(result.rmse.notna()) == list(
        (result.train_rows > 0) & (result.test_rows > 0)
    )
    assert (
        len(pd.read_parquet(tmp_path / "out" / "predictions"))
        == result.dropna().test_rows.sum()
    )
    assert (
        pd.read_parquet(tmp_path / "out" / "scores").error.count()
        == result.rmse.isna().sum()
    )

    exports = run_sql(ALL_EXPORT_FEATURES, awkward_dir).to_pandas()
    for name in ("plain", "a b+c%20/é="):
        features = exports[exports.export_name == name]
        *counts, _, errors = get_linear_price_model_metrics(features)
        mape = (100 * errors / (features.sales + 1e-5)).abs().mean()
        expected = [*counts, root_mean_square(errors), errors.abs().mean(), mape]
        assert list(result.loc[name, "linear"]) == pytest.approx(expected)
        assert result.train_rows[name, "boosted_full"] == len(features.dropna()) - 28


def test_daily_total_tree_models_outperform_mean_baseline(spark, tmp_path):
    daily_sales = [
        (day(offset), sales)
        for offset, sales in enumerate(generate_seasonal_sales(400, 241, seed=1))
    ]
    source = write_csv_file(tmp_path / "postings.csv", ["date", "sales"], *daily_sales)
    config = FeedConfig(source, id_cols=[], metrics_dir=str(tmp_path))
    result = comparisons.model_comparison(spark, config)
    expected_fold_sizes = {(fold, 3 + 42 * fold, 42) for fold in (1, 2, 3, 4)}
    assert (
        set(collect_sorted_rows(result, "fold", "train_rows", "test_rows"))
        == expected_fold_sizes
    )
    means = result.toPandas().groupby("model").mean().sort_values("rmse")
    assert (means.mae <= means.rmse).all() and (
        means.rmse < 0.6 * means.flat_rmse
    ).all()
    assert len(read_single_csv(tmp_path / "model_comparison")) == 12
    assert [
        row["model"] for row in read_single_csv(tmp_path / "model_ranking")
    ] == list(means.index)


@pytest.mark.parametrize(
    "job",
    [
        models.fit_random_forest,
        models.fit_boosted_depthwise,
        models.fit_boosted_leaf_budget,
    ],
)
def test_each_tree_model_learns_weekly_seasonality(spark, make_dir, job):
    totals = enumerate(generate_seasonal_sales(400, 180, seed=2))
    feed = [
        (str(day(offset)), "CA_1", "tea", str(sales), make_timestamp(0))
        for offset, sales in totals
    ]
    result = job(spark, make_dir(sales_feed=feed)).toPandas()
    assert len(result) == 28
    assert root_mean_square(result.pred - result.sales) < 0.4 * result.sales.std()
