"""Test jobs with no SQL equivalent against Python references on the same edge-case series."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from shelfline.plans import forecasts, patterns, reports
from shelfline.plans.accuracy import approx_error_bands
from shelfline.plans.accuracy_sql import FORECAST_RESIDUALS
from tests.helpers import (
    load_panel_series,
    collect_sorted_rows,
    fit_min_norm_least_squares,
)
from tests.sample_data import series
from tests.sql_check import run_sql


def holt_winters(values):
    level = values[:7].mean()
    trend, season = (values[7:14].mean() - level) / 7, values[:7] - level
    for t in range(7, len(values)):
        value, seasonal_effect = values[t], season[t % 7]
        new_level = 0.2 * (value - seasonal_effect) + 0.8 * (level + trend)
        season[t % 7] = 0.1 * (value - level - trend) + 0.9 * seasonal_effect
        level, trend = new_level, 0.01 * (new_level - level) + 0.99 * trend
    return [
        level + step * trend + season[(len(values) + step - 1) % 7]
        for step in range(1, 29)
    ]


def recursive_regression(values):
    lags, history = (1, 7, 14, 28), list(values)
    x = [[values[t - lag] for lag in lags] for t in range(28, len(values))]
    coefficients = fit_min_norm_least_squares(x, values[28:])
    for _ in range(28):
        history.append(coefficients @ [1, *(history[-lag] for lag in lags)])
    return history[-28:]


@pytest.mark.parametrize(
    ("job", "min_days", "by_loop"),
    [
        (forecasts.holt_winters_forecast, 14, holt_winters),
        (forecasts.recursive_linear_forecast, 180, recursive_regression),
    ],
)
def test_forecasts_match_reference_on_zero_filled_series(
    spark, awkward_dir, job, min_days, by_loop
):
    expected = {
        (series_id, step, sales.index[-1].date() + dt.timedelta(step)): pred
        for series_id, sales in load_panel_series(awkward_dir).items()
        if len(values := sales.asfreq("D").fillna(0).to_numpy()) >= min_days
        for step, pred in enumerate(by_loop(values), 1)
    }
    result = collect_sorted_rows(job(spark, awkward_dir), "id", "step", "date", "pred")
    assert len(result) == len(expected)
    assert {row[:3]: row[3] for row in result} == pytest.approx(
        expected, rel=1e-9, abs=1e-9
    )


def test_error_band_quantiles_are_within_rank_tolerance(spark, shop_dir):
    residuals_pdf = run_sql(FORECAST_RESIDUALS, shop_dir).to_pandas()
    groups = {
        key: np.sort(rows.residual)
        for key, rows in residuals_pdf.groupby(["model", "step"])
    }
    bands = approx_error_bands(spark, shop_dir).collect()
    assert len(bands) == len(groups)
    for model, step, count, *estimates in bands:
        residuals = groups[model, step]
        assert count == len(residuals)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            low = math.floor((quantile - 0.005) * count) - 1
            high = math.ceil((quantile + 0.005) * count)
            assert residuals[max(low, 0)] <= estimate <= residuals[min(high, count - 1)]


def test_selling_items_are_estimated_over_calendar_months(spark, make_dir):
    def make_sales_rows(items, day_offset, store):
        return [
            series(f"{store}/{i}", [1], day_offset, store=store, item=str(i))[0]
            for i in items
        ]

    panel = make_sales_rows(range(6000), 0, "CA_1") + make_sales_rows(
        range(3000, 9000), 1, "CA_2"
    )
    panel += make_sales_rows(range(8000, 12000), 65, "CA_1") + make_sales_rows(
        range(5), 100, "CA_1"
    )
    panel += series("unsold", [0] * 200)
    estimates = reports.approx_selling_items(spark, make_dir(sales_panel=panel))
    state_rows = collect_sorted_rows(
        estimates.where("level = 'state'").drop("level", "node")
    )
    assert [row[0].month for row in state_rows] == [12, 2, 3]
    expected = [(9000, 9000), (4000, 12000), (5, 4005)]
    np.testing.assert_allclose([row[1:] for row in state_rows], expected, rtol=0.03)


def test_sample_has_exact_quotas_and_full_histories_and_respects_seed(
    spark, make_dir, tmp_path
):
    dept_sizes = {"FOOD_1": 30, "FOOD_2": 31, "HOME_1": 1}
    panel = [
        row
        for dept, size in dept_sizes.items()
        for i in range(size)
        for row in series(f"{dept}/{i}", [1, None], start=29, dept=dept)
    ]

    def collect_sample(rows, **options):
        sample_df = reports.sample_series(
            spark, make_dir(sales_panel=rows), str(tmp_path), **options
        )
        return collect_sorted_rows(sample_df.where("chosen"), "dept_id", "id", "days")

    reseeded_sample = collect_sample(panel, seed=7)
    default_sample = collect_sample(panel[::-1] * 2)
    assert default_sample == collect_sample(panel) != reseeded_sample
    assert [dept for dept, _, _ in default_sample] == ["FOOD_1"] * 3 + [
        "FOOD_2"
    ] * 4 + ["HOME_1"]
    stored_df = spark.read.parquet(str(tmp_path / "sample" / "sales_panel.parquet"))
    assert (
        collect_sorted_rows(stored_df.groupBy("dept_id", "id").count())
        == default_sample
    )


def test_weekly_clustering_converges_independently_of_parallelism(
    spark, uncoalesced, set_parallelism, shop_dir
):
    def run_clustering(session, cores):
        set_parallelism(cores)
        clusters_pdf = patterns.cluster_weekly_shapes(session, shop_dir).toPandas()
        return clusters_pdf.set_index("id").sort_index()

    result = run_clustering(spark, 2)
    rerun_result = run_clustering(uncoalesced, 11)
    assert set(result.cluster) == {0, 1, 2, 3} and list(result.cluster) == list(
        rerun_result.cluster
    )
    weekday_means = pd.DataFrame(
        {
            series_id: sales.clip(0).groupby(sales.index.weekday).mean()
            for series_id, sales in load_panel_series(shop_dir).items()
        }
    )
    profiles = (weekday_means / weekday_means.sum()).T.dropna().sort_index()
    np.testing.assert_allclose(np.stack(result.profile), profiles)
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(result.cluster)
    np.testing.assert_allclose(distances.min(axis=1), result.distance, atol=1e-12)


@pytest.mark.parametrize("shapes", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_weekly_profiles(spark, make_dir, shapes):
    weeks = [[scale] * 7 for scale in range(1, 40)]
    weeks += [[1] * 6 + [peak] for peak in range(2, shapes + 1)] + [[0] * 7, [1] * 6]
    panel = [row for i, week in enumerate(weeks) for row in series(str(i), week)]
    clusters = (
        patterns.cluster_weekly_shapes(spark, make_dir(sales_panel=panel))
        .toPandas()
        .cluster
    )
    assert len(clusters) == len(weeks) - 2 and set(clusters) == set(
        range(min(shapes, 4))
    )
