"""Jobs that forecast daily sales for each series with baselines and statistical models."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import HORIZON
from shelfline.functions import smoothing
from shelfline.functions.constants import one_based_sequence
from shelfline.functions.metrics import sum_or_zero
from shelfline.functions.parsing import finite
from shelfline.functions.smoothing import HOLT_WINTERS_WEIGHTS, WEEK
from shelfline.learners.arima import ArimaFit, fit_seasonal_arima
from shelfline.learners.least_squares import forecast_recursively
from shelfline.operators.baselines import backtest, forecast_ahead, moving_average
from shelfline.operators.selection import date_bounds, days_before
from shelfline.operators.series import (
    select_distinct_days,
    explode_forecasts,
    collect_histories,
    zero_filled_series,
)
from shelfline.operators.splits import rolling_folds
from shelfline.sources.csv_files import write_csv
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.tables import write_output_table, read_table
from shelfline.workspace import materialize, resolve_output_path

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def baseline_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast ``horizon`` days past each series' last date with all three baselines."""
    forecasts = forecast_ahead(
        collect_histories(read_sales_panel(spark, data_dir)), horizon
    )
    output_df = forecasts.select("id", "model", "step", "date", "pred")
    return write_output_table(output_df, output_dir, "baseline_forecasts")


def best_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each series with the baseline that has its lowest mean backtest RMSE.

    Series that are too short or too sparse to score fall back to the moving average. Writes the
    selected models to ``chosen_models`` and the result to ``forecasts``.
    """
    output_path = resolve_output_path(spark, output_dir, "best_baseline")
    series = collect_histories(read_sales_panel(spark, data_dir))
    fold_scores = backtest(rolling_folds(series, horizon=horizon)).where(
        "rmse IS NOT NULL"
    )
    mean_scores = fold_scores.groupBy("id", "model").agg(
        F.avg("rmse").alias("backtest_rmse")
    )
    best_model_expr = F.min(
        F.struct(F.round("backtest_rmse", 6), "model", "backtest_rmse")
    )
    best_models = mean_scores.groupBy("id").agg(best_model_expr.alias("best"))
    forecasts = (
        forecast_ahead(series.join(best_models, "id", "left"), horizon)
        .where(F.col("model") == F.coalesce("best.model", F.lit(moving_average().name)))
        .select("id", "step", "date", "model", "best.backtest_rmse", "pred")
    )
    output_df = write_output_table(forecasts, output_path, "forecasts")
    chosen_models = output_df.where("step = 1").select("id", "model", "backtest_rmse")
    write_output_table(chosen_models, output_path, "chosen_models")
    return output_df


def forecast_wide_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest forecast per series and model as CSV, with one column per forecast step."""
    forecast_log = read_table(spark, data_dir, "forecast_log").withColumns(
        {"step": F.datediff("date", "origin_date"), "pred": finite(F.col("pred"))}
    )
    pivot_exprs = {
        f"f{step}": f"max(if(step = {step}, pred, NULL))"
        for step in range(1, HORIZON + 1)
    }
    pivoted_df = forecast_log.groupBy("id", "model", "origin_date").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in pivot_exprs.items())
    )
    latest_forecasts = pivoted_df.groupBy("id", "model").agg(
        F.max("origin_date").alias("origin_date"),
        *(F.expr(f"max_by({name}, origin_date) AS {name}") for name in pivot_exprs),
    )
    wide_df = materialize(latest_forecasts)
    write_csv(
        wide_df,
        f"{resolve_output_path(spark, output_dir, 'forecasts')}/wide_forecasts",
        ["model"],
    )
    return wide_df


def top_down_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast each store department's total and allocate it to its series by recent volume.

    The total is a seasonal naive forecast that repeats the department's last week. Shares come
    from the last 28 days and sum to one, so series forecasts always sum to the department forecast.
    """
    panel = read_sales_panel(spark, data_dir)
    max_date = date_bounds(panel)[1]
    group_cols = ["store_id", "dept_id"]
    recent_sales = select_distinct_days(
        panel.where(F.col("date") > days_before(max_date, 28)), group_cols
    )
    last_week_dates = {
        f"day_{day}": days_before(max_date, WEEK - day) for day in range(1, WEEK + 1)
    }
    series_totals = recent_sales.groupBy(*group_cols, "id").agg(
        F.greatest(sum_or_zero("sales"), F.lit(0)).alias("volume"),
        *(
            sum_or_zero(F.when(F.col("date") == date, F.col("sales"))).alias(name)
            for name, date in last_week_dates.items()
        ),
    )
    group_totals = series_totals.groupBy(*group_cols).agg(
        F.sum("volume").alias("group_volume"),
        F.count("*").alias("members"),
        F.array(*map(F.sum, last_week_dates)).cast("array<double>").alias("last_week"),
    )
    forecast_steps = series_totals.join(group_totals, group_cols).withColumn(
        "step", F.explode(one_based_sequence(horizon))
    )
    group_pred = F.get("last_week", (F.col("step") - 1) % WEEK)
    share = F.coalesce(F.try_divide("volume", "group_volume"), 1 / F.col("members"))
    return forecast_steps.select(
        *group_cols,
        "id",
        "step",
        F.date_add(days_before(max_date, 0), "step").alias("date"),
        group_pred.alias("group_pred"),
        share.alias("share"),
        (share * group_pred).alias("pred"),
    )


def _collect_non_null_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each series' non-null sales into a date-ordered ``values`` array, ignoring gaps."""
    values = F.array_compact("history.sales").cast("array<double>")
    return collect_histories(read_sales_panel(spark, data_dir)).select(
        "id", values.alias("values")
    )


def exponential_smoothing(
    spark: SparkSession, data_dir: str, alphas: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Fit simple exponential smoothing to each series, selecting alpha by one-step-ahead error.

    ``pred`` is the final level, which is the forecast for the entire horizon.
    """
    series = _collect_non_null_sales(spark, data_dir).where(F.size("values") > 0)
    fitted_df = series.select(
        "id",
        F.size("values").cast("bigint").alias("days"),
        smoothing.smoothing_trials(F.col("values"), alphas).alias("trials"),
    ).withColumn("best", smoothing.best_trial(F.col("trials")))
    rmse = F.sqrt(F.try_divide("best.sse", F.col("days") - 1))
    return fitted_df.select(
        "id",
        "days",
        "best.alpha",
        F.col("best.level").alias("pred"),
        rmse.alias("rmse"),
    )


def holt_winters_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    alpha: float = HOLT_WINTERS_WEIGHTS[0],
    beta: float = HOLT_WINTERS_WEIGHTS[1],
    gamma: float = HOLT_WINTERS_WEIGHTS[2],
) -> DataFrame:
    """Forecast each series with at least two weeks of history using Holt-Winters smoothing.

    ``alpha``, ``beta`` and ``gamma`` are the smoothing parameters for level, trend and weekly
    seasonality. Missing days are filled with 0.
    """
    series = zero_filled_series(read_sales_panel(spark, data_dir), min_days=2 * WEEK)
    preds = smoothing.holt_winters(F.col("values"), horizon, alpha, beta, gamma)
    return explode_forecasts(series, preds).select("id", "step", "date", "pred")


def intermittent_forecast(
    spark: SparkSession, data_dir: str, weight: float = 0.1
) -> DataFrame:
    """Forecast intermittent daily demand with Croston's method (smoothed size / smoothed interval)."""
    series = _collect_non_null_sales(spark, data_dir)
    demand_events = series.select(
        "id", smoothing.demand_events(F.col("values")).alias("events")
    )
    fitted_df = demand_events.withColumn(
        "fit", smoothing.croston(F.col("events"), weight)
    )
    return fitted_df.select(
        "id",
        F.size("events").cast("bigint").alias("demands"),
        F.col("fit.units").alias("demand_size"),
        F.col("fit.interval").alias("demand_interval"),
        F.coalesce(F.col("fit.units") / F.col("fit.interval"), F.lit(0.0)).alias(
            "pred"
        ),
    )


def recursive_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    lags: Sequence[int] = (1, 7, 14, 28),
    min_days: int = 180,
) -> DataFrame:
    """Recursively forecast each series of at least ``min_days`` days with a linear autoregression."""
    if min_days <= max(lags):
        raise ValueError("min_days must be greater than the longest lag")

    @F.pandas_udf("array<double>")
    def forecast_udf(values: pd.Series) -> pd.Series:
        return values.map(lambda history: forecast_recursively(history, lags, horizon))

    series = zero_filled_series(read_sales_panel(spark, data_dir), min_days)
    return explode_forecasts(series, forecast_udf("values")).select(
        "id", "step", "date", "pred"
    )


def seasonal_arima_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON, min_days: int = 180
) -> DataFrame:
    """Forecast each series of at least ``min_days`` days with a weekly seasonal ARIMA model.

    Each row includes its series' coefficients ``phi`` and ``theta`` and its sum of squared
    errors ``sse``.
    """
    if min_days <= WEEK:
        raise ValueError("min_days must be more than a week")

    @F.pandas_udf("phi double, theta double, sse double, preds array<double>")
    def fit_arima_udf(values: pd.Series) -> pd.DataFrame:
        fits = [fit_seasonal_arima(history, horizon, WEEK) for history in values]
        return pd.DataFrame(fits, columns=ArimaFit._fields)

    series = zero_filled_series(read_sales_panel(spark, data_dir), min_days)
    forecasts = explode_forecasts(
        series.withColumn("fit", fit_arima_udf("values")), F.col("fit.preds")
    )
    return forecasts.select(
        "id", "step", "date", "fit.phi", "fit.theta", "fit.sse", "pred"
    )
