"""Standalone steps that generate baseline forecasts, score forecasts and write the results.

Logged forecasts extend beyond the known sales and have missing values, so only complete
forecast/actual pairs are scored. ``scored_days`` and ``skipped_days`` report each score's coverage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.metrics import STANDARD_METRICS, score_sort_order, metric
from shelfline.operators import baselines
from shelfline.operators.actuals import with_actuals
from shelfline.operators.cleaning import is_complete
from shelfline.operators.reshape import union_by_name
from shelfline.operators.series import collect_histories
from shelfline.operators.splits import holdout, rolling_folds, with_fold_dates
from shelfline.plans.steps.tables import daily_total
from shelfline.sources.csv_files import write_report
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.runs import run_name
from shelfline.sources.tables import write_output_table, read_table
from shelfline.workspace import resolve_output_path


def _forecast_with_baseline(
    spark: SparkSession, data_dir: str, baseline: baselines.Baseline
) -> DataFrame:
    series = collect_histories(read_sales_panel(spark, data_dir))
    forecasts = baselines.forecast_ahead(series, baselines=[baseline])
    return forecasts.select("id", "step", "date", "pred")


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 28 days of every series by repeating its last value."""
    return _forecast_with_baseline(spark, data_dir, baselines.naive())


def forecast_moving_average(
    spark: SparkSession, data_dir: str, window: int = 7
) -> DataFrame:
    """Forecast 28 days of every series by repeating the mean of its last ``window`` rows."""
    return _forecast_with_baseline(spark, data_dir, baselines.moving_average(window))


def forecast_seasonal_naive(
    spark: SparkSession, data_dir: str, season: int = 7
) -> DataFrame:
    """Forecast 28 days of every series by repeating its last season."""
    return _forecast_with_baseline(spark, data_dir, baselines.seasonal_naive(season))


def _score_forecast_log(
    spark: SparkSession, data_dir: str, keys: list[str], *metrics: str
) -> DataFrame:
    """Score the days with a finite forecast and known sales, and count the skipped days."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    panel = read_sales_panel(spark, data_dir)
    is_scorable = is_complete(["pred", "sales"])
    counts = F.count_if(is_scorable).alias("scored_days"), F.count_if(
        ~is_scorable
    ).alias("skipped_days")
    metric_columns = (metric(name, skip_missing=True).alias(name) for name in metrics)
    return (
        with_actuals(forecast_log, panel, "left")
        .groupBy(*keys)
        .agg(*metric_columns, *counts)
    )


def metric_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the logged forecasts per series and model."""
    return _score_forecast_log(spark, data_dir, ["id", "model"], "mae")


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error of the logged forecasts per series and model."""
    return _score_forecast_log(spark, data_dir, ["id", "model"], "rmse")


def metric_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute percentage error of the logged forecasts per series and model."""
    return _score_forecast_log(spark, data_dir, ["id", "model"], "mape")


def metric_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symmetric MAPE of the logged forecasts per series and model."""
    return _score_forecast_log(spark, data_dir, ["id", "model"], "smape")


def metric_mape_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset MAPE of the logged forecasts per series and model."""
    return _score_forecast_log(spark, data_dir, ["id", "model"], "mape_offset")


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four standard metrics per logged model over all series, lowest RMSE first."""
    return _score_forecast_log(spark, data_dir, ["model"], *STANDARD_METRICS).orderBy(
        score_sort_order(), "model"
    )


def write_metrics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metrics per logged model and forecast origin to one CSV file, and read it back."""
    report = _score_forecast_log(
        spark, data_dir, ["origin_date", "model"], *STANDARD_METRICS
    )
    path = f"{resolve_output_path(spark, output_dir, 'metrics')}/logged_models"
    return write_report(report, path, ["origin_date", score_sort_order(), "model"])


def write_baseline_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each series' seasonal-naive holdout predictions using the models' output schema."""
    holdout_df = holdout(collect_histories(read_sales_panel(spark, data_dir)))
    predictions = baselines.forecast_folds(holdout_df, [baselines.seasonal_naive()])
    return write_output_table(
        predictions.select("date", "id", "sales", "pred"), output_dir, "predictions"
    )


def _build_daily_total_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_folds(collect_histories(daily_total(spark, data_dir), keys=[]))


def _backtest_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.backtest(
        rolling_folds(collect_histories(read_sales_panel(spark, data_dir)))
    )


def fold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last training date of each backtest fold of the daily total."""
    folds = with_fold_dates(_build_daily_total_folds(spark, data_dir))
    return folds.selectExpr(
        "fold", "train_start AS fold_start", "train_end AS fold_end"
    )


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the baselines by their mean scores across all folds and series."""
    return baselines.rank_models(_backtest_all_series(spark, data_dir))


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-series backtest scores with those of the daily total, whose id is null."""
    total_scores = baselines.backtest(
        _build_daily_total_folds(spark, data_dir), keys=[]
    )
    return union_by_name([_backtest_all_series(spark, data_dir), total_scores])


def run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard name and comma-separated feature list of each recorded boosted run."""
    return read_table(spark, data_dir, "run_records").select(
        "run_id",
        run_name(F.lit("boosted"), "series_id", "variant_name").alias("run_name"),
        F.array_join("features", ",").alias("feature_list"),
    )
