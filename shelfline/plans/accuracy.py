"""Jobs that score the forecasts in ``forecast_log`` against actual sales.

A *pair* is a finite forecast matched with the non-null actual for the same series and date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import HIERARCHY, SERIES_KEYS
from shelfline.functions.metrics import (
    STANDARD_METRICS,
    score_sort_order,
    metric,
    scores,
    sum_or_zero,
)
from shelfline.functions.windows import date_ordered_window, expanding_window
from shelfline.operators.actuals import (
    deduplicate_forecasts,
    get_scorable_forecasts,
    with_actuals,
)
from shelfline.operators.asof import join_as_of
from shelfline.operators.hierarchy import explode_levels
from shelfline.operators.prices import PRICE_KEYS, with_week_price
from shelfline.operators.ranking import with_row_number
from shelfline.operators.selection import filter_to_date_range_of, semi_join_series
from shelfline.operators.series import (
    select_distinct_days,
    repartition_days,
    estimate_partitions,
)
from shelfline.sources.csv_files import write_csv
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.tables import write_output_table, read_table
from shelfline.workspace import resolve_output_path

# Epsilon that keeps the weight finite for a model with zero error.
_BLEND_OFFSET = 1e-6


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecast_log"), read_sales_panel(
        spark, data_dir
    )


def _squared_error() -> Column:
    error = F.col("pred") - F.col("sales")
    return error * error


def _distinct_origins(forecast_log: DataFrame) -> DataFrame:
    """Return each series' distinct forecast origins in a column named ``date``."""
    return forecast_log.select("id", F.col("origin_date").alias("date")).distinct()


def _get_actuals_for_forecast_series(
    forecast_log: DataFrame, panel: DataFrame, tasks: int
) -> DataFrame:
    """Return the non-null daily sales of the series that have forecasts."""
    actuals = repartition_days(panel.filter("sales IS NOT NULL"), tasks=tasks)
    return semi_join_series(actuals, forecast_log.hint("shuffle_hash"))


def _get_values_as_of_origins(
    forecast_log: DataFrame, daily: DataFrame, tasks: int
) -> DataFrame:
    """Return the values of ``daily`` as of each ``origin_date`` of each series."""
    latest = join_as_of(
        _distinct_origins(forecast_log), daily, SERIES_KEYS, "date", tasks
    )
    return latest.withColumnRenamed("date", "origin_date")


def align_actuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each logged forecast with its actual and a ``status`` explaining any missing value."""
    status = (
        F.when(F.col("pred").isNull(), "no_forecast")
        .when(F.col("in_panel").isNull(), "no_row")
        .when(F.col("sales").isNull(), "no_actual")
        .otherwise("scored")
    )
    aligned = (
        with_actuals(*_read_inputs(spark, data_dir), how="left")
        .withColumns({"residual": F.col("sales") - F.col("pred"), "status": status})
        .select(
            "id",
            "model",
            "origin_date",
            "date",
            "step",
            "sales",
            "pred",
            "residual",
            "status",
        )
    )
    return write_output_table(aligned, output_dir, "aligned_forecasts")


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five error metrics per series, model and origin.

    All five are null if any matched day has null sales or lacks a finite forecast.
    """
    grouped = with_actuals(*_read_inputs(spark, data_dir)).groupBy(
        "id", "model", "origin_date"
    )
    return grouped.agg(
        F.count("*").alias("days"), *scores(*STANDARD_METRICS, "mape_offset")
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error with a naive forecast's at each horizon step.

    The naive forecast is the last actual known at the origin; ``relative_mae`` below 1 beats it.
    """
    forecast_log, panel = _read_inputs(spark, data_dir)
    tasks = estimate_partitions(panel)
    actuals = _get_actuals_for_forecast_series(
        forecast_log, panel, tasks
    ).withColumnRenamed("sales", "naive")
    naive = _get_values_as_of_origins(forecast_log, actuals, tasks)
    pairs = get_scorable_forecasts(forecast_log, panel).join(
        naive.filter("naive IS NOT NULL"), ["id", "origin_date"]
    )
    by_step = pairs.groupBy("model", "step").agg(
        F.count("*").alias("pairs"),
        *scores("mae", "rmse"),
        F.avg(F.col("pred") - F.col("sales")).alias("bias"),
        metric("mae", pred="naive").alias("naive_mae"),
    )
    return by_step.withColumn("relative_mae", F.try_divide("mae", "naive_mae"))


def accuracy_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score forecasts after aggregating them to each level of the store and product hierarchy.

    Errors of different series may cancel out, as they do when planning at that level.
    ``wape`` is the absolute error as a percentage of absolute sales.
    """
    pairs = get_scorable_forecasts(*_read_inputs(spark, data_dir), carry=HIERARCHY)
    nodes = explode_levels(pairs, ["item", "dept", "cat", "store", "state", "total"])
    node_totals = nodes.groupBy("model", "level", "node", "origin_date", "date").agg(
        F.sum("sales").alias("sales"), F.sum("pred").alias("pred")
    )
    wape = F.try_divide(
        100 * F.sum(F.abs(F.col("pred") - F.col("sales"))), F.sum(F.abs("sales"))
    )
    rollup = node_totals.groupBy("model", "level", "node").agg(
        F.count("*").alias("points"), *scores("mae", "rmse"), wape.alias("wape")
    )
    return write_output_table(rollup, output_dir, "accuracy_rollup")


def _compute_rmsse_scales(forecast_log: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute the RMSSE scale per series and origin.

    The scale is the mean squared first difference of sales since the first non-zero value.
    """
    has_started = F.bool_or(F.col("sales") != 0).over(
        expanding_window(SERIES_KEYS, include_current=False)
    )
    sales_diff = (
        F.col("sales") - F.lag("sales").over(date_ordered_window(SERIES_KEYS))
    ).cast("double")
    tasks = estimate_partitions(panel)
    actuals = _get_actuals_for_forecast_series(forecast_log, panel, tasks)
    diffs = actuals.select("id", "date", F.when(has_started, sales_diff).alias("move"))
    scale = F.avg(F.col("move") * F.col("move")).over(expanding_window(SERIES_KEYS))
    return _get_values_as_of_origins(
        forecast_log, diffs.select("id", "date", scale.alias("scale")), tasks
    )


def _recent_revenue(
    forecast_log: DataFrame, panel: DataFrame, sell_prices: DataFrame
) -> DataFrame:
    """Compute ``revenue`` per series and origin over the 28 days ending on the origin."""
    period_date = F.explode(
        F.sequence(F.date_sub("origin_date", 27), "origin_date")
    ).alias("date")
    periods = (
        forecast_log.select("origin_date").distinct().select("origin_date", period_date)
    )
    daily = semi_join_series(
        select_distinct_days(filter_to_date_range_of(panel, periods), PRICE_KEYS),
        forecast_log,
    )
    revenue = sum_or_zero(F.col("sales") * F.col("sell_price")).alias("revenue")
    period_sales = with_week_price(daily, sell_prices).join(periods, "date")
    return period_sales.groupBy("id", "origin_date").agg(revenue)


def weighted_scaled_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by root mean squared scaled error (RMSSE), weighted by recent revenue.

    A series' RMSSE is its RMSE divided by the in-sample RMSE of a one-step naive forecast
    (Hyndman and Koehler 2006). Series with constant sales cannot be scaled and are excluded.
    """
    forecast_log, panel = _read_inputs(spark, data_dir)
    revenue = _recent_revenue(
        forecast_log, panel, read_table(spark, data_dir, "sell_prices")
    )
    series_errors = (
        get_scorable_forecasts(forecast_log, panel)
        .groupBy("id", "origin_date", "model")
        .agg(F.avg(_squared_error()).alias("mse"))
        .join(
            _compute_rmsse_scales(forecast_log, panel)
            .filter("scale > 0")
            .hint("merge"),
            ["id", "origin_date"],
        )
        .join(revenue.hint("merge"), ["id", "origin_date"], "left")
    )
    rmsse = F.sqrt(F.col("mse") / F.col("scale"))
    weight = F.greatest("revenue", F.lit(0.0))
    return series_errors.groupBy("model", "origin_date").agg(
        F.count("*").alias("series_count"),
        F.avg(rmsse).alias("mean_error"),
        F.try_divide(F.sum(weight * rmsse), F.sum(weight)).alias("weighted_error"),
    )


def series_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all series of the panel by RMSE for each model, and write the ranking as CSV.

    Series without a score come last, as ``not_forecast`` or ``not_scored``.
    """
    forecast_log, panel = _read_inputs(spark, data_dir)
    scored = (
        with_actuals(forecast_log, panel, how="left")
        .groupBy("model", "id")
        .agg(
            F.count(_squared_error()).alias("pairs"),
            F.sqrt(F.avg(_squared_error())).alias("rmse"),
        )
    )
    # There are few model names, so use a scalar subquery to avoid a cross join with the series.
    models = forecast_log.agg(F.collect_set("model")).scalar()
    series = panel.select("id").distinct().withColumn("models", models)
    error = F.when(F.col("pairs").isNull(), "not_forecast").when(
        F.col("pairs") == 0, "not_scored"
    )
    entries = (
        series.select(F.explode("models").alias("model"), "id")
        .join(scored, ["model", "id"], "left")
        .withColumns({"error": error, "pairs": F.coalesce("pairs", F.lit(0))})
    )
    ranked = with_row_number(
        entries, [score_sort_order(), "id"], "rank", groups=["model"]
    )
    leaderboard = ranked.select("model", "id", "rank", "pairs", "rmse", "error")
    path = f"{resolve_output_path(spark, output_dir, 'leaderboard')}/leaderboard"
    write_csv(leaderboard.orderBy("model", "rank"), path)
    return leaderboard


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' forecasts, weighting each by its past accuracy on that series.

    Each weight is the inverse of the model's mean squared error as of the origin. If any model has
    no error history yet, the unweighted mean is used and ``weighted`` is false.
    """
    forecast_log, panel = _read_inputs(spark, data_dir)
    keys = ["id", "model"]
    daily_errors = (
        get_scorable_forecasts(forecast_log, panel)
        .groupBy(*keys, "date")
        .agg(F.sum(_squared_error()).alias("squares"), F.count("*").alias("pairs"))
    )
    running_mse = F.sum("squares").over(expanding_window(keys)) / F.sum("pairs").over(
        expanding_window(keys)
    )
    weights = daily_errors.select(
        *keys,
        F.col("date").alias("origin_date"),
        (1 / (running_mse + _BLEND_OFFSET)).alias("weight"),
    )
    forecasts = deduplicate_forecasts(forecast_log).filter("pred IS NOT NULL")
    has_all_weights = F.count("weight") == F.count("*")
    weighted_mean = F.try_divide(
        F.sum(F.col("weight") * F.col("pred")), F.sum("weight")
    )
    return (
        join_as_of(forecasts, weights, keys, "origin_date")
        .groupBy("id", "origin_date", "date")
        .agg(
            F.count("*").cast("int").alias("model_count"),
            has_all_weights.alias("weighted"),
            F.when(has_all_weights, weighted_mean)
            .otherwise(F.avg("pred"))
            .alias("pred"),
        )
    )


def approx_error_bands(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of residuals by model and horizon step.

    Adding them to a forecast gives a prediction interval. They come from quantile sketches merged
    across tasks, with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = F.percentile_approx(
        F.col("sales") - F.col("pred"), [0.05, 0.5, 0.95], accuracy
    )
    by_step = get_scorable_forecasts(*_read_inputs(spark, data_dir)).groupBy(
        "model", "step"
    )
    return by_step.agg(
        F.count("*").alias("pairs"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(["p05", "p50", "p95"])
        ),
    )
