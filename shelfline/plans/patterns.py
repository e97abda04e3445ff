"""Demand pattern analysis jobs that inform feature and model selection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.columns import SEED, SERIES_KEYS
from shelfline.functions.arrays import array_sum
from shelfline.functions.constants import one_based_sequence
from shelfline.functions.dates import EVENT_NAME
from shelfline.functions.windows import (
    WindowFrame,
    expanding_window,
    full_series_window,
)
from shelfline.operators.clustering import with_clusters
from shelfline.operators.occasions import with_calendar_flags
from shelfline.operators.prices import PRICE_KEYS, weekly_prices
from shelfline.operators.series import (
    select_distinct_days,
    collect_histories,
    mean_sales,
    partition_daily_series,
)
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.tables import read_table

# Demand classification thresholds, scaled by 100 (Syntetos, Boylan and Croston 2005).
_INTERVAL_LIMIT = 132
_CV2_LIMIT = 49


def calendar_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift of each event and of SNAP benefit days, by state and category.

    ``lift`` is the ratio of actual to expected units, where the baseline is each series' mean
    sales on the same weekday, excluding event and SNAP days.
    """
    calendar = read_table(spark, data_dir, "retail_calendar")
    non_null_sales = read_sales_panel(spark, data_dir).filter("sales IS NOT NULL")
    matched_sales = non_null_sales.join(
        F.broadcast(calendar.select("date").distinct()), "date", "left_semi"
    )
    daily_sales = with_calendar_flags(
        select_distinct_days(matched_sales, ["state_id", "cat_id"]), calendar
    )
    is_snap_day = (F.col("snap") == 1).alias("is_benefit")
    day_type_totals = daily_sales.groupBy(
        "id",
        "state_id",
        "cat_id",
        F.weekday("date").alias("dow"),
        is_snap_day,
        EVENT_NAME,
    ).agg(F.count("*").alias("row_count"), F.sum("sales").alias("units"))

    weekday_window = Window.partitionBy("id", "dow")
    is_baseline_day = ~F.col("is_benefit") & F.col(EVENT_NAME).isNull()
    baseline_units, baseline_row_count = (
        F.sum(F.when(is_baseline_day, F.col(name))).over(weekday_window)
        for name in ("units", "row_count")
    )
    occasions = F.array(
        F.when(F.col("is_benefit"), "snap"), F.concat(F.lit("event:"), EVENT_NAME)
    )
    totals = (
        day_type_totals.withColumn(
            "expected_units", F.col("row_count") * (baseline_units / baseline_row_count)
        )
        .filter("expected_units IS NOT NULL")
        .withColumn("occasion", F.explode(F.array_compact(occasions)))
        .groupBy("state_id", "cat_id", "occasion")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "units", "expected_units")
            )
        )
    )
    expected_units = F.col("expected_units")
    return totals.withColumn(
        "lift", F.when(expected_units > 1e-9, F.col("units") / expected_units)
    )


def demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy.

    ``mean_interval`` is the average demand interval and ``cv2`` is the squared coefficient of
    variation of demand sizes. Series with fewer than two days of positive sales are ``too_few``.
    """
    has_demand = F.col("sales") > 0
    daily_sales = partition_daily_series(read_sales_panel(spark, data_dir))
    demand = F.when(has_demand, F.col("sales").cast("decimal(16, 0)"))
    demand_stats = (
        daily_sales.withColumn(
            "has_started", F.bool_or(has_demand).over(expanding_window(SERIES_KEYS))
        )
        .groupBy("id")
        .agg(
            F.count(demand).alias("demand_days"),
            F.count(F.when(F.col("has_started"), F.col("sales"))).alias("active_days"),
            F.sum(demand).cast("decimal(18, 0)").alias("total"),
            F.sum(demand * demand).alias("squares"),
        )
    )
    # Compare as integers so rounding cannot misclassify a series that is exactly on a threshold.
    demand_days = F.col("demand_days")
    total_squared = F.col("total") * F.col("total")
    cv2_numerator = demand_days * F.col("squares") - total_squared
    is_frequent = 100 * F.col("active_days") < _INTERVAL_LIMIT * demand_days
    has_low_variation = 100 * cv2_numerator < _CV2_LIMIT * total_squared
    demand_class = (
        F.when(demand_days < 2, "too_few")
        .when(is_frequent & has_low_variation, "smooth")
        .when(is_frequent, "erratic")
        .when(has_low_variation, "intermittent")
        .otherwise("lumpy")
    )
    return demand_stats.select(
        "id",
        "demand_days",
        F.when(demand_days >= 2, F.col("active_days") / demand_days).alias(
            "mean_interval"
        ),
        F.when(
            demand_days >= 2,
            cv2_numerator.cast("double") / total_squared.cast("double"),
        ).alias("cv2"),
        demand_class.alias("demand_class"),
    )


def lag_correlations(
    spark: SparkSession, data_dir: str, max_lag: int = 28
) -> DataFrame:
    """Compute each series' sales autocorrelation at lags of 1 to ``max_lag`` rows."""
    sales_values = F.col("history.sales").cast("array<double>").alias("values")
    series = collect_histories(read_sales_panel(spark, data_dir)).select(
        "id", sales_values
    )
    lagged_pairs = (
        series.withColumn("lag_rows", F.explode(one_based_sequence(max_lag)))
        .select("*", F.posexplode("values").alias("row", "now"))
        .select(
            "id",
            "lag_rows",
            "now",
            F.get("values", F.expr("row - lag_rows")).alias("earlier"),
        )
    )
    # Spark's built-in corr fails if either input is constant. Merging partial aggregates can give
    # a constant input a tiny nonzero variance, so compare against a tolerance.
    sums_of_squares = F.regr_sxx("now", "earlier"), F.regr_syy("now", "earlier")
    correlation = F.regr_sxy("now", "earlier") / F.sqrt(
        sums_of_squares[0] * sums_of_squares[1]
    )
    return lagged_pairs.groupBy("id", "lag_rows").agg(
        F.regr_count("now", "earlier").alias("pairs"),
        F.when(F.least(*sums_of_squares) > 1e-9, correlation).alias("correlation"),
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into a centred 7-day trend, weekly seasonality and a remainder."""
    trend_window = WindowFrame(SERIES_KEYS, -3, 3, in_days=True)
    daily_sales = partition_daily_series(read_sales_panel(spark, data_dir))
    sales_with_trend = daily_sales.withColumn(
        "trend", trend_window.mean(only_full=True)
    )

    series_window = full_series_window(SERIES_KEYS)
    detrended = F.col("sales") - F.col("trend")
    dow = F.weekday("date")
    weekday_effects = {
        f"effect_{day}": F.avg(F.when(dow == day, detrended)).over(series_window)
        for day in range(7)
    }
    seasonal = (
        F.get(F.array(*weekday_effects), dow) - F.expr(" + ".join(weekday_effects)) / 7
    )
    return sales_with_trend.withColumns(weekday_effects).select(
        *sales_with_trend.columns,
        seasonal.alias("seasonal"),
        (detrended - seasonal).alias("remainder"),
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity of demand.

    Elasticity is the slope of log weekly sales on log price. Store fixed effects prevent
    differences in store size and price level from confounding the estimate.
    """
    weekly_sales = mean_sales(read_sales_panel(spark, data_dir), PRICE_KEYS).filter(
        "mean_sales > 0"
    )
    sales_with_prices = weekly_sales.join(
        weekly_prices(read_table(spark, data_dir, "sell_prices")), list(PRICE_KEYS)
    )
    log_sales = F.log("mean_sales")
    log_price = F.log("sell_price")
    has_price_variation = F.min("sell_price") < F.max("sell_price")
    store_stats = sales_with_prices.groupBy("item_id", "store_id").agg(
        F.count("*").alias("weeks"),
        F.when(has_price_variation, F.regr_sxy(log_sales, log_price)).alias(
            "co_movement"
        ),
        F.when(has_price_variation, F.regr_sxx(log_sales, log_price)).alias(
            "price_movement"
        ),
    )
    return store_stats.groupBy("item_id").agg(
        F.sum("weeks").alias("weeks"),
        F.count("*").alias("stores"),
        F.try_divide(F.sum("co_movement"), F.sum("price_movement")).alias("elasticity"),
    )


def cluster_weekly_shapes(
    spark: SparkSession, data_dir: str, clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster series by weekly sales profile so that similar series can share a model.

    ``profile`` is each weekday's share of mean weekly sales, starting on Monday. Negative sales
    (returns) are clipped to 0.
    """
    daily_sales = select_distinct_days(
        read_sales_panel(spark, data_dir).filter("sales IS NOT NULL")
    )
    clipped_sales = F.greatest("sales", F.lit(0))
    dow = F.weekday("date")
    weekday_means = F.array(
        *(F.avg(F.when(dow == day, clipped_sales)) for day in range(7))
    ).alias("means")
    weekday_stats = (
        daily_sales.groupBy("id")
        .agg(weekday_means)
        .withColumn("total", array_sum(F.col("means")))
    )
    profile = F.transform("means", lambda mean: mean / F.col("total")).alias("profile")
    return with_clusters(
        weekday_stats.filter("total > 0").select("id", profile), 7, clusters, seed
    )
