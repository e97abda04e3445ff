"""Individual feature groups, computed for all panel or export rows, including warm-up rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.columns import SERIES_KEYS
from shelfline.functions.dates import date_parts
from shelfline.functions.windows import running_sales
from shelfline.operators import features
from shelfline.operators.series import select_distinct_days, partition_daily_series
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.postings import read_exports
from shelfline.sources.tables import read_table


def _select_sales_features(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    panel = read_sales_panel(spark, data_dir, portioned=True)
    return features.panel_feature_rows(panel, spread=True).select(
        "id", "date", "sales", *names
    )


def _select_calendar_feature(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    calendar = read_table(spark, data_dir, "retail_calendar")
    panel_features = features.panel_feature_rows(
        read_sales_panel(spark, data_dir), calendar
    )
    return panel_features.select("id", "date", name)


def _select_date_features(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    daily_sales = select_distinct_days(read_sales_panel(spark, data_dir))
    return daily_sales.select("id", "date").withColumns(date_parts(*names))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lagged by 7, 14 and 28 rows."""
    return _select_sales_features(spark, data_dir, "lag_7", "lag_14", "lag_28")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales over the preceding 7, 28 and 56 rows, or null if any value is missing."""
    return _select_sales_features(spark, data_dir, "roll_7", "roll_28", "roll_56")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample standard deviation of sales over the preceding 28 rows."""
    return _select_sales_features(spark, data_dir, "roll_std_28")


def rolling_mean_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling means over 28 and 56 export rows, including the current row."""
    export_features = features.price_feature_rows(read_exports(spark, data_dir))
    return export_features.select("export_name", "date", "sales", "roll_28", "roll_56")


def cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative sales with (``cum_sales``) and without (``prior_sales``) the current row."""
    totals = {
        "cum_sales": running_sales(SERIES_KEYS),
        "prior_sales": running_sales(SERIES_KEYS, include_current=False),
    }
    return partition_daily_series(read_sales_panel(spark, data_dir)).withColumns(totals)


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's price minus the price seven rows earlier."""
    export_features = features.price_feature_rows(read_exports(spark, data_dir))
    return export_features.select("export_name", "date", "sell_price", "price_diff_7")


def lag_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of each sales lag to the 28-row rolling mean."""
    return _select_sales_features(
        spark, data_dir, *(f"lag{lag}_over_roll28" for lag in (7, 14, 28))
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales lag minus the 28-row rolling mean."""
    return _select_sales_features(spark, data_dir, "mom_7_28", "mom_14_28", "mom_28_28")


def lag_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score of the 7-row sales lag relative to the 28-row rolling window."""
    return _select_sales_features(spark, data_dir, "z_7_28")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of week (Monday = 0), day of month, ISO week, month and quarter."""
    return _select_date_features(
        spark, data_dir, "dow", "dom", "week", "month", "quarter"
    )


def month_boundary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first and the last day of each month."""
    return _select_date_features(spark, data_dir, "is_month_start", "is_month_end")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Saturdays and Sundays."""
    return _select_date_features(spark, data_dir, "is_weekend")


def event_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that have a calendar event."""
    return _select_calendar_feature(spark, data_dir, "is_event")


def snap_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag SNAP benefit days in each series' state."""
    return _select_calendar_feature(spark, data_dir, "snap")
