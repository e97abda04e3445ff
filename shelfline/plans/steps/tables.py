"""Standalone steps that select, clean, reshape, count and write sales data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import CALENDAR_COLUMNS, HORIZON, choose_columns
from shelfline.functions.dates import EVENT_NAME
from shelfline.functions.parsing import (
    INTEGER_PATTERN,
    cast_matching,
    lenient_number,
    parse_date,
    strict_cast,
    null_if_missing,
)
from shelfline.operators.cleaning import clear_null_markers, screen
from shelfline.operators.features import panel_feature_rows, is_past_warm_up
from shelfline.operators.ranking import with_row_number
from shelfline.operators.reshape import melt, with_calendar
from shelfline.operators.selection import (
    best_seller_ids,
    distinct_ids_with_stats,
    date_bounds,
    days_before,
    first_ids,
    in_date_range,
    filter_by_ids,
    semi_join_series,
)
from shelfline.operators.series import daily_totals, select_distinct_days, mean_sales
from shelfline.sources.panel import read_panel, read_sales_panel, write_panel
from shelfline.sources.postings import read_exports, read_postings, build_table_config
from shelfline.sources.tables import write_output_table, read_table
from shelfline.workspace import resolve_output_path


def store_panel(
    spark: SparkSession, data_dir: str, panel_path: str | None = None
) -> DataFrame:
    """Write the panel as sorted Parquet partitioned by year and month, and read it back."""
    panel = read_sales_panel(spark, data_dir)
    path = resolve_output_path(spark, panel_path, "panel")
    write_panel(panel, path)
    return read_panel(spark, path).select(*panel.columns)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the panel columns used to build features, including optional ones if present."""
    panel = read_sales_panel(spark, data_dir)
    return choose_columns(
        panel,
        ["id", "date", "sales"],
        if_present=["state_id", EVENT_NAME],
        prefix="snap",
    )


def filter_series(
    spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None
) -> DataFrame:
    """Filter the panel to the given series ids, by default the ten best sellers."""
    panel = read_sales_panel(spark, data_dir)
    return filter_by_ids(panel, best_seller_ids(panel, 10) if ids is None else ids)


def filter_date_range(
    spark: SparkSession, data_dir: str, days: int = HORIZON
) -> DataFrame:
    """Filter the panel to its last ``days`` days, by default the latest fold's test period."""
    panel = read_sales_panel(spark, data_dir)
    max_date = date_bounds(panel)[1]
    return in_date_range(panel, days_before(max_date, days), days_before(max_date, 0))


def keep_selected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to the series that have logged forecasts."""
    logged_ids = distinct_ids_with_stats(read_table(spark, data_dir, "forecast_log"))
    return semi_join_series(read_sales_panel(spark, data_dir), logged_ids)


def first_series(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """List the first ``count`` series by id, for use as ``ids`` in a trial training run."""
    return first_ids(read_sales_panel(spark, data_dir), count)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the panel's distinct rows, ordered by series and date."""
    deduplicated = select_distinct_days(read_sales_panel(spark, data_dir))
    return with_row_number(deduplicated, ["id", "date"], "position").select(
        "position", "id", "date", "sales"
    )


def replace_null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null markers and empty strings in the price exports with nulls."""
    return clear_null_markers(read_table(spark, data_dir, "price_export"))


def cast_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast the export sales to integers without silently converting malformed values to null.

    Null markers become nulls. A row with any other non-integer value is written to the
    ``rejected`` table with its reason, or fails the job if ``strict`` is set.
    """
    raw_df = read_table(spark, data_dir, "price_export")
    raw_sales = null_if_missing(F.col("sales"))
    sales = cast_matching(raw_sales, INTEGER_PATTERN, "bigint")
    if strict:
        sales = strict_cast(raw_sales, "bigint", INTEGER_PATTERN)
    typed_columns = {
        "export_name": F.col("export_name"),
        "date": F.col("date"),
        "sales": sales,
    }
    accepted, rejected = screen(
        raw_df, typed_columns, {"bad_sales": sales.isNotNull() | raw_sales.isNull()}
    )
    write_output_table(rejected, output_dir, "rejected")
    return accepted


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sales value in the feed alongside its leniently parsed number."""
    feed = read_table(spark, data_dir, "sales_feed")
    raw_sales = F.col("sales")
    return feed.select(
        raw_sales.alias("cell"), lenient_number(raw_sales).alias("number")
    )


def parse_dates(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Return each raw date in the feed alongside its parsed date, null on a format mismatch."""
    feed = read_table(spark, data_dir, "sales_feed")
    raw_date = F.col("date")
    return feed.select(
        raw_date.alias("cell"), parse_date(raw_date, date_format).alias("date")
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop export rows with any missing value, which also removes each export's first week."""
    return read_exports(spark, data_dir).dropna()


def melt_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sales to one row per series and day label."""
    return melt(read_table(spark, data_dir, "sales_wide"))


def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the unpivoted sales to the calendar. Unmatched day labels get a null date."""
    calendar = read_table(spark, data_dir, "retail_calendar").select(*CALENDAR_COLUMNS)
    return with_calendar(melt_days(spark, data_dir), calendar)


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the feed's sales per date to build the series used in backtests and comparisons."""
    return daily_totals(read_postings(spark, build_table_config(data_dir)).accepted)


def series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily sales per series, ignoring nulls."""
    return mean_sales(read_sales_panel(spark, data_dir)).select("id", "mean_sales")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the panel's series with their store and item."""
    return (
        read_sales_panel(spark, data_dir).select("id", "store_id", "item_id").distinct()
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's rows as loaded, after deduplication, and after the feature warm-up."""
    panel = read_sales_panel(spark, data_dir)
    return panel_feature_rows(panel).agg(
        F.lit(panel.count()).cast("bigint").alias("loaded_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(is_past_warm_up()).alias("feature_rows"),
    )
