"""Data quality reports on missing, duplicate and anomalous sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import HORIZON, SERIES_KEYS
from shelfline.functions.constants import string_array
from shelfline.functions.metrics import sum_or_zero
from shelfline.functions.parsing import parse_date, parse_units, trimmed
from shelfline.functions.windows import (
    WindowFrame,
    date_ordered_window,
    expanding_window,
)
from shelfline.operators.features import has_full_lookback, rolling_mean, rolling_std
from shelfline.operators.reshape import day_columns, melt
from shelfline.operators.series import (
    collect_histories,
    partition_daily_series,
    repartition_days,
)
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.tables import read_table


def curation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the wide table with the calendar by day label to show what curation would drop.

    Each label has cell counts and a status: ``matched``, ``no_calendar`` (no calendar row) or
    ``no_sales`` (no sales column).
    """
    wide_sales = read_table(spark, data_dir, "sales_wide")
    sales = F.col("sales")
    agg_exprs = {
        "cells": F.count("*"),
        "null_cells": F.count_if(sales.isNull()),
        "zero_cells": F.count_if(sales == 0),
        "negative_cells": F.count_if(sales < 0),
        "units": F.sum(sales),
    }
    by_label = melt(wide_sales, []).groupBy("d")
    label_stats = by_label.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    labels = spark.range(1).select(
        F.explode(string_array(day_columns(wide_sales))).alias("d"),
        F.lit(True).alias("is_column"),
    )
    calendar = read_table(spark, data_dir, "retail_calendar").select("d", "date")
    status = (
        F.when(F.col("is_column").isNull(), "no_sales")
        .when(F.col("date").isNull(), "no_calendar")
        .otherwise("matched")
    )
    audit = (
        labels.join(calendar, "d", "full")
        .join(label_stats, "d", "left")
        .fillna(0, list(agg_exprs))
    )
    return audit.select("d", status.alias("status"), "date", *agg_exprs)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates and sales, missing item IDs, duplicates and late records per store.

    A record is late if it was received more than a day after its date.
    """
    feed = read_table(spark, data_dir, "sales_feed")
    date = parse_date(F.col("date"))
    issue_conditions = {
        "bad_dates": date.isNull(),
        "bad_sales": parse_units(F.col("sales")).isNull(),
        "missing_items": trimmed(F.col("item_id")).isNull(),
        "late_rows": F.datediff(F.col("received_at").cast("date"), date) > 1,
    }
    counts = {
        name: sum_or_zero(F.when(condition, F.col("copies")))
        for name, condition in issue_conditions.items()
    }
    distinct_records = feed.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    return distinct_records.groupBy(
        F.coalesce(F.trim("store_id"), F.lit("")).alias("store_id")
    ).agg(
        F.sum("copies").alias("row_count"),
        *(
            counts[name].alias(name)
            for name in ("bad_dates", "bad_sales", "missing_items")
        ),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        counts["late_rows"].alias("late_rows"),
    )


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' runs of missing dates or null sales, which misalign or nullify features."""
    missing_days = F.coalesce(
        F.datediff("date", F.lag("date").over(date_ordered_window(SERIES_KEYS))) - 1,
        F.lit(0),
    )
    # Rows share a gap ID up to and including the next row with non-null sales.
    gap_id = F.count("sales").over(expanding_window(SERIES_KEYS, include_current=False))
    is_null = F.col("sales").isNull()
    return (
        partition_daily_series(read_sales_panel(spark, data_dir))
        .withColumns({"absent_before": missing_days, "stretch": gap_id})
        .filter((F.col("absent_before") > 0) | is_null)
        .groupBy("id", "stretch")
        .agg(
            F.min(F.date_sub("date", "absent_before")).alias("gap_start"),
            F.max(F.date_sub("date", (~is_null).cast("int"))).alias("gap_end"),
            F.sum("absent_before").alias("absent_days"),
            F.count_if(is_null).alias("null_days"),
        )
        .drop("stretch")
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' date range, sales volume, missing data and eligibility for training.

    ``feature_rows`` counts rows with a full one-week lookback, and ``complete_rows`` those with
    eight weeks. A series is ``trainable`` if complete rows remain after a 28-row holdout.
    """
    series = collect_histories(read_sales_panel(spark, data_dir))
    daily_sales = series.select("id", "loaded_rows", F.inline("history")).withColumns(
        {
            "has_week": WindowFrame(SERIES_KEYS, -7, -1).is_full(),
            "is_complete": has_full_lookback(56),
        }
    )
    return daily_sales.groupBy("id", "loaded_rows").agg(
        F.count("*").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("sales").isNull()).alias("null_days"),
        F.count_if(F.col("sales") == 0).alias("zero_days"),
        sum_or_zero("sales").alias("units"),
        F.avg("sales").alias("mean_sales"),
        F.count_if("has_week").alias("feature_rows"),
        F.count_if("is_complete").alias("complete_rows"),
        (F.count_if("is_complete") > HORIZON).alias("trainable"),
    )


def zero_sales_runs(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive zero-sales days and flag likely stockouts.

    A run is a likely stockout if the series averaged at least one unit a day over the preceding
    28 days. ``lost_units`` estimates the lost sales at that rate.
    """
    is_zero = F.col("sales") == 0
    # Gaps and islands: the date minus the running count of zeros is constant within a run.
    run_id = F.unix_date("date") - F.count_if(is_zero).over(
        expanding_window(SERIES_KEYS)
    )
    lookback_window = WindowFrame(SERIES_KEYS, -28, -1, in_days=True)
    runs = (
        partition_daily_series(read_sales_panel(spark, data_dir))
        .withColumns({"run": run_id, "mean_before": lookback_window.mean()})
        .filter(is_zero)
        .groupBy("id", "run")
        .agg(
            F.min("date").alias("run_start"),
            F.max("date").alias("run_end"),
            F.count("*").cast("int").alias("days"),
            F.min_by("mean_before", "date").alias("prior_mean"),
        )
    )
    stockout_cols = {
        "lost_units": F.col("prior_mean") * F.col("days"),
        "likely_stockout": F.coalesce(F.col("prior_mean") >= 1, F.lit(False)),
    }
    return runs.filter(F.col("days") >= min_days).drop("run").withColumns(stockout_cols)


def sales_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Find days whose absolute z-score against the preceding 28 rows exceeds ``limit``.

    The standard deviation is floored at one unit so a single sale of a slow-moving item is not
    flagged. ``capped_sales`` is the sales value clipped to the threshold.
    """
    daily_sales = repartition_days(read_sales_panel(spark, data_dir, portioned=True))
    rolling_stats = {
        "roll_28": rolling_mean(daily_sales, 28),
        "roll_std_28": rolling_std(daily_sales, 28),
    }
    floored_std = F.greatest("roll_std_28", F.lit(1.0))
    return (
        daily_sales.withColumns(rolling_stats)
        .withColumn("z", (F.col("sales") - F.col("roll_28")) / floored_std)
        .filter(F.abs("z") > limit + 1e-9)
        .withColumn(
            "capped_sales", F.col("roll_28") + F.signum("z") * limit * floored_std
        )
    )
