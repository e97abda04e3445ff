"""Sales tables for dashboards: best sellers, totals, revenue and distributions."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.columns import SEED
from shelfline.functions.dates import month_number
from shelfline.functions.metrics import sum_or_zero
from shelfline.operators.hierarchy import explode_levels
from shelfline.operators.prices import PRICE_KEYS, with_week_price
from shelfline.operators.ranking import with_row_number
from shelfline.operators.selection import (
    best_sellers,
    best_seller_sort_order,
    distinct_ids_with_stats,
    semi_join_series,
)
from shelfline.operators.series import (
    select_distinct_days,
    mean_sales,
    explode_weeks,
    encode_weeks,
    deduplicate_panel,
)
from shelfline.sources.panel import read_sales_panel, write_panel
from shelfline.sources.tables import write_output_table, read_table
from shelfline.workspace import materialize, resolve_output_path

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def top_series(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the series with the highest mean daily sales, regardless of history length."""
    return best_sellers(read_sales_panel(spark, data_dir), count)


def top_series_history(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the full sales history of each store's best-selling series."""
    panel = read_sales_panel(spark, data_dir)
    join_keys = ["store_id", "id"]
    # Spark keeps only each task's top rows before the shuffle, so large stores do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(*best_seller_sort_order())
    )
    ranked = mean_sales(panel, join_keys).withColumn("rank", rank)
    # Materialize so Spark has size statistics and can semi-join the panel without a shuffle.
    top_sellers = materialize(ranked.filter(F.col("rank") <= count))
    encoded_weeks = semi_join_series(
        encode_weeks(panel, ["store_id"]), top_sellers, join_keys
    ).join(top_sellers, join_keys)
    return explode_weeks(encoded_weeks).select(
        *join_keys, "rank", "mean_sales", "date", "sales"
    )


def sales_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up monthly units by location and product hierarchy, with year-over-year growth."""
    dimension_cols = ["state_id", "store_id", "cat_id", "dept_id"]
    monthly_sales = (
        select_distinct_days(read_sales_panel(spark, data_dir), dimension_cols)
        .groupBy("id", *dimension_cols, F.trunc("date", "month").alias("month_start"))
        .agg(
            sum_or_zero("sales").alias("units"),
            F.bool_or(F.col("sales") > 0).alias("sold"),
        )
    )
    # A series reassigned mid-month can sell under several dimension values but must count only once
    # per rollup group. Count series by that set of values before exploding the hierarchy levels.
    sold_in = F.collect_set(F.when(F.col("sold"), F.struct(*dimension_cols)))
    sold_in = F.sort_array(sold_in.over(Window.partitionBy("id", "month_start")))
    pre_aggregated = (
        monthly_sales.withColumn("sold_in", sold_in)
        .groupBy(*dimension_cols, "month_start", "sold_in")
        .agg(F.sum("units").alias("units"), F.count_if("sold").alias("sellers"))
    )
    location_levels = explode_levels(
        pre_aggregated, ["total", "state", "store"], "place_level", "place"
    )
    all_levels = explode_levels(
        location_levels, ["total", "cat", "dept"], "product_level", "product"
    )
    rollup_keys = ["place_level", "place", "product_level", "product"]
    totals = (
        all_levels.groupBy(*rollup_keys, "month_start", "sold_in")
        .agg(F.sum("units").alias("units"), F.max("sellers").alias("sellers"))
        .groupBy(*rollup_keys, "month_start")
        .agg(F.sum("units").alias("units"), F.sum("sellers").alias("selling_series"))
    )
    month_window = Window.partitionBy(*rollup_keys).orderBy(
        month_number(F.col("month_start"))
    )
    prior_year_units = F.expr("max(if(units > 0, units, NULL))").over(
        month_window.rangeBetween(-12, -12)
    )
    rollup = totals.withColumn("growth", F.col("units") / prior_year_units - 1)
    return write_output_table(rollup, output_dir, "sales_rollup")


def weekly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute revenue at shelf prices and count unpriced units, by store, department and week."""
    weekly_sales = mean_sales(
        read_sales_panel(spark, data_dir), [*PRICE_KEYS, "dept_id"]
    )
    sales_with_prices = with_week_price(
        weekly_sales, read_table(spark, data_dir, "sell_prices")
    )
    totals = sales_with_prices.groupBy("store_id", "dept_id", "wm_yr_wk").agg(
        F.sum("units").alias("units"),
        sum_or_zero(F.col("units") * F.col("sell_price")).alias("revenue"),
        sum_or_zero(F.when(F.col("sell_price").isNull(), F.col("units"))).alias(
            "unpriced_units"
        ),
    )
    return write_output_table(totals, output_dir, "weekly_revenue")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of daily unit sales by store and department.

    Unit sales have low cardinality, so a frequency table is both exact and smaller than a
    quantile sketch.
    """
    group_keys = ["store_id", "dept_id"]
    non_null_sales = read_sales_panel(spark, data_dir).filter("sales IS NOT NULL")
    counts = (
        select_distinct_days(non_null_sales, group_keys)
        .groupBy(*group_keys, "sales")
        .agg(F.count("*").alias("days"))
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_counts = counts.withColumns(
        {
            "days_up_to": F.sum("days").over(group_window.orderBy("sales")),
            "row_count": F.sum("days").over(group_window),
        }
    )
    return cumulative_counts.groupBy(*group_keys, "row_count").agg(
        *(
            F.expr(
                f"min(sales) FILTER (WHERE 100 * days_up_to >= {percentile} * row_count) AS p{percentile}"
            )
            for percentile in (50, 90, 99)
        )
    )


def approx_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly count of distinct items sold per store, per state and overall.

    ``items_3_months`` also includes the two preceding months. HyperLogLog sketches are built once
    per store and month, then merged to produce all other estimates.
    """
    positive_sales = read_sales_panel(spark, data_dir).filter("sales > 0")
    month_start = F.trunc("date", "month").alias("month_start")
    store_sketches = positive_sales.groupBy("store_id", "state_id", month_start).agg(
        F.hll_sketch_agg(F.xxhash64("item_id"), _SKETCH_BITS).alias("items")
    )
    node_sketches = (
        explode_levels(store_sketches, ["store", "state", "total"])
        .groupBy("level", "node", "month_start")
        .agg(F.hll_union_agg("items").alias("items"))
    )
    month_window = Window.partitionBy("level", "node").orderBy(
        month_number(F.col("month_start"))
    )
    three_month_sketch = F.hll_union_agg("items").over(month_window.rangeBetween(-2, 0))
    estimates = {
        "items_month": F.hll_sketch_estimate("items"),
        "items_3_months": F.hll_sketch_estimate(three_month_sketch),
    }
    return node_sketches.withColumns(estimates).drop("items")


def sample_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Write a deterministic sample of series, stratified by department, for dry runs.

    Series are ordered by a seeded hash of their ID, and each department's first ``fraction``,
    rounded up, is selected. Their panel rows are written to the ``sample`` data directory.
    Returns all series, with a ``chosen`` flag marking the sampled ones.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    panel = read_sales_panel(spark, data_dir)
    series = materialize(
        encode_weeks(panel, ["dept_id"])
        .groupBy("id")
        .agg(
            F.min("dept_id").alias("dept_id"),
            F.sum(F.bit_count("day_mask")).alias("days"),
        )
    )
    # Use Decimal: in floating point, 7% of 100 is slightly above 7 and would round up to 8.
    sample_size = F.ceil(F.count("*") * F.lit(Decimal(str(fraction)))).alias("quota")
    ranked = with_row_number(
        series, [F.xxhash64(F.lit(seed), "id"), "id"], "draw", ["dept_id"]
    )
    sample_flags = ranked.join(
        series.groupBy("dept_id").agg(sample_size), "dept_id"
    ).select("id", "dept_id", "days", (F.col("draw") <= F.col("quota")).alias("chosen"))
    path = (
        f"{resolve_output_path(spark, output_dir, 'sample')}/sample/sales_panel.parquet"
    )
    sampled_panel = semi_join_series(
        panel, distinct_ids_with_stats(sample_flags.filter("chosen"))
    )
    write_panel(deduplicate_panel(sampled_panel), path, replace_all=True)
    return sample_flags
