"""Jobs that ingest raw sales into typed tables, merge panel updates and export panel data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import MONTH_PARTITION_COLUMNS, PANEL_KEYS, choose_columns
from shelfline.config import FeedConfig
from shelfline.functions.dates import EVENT_NAME
from shelfline.functions.metrics import sum_or_zero
from shelfline.functions.parsing import trimmed
from shelfline.operators.cleaning import validate_postings
from shelfline.operators.features import lags, rolling_mean
from shelfline.operators.occasions import with_calendar_flags
from shelfline.operators.prices import PRICE_KEYS, with_week_price
from shelfline.operators.ranking import sort_by_date, with_row_number
from shelfline.operators.reshape import (
    fill_missing_dates,
    melt,
    to_panel,
    with_calendar,
)
from shelfline.operators.selection import (
    date_bounds,
    in_date_range,
    prune_month_partitions,
    filter_by_ids,
)
from shelfline.operators.series import explode_weeks, encode_weeks, deduplicate_panel
from shelfline.sources import csv_files
from shelfline.sources.panel import (
    merge_updates,
    panel_table,
    read_panel,
    read_sales_panel,
    initialize_panel,
)
from shelfline.sources.partitioned import PartitionedTable
from shelfline.sources.postings import (
    load_valid_exports,
    load_valid_postings,
    read_postings,
    build_table_config,
)
from shelfline.sources.tables import write_output_table, read_table, write_table
from shelfline.workspace import materialize, resolve_output_path


def curate_sales(
    spark: SparkSession,
    wide_path: str,
    calendar_path: str,
    panel_path: str,
    extra_calendar_columns: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Build the long-format panel from the wide sales and calendar CSVs, write it and return it.

    Only the month partitions that the file covers are overwritten, so the job is safe to rerun
    after an interruption. Pass the event and SNAP columns as ``extra_calendar_columns`` to keep
    them on the panel. Each input split holds complete series and covers all months, so no shuffle
    is needed.
    """
    wide_df = csv_files.read_wide_sales(spark, wide_path, multiline)
    calendar = csv_files.read_calendar(spark, calendar_path, extra_calendar_columns)
    long_df = to_panel(wide_df, calendar)
    table = panel_table(spark, panel_path)
    table.replace_folders(long_df, rebalance=False)
    return table.read(long_df.schema).select(*long_df.columns)


def melt_with_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide sales and add event and SNAP flags, keeping days missing from the calendar."""
    calendar = read_table(spark, data_dir, "retail_calendar")
    if EVENT_NAME not in calendar.columns:
        calendar = calendar.withColumn(EVENT_NAME, F.lit(None).cast("string"))
    long_df = melt(read_table(spark, data_dir, "sales_wide"), ["id", "state_id"])
    return with_calendar_flags(with_calendar(long_df, calendar)).select(
        "id",
        "d",
        "state_id",
        "sales",
        "date",
        "wm_yr_wk",
        EVENT_NAME,
        "snap",
        "is_event",
    )


def load_sales_csv(spark: SparkSession, config: FeedConfig) -> DataFrame:
    """Load sales postings into a typed, date-sorted table, quarantining any without a valid date."""
    sorted_df = sort_by_date(load_valid_postings(spark, config))
    return write_table(
        sorted_df, resolve_output_path(spark, config.processed_path, "sales_postings")
    )


def load_sales_csv_strict(spark: SparkSession, config: FeedConfig) -> DataFrame:
    """Load a file of sales postings, failing before any write if a date cannot be parsed.

    A line with the wrong number of fields also fails the load. Blank dates load as null.
    """
    valid_df, rejected_df = read_postings(spark, config, allow_blank_dates=True)
    if bad_row := rejected_df.first():
        bad_value = bad_row[
            config.date_col if bad_row.reason == "bad_date" else "malformed_line"
        ]
        raise ValueError(
            f"Nothing was loaded from {config.raw_path}: {bad_row.reason} in {bad_value!r}"
        )
    output_path = resolve_output_path(spark, config.processed_path, "sales_postings")
    return write_table(sort_by_date(valid_df), output_path)


def load_uploads_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each sales feed upload on an all-or-nothing basis and return each upload's status.

    An upload is the set of postings with the same ``received_at``; any unparseable date fails it.
    Valid uploads are upserted into ``postings``, so reloading one replaces its existing rows.
    Failed uploads are written to ``rejected`` with their raw values. ``stored_rows`` and ``units``
    are read back from the table.
    """
    output_path = resolve_output_path(spark, output_dir, "uploads")
    feed = read_table(spark, data_dir, "sales_feed")
    upload_keys = ["received_at"]
    valid_df, invalid_df = validate_postings(
        feed, carry=upload_keys, allow_blank_dates=True
    )
    error_aggs = F.count("*").alias("bad_dates"), F.min(trimmed(F.col("date"))).alias(
        "bad_value"
    )
    failed_uploads = materialize(invalid_df.groupBy(upload_keys).agg(*error_aggs))
    rejected_df = feed.join(failed_uploads, upload_keys).select(
        *feed.columns, "bad_value"
    )
    write_output_table(
        rejected_df.withColumn("reason", F.lit("bad_date_in_upload")),
        output_path,
        "rejected",
    )

    partition_exprs = {
        "received_month": F.date_format("received_at", "yyyyMM").cast("int")
    }
    accepted_df = valid_df.join(failed_uploads, upload_keys, "left_anti").withColumns(
        partition_exprs
    )
    table = PartitionedTable(
        spark, f"{output_path}/postings", list(partition_exprs), [*upload_keys, "date"]
    )
    table.upsert(accepted_df, upload_keys)

    stored_aggs = F.count("*").alias("stored_rows"), F.sum("sales").alias("units")
    status = (
        F.when(F.col("bad_value").isNull(), "loaded")
        .otherwise("failed")
        .alias("status")
    )
    return (
        feed.groupBy(upload_keys)
        .agg(F.count("*").alias("row_count"))
        .join(failed_uploads, upload_keys, "left")
        .join(
            table.read(accepted_df.schema).groupBy(upload_keys).agg(*stored_aggs),
            upload_keys,
            "left",
        )
        .select(
            *upload_keys,
            status,
            "row_count",
            "bad_dates",
            "bad_value",
            "stored_rows",
            "units",
        )
        .fillna(0, ["bad_dates", "stored_rows", "units"])
    )


def load_price_export(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load headerless gzip price exports into a typed table, quarantining invalid lines.

    Writes ``exports`` and ``rejected``. With ``strict``, any invalid line fails the job.
    """
    output_path = resolve_output_path(spark, output_dir, "price_exports")
    valid_df = load_valid_exports(
        spark, export_dir, f"{output_path}/rejected", strict, multiline
    )
    return write_output_table(valid_df, output_path, "exports")


def feed_to_dense_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Densify sparse postings to one row per store, item and day, so row lags equal day lags.

    Each store-item pair runs from its first posting to the feed's latest date. Postings without a
    store, an item or a date within the calendar range are written to ``rejected``; the result is
    written to ``dense_panel``.
    """
    output_path = resolve_output_path(spark, output_dir, "dense_panel")
    config = build_table_config(data_dir, rejected_path=f"{output_path}/rejected")
    calendar_start, calendar_end = date_bounds(
        read_table(spark, data_dir, "retail_calendar")
    )
    validation_rules = {
        "missing_key": lambda row: row["store_id"].isNotNull()
        & row["item_id"].isNotNull(),
        "outside_calendar": lambda row: row["date"].between(
            calendar_start, calendar_end
        ),
    }
    postings = load_valid_postings(spark, config, rules=validation_rules)
    daily_sales = postings.groupBy(*config.id_cols, "date").agg(
        sum_or_zero("sales").alias("sales"), F.count("*").alias("postings")
    )
    max_date = postings.agg(F.max("date")).scalar()
    dense_panel = fill_missing_dates(
        daily_sales, config.id_cols, ["sales", "postings"], through=max_date
    )
    return write_output_table(dense_panel, output_path, "dense_panel")


def merge_panel_updates(
    spark: SparkSession,
    data_dir: str,
    panel_path: str | None = None,
    calendar_path: str | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored panel and return the full panel.

    The panel at ``panel_path`` is initialized from ``sales_panel`` if it does not exist yet. Only
    month partitions with updates are rewritten, and the merge is idempotent. For a curated panel,
    also pass the Parquet calendar as ``calendar_path`` so that new dates get their retail week.
    """
    target_path = resolve_output_path(spark, panel_path, "panel")
    initialize_panel(
        read_sales_panel(spark, data_dir).select(*PANEL_KEYS, "date", "sales"),
        target_path,
    )
    calendar = spark.read.parquet(calendar_path) if calendar_path else None
    merge_updates(read_table(spark, data_dir, "panel_updates"), target_path, calendar)
    return read_panel(spark, target_path).select(
        *PANEL_KEYS, "date", "sales", *MONTH_PARTITION_COLUMNS, "update_id"
    )


def extract_date_range(
    spark: SparkSession,
    panel_path: str,
    cut: dt.date,
    end: dt.date,
    output_dir: str | None = None,
    columns: Sequence[str] = (),
    prefix: str | None = None,
    exclude: Sequence[str] = (),
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Extract the stored panel's rows with ``cut < date <= end``, sorted and numbered.

    ``position`` is the row number ordered by store, item, date and id. The other columns are
    selected by list, prefix or exclusion, and ``ids`` optionally filters the series. Month
    partitions outside the range are pruned.
    """
    panel = read_panel(spark, panel_path).drop("update_id")
    output_cols = choose_columns(panel, columns, prefix=prefix, exclude=exclude).columns
    sort_cols = ["store_id", "item_id", "date", "id"]
    filtered_df = filter_by_ids(
        in_date_range(prune_month_partitions(panel, cut, end), cut, end), ids
    )
    projected_df = choose_columns(filtered_df, [*sort_cols, "sales", *output_cols])
    numbered_df = with_row_number(
        deduplicate_panel(projected_df), sort_cols, "position"
    )
    return write_output_table(
        numbered_df.select("position", *output_cols).orderBy("position"),
        output_dir,
        "extract",
    )


def build_price_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sales with their weekly lag, weekly rolling mean and sell price as gzip CSV.

    The files have no header, and each series' rows are contiguous and sorted by date.
    """
    encoded_weeks = encode_weeks(read_sales_panel(spark, data_dir), PRICE_KEYS)
    priced_weeks = with_week_price(
        encoded_weeks, read_table(spark, data_dir, "sell_prices")
    ).drop(*PRICE_KEYS)
    daily_sales = explode_weeks(priced_weeks.repartition("id"))
    export_df = daily_sales.withColumns(
        {**lags([7]), "roll_7": rolling_mean(daily_sales, 7)}
    ).select("id", "date", "sales", "lag_7", "roll_7", "sell_price")
    output_path = (
        f"{resolve_output_path(spark, output_dir, 'price_export')}/price_export"
    )
    return csv_files.write_export(
        export_df.sortWithinPartitions("id", "date"), output_path
    )
