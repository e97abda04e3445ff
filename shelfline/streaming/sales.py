"""Streaming jobs that incrementally update the sales tables.

Each job processes the files that arrived since its last run, stores its table and checkpoint under
``output_dir``, and returns the table. Results do not depend on arrival order, batch size or restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import CALENDAR_COLUMNS, MONTH_PARTITION_COLUMNS, PANEL_KEYS
from shelfline.functions.dates import date_parts
from shelfline.functions.metrics import sum_or_zero
from shelfline.operators.cleaning import validate_postings
from shelfline.operators.reshape import to_panel
from shelfline.operators.selection import filter_to_date_range_of
from shelfline.operators.series import select_distinct_days
from shelfline.sources.changes import COMPACTION_INTERVAL
from shelfline.sources.panel import (
    log_updates,
    read_panel,
    read_panel_with_changes,
    initialize_panel,
)
from shelfline.sources.partitioned import PartitionedTable
from shelfline.streaming.arrivals import (
    POSTING_SCHEMA,
    UPDATE_SCHEMA,
    Inbox,
    run_available_now,
    create_foreach_batch_writer,
    build_wide_schema,
)
from shelfline.workspace import cached


def stream_curate_sales(
    spark: SparkSession,
    inbox: Inbox,
    days: Sequence[str],
    calendar_path: str,
    output_dir: str,
) -> DataFrame:
    """Unpivot wide sales files as they arrive and append them to the long-format ``panel`` table.

    ``days`` lists the files' day columns, and the calendar is a Parquet table. Later files add
    series to existing month partitions. Spark's file sink logs the files of each committed batch,
    so output from an interrupted batch is never read.
    """
    calendar_df = spark.read.parquet(calendar_path).select(*CALENDAR_COLUMNS)
    long_df = to_panel(inbox.stream(spark, build_wide_schema(days)), calendar_df)
    panel_path = f"{output_dir}/panel"
    writer = long_df.writeStream.format("parquet").partitionBy(*MONTH_PARTITION_COLUMNS)
    run_available_now(
        writer.options(path=panel_path, checkpointLocation=f"{output_dir}/checkpoint")
    )
    panel_df = PartitionedTable(spark, panel_path, MONTH_PARTITION_COLUMNS).read(
        long_df.schema
    )
    return panel_df.select(*long_df.columns)


def stream_daily_total(spark: SparkSession, inbox: Inbox, output_dir: str) -> DataFrame:
    """Upsert each store's daily totals into ``totals`` as postings arrive, including late data.

    There is no watermark, since a posting may be weeks late and must still count; the state is one
    row per store and day. Postings without a valid date are appended to ``rejected``.
    """
    valid_df, rejected_df = validate_postings(
        inbox.stream(spark, POSTING_SCHEMA), carry=["received_at"]
    )
    totals_df = valid_df.groupBy(
        "date", F.coalesce("store_id", F.lit("")).alias("store_id")
    ).agg(
        sum_or_zero("sales").alias("sales"),
        F.count("*").alias("postings"),
        F.max("received_at").alias("last_received"),
    )
    totals_with_year_df = totals_df.withColumns(date_parts("year"))
    totals_table = PartitionedTable(
        spark, f"{output_dir}/totals", ["year"], ["date", "store_id"]
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates_df:
            totals_table.upsert(updates_df, ["date", "store_id"])

    quarantine_writer = rejected_df.writeStream.format("parquet").options(
        path=f"{output_dir}/rejected",
        checkpointLocation=f"{output_dir}/checkpoint/rejected",
    )
    run_available_now(
        create_foreach_batch_writer(
            totals_with_year_df,
            upsert_batch,
            f"{output_dir}/checkpoint/totals",
            "update",
        ),
        quarantine_writer,
    )
    return totals_table.read(totals_with_year_df.schema).select(*totals_df.columns)


def stream_panel_upsert(
    spark: SparkSession,
    inbox: Inbox,
    original_path: str,
    output_dir: str,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Apply sales updates, which may arrive out of order, to the ``panel`` table.

    The table starts as a copy of the panel at ``original_path``, which is never modified. Each
    batch logs only its own changes, which are immediately visible to ``read_panel`` and are
    compacted into the month partitions every ``fold_every`` batches.

    Returns the current and original sales for every series and date referenced by an update.
    """
    original_df = read_panel(spark, original_path)
    panel_path = f"{output_dir}/panel"
    initialize_panel(original_df.select(*PANEL_KEYS, "date", "sales"), panel_path)
    updates_df = inbox.stream(spark, UPDATE_SCHEMA)
    checkpoint_path = f"{output_dir}/checkpoint"
    run_available_now(
        create_foreach_batch_writer(
            updates_df,
            lambda batch_df, _: log_updates(batch_df, panel_path, fold_every),
            checkpoint_path,
        )
    )

    changed_df = read_panel_with_changes(spark, panel_path).filter(
        "update_id IS NOT NULL"
    )
    original_sales_df = select_distinct_days(
        filter_to_date_range_of(original_df, changed_df)
    )
    return changed_df.select("id", "date", "update_id", "deleted", "sales").join(
        original_sales_df.withColumnRenamed("sales", "original_sales"),
        ["id", "date"],
        "left",
    )
