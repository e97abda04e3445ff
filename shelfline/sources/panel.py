"""The stored sales panel: one row per series and day, in Parquet partitioned by year and month.

Partitions that have been merged with updates have two extra columns: ``update_id`` is the last
change applied to a row, and ``deleted`` marks a tombstone. Tombstones stay in the files so that an
older, late-arriving change cannot restore a deleted row; ``read_panel`` filters them out. Streamed
changes stay in the panel's change log until compaction, and both readers here merge them on read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shelfline.columns import MONTH_PARTITION_COLUMNS
from shelfline.functions.dates import date_parts
from shelfline.functions.parsing import lenient_number
from shelfline.operators.series import deduplicate_panel
from shelfline.operators.updates import (
    apply_changes,
    get_latest_changes,
    apply_sparse_changes,
    with_day_labels,
)
from shelfline.sources.changes import ChangeLog
from shelfline.sources.partitioned import PartitionedTable
from shelfline.sources.tables import read_in_sized_partitions, table_path
from shelfline.workspace import list_subfolders

_CHANGE_FIELDS = (
    StructField("update_id", LongType()),
    StructField("deleted", BooleanType()),
)
# This many daily rows take about 300 MB when buffered for a shuffle.
_ROWS_PER_READ = 4_000_000


def panel_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the panel's partitioned table, sorted for data skipping on store and item filters."""
    return PartitionedTable(
        spark, path, MONTH_PARTITION_COLUMNS, sort_by=("store_id", "item_id", "date")
    )


def _read_panel_files(spark: SparkSession, path: str) -> DataFrame:
    stored_schema = spark.read.parquet(path).schema
    missing_fields = [
        field for field in _CHANGE_FIELDS if field.name not in stored_schema.names
    ]
    return spark.read.schema(StructType([*stored_schema, *missing_fields])).parquet(
        path
    )


def _get_latest_updates_with_partitions(updates: DataFrame) -> DataFrame:
    return get_latest_changes(updates).withColumns(date_parts(*MONTH_PARTITION_COLUMNS))


def read_panel_with_changes(
    spark: SparkSession, path: str, portioned: bool = False
) -> DataFrame:
    """Read all rows and apply pending changes. Unchanged rows have null ``update_id``/``deleted``."""
    read = partial(_read_panel_files, path=path)
    stored = (
        read_in_sized_partitions(spark, read, _ROWS_PER_READ)
        if portioned
        else read(spark)
    )
    pending = ChangeLog(spark, path).read()
    return (
        stored
        if pending is None
        else apply_sparse_changes(stored, _get_latest_updates_with_partitions(pending))
    )


def read_panel(spark: SparkSession, path: str, portioned: bool = False) -> DataFrame:
    """Read the current rows of a panel file or directory. See ``get_current_rows``."""
    return get_current_rows(read_panel_with_changes(spark, path, portioned))


def get_current_rows(panel: DataFrame) -> DataFrame:
    """Filter out tombstones and apply ``clean_panel_rows`` to the remaining rows."""
    return clean_panel_rows(panel.filter("deleted IS NOT TRUE").drop("deleted"))


def clean_panel_rows(df: DataFrame) -> DataFrame:
    """Normalize the ``date`` and ``sales`` columns and drop rows with invalid keys.

    Other tools may store dates as strings or timestamps and missing sales as NaN; both are handled.
    Rows without an id or a parseable date cannot be assigned to a series and are dropped.
    """
    dtypes = dict(df.dtypes)
    if dtypes["date"] != "date":
        df = df.withColumn("date", F.col("date").try_cast("date"))
    if dtypes["sales"] in ("string", "float", "double"):
        df = df.withColumn("sales", lenient_number(F.col("sales")))
    return df.filter("id IS NOT NULL AND date IS NOT NULL")


def read_sales_panel(
    spark: SparkSession, data_dir: str, portioned: bool = False
) -> DataFrame:
    """Read the current rows of the ``sales_panel`` table in ``data_dir``.

    Set ``portioned`` to limit partition size and avoid spills when shuffling unaggregated rows.
    """
    return read_panel(spark, table_path(data_dir, "sales_panel"), portioned).drop(
        "update_id"
    )


def write_panel(df: DataFrame, path: str, replace_all: bool = False) -> None:
    """Write panel rows partitioned by the year and month of their date.

    Only partitions present in ``df`` are overwritten, unless ``replace_all`` is set.
    """
    table = panel_table(df.sparkSession, path)
    output_df = df.withColumns(date_parts(*MONTH_PARTITION_COLUMNS))
    if replace_all:
        table.overwrite(output_df)
    else:
        table.replace_folders(output_df)
    if not list_subfolders(df.sparkSession, path):
        # Readers infer the schema from a file, so even an empty panel needs one.
        table.empty_folder("year=1970/month=1", like=output_df)


def initialize_panel(df: DataFrame, path: str) -> None:
    """Deduplicate ``df`` and write it as the panel at ``path``, unless one already exists."""
    if panel_table(df.sparkSession, path).claim_first_write():
        write_panel(deduplicate_panel(df), path)


def merge_updates(
    updates: DataFrame, path: str, calendar: DataFrame | None = None
) -> None:
    """Merge changes into the stored panel. The merge is idempotent and order-independent.

    With a ``calendar``, new rows get a day label and retail week, as in a curated panel.
    """

    def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
        merged = apply_changes(stored, changes)
        return merged if calendar is None else with_day_labels(merged, calendar)

    spark = updates.sparkSession
    table = panel_table(spark, path)
    table.recover()
    table.merge(
        _get_latest_updates_with_partitions(updates),
        merge_changes,
        _read_panel_files(spark, path).schema,
    )


def log_updates(updates: DataFrame, path: str, compaction_interval: int) -> None:
    """Append updates to the panel's change log, compacting every ``compaction_interval`` batches."""
    log = ChangeLog(updates.sparkSession, path)
    log.append(updates)
    log.fold(lambda pending: merge_updates(pending, path), compaction_interval)
