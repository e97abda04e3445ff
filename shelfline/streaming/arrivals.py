"""File stream sources and helpers for running streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfline.columns import PANEL_KEYS, quoted
from shelfline.sources.csv_files import READ_OPTIONS

_KEYS = ", ".join(f"{name} string" for name in PANEL_KEYS)

# Schemas of the streaming input files.
POSTING_SCHEMA = "date string, store_id string, item_id string, sales string, received_at timestamp_ntz"
UPDATE_SCHEMA = f"update_id bigint, {_KEYS}, date date, sales bigint, is_delete boolean"
SALES_SCHEMA = "id string, date date, sales bigint"
FORECAST_SCHEMA = "id string, model string, origin_date date, date date, pred double"


def build_wide_schema(day_cols: Sequence[str]) -> str:
    """Build the DDL schema of a wide sales file with the given day columns."""
    return ", ".join([_KEYS, *(f"{quoted(day)} bigint" for day in day_cols)])


@dataclass(frozen=True)
class Inbox:
    """A landing directory for fully written files. ``files_per_batch`` caps micro-batch size."""

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the directory as a streaming DataFrame. CSV headers must match ``schema``."""
        reader = spark.readStream.format(self.file_format).schema(schema)
        if self.file_format == "csv":
            reader.options(
                **READ_OPTIONS, header=True, enforceSchema=False, mode="FAILFAST"
            )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.path)


def create_foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` with each micro-batch and its batch ID.

    Spark replays an unfinished batch on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available files have been processed.

    Progress is checkpointed, so calling this on a schedule keeps tables up to date without leaving
    a cluster running in between.
    """
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(availableNow=True).start())
        for query in active_queries:
            query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()
