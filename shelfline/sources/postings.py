"""Read the configured sales postings table and the price exports as typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import FeedConfig
from shelfline.operators.cleaning import (
    ValidationResult,
    validate_export_lines,
    validate_postings,
)
from shelfline.sources.csv_files import read_export_lines, read_csv_as_strings
from shelfline.sources.tables import read_table, table_path, write_table
from shelfline.workspace import materialize, resolve_output_path


def build_table_config(
    data_dir: str, table: str = "sales_feed", **settings
) -> FeedConfig:
    """Build the feed config for postings stored as a Parquet table in ``data_dir``."""
    return FeedConfig(table_path(data_dir, table), raw_format="parquet", **settings)


def read_postings(
    spark: SparkSession, config: FeedConfig, **validation_options
) -> ValidationResult:
    """Read and validate postings, passing ``validation_options`` to ``validate_postings``."""
    if config.raw_format == "csv":
        raw_df = read_csv_as_strings(spark, config.raw_path, config.multiline)
    else:
        raw_df = spark.read.format(config.raw_format).load(config.raw_path)
    return validate_postings(
        raw_df,
        config.id_cols,
        config.date_col,
        config.target_col,
        date_format=config.date_format,
        fractional_sales=config.fractional_sales,
        **validation_options,
    )


def load_valid_postings(
    spark: SparkSession, config: FeedConfig, **validation_options
) -> DataFrame:
    """Write rejected postings to the configured quarantine path and return the valid ones."""
    valid_df, rejected_df = read_postings(spark, config, **validation_options)
    write_table(
        rejected_df,
        resolve_output_path(spark, config.rejected_path, "rejected_postings"),
    )
    return valid_df


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of the ``price_export`` table in ``data_dir``."""
    return validate_export_lines(read_table(spark, data_dir, "price_export")).accepted


def load_valid_exports(
    spark: SparkSession,
    export_dir: str,
    rejected_path: str,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Write rejected export lines to ``rejected_path`` and return the valid ones.

    With ``strict``, any rejected line fails the job. Each file is read only once.
    """
    lines_df = materialize(read_export_lines(spark, export_dir, multiline))
    valid_df, rejected_df = validate_export_lines(lines_df)
    quarantined_df = write_table(rejected_df, rejected_path)
    if strict and (count := quarantined_df.count()):
        raise ValueError(f"{count} export line(s) were rejected; see {rejected_path}")
    return valid_df
