"""Read and write plain Parquet tables: named inputs in a data directory, and job outputs."""

import math
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfline.workspace import resolve_output_path, require_safe_to_overwrite

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, either a single file or a partitioned directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def create_read_session(
    spark: SparkSession, overrides: Mapping[str, int]
) -> SparkSession:
    """Clone a session, applying config ``overrides`` for reading files."""
    read_session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if read_session.conf.get(key, None) != value:
            # Application-level configs cannot be set per session and do not need copying.
            with suppress(AnalysisException):
                read_session.conf.set(key, value)
    return read_session


def read_in_sized_partitions(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    rows_per_task: int,
) -> DataFrame:
    """Read Parquet in partitions of up to about ``rows_per_task`` rows, if the file layout allows.

    Spark splits files by bytes, so a highly compressed split can hold more rows than a task can
    sort. Splitting is configured per session, so ``read_fn`` is rerun in a separate session to
    leave the caller's config unchanged.
    """
    df = read_fn(spark)
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(df.count() / (rows_per_task * num_cores))
    if num_waves <= 1:
        return df
    num_partitions = max(
        num_waves * num_cores, int(spark.conf.get(_MIN_PARTITION_NUM_KEY, None) or 0)
    )
    # A union uses the session of its left side, so the result stays in the caller's session.
    return df.limit(0).union(
        read_fn(create_read_session(spark, {_MIN_PARTITION_NUM_KEY: num_partitions}))
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back to avoid recomputation."""
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_output_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` in a job's output directory and read it back."""
    return write_table(
        df, f"{resolve_output_path(df.sparkSession, output_dir, name)}/{name}"
    )
