"""Sort and number rows without moving a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.workspace import materialize


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number per group, sorted by ``order_by``.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. The partitions are materialized first, because range boundaries come
    from sampling and would change on recomputation.

    ``order_by`` should have no ties, and the ``groups`` columns must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*groups, *order_by)
        .sortWithinPartitions(*groups, *order_by)
        .withColumns(
            {"block": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy(*groups, "block").agg(
        F.count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*groups).orderBy("block")
    ) - F.col("size")
    offsets = sizes.select(
        *groups, "block", (rows_before - F.col("first_serial")).alias("shift")
    )
    if not groups:
        # Only one row per shuffle partition, so broadcast. With groups, Spark decides by size.
        offsets = F.broadcast(offsets)
    row_number = (F.col("serial") + F.col("shift") + 1).alias(output_col)
    return partitioned.join(offsets, [*groups, "block"]).select(*df.columns, row_number)


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by date, salting the partition key so that a skewed date can span several partitions.

    The input is materialized first because range partitioning samples it and would compute it
    twice. The file name and row index also give exact duplicates different salts.
    """
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return materialize(df).repartitionByRange("date", salt).sortWithinPartitions("date")
