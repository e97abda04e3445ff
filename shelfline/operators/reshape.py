"""Reshape daily sales between wide, long and gap-filled formats."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.columns import (
    CALENDAR_COLUMNS,
    DAY_PREFIX,
    PANEL_KEYS,
    quoted,
    require_columns,
)
from shelfline.functions.constants import string_array
from shelfline.functions.windows import date_ordered_window


def day_columns(wide_df: DataFrame) -> list[str]:
    """Return the names of the per-day sales columns."""
    return [name for name in wide_df.columns if name.startswith(DAY_PREFIX)]


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python tasks on read."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(wide_df: DataFrame, keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Unpivot day columns into rows of ``keys``, day label ``d`` and ``sales``, keeping nulls.

    Exploding one array plans and runs far faster than ``unpivot``, which builds a separate
    projection for each of the hundreds of days.
    """
    require_columns(wide_df.columns, keys, "The wide sales table")
    day_cols = day_columns(wide_df)
    sales_array = F.expr(f"array({', '.join(map(quoted, day_cols))})").cast(
        "array<bigint>"
    )
    exploded = wide_df.select(
        *keys, F.posexplode(sales_array).alias("day_index", "sales")
    )
    return exploded.select(
        *keys, F.get(string_array(day_cols), "day_index").alias("d"), "sales"
    )


def with_calendar(
    long_df: DataFrame, calendar: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the calendar on the day label. With one row per day, it is safe to broadcast."""
    require_columns(calendar.columns, CALENDAR_COLUMNS, "The calendar")
    calendar_cols = [name for name in calendar.columns if name != "d"]
    return long_df.join(F.broadcast(calendar), "d", how).select(
        *long_df.columns, *calendar_cols
    )


def to_panel(wide_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Convert a wide table or stream to a long panel, dropping days missing from the calendar."""
    return with_calendar(melt(wide_df), calendar, "inner").dropna(
        subset=["year", "month"]
    )


def fill_missing_dates(
    daily: DataFrame, keys: Sequence[str], value_cols: Sequence[str], through: Column
) -> DataFrame:
    """Fill date gaps from each series' start to ``through``, with ``value_cols`` 0 in new rows."""
    next_date = F.coalesce(
        F.lead("date").over(date_ordered_window(keys)), F.date_add(through, 1)
    )
    spans = daily.withColumn("days_covered", F.datediff(next_date, "date"))
    exploded = spans.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
    )
    return exploded.select(
        *keys,
        F.date_add("date", "offset").alias("date"),
        *(
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in value_cols
        ),
    )
