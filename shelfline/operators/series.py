"""Group panel rows into deduplicated series.

A panel may contain any number of exact duplicates. Every representation here removes them, and
large volumes of duplicates never reach a shuffle:

- ``collect_histories`` and ``partition_daily_series`` are for per-series operations. A series has
  at most one entry per calendar day, so its size does not grow with the panel.
- ``encode_weeks`` and ``select_distinct_days`` are for joins and aggregations across series. They
  shuffle the long string keys once per week instead of once per day, and prices join at the weekly
  grain.
- ``encode_day_sets`` and ``repartition_days`` are for expensive per-series operations. They avoid
  sorting during the scan and bound the number of rows per task.

After ``deal_series``, each representation is built in small tasks without another shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import SERIES_KEYS
from shelfline.functions.arrays import element_from_end, zero_filled_sales
from shelfline.functions.metrics import sum_or_zero
from shelfline.operators.cleaning import is_complete

# Number of daily rows a task can sort in memory, including all their features.
_ROWS_PER_TASK = 400_000
_BLOCK_DAYS = 64
_NUM_BUCKETS = 4096


def collect_histories(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series, with its distinct days in a date-sorted ``history`` array.

    Entries hold ``date``, ``sales`` and the ``carry`` columns. ``loaded_rows`` includes duplicates.
    """
    entries = F.collect_set(F.struct("date", "sales", *carry))
    return df.groupBy(*keys).agg(
        F.sort_array(entries).alias("history"), F.count("*").alias("loaded_rows")
    )


def partition_daily_series(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per series and date, partitioned so per-series windows need no shuffle."""
    return collect_histories(df, keys, carry).select(*keys, F.inline("history"))


def encode_day_sets(panel: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Encode dates as one bitmask per ``id``, 64-day ``block``, ``sales`` and ``carry`` values.

    A day's bit in ``day_mask`` is set if the panel has a row with those values on that day.
    """
    day_offset = f"pmod(unix_date(date), {_BLOCK_DAYS})"
    block = F.expr(f"date_sub(date, {day_offset}) AS block")
    mask = F.expr(f"bit_or(shiftleft(1L, {day_offset})) AS day_mask")
    return panel.groupBy("id", block, "sales", *carry).agg(mask)


def estimate_partitions(df: DataFrame, rows_per_task: int | None = None) -> int:
    """Estimate a partition count that bounds rows per task, rounded up to full task waves.

    Spark sizes partitions by compressed bytes, and daily sales compress to almost nothing.
    """
    return _round_partition_count(
        df.sparkSession, df.count() / (rows_per_task or _ROWS_PER_TASK)
    )


def _round_partition_count(spark: SparkSession, min_partitions: float) -> int:
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores * max(1, math.ceil(min_partitions / cores))
    # Spark optimizes away a repartition to the existing count and then coalesces the partitions.
    return num_partitions + (
        str(num_partitions) == spark.conf.get("spark.sql.shuffle.partitions")
    )


def deal_series(
    panel: DataFrame, carry: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Repartition ``id``, ``date``, ``sales`` and ``carry`` by series into ``tasks`` partitions.

    In a large date-partitioned panel, a task reads only a few days of each series, so map-side
    aggregation fills its memory and saves little. Rows are therefore shuffled unaggregated, at a
    constant cost per row, and duplicates may remain. Rows are deduplicated first only if
    duplicates would overload a task.
    """
    df = panel.select("id", "date", "sales", *carry)
    bucket_counts = df.groupBy(F.pmod(F.hash("id"), F.lit(_NUM_BUCKETS))).count()
    total_rows, max_bucket_rows = (
        size or 0 for size in bucket_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if max_bucket_rows > _ROWS_PER_TASK + 2 * total_rows / _NUM_BUCKETS:
        df = df.distinct()
    return df.repartition(
        tasks
        or _round_partition_count(panel.sparkSession, total_rows / _ROWS_PER_TASK),
        "id",
    )


def _explode_day_sets(day_sets: DataFrame) -> DataFrame:
    value_cols = day_sets.drop("id", "block", "day_mask").columns
    # Masks are sparse, so use a per-byte lookup table of set bits instead of testing every bit.
    set_bits = (
        ", ".join(str(bit) for bit in range(8) if byte >> bit & 1)
        for byte in range(256)
    )
    lookup_sql = f"array({', '.join(f'array({positions})' for positions in set_bits)})"
    return (
        day_sets.sortWithinPartitions("id", "block")
        .withColumn("byte_start", F.explode(F.lit(list(range(0, _BLOCK_DAYS, 8)))))
        .withColumn("day_byte", F.expr("int(shiftright(day_mask, byte_start) & 255)"))
        .filter("day_byte > 0")
        .withColumn("slot", F.explode(F.expr(f"{lookup_sql}[day_byte]")))
        .select("id", F.expr("date_add(block, byte_start + slot) AS date"), *value_cols)
    )


def repartition_and_explode_sets(day_sets: DataFrame, tasks: int) -> DataFrame:
    """Repartition ``encode_day_sets`` output by series, decoding daily rows after the shuffle."""
    return _explode_day_sets(day_sets.repartition(tasks, "id"))


def repartition_days(
    panel: DataFrame, carry: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Return the same rows as ``partition_daily_series``, in ``tasks`` partitions.

    By default, the partition count is chosen to keep each partition small.
    """
    return _explode_day_sets(encode_day_sets(deal_series(panel, carry, tasks), carry))


def last_date() -> Column:
    """Return the latest date in a row's ``history``."""
    return element_from_end(F.col("history"), 1).date.alias("last_date")


def zero_filled_series(panel: DataFrame, min_days: int) -> DataFrame:
    """Return ``id``, ``last_date`` and zero-filled daily ``values`` for each series.

    Series that span fewer than ``min_days`` days are dropped.
    """
    history = F.col("history")
    span_days = F.datediff(last_date(), F.get(history, 0).date) + 1
    eligible = collect_histories(panel).filter(span_days >= min_days)
    return eligible.select(
        "id", last_date(), zero_filled_sales(history).alias("values")
    )


def explode_forecasts(series: DataFrame, preds: Column) -> DataFrame:
    """Explode an array of forecasts into rows of ``step``, ``date`` and ``pred``.

    Step 1 is the day after the row's ``last_date``.
    """
    exploded = series.select("*", F.posexplode(preds).alias("step", "pred"))
    step = F.col("step") + 1
    return exploded.withColumns({"step": step, "date": F.date_add("last_date", step)})


def encode_weeks(panel: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Encode the panel as one row per ``id``, ``week_start`` and ``carry`` values.

    ``week_sales`` holds the seven daily values, and a day's bit in ``day_mask`` is set if the panel
    has a row for that day. Duplicates map to the same array index, so they count only once.
    """
    # Retail weeks start on Saturday, and day 2 of the Unix epoch was a Saturday.
    indexed = panel.selectExpr("*", "pmod(unix_date(date) - 2, 7) AS slot")
    daily_sales_sql = ", ".join(
        f"max(if(slot = {slot}, sales, NULL))" for slot in range(7)
    )
    return indexed.groupBy(
        "id", *carry, F.date_sub("date", "slot").alias("week_start")
    ).agg(
        F.expr(f"array({daily_sales_sql}) AS week_sales"),
        F.expr("bit_or(shiftleft(1, slot)) AS day_mask"),
    )


def explode_weeks(
    weekly: DataFrame, array_col: str = "week_sales", output_col: str = "sales"
) -> DataFrame:
    """Decode ``encode_weeks`` output to daily rows, exploding ``array_col`` into ``output_col``."""
    return (
        weekly.select("*", F.posexplode(array_col).alias("slot", output_col))
        .filter("getbit(day_mask, slot) = 1")
        .withColumn("date", F.date_add("week_start", "slot"))
        .drop("week_start", array_col, "day_mask", "slot")
    )


def select_distinct_days(panel: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``id`` and ``date``, with ``sales`` and the ``carry`` columns."""
    return explode_weeks(encode_weeks(panel, carry))


def deduplicate_panel(panel: DataFrame) -> DataFrame:
    """Return one row per ``id`` and ``date``, with all the panel's columns."""
    other_cols = [name for name in panel.columns if name not in ("id", "date", "sales")]
    return select_distinct_days(panel, other_cols).select(*panel.columns)


def mean_sales(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute ``days`` with non-null sales, total ``units`` and ``mean_sales`` by ``keys``."""
    days_sql = " + ".join(f"int(week_sales[{slot}] IS NOT NULL)" for slot in range(7))
    units_sql = " + ".join(f"coalesce(week_sales[{slot}], 0)" for slot in range(7))
    return (
        encode_weeks(panel, [key for key in keys if key != "id"])
        .groupBy(*keys)
        .agg(F.expr(f"sum({days_sql}) AS days"), F.expr(f"sum({units_sql}) AS units"))
        .withColumn("mean_sales", F.try_divide("units", "days"))
    )


def daily_totals(postings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum postings by date and ``keys``. Duplicates are included, and all-null days total 0."""
    valid_postings = postings.filter(is_complete(["date", *keys]))
    return valid_postings.groupBy(*keys, "date").agg(
        sum_or_zero("sales").alias("sales")
    )
