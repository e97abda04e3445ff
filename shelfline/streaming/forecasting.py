"""Streaming jobs that incrementally update model features and forecast accuracy metrics.

Rows may be duplicated or arbitrarily late, so no watermark could safely evict their state. State is
kept in Parquet tables instead of the state store, so it uses storage rather than executor memory.
Each batch looks up its own keys and writes only their new rows to a change log, which is compacted
into the table's files every ``fold_every`` batches.
"""

import datetime as dt
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.columns import MONTH_PARTITION_COLUMNS
from shelfline.functions.arrays import array_mean, array_std, element_from_end, last_n
from shelfline.functions.dates import date_parts
from shelfline.functions.parsing import finite
from shelfline.operators.selection import prune_month_partitions, semi_join_series
from shelfline.operators.series import deal_series, collect_histories, last_date
from shelfline.sources.changes import COMPACTION_INTERVAL, ChangeLog, KeyedTable
from shelfline.sources.partitioned import PartitionedTable
from shelfline.streaming.arrivals import (
    FORECAST_SCHEMA,
    SALES_SCHEMA,
    Inbox,
    run_available_now,
    create_foreach_batch_writer,
)
from shelfline.workspace import cached

_LONGEST_WINDOW = 56
_MAX_BROADCAST_KEYS = 500_000
_SERIES_DAY = ["id", "date"]
_MODEL_DAY = ["model", "date"]
# Each forecast-actual pair's contribution to the running sums for its model and date.
_ERROR_TERMS = {
    "pairs": "1",
    "units": "sales",
    "absolute_error": "abs(pred - sales)",
    "squared_error": "(pred - sales) * (pred - sales)",
}
_ACCURACY_SCHEMA = (
    "model string, date date, pairs bigint, units bigint, mae double, rmse double, "
    "absolute_error double, squared_error double, last_batch bigint, year int"
)


def _build_next_day_features(series_df: DataFrame) -> DataFrame:
    """Trim each ``history`` to the longest window and compute next-day lag and rolling features."""
    recent_history = last_n(F.col("history"), _LONGEST_WINDOW)
    trimmed_df = series_df.select("id", recent_history.alias("history"), "bucket")
    sales = F.col("history.sales").cast("array<double>")
    windows = {
        size: F.when(F.size(sales) >= size, last_n(sales, size)) for size in (7, 28, 56)
    }
    features = {
        "last_date": last_date(),
        **{f"lag_{lag}": element_from_end(sales, lag) for lag in (1, 7, 14, 28)},
        **{f"roll_{size}": array_mean(values) for size, values in windows.items()},
    }
    rolling_std = array_std(windows[28], F.col("roll_28"))
    return trimmed_df.withColumns(features).withColumn("roll_std_28", rolling_std)


def stream_next_day_features(
    spark: SparkSession,
    inbox: Inbox,
    output_dir: str,
    buckets: int = 16,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Maintain the lags and rolling statistics for each series' next forecast in ``features``.

    The table also stores each series' last 56 rows. Each batch is merged with them, deduplicated
    and ordered by date, which handles both late and duplicate rows. Series are hashed into
    ``buckets`` partitions and a batch reads only those it affects. Do not change ``buckets`` for
    an existing table.
    """

    def build_features(df: DataFrame) -> DataFrame:
        return _build_next_day_features(collect_histories(df, keys=["id", "bucket"]))

    bucket = F.pmod(F.hash("id"), F.lit(buckets))
    sales_df = inbox.stream(spark, SALES_SCHEMA).withColumn("bucket", bucket)
    base_table = PartitionedTable(spark, f"{output_dir}/features", ["bucket"], ["id"])
    feature_table = KeyedTable(
        base_table, ["id", "bucket"], build_features(sales_df).schema, fold_every
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        affected_buckets = [
            bucket_id for (bucket_id,) in batch_df.select("bucket").distinct().collect()
        ]
        existing_df = semi_join_series(
            feature_table.read().filter(F.col("bucket").isin(affected_buckets)),
            batch_df,
        )
        history_df = existing_df.select("id", "bucket", F.inline("history"))
        feature_table.upsert(build_features(history_df.unionByName(batch_df)))

    run_available_now(
        create_foreach_batch_writer(sales_df, upsert_batch, f"{output_dir}/checkpoint")
    )
    return feature_table.read().drop("history", "bucket")


def _count_rows_by_date(df: DataFrame) -> dict[dt.date, int]:
    return dict(df.groupBy("date").count().collect())


def _find_affected_rows(
    batch_df: DataFrame, batch_counts: Mapping[dt.date, int], existing_df: DataFrame
) -> DataFrame:
    """Return a superset of the existing rows matching the batch's keys, without shuffling them.

    A few late rows can span many old dates, so those dates use a broadcast semi join on series and
    date. Dates with too many rows in ``batch_counts`` are returned in full.
    """
    existing_counts = _count_rows_by_date(existing_df)
    sparse_dates = sorted(
        (
            date
            for date in existing_counts
            if 2 * batch_counts[date] < existing_counts[date]
        ),
        key=batch_counts.get,
    )
    cumulative_counts = accumulate(batch_counts[date] for date in sparse_dates)
    broadcast_dates = [
        date
        for date, num_keys in zip(sparse_dates, cumulative_counts)
        if num_keys <= _MAX_BROADCAST_KEYS
    ]
    if not broadcast_dates:
        return existing_df
    is_broadcast_date = F.col("date").isin(broadcast_dates)
    keys_df = F.broadcast(batch_df.filter(is_broadcast_date).select(*_SERIES_DAY))
    matched_df = existing_df.filter(is_broadcast_date).join(
        keys_df, _SERIES_DAY, "left_semi"
    )
    return existing_df.filter(~is_broadcast_date).unionByName(matched_df)


def _union_and_flag_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Union, repartition by series and deduplicate. ``is_new`` marks rows only in the batch."""
    combined_df = existing_df.withColumn("seen", F.lit(True)).unionByName(
        batch_df, allowMissingColumns=True
    )
    repartitioned_df = deal_series(
        combined_df,
        combined_df.drop(*_SERIES_DAY, "sales", *MONTH_PARTITION_COLUMNS).columns,
    )
    grouped = repartitioned_df.withColumns(
        date_parts(*MONTH_PARTITION_COLUMNS)
    ).groupBy(*batch_df.columns)
    return grouped.agg((F.count("seen") == 0).alias("is_new"))


def _aggregate_new_errors(df: DataFrame) -> DataFrame:
    """Sum error terms by model and date for forecast-actual pairs where either side ``is_new``."""
    actual = F.expr("if(sales IS NULL, NULL, struct(sales, is_new AS new_day))")
    actuals = F.collect_list(actual).over(Window.partitionBy("date", "id"))
    forecasts_df = df.withColumn("actuals", actuals).filter(
        "pred IS NOT NULL AND id IS NOT NULL"
    )
    pairs_df = forecasts_df.select(*_MODEL_DAY, "pred", "is_new", F.inline("actuals"))
    sum_exprs = (
        F.expr(f"sum({term}) AS {name}") for name, term in _ERROR_TERMS.items()
    )
    return pairs_df.filter("is_new OR new_day").groupBy(*_MODEL_DAY).agg(*sum_exprs)


def _merge_error_sums(
    accuracy_df: DataFrame, new_errors_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return accuracy rows updated with the new errors, skipping any this batch already updated."""
    previous_df = accuracy_df.select(
        *_MODEL_DAY, F.struct(*_ERROR_TERMS, "last_batch").alias("old")
    )
    totals = {
        name: F.expr(f"{name} + coalesce(old.{name}, 0)") for name in _ERROR_TERMS
    }
    return (
        previous_df.join(new_errors_df, _MODEL_DAY, "right")
        .filter(~F.col("old.last_batch").eqNullSafe(batch_id))
        .withColumns(
            {
                **totals,
                "last_batch": F.lit(batch_id).cast("bigint"),
                **date_parts("year"),
            }
        )
        .selectExpr(
            "*", "absolute_error / pairs AS mae", "sqrt(squared_error / pairs) AS rmse"
        )
        .drop("old")
    )


def stream_forecast_accuracy(
    spark: SparkSession,
    forecast_inbox: Inbox,
    sales_inbox: Inbox,
    output_dir: str,
    fold_every: int = COMPACTION_INTERVAL,
) -> DataFrame:
    """Track each model's daily error in ``accuracy`` as forecasts and sales arrive.

    Both streams are deduplicated into ``received``, sorted by date. Each batch scores only pairs
    involving a new row and adds their errors to running sums. The sums record the last batch ID
    that updated them and are written first, so replaying a batch does not double-count.
    """
    forecasts_df = forecast_inbox.stream(spark, FORECAST_SCHEMA)
    sales_df = sales_inbox.stream(spark, SALES_SCHEMA)
    is_valid = finite(F.col("pred")).isNotNull() | F.col("sales").isNotNull()
    stream_df = (
        forecasts_df.unionByName(sales_df, allowMissingColumns=True)
        .filter(is_valid & F.col("date").isNotNull())
        .withColumns(date_parts(*MONTH_PARTITION_COLUMNS))
    )
    received_table = PartitionedTable(
        spark, f"{output_dir}/received", MONTH_PARTITION_COLUMNS, ["date", "id"]
    )
    change_log = ChangeLog(spark, received_table.path)
    base_table = PartitionedTable(spark, f"{output_dir}/accuracy", ["year"], _MODEL_DAY)
    accuracy_table = KeyedTable(base_table, _MODEL_DAY, _ACCURACY_SCHEMA, fold_every)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = _count_rows_by_date(batch_df)
        if not (dates := list(batch_counts)):
            return
        existing_df = prune_month_partitions(
            received_table.read(stream_df.schema), min(dates), max(dates)
        )
        if (uncompacted_df := change_log.read()) is not None:
            existing_df = existing_df.unionByName(uncompacted_df.drop("version"))
        existing_df = _find_affected_rows(
            batch_df, batch_counts, existing_df.filter(F.col("date").isin(dates))
        )
        with cached(
            _union_and_flag_new_rows(batch_df, existing_df).sortWithinPartitions(
                "date", "id"
            )
        ) as flagged_df:
            accuracy_table.upsert(
                _merge_error_sums(
                    accuracy_table.read(), _aggregate_new_errors(flagged_df), batch_id
                )
            )
            change_log.append(
                flagged_df.filter("is_new")
                .drop("is_new")
                .sortWithinPartitions("date", "id")
            )
        change_log.fold(
            lambda log_df: received_table.append(log_df.drop("version")), fold_every
        )

    run_available_now(
        create_foreach_batch_writer(stream_df, score_batch, f"{output_dir}/checkpoint")
    )
    return accuracy_table.read().select(*_MODEL_DAY, "pairs", "units", "mae", "rmse")
