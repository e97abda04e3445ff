"""Jobs that build time series splits and backtest the baseline forecasts on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.columns import HORIZON
from shelfline.config import FeedConfig
from shelfline.operators.baselines import backtest, rank_models
from shelfline.operators.features import has_full_lookback
from shelfline.operators.series import (
    daily_totals,
    collect_histories,
    partition_daily_series,
)
from shelfline.operators.splits import (
    expanding_folds,
    rolling_folds,
    with_fold_dates,
    filter_full_lookback,
    with_holdout_roles,
)
from shelfline.sources.csv_files import write_report
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.postings import load_valid_postings, build_table_config
from shelfline.sources.tables import write_output_table
from shelfline.workspace import resolve_output_path

_FOLD_DATES = ("train_start", "train_end", "test_start", "test_end")


def baseline_backtest(spark: SparkSession, config: FeedConfig) -> DataFrame:
    """Backtest the three baselines on rolling folds of total daily sales.

    Postings without a valid date are quarantined. The scores for each fold and model are written
    to the ``baseline_comparison`` report and returned.
    """
    total_series = collect_histories(
        daily_totals(load_valid_postings(spark, config)), keys=[]
    )
    min_train_rows = config.min_train_size if config.enforce_min_train else 1
    folds = rolling_folds(total_series, config.n_splits, config.horizon, min_train_rows)
    path = f"{resolve_output_path(spark, config.metrics_dir, 'metrics')}/baseline_comparison"
    return write_report(
        backtest(folds, keys=[]), path, ["fold", F.asc_nulls_last("rmse"), "model"]
    )


def rank_baselines(spark: SparkSession, config: FeedConfig) -> DataFrame:
    """Run the baseline backtest, rank its models and write the ``baseline_ranking`` report."""
    path = (
        f"{resolve_output_path(spark, config.metrics_dir, 'metrics')}/baseline_ranking"
    )
    return write_report(rank_models(baseline_backtest(spark, config)), path, ["rank"])


def _rank_baselines_for_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str, **columns
) -> DataFrame:
    output_path = resolve_output_path(spark, output_dir, "baselines")
    paths = {"metrics_dir": output_path, "rejected_path": f"{output_path}/rejected"}
    return rank_baselines(
        spark, build_table_config(data_dir, table, **columns, **paths)
    )


def baseline_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the three baselines by their mean backtest scores on the feed's total daily sales."""
    return _rank_baselines_for_table(spark, data_dir, output_dir, "sales_feed")


def configured_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the baselines on daily shipped quantity, using a custom column mapping."""
    columns = {"date_col": "l_shipdate", "target_col": "l_quantity", "id_cols": ()}
    return _rank_baselines_for_table(spark, data_dir, output_dir, "lineitem", **columns)


def series_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 4,
    horizon: int = HORIZON,
) -> DataFrame:
    """Backtest the three baselines on rolling folds of every series, and write the scores."""
    series_folds = rolling_folds(
        collect_histories(read_sales_panel(spark, data_dir)), folds, horizon
    )
    return write_output_table(backtest(series_folds), output_dir, "series_backtest")


def holdout_split(
    spark: SparkSession, data_dir: str, test_rows: int = HORIZON
) -> DataFrame:
    """Label every panel row ``train``, ``test`` or ``dropped``, matching the per-series models.

    A row is dropped unless it and the previous 56 rows have non-null sales.
    """
    daily = partition_daily_series(read_sales_panel(spark, data_dir))
    return with_holdout_roles(daily, has_full_lookback(56), test_rows)


def rolling_origin_splits(
    spark: SparkSession,
    data_dir: str,
    folds: int = 4,
    horizon: int = HORIZON,
    min_train_rows: int = 180,
) -> DataFrame:
    """Build rolling-origin folds for each series, flagging those with enough training rows."""
    series_folds = rolling_folds(
        collect_histories(read_sales_panel(spark, data_dir)), folds, horizon
    )
    train_rows = F.col("train_rows").cast("bigint")
    return with_fold_dates(series_folds).select(
        "id",
        "fold",
        train_rows,
        *_FOLD_DATES,
        (train_rows >= min_train_rows).alias("long_enough"),
    )


def expanding_splits(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Build expanding-window folds for each series over rows with a full 28-row lookback."""
    histories = filter_full_lookback(
        collect_histories(read_sales_panel(spark, data_dir)), 28
    )
    size_cols = (F.col(name).cast("bigint") for name in ("train_rows", "test_rows"))
    series_folds = with_fold_dates(expanding_folds(histories, folds))
    return series_folds.select("id", "fold", *size_cols, *_FOLD_DATES)
