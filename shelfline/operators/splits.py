"""Time series train/test splits, where the test period always follows the training period.

The fold operators take one row per series with an ordered ``history`` array, and describe each fold
by two counts: it trains on the first ``train_rows`` entries and tests on the next ``test_rows``.
No training data is copied until a fold is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.columns import HORIZON, SERIES_KEYS
from shelfline.functions.constants import one_based_sequence
from shelfline.functions.windows import expanding_window, full_series_window


def _build_folds(series: DataFrame, num_folds: int, test_rows: Column) -> DataFrame:
    """Build folds with consecutive test sets that finish at the end of the history."""
    holdout_rows = (num_folds + 1 - F.col("fold")) * test_rows
    folds = series.withColumn("fold", F.explode(one_based_sequence(num_folds)))
    return folds.withColumns(
        {"train_rows": F.size("history") - holdout_rows, "test_rows": test_rows}
    )


def rolling_folds(
    series: DataFrame,
    num_folds: int = 4,
    horizon: int = HORIZON,
    min_train_rows: int = 1,
) -> DataFrame:
    """Build folds with ``horizon`` test rows each, dropping those with too few training rows."""
    folds = _build_folds(series, num_folds, F.lit(horizon))
    return folds.filter(F.col("train_rows") >= max(min_train_rows, 1))


def filter_full_lookback(series: DataFrame, lookback: int) -> DataFrame:
    """Keep a ``history`` entry if it and the previous ``lookback`` entries have non-null sales."""
    history = F.col("history")
    non_null_indexes = F.array_compact(
        F.transform(history, lambda entry, i: F.when(entry.sales.isNotNull(), i))
    )
    end_indexes = F.slice(non_null_indexes, lookback + 1, F.size(history))
    valid_entries = F.zip_with(
        non_null_indexes,
        end_indexes,
        lambda start, end: F.when(end - start == lookback, history[end]),
    )
    # Use a generator expression so that downstream filters do not each recompute the array.
    filtered = series.withColumn(
        "kept", F.explode(F.array(F.array_compact(valid_entries)))
    )
    return filtered.drop("history").withColumnRenamed("kept", "history")


def expanding_folds(series: DataFrame, num_folds: int = 4) -> DataFrame:
    """Build folds from ``num_folds + 1`` equal parts of a history; the first gets the remainder."""
    fold_size = F.floor(F.size("history") / (num_folds + 1)).cast("int")
    return _build_folds(series, num_folds, fold_size).filter(F.col("test_rows") > 0)


def holdout(series: DataFrame, test_rows: int = HORIZON) -> DataFrame:
    """Build one fold that tests on the last rows. Short series are kept, with no training rows."""
    if test_rows < 1:
        raise ValueError("A holdout needs at least one test row")
    holdout_rows = F.least(F.size("history"), F.lit(test_rows))
    return series.withColumns(
        {"train_rows": F.size("history") - holdout_rows, "test_rows": holdout_rows}
    )


def train_slice(last_n: int | None = None) -> Column:
    """Return a fold's training entries, optionally only the most recent ``last_n``."""
    train_rows = F.greatest(F.col("train_rows"), F.lit(0))
    length = train_rows if last_n is None else F.least(train_rows, F.lit(last_n))
    return F.slice("history", train_rows - length + 1, length)


def holdout_slice() -> Column:
    """Return a fold's test entries."""
    return F.slice(
        "history", F.greatest(F.col("train_rows"), F.lit(0)) + 1, F.col("test_rows")
    )


def with_train_test_split(folds: DataFrame) -> DataFrame:
    """Replace each fold's ``history`` with its ``train`` and ``test`` entries."""
    return folds.withColumns({"train": train_slice(), "test": holdout_slice()}).drop(
        "history"
    )


def with_fold_dates(folds: DataFrame) -> DataFrame:
    """Add ``train_start``, ``train_end``, ``test_start`` and ``test_end``."""
    train_rows = F.col("train_rows")
    test_rows = F.col("test_rows")
    indexes = {
        "train_start": F.lit(0),
        "train_end": train_rows - 1,
        "test_start": train_rows,
        "test_end": train_rows + test_rows - 1,
    }
    return folds.withColumns(
        {name: F.get("history", i).date for name, i in indexes.items()}
    )


def with_holdout_roles(
    daily: DataFrame,
    is_usable: Column,
    test_rows: int = HORIZON,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Label each series' last ``test_rows`` usable rows ``test`` and earlier ones ``train``.

    Rows that fail ``is_usable`` get the ``role`` ``dropped``. ``step`` numbers the test rows.
    """
    train_rows = F.greatest(
        F.count_if("usable").over(full_series_window(keys)) - test_rows, F.lit(0)
    )
    numbered = daily.withColumn("usable", is_usable).withColumn(
        "step",
        (F.count_if("usable").over(expanding_window(keys)) - train_rows).cast("int"),
    )
    is_test = F.col("usable") & (F.col("step") > 0)
    role = F.when(is_test, "test").when(F.col("usable"), "train").otherwise("dropped")
    labels = {"role": role, "step": F.when(is_test, F.col("step"))}
    return numbered.withColumns(labels).select(*daily.columns, *labels)
