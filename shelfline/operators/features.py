"""Build feature matrices from each series' sales history and the calendar.

Lags and windows are measured in rows, not days, unless stated otherwise. All windows in a matrix
share one shuffle and one sort, and Spark prunes the features that a caller does not select.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfline.columns import EXPORT_KEYS, HORIZON, SERIES_KEYS
from shelfline.functions.dates import SNAP_COLUMNS_BY_STATE, EVENT_NAME, date_parts
from shelfline.functions.windows import WindowFrame, change, lagged, running_sales
from shelfline.operators.cleaning import is_complete
from shelfline.operators.occasions import with_calendar_flags
from shelfline.operators.series import partition_daily_series, repartition_days

# Avoids division by zero for a series with no sales.
RATIO_OFFSET = 1e-6

# Feature columns for each panel model, in model input order.
_LAG_FEATURES = ("lag_7", "lag_14", "lag_28")
_ROLLING_MEAN_FEATURES = ("roll_7", "roll_28", "roll_56")
_RATIO_FEATURES = ("lag7_over_roll28", "lag14_over_roll28", "lag28_over_roll28")
_MOMENTUM_FEATURES = ("mom_7_28", "mom_14_28", "mom_28_28", "z_7_28")
DATE_PARTS = (
    "is_weekend",
    "dow",
    "dom",
    "week",
    "quarter",
    "is_month_start",
    "is_month_end",
)
_CALENDAR_FEATURES = ("snap", "is_event", *DATE_PARTS)
FEATURE_SETS = {
    "lags_only": _LAG_FEATURES,
    "lags_plus_rolling": (*_LAG_FEATURES, *_ROLLING_MEAN_FEATURES),
    "rich": (*_LAG_FEATURES, *_ROLLING_MEAN_FEATURES, *_CALENDAR_FEATURES),
    "trend_volatility": (
        *_LAG_FEATURES,
        *_ROLLING_MEAN_FEATURES,
        "roll_std_28",
        *_CALENDAR_FEATURES,
        "cum_sales",
    ),
    "ratios_momentum": (
        *_LAG_FEATURES,
        *_ROLLING_MEAN_FEATURES,
        "roll_std_28",
        *_RATIO_FEATURES,
        *_MOMENTUM_FEATURES,
        *_CALENDAR_FEATURES,
        "cum_sales",
    ),
}

# Feature columns for each price export model.
PRICE_FEATURE_SETS = {
    "linear": ("lag_7", "roll_7", "sell_price", "day_of_week", "is_weekend"),
    "boosted_basic": ("lag_7", "roll_7", "sell_price"),
    "boosted_full": (
        *_LAG_FEATURES,
        *_ROLLING_MEAN_FEATURES,
        "sell_price",
        "price_diff_7",
        "day_of_week",
        "month",
        "is_weekend",
    ),
}


class FeatureMatrix(NamedTuple):
    """A DataFrame of keys, ``date``, ``sales`` and features, with the ordered feature names."""

    rows: DataFrame
    names: tuple[str, ...]


def _build_window_frame(
    df: DataFrame, keys: Sequence[str], start: int, end: int, **options
) -> WindowFrame:
    is_integral = isinstance(df.schema["sales"].dataType, IntegralType)
    return WindowFrame(keys, start, end, whole_units=is_integral, **options)


def lags(
    offsets: Sequence[int], keys: Sequence[str] = SERIES_KEYS
) -> dict[str, Column]:
    """Return a ``lag_<n>`` column for each offset, holding the sales ``n`` rows earlier."""
    return {f"lag_{offset}": lagged("sales", offset, keys) for offset in offsets}


def rolling_mean(
    df: DataFrame,
    window: int,
    keys: Sequence[str] = SERIES_KEYS,
    include_current: bool = False,
) -> Column:
    """Return mean sales over the previous ``window`` rows, or null if any is missing or null."""
    end = 0 if include_current else -1
    return _build_window_frame(df, keys, end - window + 1, end).mean(only_full=True)


def rolling_std(
    df: DataFrame, window: int, keys: Sequence[str] = SERIES_KEYS
) -> Column:
    """Return the sample standard deviation over the same window as ``rolling_mean``."""
    return _build_window_frame(df, keys, -window, -1).std(only_full=True)


def has_full_lookback(lookback: int, keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Return whether the current and previous ``lookback`` rows all exist with non-null sales."""
    return WindowFrame(keys, -lookback, 0).is_full()


def with_sales_features(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add all panel features derived from past sales. Expects one row per series and date."""
    windowed = df.withColumns(
        {
            **lags((7, 14, 28), keys),
            **{
                f"roll_{window}": rolling_mean(df, window, keys)
                for window in (7, 28, 56)
            },
            "roll_std_28": rolling_std(df, 28, keys),
            "cum_sales": running_sales(keys),
        }
    )
    derived = {
        "z_7_28": f"try_divide(lag_7 - roll_28, coalesce(roll_std_28, 0) + {RATIO_OFFSET})"
    }
    for lag in (7, 14, 28):
        derived[f"lag{lag}_over_roll28"] = (
            f"try_divide(lag_{lag}, roll_28 + {RATIO_OFFSET})"
        )
        derived[f"mom_{lag}_28"] = f"lag_{lag} - roll_28"
    return windowed.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in derived.items())
    )


def calendar_input_columns(panel: DataFrame, calendar: DataFrame | None) -> list[str]:
    """Return the panel columns needed to derive the event and SNAP flags."""
    calendar_cols = {EVENT_NAME, "snap", *SNAP_COLUMNS_BY_STATE.values()}
    available_cols = [name for name in panel.columns if name.lower() in calendar_cols]
    if calendar is not None:
        return ["state_id"]
    return ["state_id", *available_cols] if available_cols else []


def with_panel_features(df: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Add all feature sets. Expects one row per series and date with ``calendar_input_columns``."""
    return with_calendar_flags(with_sales_features(df), calendar).withColumns(
        date_parts(*DATE_PARTS)
    )


def panel_feature_rows(
    panel: DataFrame,
    calendar: DataFrame | None = None,
    extra_cols: Sequence[str] = (),
    tasks: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Compute all feature sets for every series and date, including warm-up rows.

    Without a calendar, event and SNAP flags come from the panel's own columns, if present.
    ``extra_cols`` lists additional panel columns to keep. ``tasks`` repartitions the series into
    that many partitions; ``spread`` chooses a count that keeps each partition small.
    """
    carry = [*calendar_input_columns(panel, calendar), *extra_cols]
    daily_sales = (
        repartition_days(panel, carry, tasks)
        if tasks or spread
        else partition_daily_series(panel, carry=carry)
    )
    return with_panel_features(daily_sales, calendar)


def is_past_warm_up() -> Column:
    """Return whether a panel row has the full week of prior sales that all feature sets require."""
    return F.col("roll_7").isNotNull()


def is_trainable(features: Sequence[str]) -> Column:
    """Return whether a panel row is past warm-up and its label and features are all non-null."""
    return is_past_warm_up() & is_complete(["sales", *features])


def panel_features(
    panel: DataFrame, calendar: DataFrame | None, feature_set: str
) -> FeatureMatrix:
    """Build one of ``FEATURE_SETS`` for all rows past warm-up. Longer windows may still be null."""
    names = FEATURE_SETS[feature_set]
    feature_rows = panel_feature_rows(panel, calendar).filter(is_past_warm_up())
    return FeatureMatrix(feature_rows.select("id", "date", "sales", *names), names)


def lag_window_features(
    df: DataFrame,
    keys: Sequence[str],
    lag_offsets: Sequence[int],
    windows: Sequence[int],
    add_calendar: bool = True,
) -> FeatureMatrix:
    """Build the requested lag, rolling mean/std and date features, dropping incomplete rows."""
    features = lags(lag_offsets, keys)
    for window in windows:
        features[f"roll_mean_{window}"] = rolling_mean(df, window, keys)
        features[f"roll_std_{window}"] = rolling_std(df, window, keys)
    if add_calendar:
        features |= date_parts("dow", "dom", "month")
    feature_rows = df.withColumns(features).filter(is_complete(["sales", *features]))
    return FeatureMatrix(feature_rows, tuple(features))


def price_feature_rows(exports: DataFrame) -> DataFrame:
    """Add the features of all price models to the validated export rows.

    Unlike the panel features, ``roll_28`` and ``roll_56`` include the current row's sales.
    """
    return exports.withColumns(
        {
            **lags((14, 28), EXPORT_KEYS),
            "roll_28": rolling_mean(exports, 28, EXPORT_KEYS, include_current=True),
            "roll_56": rolling_mean(exports, 56, EXPORT_KEYS, include_current=True),
            "price_diff_7": change("sell_price", 7, EXPORT_KEYS),
            **date_parts("day_of_week", "month", "is_weekend"),
        }
    )


def price_features(exports: DataFrame) -> FeatureMatrix:
    """Build the feature matrix for the full price model, dropping rows with null features."""
    names = PRICE_FEATURE_SETS["boosted_full"]
    feature_rows = price_feature_rows(exports).filter(is_complete(names))
    return FeatureMatrix(
        feature_rows.select(*EXPORT_KEYS, "date", "sales", *names), names
    )


def horizon_safe_features(df: DataFrame) -> FeatureMatrix:
    """Build features from sales at least 28 calendar days old to avoid leakage over the horizon."""

    def lagged_window(lag: int, length: int) -> WindowFrame:
        return _build_window_frame(
            df, SERIES_KEYS, -lag - length + 1, -lag, in_days=True
        )

    history_window = WindowFrame(SERIES_KEYS, None, -HORIZON, in_days=True)
    last_sale_date = history_window.aggregate("max(if(sales > 0, date, NULL))")
    features = {
        **{
            f"lag_{lag}": lagged_window(lag, 1).aggregate("avg(sales)")
            for lag in (28, 35, 42, 364)
        },
        **{
            f"mean_{length}": lagged_window(HORIZON, length).mean()
            for length in (7, 28, 56)
        },
        "std_28": lagged_window(HORIZON, 28).std(),
        "prior_sales": F.coalesce(history_window.aggregate("sum(sales)"), F.lit(0)),
        "days_since_sale": F.datediff("date", last_sale_date) - HORIZON,
    }
    return FeatureMatrix(df.withColumns(features), tuple(features))
