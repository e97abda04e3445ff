"""Standard column names shared by all jobs, and helpers for selecting columns by name.

A *series* is the daily sales of one entity, usually an item in a store. Operators expect ``date``
and ``sales`` columns, and take the columns that identify a series as ``keys``. Loaders rename
input columns to these standard names. With no keys, the whole table is treated as one series.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

SERIES_KEYS = ("id",)
EXPORT_KEYS = ("export_name",)
HIERARCHY = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
PANEL_KEYS = (*SERIES_KEYS, *HIERARCHY)
CALENDAR_COLUMNS = ("d", "date", "wm_yr_wk", "year", "month")
EXPORT_COLUMNS = ("date", "sales", "lag_7", "roll_7", "sell_price")
MONTH_PARTITION_COLUMNS = ("year", "month")
DAY_PREFIX = "d_"

HORIZON = 28
SEED = 42


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``source``."""
    available_names = set(available)
    missing = [name for name in required if name not in available_names]
    if missing:
        raise ValueError(f"{source} lacks the column(s): {', '.join(missing)}")


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def choose_columns(
    df: DataFrame,
    names: Sequence[str] = (),
    *,
    prefix: str | None = None,
    if_present: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Select ``names``, any ``if_present`` columns that exist, and columns starting with ``prefix``.

    If none of the three is given, all columns are selected. ``exclude`` is applied last.
    """
    available = df.columns
    require_columns(available, names, "The table")
    if names or if_present or prefix is not None:
        selected = [*names, *(name for name in if_present if name in available)]
        selected += [
            name for name in available if prefix is not None and name.startswith(prefix)
        ]
    else:
        selected = available
    return df.selectExpr(
        *(quoted(name) for name in dict.fromkeys(selected) if name not in exclude)
    )
