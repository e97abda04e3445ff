"""Calendar features derived from a row's date, state and calendar columns."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each state with a SNAP (food benefit) schedule to the calendar column flagging its SNAP days.
SNAP_COLUMNS_BY_STATE = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}
EVENT_NAME = "event_name_1"

# Weekdays start at Monday = 0, weeks are ISO weeks, and flags are 0 or 1.
_DATE_PARTS = {
    "dow": "weekday(date)",
    "day_of_week": "weekday(date)",
    "dom": "dayofmonth(date)",
    "week": "weekofyear(date)",
    "month": "month(date)",
    "quarter": "quarter(date)",
    "year": "year(date)",
    "is_weekend": "int(weekday(date) >= 5)",
    "is_month_start": "int(dayofmonth(date) = 1)",
    "is_month_end": "int(date = last_day(date))",
}


def date_parts(*names: str) -> dict[str, Column]:
    """Return the requested parts of the ``date`` column as a mapping for ``withColumns``."""
    return {name: F.expr(_DATE_PARTS[name]) for name in names}


def has_snap_flags(columns: Collection[str]) -> bool:
    """Return whether every state's SNAP column is present. A partial set is considered unreliable."""
    return set(SNAP_COLUMNS_BY_STATE.values()) <= {name.lower() for name in columns}


def snap_flag(columns: Collection[str]) -> Column:
    """Return the SNAP flag for the row's ``state_id``, defaulting to 0 if unavailable."""
    flag = F.lit(0)
    if has_snap_flags(columns):
        for state, column in SNAP_COLUMNS_BY_STATE.items():
            flag = F.when(
                F.col("state_id") == state, F.col(column).cast("int")
            ).otherwise(flag)
    return F.coalesce(flag, F.lit(0))


def event_flag(columns: Collection[str]) -> Column:
    """Return 1 on days with a named event, and 0 otherwise or if the event column is missing."""
    return (
        F.col(EVENT_NAME).isNotNull().cast("int") if EVENT_NAME in columns else F.lit(0)
    )


def month_number(date: Column) -> Column:
    """Return a sequential month index, for window frames that span calendar months."""
    return F.year(date) * 12 + F.month(date)
