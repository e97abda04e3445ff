"""Event and SNAP (food benefit) features from the retail calendar.

Each lookup is first deduplicated to one row per date. This keeps it small enough to broadcast and
prevents duplicate calendar dates from duplicating sales rows in the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import (
    SNAP_COLUMNS_BY_STATE,
    EVENT_NAME,
    snap_flag,
    event_flag,
    has_snap_flags,
)


def _calendar_flags_by_date(calendar: DataFrame) -> DataFrame:
    """Return the event name and SNAP flags per date, or null and 0 if the columns are missing."""
    has_flags = has_snap_flags(calendar.columns)
    event = (
        F.col(EVENT_NAME)
        if EVENT_NAME in calendar.columns
        else F.lit(None).cast("string")
    )
    flags = (
        F.max(name if has_flags else F.lit(0)).alias(name)
        for name in SNAP_COLUMNS_BY_STATE.values()
    )
    return calendar.groupBy("date").agg(F.min(event).alias(EVENT_NAME), *flags)


def with_calendar_flags(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add the 0/1 flags ``snap`` (a SNAP benefit day in the row's state) and ``is_event``.

    Without a calendar, the flags are derived from any calendar columns already in ``df``, and an
    existing ``snap`` column is kept unless all the per-state flags are present.
    """
    if calendar is not None:
        base = df.drop(EVENT_NAME, *SNAP_COLUMNS_BY_STATE.values())
        df = base.join(F.broadcast(_calendar_flags_by_date(calendar)), "date", "left")
    columns = df.columns
    flags = {"snap": snap_flag(columns), "is_event": event_flag(columns)}
    if "snap" in columns and not has_snap_flags(columns):
        del flags["snap"]
    return df.withColumns(flags)


def with_event_distances(
    df: DataFrame, calendar: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add ``days_to_event``, ``next_event``, ``days_since_event`` and ``snap_days_7``.

    The values are computed once for each date in ``calendar`` or ``dates``. ``dates`` must include
    every date in ``df``.
    """
    date_spine = _calendar_flags_by_date(calendar).join(
        dates.select("date").distinct(), "date", "full"
    )
    event = F.when(F.col(EVENT_NAME).isNotNull(), F.struct("date", EVENT_NAME))
    next_event = F.last(event, ignorenulls=True).over(Window.orderBy(F.desc("date")))
    prev_event = F.last(event, ignorenulls=True).over(Window.orderBy("date"))
    trailing_week = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    lookup = date_spine.select(
        "date",
        F.datediff(next_event.date, "date").alias("days_to_event"),
        next_event[EVENT_NAME].alias("next_event"),
        F.datediff("date", prev_event.date).alias("days_since_event"),
        *(
            F.count_if(date_spine[flag] == 1).over(trailing_week).alias(flag)
            for flag in SNAP_COLUMNS_BY_STATE.values()
        ),
    )
    return (
        df.drop(*SNAP_COLUMNS_BY_STATE.values())
        .join(F.broadcast(lookup), "date", "left")
        .withColumn("snap_days_7", snap_flag(lookup.columns))
        .drop(*SNAP_COLUMNS_BY_STATE.values())
    )
