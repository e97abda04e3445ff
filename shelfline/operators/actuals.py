"""Join logged forecasts to actual sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.parsing import finite
from shelfline.operators.selection import filter_to_date_range_of
from shelfline.operators.series import select_distinct_days


def deduplicate_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return one row per ``id``, ``model``, ``origin_date`` and ``date``.

    Adds ``step``, the days from ``origin_date`` to ``date``. A non-finite ``pred`` becomes null.
    """
    grouped = forecast_log.groupBy("id", "model", "origin_date", "date")
    forecasts = grouped.agg(F.max(finite(F.col("pred"))).alias("pred"))
    return forecasts.withColumn("step", F.datediff("date", "origin_date"))


def with_actuals(
    forecast_log: DataFrame,
    panel: DataFrame,
    how: str = "inner",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join forecasts to the panel's ``sales`` and ``carry`` columns on ``id`` and ``date``.

    ``in_panel`` distinguishes a day with null sales from an unmatched row in a left join. Both
    sides are deduplicated first to prevent join fan-out.
    """
    actuals = select_distinct_days(filter_to_date_range_of(panel, forecast_log), carry)
    # Use a sort-merge join: both tables compress so well that Spark would broadcast millions of rows.
    flagged_actuals = actuals.withColumn("in_panel", F.lit(True)).hint("merge")
    return deduplicate_forecasts(forecast_log).join(
        flagged_actuals, ["id", "date"], how
    )


def get_scorable_forecasts(
    forecast_log: DataFrame, panel: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the forecasts that have both a finite ``pred`` and non-null ``sales``."""
    joined = with_actuals(forecast_log, panel.filter("sales IS NOT NULL"), carry=carry)
    return joined.filter("pred IS NOT NULL").drop("in_panel")
