"""Filter data by series and date range."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.columns import SERIES_KEYS
from shelfline.operators.series import deal_series, mean_sales
from shelfline.workspace import materialize

# At this limit, the broadcast hash table takes about 100 MB.
_MAX_BROADCAST_IDS = 1_000_000


def date_bounds(df: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Collect the min and max date eagerly, so that filters on them can be pushed down."""
    return tuple(df.agg(F.min("date"), F.max("date")).first())


def days_before(date: dt.date | None, days: int) -> Column:
    """Return ``date`` minus ``days`` as a constant. ``None`` yields null, which matches no rows."""
    return F.date_sub(F.lit(date).cast("date"), days)


def filter_to_date_range_of(df: DataFrame, other: DataFrame) -> DataFrame:
    """Filter to the date range of ``other``, usually a small part of a long history."""
    min_date, max_date = date_bounds(other)
    return df.filter(F.col("date").between(min_date, max_date))


def in_date_range(
    df: DataFrame, cutoff: dt.date | Column, end: dt.date | Column
) -> DataFrame:
    """Return the rows with ``cutoff < date <= end``."""
    return df.filter((F.col("date") > cutoff) & (F.col("date") <= end))


def prune_month_partitions(panel: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Prune the stored panel to the month partitions from ``start`` to ``end``, inclusive."""
    year_month = F.col("year") * 100 + F.col("month")
    return panel.filter(
        year_month.between(start.year * 100 + start.month, end.year * 100 + end.month)
    )


def filter_by_ids(panel: DataFrame, ids: Sequence[str] | None) -> DataFrame:
    """Filter to ``ids`` with a predicate that can be pushed down. ``None`` keeps all rows."""
    return panel if ids is None else panel.filter(F.col("id").isin(list(ids)))


def semi_join_series(
    panel: DataFrame, selected: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the rows whose series appears in ``selected``, which may be of any size."""
    return panel.join(selected.select(*keys).distinct(), list(keys), "left_semi")


def distinct_ids_with_stats(df: DataFrame) -> DataFrame:
    """Materialize the distinct ids and add a join hint based on their count.

    Spark would otherwise estimate their size from the source table. A broadcast lets
    ``semi_join_series`` filter wide rows without shuffling them. Above the broadcast limit, a
    shuffle hash join still avoids the sort.
    """
    ids = materialize(df.select("id").distinct())
    return ids.hint(
        "broadcast" if ids.count() <= _MAX_BROADCAST_IDS else "shuffle_hash"
    )


def first_ids(df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` distinct ids in lexical order, since file order is unreliable."""
    return df.select("id").distinct().orderBy("id").limit(count)


def estimate_series_count(df: DataFrame, key: str = "id") -> int:
    """Count the distinct series. Only each task's distinct keys are shuffled."""
    return df.select(key).distinct().count()


def best_seller_sort_order() -> list[Column]:
    """Return the sort order: mean sales descending, nulls last, ties broken by id."""
    return [F.col("mean_sales").desc_nulls_last(), F.col("id")]


def _filter_best_seller_candidates(panel: DataFrame, top_n: int) -> DataFrame:
    """Filter to the series that could be among the ``top_n`` best sellers.

    The lowest exact mean of any ``top_n`` series is a threshold, and a series whose maximum daily
    sales fall below it cannot qualify. Duplicates do not affect the maximum, so only the remaining
    series need to be deduplicated.
    """
    raw_aggs = F.avg("sales").alias("mean_sales"), F.max("sales").alias("best_day")
    series_stats = materialize(panel.groupBy("id").agg(*raw_aggs))
    approx_top = (
        series_stats.orderBy(*best_seller_sort_order()).limit(top_n).hint("broadcast")
    )
    exact_means = mean_sales(semi_join_series(panel, approx_top))
    non_null_count, threshold = exact_means.agg(
        F.count("mean_sales"), F.min("mean_sales").cast("double")
    ).first()
    if threshold is None or non_null_count < top_n:
        return panel
    # Allow a tolerance, since rounding error can put a mean slightly above the maximum.
    candidates = series_stats.filter(
        F.col("best_day") >= threshold - 1e-6 * (1 + abs(threshold))
    )
    return semi_join_series(panel, distinct_ids_with_stats(candidates))


def best_sellers(panel: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` series with the highest mean sales as ``id, rank, mean_sales, days``."""
    means = mean_sales(deal_series(_filter_best_seller_candidates(panel, top_n)))
    top_series = means.orderBy(*best_seller_sort_order()).limit(top_n)
    rank = F.row_number().over(Window.orderBy(*best_seller_sort_order()))
    return top_series.select("id", rank.alias("rank"), "mean_sales", "days")


def best_seller_ids(panel: DataFrame, top_n: int) -> list[str]:
    """Collect the ids of ``best_sellers`` in rank order."""
    return [row.id for row in best_sellers(panel, top_n).collect()]
