"""Window expressions for lags and rolling statistics. All expect one row per series and date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def expanding_window(keys: Sequence[str], include_current: bool = True) -> WindowSpec:
    """Return a window from the start of the series up to the current row, inclusive by default."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window over each series that reuses the other windows' sort."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lagged(column: str, offset: int, keys: Sequence[str]) -> Column:
    """Return ``column`` lagged by ``offset`` rows, as a double."""
    return F.lag(column, offset).over(date_ordered_window(keys)).cast("double")


def change(column: str, offset: int, keys: Sequence[str]) -> Column:
    """Return the current value minus the value ``offset`` rows earlier."""
    return F.col(column) - lagged(column, offset, keys)


def running_sales(keys: Sequence[str], include_current: bool = True) -> Column:
    """Return cumulative sales for each series.

    By default the sum includes the current row, which leaks the target, and is null where that
    row's sales are null. Exclude the current row to use it safely as a feature.
    """
    total = F.sum("sales").over(expanding_window(keys, include_current))
    if include_current:
        return F.when(F.isnotnull("sales"), total)
    return F.coalesce(total, F.lit(0))


def _frame_bound_sql(offset: int | None, unbounded_direction: str) -> str:
    if offset is None:
        return f"UNBOUNDED {unbounded_direction}"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"


@dataclass(frozen=True)
class WindowFrame:
    """A per-series window frame between offsets ``first`` and ``last`` from the current row.

    Offsets are in rows, or calendar days if ``in_days``. Negative means preceding and ``None``
    means unbounded. Statistics are computed on ``sales``, ignore nulls and require both bounds.

    Spark re-aggregates a sliding frame for every row. With ``whole_units``, the frame sum is instead
    the difference of two cumulative sums, which is exact and costs the same for any frame size.
    Fractional sales use the sliding frame so rounding error cannot accumulate across frames.
    """

    keys: Sequence[str]
    first: int | None
    last: int | None
    in_days: bool = False
    whole_units: bool = True

    def aggregate(self, agg_sql: str) -> Column:
        """Apply a SQL aggregate, such as ``max(sales)``, over the frame."""
        return F.expr(self._over(agg_sql, self.first, self.last))

    def is_full(self) -> Column:
        """Return whether every offset in the frame has a row with non-null sales."""
        return F.expr(f"{self._count} = {self._length}")

    def mean(self, only_full: bool = False) -> Column:
        """Return the mean, or null if the frame has no values or, with ``only_full``, is incomplete."""
        if only_full:
            return self._if_full(f"{self._total} / {self._length}")
        return F.expr(f"try_divide({self._total}, {self._count})")

    def std(self, only_full: bool = False) -> Column:
        """Return the sample standard deviation; null with fewer than two values or a null ``mean``."""
        count = self._length if only_full else self._count
        if self.whole_units:
            std = f"sqrt(try_divide({self._spread(count)}, {count} * ({count} - 1)))"
        else:
            std = self._over("stddev_samp(sales)", self.first, self.last)
        return self._if_full(std) if only_full else F.expr(std)

    @property
    def _length(self) -> int:
        return self.last - self.first + 1

    @property
    def _count(self) -> str:
        return self._difference("count(sales)")

    @property
    def _total(self) -> str:
        if self.whole_units:
            return self._difference("sum(sales)")
        return self._over("sum(sales)", self.first, self.last)

    def _spread(self, count: int | str) -> str:
        """Build SQL for the exact variance numerator, ``count * sum(sales^2) - sum(sales)^2``.

        Squaring very large sales overflows a long, so frames containing them use slower decimals.
        """
        limit = min(2**18, 2**31 // self._length)
        in_range = f"sales >= {-limit} AND sales <= {limit}"
        total = self._total
        decimal_sales, decimal_total = (
            f"cast({value} AS decimal(18, 0))" for value in ("sales", total)
        )
        small_sum_sq = self._difference(
            f"sum(if({in_range}, bigint(sales) * sales, 0))"
        )
        large_sum_sq = self._difference(
            f"sum(if({in_range}, NULL, {decimal_sales} * {decimal_sales}))"
        )
        fallback_sql = f"double(({large_sum_sq} + {small_sum_sq}) * {count} - {decimal_total} * {decimal_total})"
        return f"if({large_sum_sq} > 0, {fallback_sql}, double({small_sum_sq} * {count} - {total} * {total}))"

    def _if_full(self, value_sql: str) -> Column:
        return F.expr(f"CASE WHEN {self._count} = {self._length} THEN {value_sql} END")

    def _difference(self, agg_sql: str) -> str:
        preceding_sql = self._over(agg_sql, None, self.first - 1)
        return (
            f"({self._over(agg_sql, None, self.last)} - coalesce({preceding_sql}, 0))"
        )

    def _over(self, agg_sql: str, first: int | None, last: int | None) -> str:
        partition_clause = f"PARTITION BY {', '.join(self.keys)} " if self.keys else ""
        frame = f"BETWEEN {_frame_bound_sql(first, 'PRECEDING')} AND {_frame_bound_sql(last, 'FOLLOWING')}"
        frame_type = "RANGE" if self.in_days else "ROWS"
        return f"{agg_sql} OVER ({partition_clause}ORDER BY date {frame_type} {frame})"
