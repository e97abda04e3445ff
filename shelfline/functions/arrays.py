"""Column expressions for a series stored as a single array in chronological order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_n(values: Column, count: Column | int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def element_from_end(values: Column, position: int) -> Column:
    """Return the element at the 1-based ``position`` from the end, or null if out of bounds."""
    return F.try_element_at(values, F.lit(-position))


def array_sum(values: Column) -> Column:
    """Return the sum as a double, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean, or null if the array is empty or contains a null."""
    return F.try_divide(array_sum(values), F.size(values))


def array_std(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation using a precomputed ``mean``."""
    squared_deviations = F.transform(values, lambda x: (x - mean) * (x - mean))
    return F.sqrt(F.try_divide(array_sum(squared_deviations), F.size(values) - 1))


def zero_filled_sales(history: Column) -> Column:
    """Return daily sales as an array of doubles, filling missing dates and null sales with 0."""

    def fill_preceding_gap(day: Column, index: Column) -> Column:
        gap_days = F.coalesce(
            F.datediff(day.date, F.get(history, index - 1).date) - 1, F.lit(0)
        )
        sales = F.coalesce(day.sales.cast("double"), F.lit(0.0))
        return F.concat(F.array_repeat(F.lit(0.0), gap_days), F.array(sales))

    return F.flatten(F.transform(history, fill_preceding_gap))
