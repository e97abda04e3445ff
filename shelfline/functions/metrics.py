"""Forecast accuracy metrics as aggregate expressions that work with any grouping.

A metric is null if any actual or forecast in its group is null, because scoring only the remaining
days would favor a model that skipped the hard ones. ``skip_missing`` scores only non-null pairs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-day error term that each metric averages; RMSE then takes the square root. The epsilons avoid
# division by zero when the actual is 0. Those days still count and heavily inflate both MAPE variants.
_ERROR_TERM_TEMPLATES = {
    "mae": "abs({actual} - {pred})",
    "rmse": "({actual} - {pred}) * ({actual} - {pred})",
    "mape": "100 * abs({actual} - {pred}) / greatest(abs({actual}), 1e-9)",
    "smape": "200 * abs({actual} - {pred}) / (abs({actual}) + abs({pred}) + 1e-9)",
    "mape_offset": "try_divide(100 * abs({actual} - {pred}), abs({actual} + 1e-5))",
}

STANDARD_METRICS = ("mae", "rmse", "mape", "smape")


def _finalize_metric(name: str, mean_sql: str) -> Column:
    return F.expr(f"sqrt({mean_sql})" if name == "rmse" else mean_sql)


def metric(
    name: str, pred: str = "pred", actual: str = "sales", skip_missing: bool = False
) -> Column:
    """Build the aggregate for ``mae``, ``rmse``, ``mape``, ``smape`` (0 to 200) or ``mape_offset``."""
    mean_sql = f"avg({_ERROR_TERM_TEMPLATES[name].format(actual=f'double({actual})', pred=pred)})"
    strict_mean_sql = (
        f"CASE WHEN count({actual}, {pred}) = count(*) THEN {mean_sql} END"
    )
    return _finalize_metric(name, mean_sql if skip_missing else strict_mean_sql)


def scores(*names: str) -> list[Column]:
    """Return the requested metrics of ``pred`` against ``sales``, each aliased to its name."""
    return [metric(name).alias(name) for name in names]


def array_metric(name: str, array_col: str, pred: str = "day.pred") -> Column:
    """Compute a per-row metric over ``array_col``. ``pred`` can refer to each element as ``day``."""
    error_sql = _ERROR_TERM_TEMPLATES[name].format(
        actual="double(day.sales)", pred=pred
    )
    sum_sql = f"aggregate({array_col}, 0D, (total, day) -> total + {error_sql})"
    return _finalize_metric(name, f"try_divide({sum_sql}, size({array_col}))")


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def score_sort_order(score: str = "rmse") -> Column:
    """Order by score ascending, nulls last, rounding so floating-point error cannot break ties."""
    return F.round(score, 6).asc_nulls_last()
