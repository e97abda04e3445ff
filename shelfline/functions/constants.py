"""Helpers for embedding small driver-side values in the query plan as literals."""

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array(values: Sequence[str]) -> Column:
    """Build a string array from a single JSON literal, avoiding one Spark call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def lookup_by_name(column: str, mapping: Mapping[str, Column]) -> Column:
    """Look up the value of ``column`` in a small ``mapping``, returning null if there is no match."""
    cases = (F.when(F.col(column) == name, value) for name, value in mapping.items())
    return F.coalesce(*cases, F.lit(None))


def one_based_sequence(count: int) -> Column:
    """Return the array 1, 2, ... ``count``, for numbering folds and forecast steps."""
    if count < 1:
        raise ValueError(
            f"A count of folds, steps or lags must be at least 1, not {count}"
        )
    return F.sequence(F.lit(1), F.lit(count))


def now() -> Column:
    """Return the current timestamp as a literal, so it stays the same across actions."""
    return F.lit(dt.datetime.now(dt.UTC))
