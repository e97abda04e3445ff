"""Cast raw columns to their target types and quarantine invalid rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from shelfline.columns import quoted, require_columns
from shelfline.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cast_matching,
    iso_date,
    lenient_number,
    parse_date,
    parse_units,
    trimmed,
    null_if_missing,
)

Rule = Callable[[Mapping[str, Column]], Column]


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Every input row is in exactly one of the two DataFrames."""

    accepted: DataFrame
    """Valid rows, cast to their target types."""
    rejected: DataFrame
    """Invalid rows with their raw values and a rejection ``reason``."""


def screen(
    raw: DataFrame, typed_cols: Mapping[str, Column], checks: Mapping[str, Column]
) -> ValidationResult:
    """Accept rows that pass every check; reject the rest with the first failed check as ``reason``.

    Rows that the reader flagged as ``malformed_line`` are rejected before any other check.
    """
    if "malformed_line" in raw.columns:
        checks = {"bad_cell_count": F.col("malformed_line").isNull(), **checks}
    reason = F.coalesce(
        *(F.when(check, None).otherwise(name) for name, check in checks.items())
    )
    valid_rows = raw.filter(reduce(and_, checks.values()))
    return ValidationResult(
        valid_rows.select(*(value.alias(name) for name, value in typed_cols.items())),
        raw.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def validate_postings(
    raw: DataFrame,
    keys: Sequence[str] = ("store_id", "item_id"),
    date_col: str = "date",
    target_col: str = "sales",
    *,
    date_format: str | None = None,
    fractional_sales: bool = False,
    allow_blank_dates: bool = False,
    carry: Sequence[str] = (),
    rules: Mapping[str, Rule] | None = None,
) -> ValidationResult:
    """Parse sales postings into ``date``, the keys and ``sales``, rejecting invalid dates.

    Strings are trimmed. Unparseable sales become null and do not reject the row. Columns that
    are already typed skip string parsing. ``rules`` maps additional rejection reasons to
    conditions that the typed columns must satisfy. With ``allow_blank_dates``, blank dates are
    accepted but malformed dates are still rejected.
    """
    require_columns(raw.columns, [date_col, target_col, *keys], "The sales table")
    types = {field.name: field.dataType for field in raw.schema}

    def parse_column(name: str, from_text: Callable, from_typed: Callable) -> Column:
        convert = from_text if isinstance(types[name], StringType) else from_typed
        return convert(F.col(quoted(name)))

    is_integral = isinstance(types[target_col], IntegralType)
    typed_cols = {
        "date": parse_column(
            date_col, lambda value: parse_date(value, date_format), F.to_date
        ),
        **{key: parse_column(key, trimmed, lambda value: value) for key in keys},
        "sales": parse_column(
            target_col,
            lenient_number if fractional_sales else parse_units,
            lambda value: (
                value.cast("bigint") if is_integral else lenient_number(value)
            ),
        ),
        **{name: F.col(name) for name in carry},
    }
    checks = {name: rule(typed_cols) for name, rule in (rules or {}).items()}
    is_valid_date = typed_cols["date"].isNotNull()
    if allow_blank_dates:
        is_valid_date |= parse_column(date_col, trimmed, lambda value: value).isNull()
    return screen(raw, typed_cols, {"bad_date": is_valid_date, **checks})


def validate_export_lines(lines: DataFrame) -> ValidationResult:
    """Parse and validate the string columns of price exports without adjusting their values.

    Each row needs a valid date and integer sales. ``roll_7`` and ``sell_price`` may be missing but
    not malformed, while a malformed ``lag_7`` becomes null without rejecting the row.
    """
    typed_cols = {
        "export_name": F.col("export_name"),
        "date": iso_date(F.col("date")),
        "sales": cast_matching(F.col("sales"), INTEGER_PATTERN, "bigint"),
    }
    for name in ("lag_7", "roll_7", "sell_price"):
        typed_cols[name] = cast_matching(F.col(name), DECIMAL_PATTERN, "double")

    checks = {
        "bad_date": typed_cols["date"].isNotNull(),
        "bad_sales": typed_cols["sales"].isNotNull(),
    }
    for name in ("roll_7", "sell_price"):
        checks[f"bad_{name}"] = (
            typed_cols[name].isNotNull() | null_if_missing(F.col(name)).isNull()
        )
    return screen(lines, typed_cols, checks)


def clear_null_markers(df: DataFrame) -> DataFrame:
    """Replace empty strings and null markers with null in every string column."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: null_if_missing(F.col(quoted(name))) for name in string_cols}
    )


def is_complete(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true")
