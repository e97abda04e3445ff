"""Parse string columns into typed values. Missing and invalid values become null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null sentinel used in warehouse exports.
NULL_MARKER = "\\N"

# Full-match patterns. Spark's casts alone would also accept "2020-1-2", "1e3" or padded text.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]+)?\z"


def trimmed(cell: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(cell), F.lit(""))


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and the null marker with null."""
    return F.when(~cell.isin("", NULL_MARKER), cell)


def cast_matching(cell: Column, pattern: str, data_type: str) -> Column:
    """Cast ``cell`` to ``data_type`` if it matches ``pattern``, otherwise return null."""
    return F.when(cell.rlike(pattern), cell.try_cast(data_type))


def iso_date(cell: Column) -> Column:
    """Parse a date formatted exactly as yyyy-MM-dd, returning null if invalid."""
    return cast_matching(cell, ISO_DATE_PATTERN, "date")


def parse_units(cell: Column) -> Column:
    """Trim and parse an integer unit count, returning null if invalid."""
    return cast_matching(F.trim(cell), SIGNED_INTEGER_PATTERN, "bigint")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def lenient_number(cell: Column) -> Column:
    """Cast ``cell`` to double, returning null if the cast fails or the result is not finite."""
    return finite(cell.try_cast("double"))


def required(parsed: Column, cell: Column, type_name: str) -> Column:
    """Return ``parsed``, failing the job if a non-null cell did not parse, regardless of ANSI mode."""
    message = F.concat(F.lit(f"Not a valid {type_name}: "), cell.cast("string"))
    return F.when(parsed.isNull() & cell.isNotNull(), F.raise_error(message)).otherwise(
        parsed
    )


def strict_cast(cell: Column, data_type: str, pattern: str = "") -> Column:
    """Cast ``cell`` to ``data_type``, failing the job on a cast failure or ``pattern`` mismatch."""
    return required(cast_matching(cell, pattern, data_type), cell, data_type)


def parse_date(
    cell: Column, date_format: str | None = None, strict: bool = False
) -> Column:
    """Parse a date string using a Spark datetime pattern, or yyyy-MM-dd by default.

    Invalid dates become null, or fail the job if ``strict`` is set.
    """
    text = F.trim(cell)
    parsed = iso_date(text) if date_format is None else F.try_to_date(text, date_format)
    return required(parsed, trimmed(cell), "date") if strict else parsed
