"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfline.functions import parsing
from shelfline.functions.dates import date_parts
from shelfline.functions.metrics import scores
from shelfline.operators.reshape import create_local_table


def apply_column_function(spark, function, values):
    df = create_local_table(spark, [(value,) for value in values], "cell string")
    return [row[0] for row in df.select(function(F.col("cell"))).collect()]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    values = [
        " 2020-02-29 ",
        "2021-02-29",
        "2020-2-9",
        "2020-02-09 10:00",
        "2020-02-09\n",
        "",
        None,
    ]
    assert (
        apply_column_function(spark, parsing.parse_date, values)
        == [dt.date(2020, 2, 29)] + [None] * 6
    )


def test_parse_date_with_custom_format(spark):
    parsed = apply_column_function(
        spark, lambda c: parsing.parse_date(c, "dd/MM/yyyy"), ["03/02/2020", "2020"]
    )
    assert parsed == [dt.date(2020, 2, 3), None]


def test_lenient_number_never_returns_nan(spark):
    values = ["1.5", " 2 ", "NaN", "Infinity", "3 pcs", "\\N"]
    assert apply_column_function(spark, parsing.lenient_number, values) == [
        1.5,
        2.0,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("strict", "good"),
    [
        (lambda c: parsing.strict_cast(c, "bigint"), "12"),
        (lambda c: parsing.parse_date(c, strict=True), "2020-01-01"),
    ],
)
def test_strict_parsing_accepts_nulls_and_reports_invalid_values(spark, strict, good):
    assert [
        value is None for value in apply_column_function(spark, strict, [good, None])
    ] == [False, True]
    with pytest.raises(PySparkException, match="Not a valid .*: oops"):
        apply_column_function(spark, strict, [good, "oops"])


@pytest.mark.parametrize(
    ("date", "expected"),
    [
        (dt.date(2016, 1, 3), {"dow": 6, "week": 53, "is_weekend": 1, "quarter": 1}),
        (dt.date(2014, 12, 29), {"dow": 0, "week": 1, "is_weekend": 0, "quarter": 4}),
        (dt.date(2016, 2, 29), {"is_month_end": 1, "is_month_start": 0, "dom": 29}),
        (dt.date(2016, 2, 28), {"is_month_end": 0}),
    ],
)
def test_date_parts_at_year_and_month_boundaries(spark, date, expected):
    parts_df = create_local_table(spark, [(date,)], "date date").withColumns(
        date_parts(*expected)
    )
    assert parts_df.drop("date").first().asDict() == expected


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(10, 12.0), (20, 16.0)], [3, math.sqrt(10), 20, 20.202020, 19.999985]),
        ([(0, 1.0)], [1, 1, 1e11, 200, 1e7]),
        ([(0, 0.0)], [0, 0, 0, 0, 0]),
        ([(-2, 2.0)], [4, 4, 200, 200, 200.001]),
        ([(1, 1.0), (None, 1.0)], [None] * 5),
        ([(1, 1.0), (1, None)], [None] * 5),
        ([], [None] * 5),
    ],
)
def test_metrics(spark, pairs, expected):
    metrics = scores("mae", "rmse", "mape", "smape", "mape_offset")
    result = (
        create_local_table(spark, pairs, "sales bigint, pred double")
        .agg(*metrics)
        .first()
    )
    assert list(result) == pytest.approx(expected)
