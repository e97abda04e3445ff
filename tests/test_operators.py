"""Test operators on small hand-written panels."""

import pytest
from pyspark.sql import functions as F

from shelfline.columns import choose_columns, lowercase_column_names
from shelfline.operators import baselines, splits
from shelfline.operators.ranking import with_row_number
from shelfline.operators.reshape import melt, create_local_table, union_by_name
from shelfline.operators.series import (
    select_distinct_days,
    collect_histories,
    mean_sales,
    partition_daily_series,
)
from tests.helpers import collect_column_by_date, collect_sorted_rows
from tests.sample_data import day, series


def test_both_deduplication_methods_return_distinct_rows(panel_of):
    rows = series("a", [1, None, 1, -2] * 20, start=-1) + series("b", [0])
    panel = panel_of(rows * 3).repartition(5)
    expected = collect_sorted_rows(panel_of(rows), "id", "date", "sales")
    assert (
        collect_sorted_rows(partition_daily_series(panel), "id", "date", "sales")
        == expected
    )
    assert (
        collect_sorted_rows(select_distinct_days(panel), "id", "date", "sales")
        == expected
    )


def test_mean_sales_ignores_nulls_and_duplicates(panel_of):
    panel = panel_of(
        series("a", [2, None, 4]), series("a", [2]) * 9, series("b", [None])
    )
    assert collect_sorted_rows(mean_sales(panel)) == [
        ("a", 2, 6, 3.0),
        ("b", 0, 0, None),
    ]


def test_column_selection(spark):
    df = lowercase_column_names(
        create_local_table(spark, [], "ID string, d_1 int, `D_2.x` int, dept string")
    )
    assert choose_columns(df, ["dept"], prefix="d_").columns == ["dept", "d_1", "d_2.x"]
    assert choose_columns(df, if_present=["absent", "id"]).columns == ["id"]
    assert choose_columns(df, exclude=["d_1"]).columns == ["id", "d_2.x", "dept"]
    with pytest.raises(ValueError, match="absent"):
        choose_columns(df, ["absent"])


def test_melt_preserves_nulls_and_accepts_any_day_column_name(spark):
    wide_df = create_local_table(
        spark, [("a", 1, None, "x")], "id string, d_1 int, `d_2.b` bigint, d string"
    )
    assert collect_sorted_rows(melt(wide_df, ["id"])) == [
        ("a", "d_1", 1),
        ("a", "d_2.b", None),
    ]
    assert collect_sorted_rows(melt(wide_df.select("id"), ["id"])) == []


def test_union_by_name_fills_missing_columns_and_keeps_duplicates(spark):
    scored_df = create_local_table(spark, [("a", 1.0)], "id string, rmse double")
    failed_df = create_local_table(spark, [("why", "b")], "error string, id string")
    assert collect_sorted_rows(union_by_name([scored_df, scored_df, failed_df])) == [
        ("a", 1.0, None)
    ] * 2 + [("b", None, "why")]


@pytest.mark.parametrize(
    ("baseline", "values", "expected"),
    [
        (baselines.naive(), range(1, 11), [10] * 9),
        (baselines.naive(), [1, None], [None] * 9),
        (baselines.moving_average(), range(1, 11), [7] * 9),
        (baselines.moving_average(), [2, None, 4], [3] * 9),
        (baselines.moving_average(2), [9, None, None], [None] * 9),
        (baselines.seasonal_naive(), range(1, 11), [4, 5, 6, 7, 8, 9, 10, 4, 5]),
        (baselines.seasonal_naive(3), [1, None, 3], [1, None, 3] * 3),
        (baselines.seasonal_naive(), range(6), [None] * 9),
    ],
)
def test_baseline_forecasts(panel_of, baseline, values, expected):
    forecast = baselines.forecast_ahead(
        collect_histories(panel_of(series("a", values))), 9, [baseline]
    )
    assert collect_column_by_date(forecast, "pred") == expected


def test_rolling_folds_keep_their_numbers_when_earlier_ones_are_skipped(panel_of):
    history = collect_histories(panel_of(series("a", range(100))))
    folds = splits.with_fold_dates(splits.rolling_folds(history))
    assert collect_sorted_rows(
        folds, "fold", "train_rows", "train_end", "test_end"
    ) == [
        (2, 16, day(15), day(43)),
        (3, 44, day(43), day(71)),
        (4, 72, day(71), day(99)),
    ]
    assert collect_sorted_rows(
        splits.rolling_folds(history, min_train_rows=45), "fold"
    ) == [(4,)]


def test_expanding_folds_assign_remainder_to_first_training_set(panel_of):
    panel = panel_of(series("a", range(23)), series("b", range(4)))
    folds = splits.expanding_folds(collect_histories(panel))
    assert collect_sorted_rows(folds, "id", "train_rows", "test_rows") == [
        ("a", n, 4) for n in (7, 11, 15, 19)
    ]


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_row_numbers_are_consecutive_across_partitions(uncoalesced, groups):
    df = uncoalesced.range(500).selectExpr(
        "if(id % 10 < 7, 'hot', string(id % 10)) AS group",
        "nullif(id * 37 % 11, 3) AS score",
        "id",
    )
    ranked_pdf = with_row_number(
        df, [F.desc_nulls_last("score"), "id"], "position", groups
    ).toPandas()
    ranked_pdf = ranked_pdf.sort_values(["score", "id"], ascending=[False, True])
    expected = ranked_pdf.groupby(groups or [0] * len(ranked_pdf)).cumcount() + 1
    assert len(ranked_pdf) == 500 and list(ranked_pdf.position) == list(expected)
