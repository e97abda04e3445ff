"""Tests for feature values, input dependencies and target leakage."""

import pytest
from pyspark.sql import functions as F

from shelfline.functions.windows import running_sales
from shelfline.operators import features
from shelfline.operators.occasions import with_calendar_flags
from shelfline.operators.series import partition_daily_series
from tests.helpers import collect_column_by_date, collect_sorted_rows
from tests.sample_data import (
    calendar,
    day,
    series,
    to_arrow,
    update,
    generate_seasonal_sales,
)


@pytest.mark.parametrize("sales_type", ["bigint", "double"])
def test_rolling_values_are_null_unless_the_window_is_full(panel_of, sales_type):
    daily_df = panel_of(series("a", [1, None, 2, 3, 4, 5]))
    daily_df = daily_df.withColumn("sales", F.col("sales").cast(sales_type))

    def evaluate(feature):
        return collect_column_by_date(
            daily_df.withColumn("feature", feature), "feature"
        )

    assert evaluate(features.rolling_mean(daily_df, 2)) == [None] * 4 + [2.5, 3.5]
    assert evaluate(features.rolling_mean(daily_df, 2, include_current=True))[2:] == [
        None,
        2.5,
        3.5,
        4.5,
    ]
    assert evaluate(features.rolling_std(daily_df, 3)) == [None] * 5 + [1.0]
    assert evaluate(running_sales(["id"])) == [1, None, 3, 6, 10, 15]
    assert evaluate(running_sales(["id"], include_current=False)) == [0, 1, 1, 3, 6, 10]


def test_rolling_std_is_unaffected_by_outlier_outside_window(panel_of):
    daily_df = panel_of(series("a", [10**15] + [3] * 5))
    std_df = daily_df.withColumn("spread", features.rolling_std(daily_df, 3))
    assert collect_column_by_date(std_df, "spread")[-2:] == [0.0, 0.0]


def test_feature_sets_have_expected_sizes_and_column_order(panel_of):
    panel = panel_of(series("a", [0] * 85))
    assert [len(names) for names in features.FEATURE_SETS.values()] == [
        3,
        6,
        15,
        17,
        24,
    ]
    matrix = features.panel_features(panel, None, "ratios_momentum")
    assert matrix.rows.columns == ["id", "date", "sales", *matrix.names]
    assert (matrix.rows.count(), matrix.rows.dropna().count()) == (78, 29)
    assert set(
        collect_sorted_rows(matrix.rows.dropna(), "lag7_over_roll28", "z_7_28")
    ) == {(0, 0)}


def test_only_cumulative_sales_depends_on_current_label(panel_of):
    values = generate_seasonal_sales(9, 90, seed=1)
    before, after = (
        features.panel_features(panel, None, "ratios_momentum")
        .rows.filter((F.col("id") == "a") & (F.col("date") == day(70)))
        .first()
        for panel in (
            panel_of(series("a", values)),
            panel_of(
                series("a", values[:70] + [999] * 20)[::-1], series("other", [5] * 90)
            ),
        )
    )
    changed_columns = {name for name in before.asDict() if before[name] != after[name]}
    assert changed_columns == {"sales", "cum_sales"}


def test_horizon_safe_features_ignore_the_last_28_days(panel_of):
    values = generate_seasonal_sales(9, 120, seed=2)
    before, after = (
        features.horizon_safe_features(
            partition_daily_series(panel_of(series("a", sales)))
        ).rows.drop("sales")
        for sales in (values, values[:-28] + [999] * 28)
    )
    assert collect_sorted_rows(before) == collect_sorted_rows(after)


def test_calendar_flags_fall_back_to_zero(spark, panel_of):
    panel = panel_of(series("a", [1], start=0), series("a", [1], start=10))
    calendar_df = spark.createDataFrame(to_arrow("retail_calendar", calendar()))

    def collect_flags(*inputs):
        return collect_sorted_rows(with_calendar_flags(*inputs), "snap", "is_event")

    assert collect_flags(panel, calendar_df) == [(0, 1), (1, 0)]
    assert collect_flags(panel, calendar_df.union(calendar_df)) == [(0, 1), (1, 0)]
    assert collect_flags(panel, calendar_df.drop("snap_wi", "event_name_1")) == [
        (0, 0),
        (0, 0),
    ]
    assert collect_flags(panel.withColumn("snap", F.lit(1))) == [(1, 0), (1, 0)]


def test_flags_use_panel_calendar_columns_when_present(panel_of):
    calendar_columns = {
        "snap_CA": F.lit(1),
        "snap_TX": F.lit(0),
        "snap_WI": F.lit(0),
        "event_name_1": F.lit(""),
    }
    panel = panel_of(
        series("a", [1] * 8), series("b", [1] * 8, store="TX_1")
    ).withColumns(calendar_columns)
    matrix = features.panel_features(panel, None, "rich")
    assert collect_sorted_rows(matrix.rows, "id", "snap", "is_event") == [
        ("a", 1, 1),
        ("b", 0, 1),
    ]
