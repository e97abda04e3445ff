"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from shelfline.plans import (
    accuracy,
    backtests,
    forecasts,
    ingest,
    patterns,
    quality,
    reports,
)


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    """Return a function that captures a job's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(job):
        job(session, shop_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        backtests.holdout_split,
        backtests.expanding_splits,
        quality.series_profile,
        quality.panel_gaps,
        patterns.lag_correlations,
        patterns.seasonal_decomposition,
        forecasts.holt_winters_forecast,
    ],
)
def test_series_are_shuffled_once_after_map_side_deduplication(plan_of, job):
    plan = plan_of(job)
    assert len(re.findall(r"Exchange hashpartitioning\(id#", plan)) == 1
    assert "partial_collect_set" in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_expanding_folds_do_not_sort_daily_rows(plan_of):
    plan = plan_of(backtests.expanding_splits)
    assert "- Sort " not in plan and plan.count("partial_collect_set") == 1


def test_melt_does_not_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of(ingest.melt_with_calendar_flags)


@pytest.mark.parametrize(
    "job",
    [
        accuracy.score_forecasts,
        accuracy.error_by_horizon,
        accuracy.blend_forecasts,
        accuracy.weighted_scaled_error,
        forecasts.top_down_forecast,
    ],
)
def test_large_tables_avoid_broadcast_cross_join_and_single_partition(plan_of, job):
    plan = plan_of(job)
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan)


def test_prices_and_forecasts_are_not_broadcast_even_when_small(
    spark, shop_dir, capsys
):
    accuracy.weighted_scaled_error(spark, shop_dir).explain()
    broadcast_join_keys = re.findall(
        r"BroadcastHashJoin \[(.*?)\]", capsys.readouterr().out
    )
    assert {re.sub(r"#\d+", "", keys) for keys in broadcast_join_keys} <= {"id", "date"}


def test_scoring_pushes_date_filter_down_to_panel_scan(plan_of):
    (scan,) = re.findall(".*sales_panel.*", plan_of(accuracy.score_forecasts))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(date,", scan)


def test_item_sketches_are_built_before_any_shuffle(plan_of):
    assert not re.search(r"Exchange .*item_id", plan_of(reports.approx_selling_items))
