"""Check that jobs keep shuffled and stored data narrow and size partitions by row count."""

import re
import statistics

import pytest

from shelfline.learners.least_squares import LeastSquares
from shelfline.operators import selection
from shelfline.operators.series import (
    deal_series,
    partition_daily_series,
    repartition_days,
)
from shelfline.plans import (
    accuracy,
    comparisons,
    ingest,
    quality,
    reports,
    stored_models,
)
from shelfline.plans.steps import features as feature_steps
from shelfline.plans.steps import models, tables
from shelfline.sources.panel import read_sales_panel
from shelfline.sources.postings import read_exports
from shelfline.sources.tables import read_table
from shelfline.workspace import materialize
from tests.helpers import collect_sorted_rows
from tests.sample_data import day, series, update

REPARTITION_BY_SERIES_PATTERN = (
    r"Exchange hashpartitioning\(id#\d+, \d+\), REPARTITION_BY_NUM"
)


@pytest.fixture
def many_fits(monkeypatch):
    """Lower the fits-per-core threshold so a few series count as a balanced cluster workload."""
    monkeypatch.setattr("shelfline.operators.fitting._EVEN_FITS_PER_CORE", 1)


@pytest.fixture
def no_small_tables(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def assert_no_shuffle_after_collect_list(plans):
    fit_plans = [
        plan for plan in plans if re.search(r"ArrowEvalPython .*\bfit\(", plan)
    ]
    assert fit_plans
    for plan in fit_plans:
        downstream, aggregate, upstream = plan.partition("partial_collect_list")
        assert (
            aggregate
            and "Exchange" not in downstream
            and re.search(REPARTITION_BY_SERIES_PATTERN, upstream)
        )


def assert_one_shuffle_by_series(plan):
    assert plan.count("Exchange hashpartitioning") == 1 and re.search(
        REPARTITION_BY_SERIES_PATTERN, plan
    )


def test_repartition_days_returns_distinct_rows(panel_of):
    rows = series("a", [0, 1, None, -2] * 40, skip={9}) + series(
        "old", range(70), start=-18_260
    )
    panel = panel_of(rows, rows, series("a", [7, None]), series("a", [0], store="TX_1"))
    expected = collect_sorted_rows(partition_daily_series(panel, carry=["state_id"]))
    assert collect_sorted_rows(repartition_days(panel, ["state_id"])) == expected


def test_partition_count_scales_with_row_count(panel_of, monkeypatch):
    monkeypatch.setattr("shelfline.operators.series._ROWS_PER_TASK", 10)
    assert (
        repartition_days(panel_of(series("a", range(120)))).rdd.getNumPartitions() == 12
    )


def test_stored_models_extend_lookback_past_deleted_days(
    spark, make_dir, many_fits, written_plans
):
    updates = [update(offset, "a", offset, delete=True) for offset in range(100, 200)]
    panel = series("a", [4] * 200) + series("b", [2] * 200)
    source_dir = make_dir(
        sales_panel=panel, panel_updates=[*updates, update(1, "b", 3)]
    )
    result = stored_models.forecast_with_stored_models(spark, source_dir).filter(
        "step = 1"
    )
    assert collect_sorted_rows(result, "id", "date", "model", "pred") == [
        ("a", day(100), "boosted", 4.0),
        ("b", day(200), "boosted", 2.0),
    ]
    assert_no_shuffle_after_collect_list(written_plans)
    assert "sales_panel" not in written_plans[-1]


def test_selecting_series_does_not_shuffle_their_rows(
    no_small_tables, shop_dir, capsys
):
    tables.keep_selected_series(no_small_tables, shop_dir).explain()
    assert re.search(r"BroadcastHashJoin \[id#\d+\].*LeftSemi", capsys.readouterr().out)


def test_selection_is_unchanged_when_ids_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    expected = collect_sorted_rows(tables.keep_selected_series(spark, awkward_dir))
    monkeypatch.setattr("shelfline.operators.selection._MAX_BROADCAST_IDS", 0)
    assert (
        expected
        and collect_sorted_rows(tables.keep_selected_series(spark, awkward_dir))
        == expected
    )


@pytest.mark.parametrize("job", [models.fit_per_series])
def test_linear_fits_never_shuffle_training_examples(
    spark, weekly_dir, many_fits, written_plans, job
):
    assert job(spark, weekly_dir).count() == 14
    assert_no_shuffle_after_collect_list(written_plans)


def test_only_the_sampled_rows_are_shuffled(no_small_tables, weekly_dir, written_plans):
    reports.sample_series(no_small_tables, weekly_dir)
    assert re.search(
        r"partial_bit_or(.|\n)*BroadcastHashJoin.*LeftSemi", written_plans[-1]
    )


@pytest.mark.parametrize(
    "job",
    [
        accuracy.error_by_horizon,
        feature_steps.lag_ratios,
        quality.sales_outliers,
        feature_steps.rolling_std,
        feature_steps.lag_zscore,
        feature_steps.lag_features,
        feature_steps.momentum,
    ],
)
def test_daily_rows_are_sorted_only_within_bounded_partitions(
    spark, shop_dir, capsys, job
):
    job(spark, shop_dir).explain()
    plan = capsys.readouterr().out
    assert re.search(REPARTITION_BY_SERIES_PATTERN, plan) and "partial_bit_or" in plan
    assert "ObjectHashAggregate" not in plan


def test_heavily_duplicated_rows_are_deduplicated_before_repartitioning(
    panel_of, monkeypatch
):
    monkeypatch.setattr("shelfline.operators.series._ROWS_PER_TASK", 100)
    panel = panel_of(series("a", [3]) * 200, series("b", [None]))
    assert collect_sorted_rows(deal_series(panel)) == [
        ("a", day(0), 3),
        ("b", day(0), None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        feature_steps.rolling_std,
        feature_steps.lag_zscore,
        feature_steps.lag_features,
        feature_steps.momentum,
    ],
)
def test_daily_rows_are_shuffled_once_into_partitions_sized_by_row_count(
    spark, awkward_dir, capsys, job
):
    job(spark, awkward_dir).explain()
    assert_one_shuffle_by_series(capsys.readouterr().out)


def test_best_sellers_are_exact_when_only_candidates_are_deduplicated(panel_of):
    duplicated_rows = series("flattered", [9, 0, 0]) + series("flattered", [9]) * 50
    panel = panel_of(
        duplicated_rows,
        series("steady", [5, 5]),
        series("slow", [2]),
        series("x", [None]),
    )
    assert set(
        collect_sorted_rows(selection._filter_best_seller_candidates(panel, 1), "id")
    ) == {("flattered",), ("steady",)}
    assert selection.best_seller_ids(panel, 1) == ["steady"]
    assert selection.best_seller_ids(panel, 4) == ["steady", "flattered", "slow", "x"]


def test_large_panel_is_read_in_smaller_splits_before_shuffle(
    spark, weekly_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    full_panel = read_sales_panel(session, weekly_dir)
    original_conf = session.conf.getAll
    expected = collect_sorted_rows(feature_steps.lag_zscore(session, weekly_dir))
    partition_counts = []

    def record_partition_count(panel, *args):
        partition_counts.append(panel.rdd.getNumPartitions())
        return deal_series(panel, *args)

    monkeypatch.setattr(
        "shelfline.operators.series.deal_series", record_partition_count
    )
    monkeypatch.setattr(
        "shelfline.sources.panel._ROWS_PER_READ", full_panel.count() // 10
    )
    result = feature_steps.lag_zscore(session, weekly_dir)
    assert (
        partition_counts[0] >= 10 > full_panel.rdd.getNumPartitions()
        and collect_sorted_rows(result) == expected
    )
    assert result.sparkSession is session and session.conf.getAll == original_conf


def test_rolling_std_is_exact_before_during_and_after_bulk_orders(spark, make_dir):
    sales = [1, 2**18, -3] * 10 + [5 * 10**9, -(2**18) - 1] + [0, 4] * 20
    std_df = feature_steps.rolling_std(spark, make_dir(sales_panel=series("a", sales)))
    expected = [
        statistics.stdev(sales[end - 28 : end]) for end in range(28, len(sales))
    ]
    actual = [row.roll_std_28 for row in std_df.orderBy("date").collect()[28:]]
    assert actual == pytest.approx(expected, rel=1e-14)


def test_unpacking_days_limits_explode_fanout(spark, make_dir, capsys):
    source_dir = make_dir(sales_panel=series("a", range(130)))
    lags_df = feature_steps.lag_features(spark, source_dir)
    assert collect_sorted_rows(lags_df.dropna(), "date", "lag_28") == [
        (day(n), n - 28) for n in range(28, 130)
    ]
    lags_df.explain()
    exploded_arrays = re.findall(
        r"Generate explode\(\[([\d,]+)\]\)", capsys.readouterr().out
    )
    assert exploded_arrays and all(
        len(elements.split(",")) <= 8 for elements in exploded_arrays
    )


def test_momentum_is_independent_of_split_size_and_parallelism(
    spark, awkward_dir, set_parallelism, monkeypatch, capsys
):
    expected = collect_sorted_rows(feature_steps.momentum(spark, awkward_dir))
    set_parallelism(3)
    monkeypatch.setattr("shelfline.sources.panel._ROWS_PER_READ", 50)
    momentum_df = feature_steps.momentum(spark, awkward_dir)
    momentum_df.explain()
    assert_one_shuffle_by_series(capsys.readouterr().out)
    assert collect_sorted_rows(momentum_df) == expected


def test_many_small_exports_are_read_once_in_few_tasks(spark, tmp_path, written_plans):
    for i in range(200):
        (tmp_path / f"item_{i}").mkdir()
        (tmp_path / f"item_{i}" / "part.csv").write_text(f"2020-01-01,{i},1,1,1\n")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "small_exports")
    try:
        loaded_df = ingest.load_price_export(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small_exports"))
    assert (
        0
        < sum(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        < 20
    )
    assert sum(plan.count("FileScan csv") for plan in written_plans) == 1
    assert collect_sorted_rows(
        loaded_df, "sales", "export_name"
    ) == collect_sorted_rows(spark.range(200).selectExpr("id", "concat('item_', id)"))
    assert loaded_df.sparkSession is spark


def test_price_examples_are_built_and_fitted_in_the_same_stage(
    spark, shop_dir, written_plans, many_fits
):
    materialize(
        comparisons.fit_exports(
            read_exports(spark, shop_dir), {"linear": LeastSquares()}
        )
    )
    downstream, aggregate, upstream = written_plans[-1].partition(
        "partial_collect_list"
    )
    assert (
        aggregate and "Exchange" not in downstream and upstream.count("Exchange") == 1
    )
