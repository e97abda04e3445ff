"""Tests for file ingestion: accepted records, rejected records and output layout.

The malformed values and lines are synthetic.
"""

import datetime as dt
import gzip
from dataclasses import replace
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from shelfline.columns import PANEL_KEYS
from shelfline.config import FeedConfig
from shelfline.plans import backtests, ingest
from shelfline.plans.steps import tables
from shelfline.sources.panel import read_panel, write_panel
from shelfline.sources.postings import read_postings
from tests.helpers import (
    list_parquet_files,
    read_single_csv,
    collect_sorted_rows,
    write_csv_file,
)
from tests.sample_data import day, keys, make_timestamp, series

CALENDAR = [
    ["Date", "Event_Name_1", "WM_YR_WK", "Month", "Year", "D"],
    ["2020-01-30", "", "1", "1", "2020", "d_1"],
    ["2020-01-31", "Fair", "1", "1", "2020", "d_2"],
    ["2020-02-01", "", "2", "2", "2020", "d_3"],
]


@pytest.fixture
def curate(spark, tmp_path):
    def run(day_columns, *rows, header=PANEL_KEYS, calendar=CALENDAR, **options):
        wide_path = write_csv_file(
            tmp_path / "wide.csv", [*header, *day_columns], *rows
        )
        calendar_path = write_csv_file(tmp_path / "calendar.csv", *calendar)
        return ingest.curate_sales(
            spark, wide_path, calendar_path, str(tmp_path / "panel"), **options
        )

    return run


def test_curation_writes_sorted_month_partitions_and_drops_unmatched_days(
    curate, tmp_path
):
    tx_keys = keys("a", store="TX_1").values()
    ca_keys = keys("b").values()
    day_columns = ["d_2", "d_1", "d_9"]
    rows = [*tx_keys, "", 1, 9], [*ca_keys, -2, 0, 9]
    panel = curate(day_columns, *rows, extra_calendar_columns=["event_name_1"])
    assert collect_sorted_rows(panel, "id", "d", "sales", "month", "event_name_1") == [
        ("a", "d_1", 1, 1, None),
        ("a", "d_2", None, 1, "Fair"),
        ("b", "d_1", 0, 1, None),
        ("b", "d_2", -2, 1, "Fair"),
    ]
    (file,) = list_parquet_files(tmp_path / "panel" / "year=2020" / "month=1")
    assert pq.ParquetFile(file).read()["sales"].to_pylist() == [0, -2, 1, None]


def test_curation_overwrites_only_affected_month_partitions(curate):
    curate(["d_1", "d_3"], [*keys("a").values(), 1, 2])
    for _ in range(2):
        panel = curate(["d_3"], [*keys("a").values(), 5])
        assert collect_sorted_rows(panel, "d", "sales") == [("d_1", 1), ("d_3", 5)]


def test_curation_fails_on_missing_column_or_malformed_value(curate):
    with pytest.raises(ValueError, match="state_id"):
        curate(["d_1"], header=PANEL_KEYS[:-1])
    with pytest.raises(ValueError, match="date"):
        curate(["d_1"], calendar=[row[1:] for row in CALENDAR])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        curate(["d_1"], [*keys("a").values(), "three"])


@pytest.fixture
def config(tmp_path):
    rows = [
        ["shop.name", "units", "day"],
        ["x", "1", "2020-02-30"],
        ["shop.name", "units", "day"],
    ]
    rows += [[' a, "b" ', offset % 7, day(offset)] for offset in reversed(range(70))]
    rows += [["", "3 pcs", f" {day(0)} "]]
    path_fields = ("processed_path", "rejected_path", "features_path", "metrics_dir")
    return FeedConfig(
        write_csv_file(tmp_path / "postings.csv", *rows),
        date_col="day",
        target_col="units",
        id_cols=["shop.name"],
        **{name: str(tmp_path / name) for name in path_fields},
    )


def test_postings_are_typed_sorted_and_all_accounted_for(spark, config):
    loaded_df = ingest.load_sales_csv(spark, config)
    assert collect_sorted_rows(loaded_df)[:2] == [
        (day(0), None, None),
        (day(0), 'a, "b"', 0),
    ]
    dates = pq.read_table(config.processed_path)["date"].to_pylist()
    assert len(dates) == 71 and dates == sorted(dates)
    assert collect_sorted_rows(spark.read.parquet(config.rejected_path)) == [
        ("shop.name", "units", "day", None, "bad_date"),
        ("x", "1", "2020-02-30", None, "bad_date"),
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_lines_with_wrong_field_count_are_rejected_with_raw_text(
    spark, tmp_path, multiline
):
    malformed_lines = ["2020-01-01,CA_1", "2020-01-01,CA_1,tea,1,200"]
    lines = ["date,store_id,item_id,sales", *malformed_lines, "2020-01-01,CA_1,tea,5"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    config = FeedConfig(str(tmp_path / "in.csv"), multiline=multiline)
    accepted_df, rejected_df = read_postings(spark, config)
    assert collect_sorted_rows(accepted_df, "sales") == [(5,)]
    rejected_rows = [
        (line.strip(), reason)
        for line, reason in collect_sorted_rows(rejected_df, "malformed_line", "reason")
    ]
    assert rejected_rows == [(line, "bad_cell_count") for line in malformed_lines]


def test_strict_load_reports_invalid_date_and_writes_nothing(spark, config, tmp_path):
    with pytest.raises(ValueError, match="2020-02-30"):
        ingest.load_sales_csv_strict(spark, config)
    assert not list_parquet_files(tmp_path)
    write_csv_file(
        config.raw_path, ["shop.name", "units", "day"], ["x", 1, day(0)], ["y", 2, " "]
    )
    loaded_df = ingest.load_sales_csv_strict(spark, config)
    assert collect_sorted_rows(loaded_df) == [(None, "y", 2), (day(0), "x", 1)]


def test_uploads_load_idempotently_or_are_rejected_in_full(spark, make_dir, tmp_path):
    valid_upload = [(str(day(0)), "CA_1", "tea", "2", make_timestamp(1))] * 2 + [
        ("", None, "tea", "x", make_timestamp(1))
    ]
    invalid_upload = [
        (date, "CA_1", "tea", "3", make_timestamp(2))
        for date in (" soon", str(day(0)), "date")
    ]
    later_upload = [(str(day(2)), "CA_1", "tea", "7", make_timestamp(3))]
    for _ in range(2):
        report = ingest.load_uploads_strict(
            spark, make_dir(sales_feed=valid_upload + invalid_upload), str(tmp_path)
        )
        assert collect_sorted_rows(report) == [
            (make_timestamp(1), "loaded", 3, 0, None, 3, 4),
            (make_timestamp(2), "failed", 3, 2, "date", 0, 0),
        ]
    assert [
        row[:5]
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rejected"))
    ] == invalid_upload
    ingest.load_uploads_strict(spark, make_dir(sales_feed=later_upload), str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/postings").count() == 4


def test_strict_cast_accounts_for_every_row_or_fails(spark, awkward_dir, tmp_path):
    typed_df = tables.cast_strict(spark, awkward_dir, str(tmp_path))
    rejected_table = pq.read_table(tmp_path / "rejected")
    source_table = pq.read_table(f"{awkward_dir}/price_export.parquet")
    assert typed_df.count() + len(rejected_table) == len(source_table)
    assert (
        typed_df.where("sales IS NULL").count() == 3
        and "n/a" in rejected_table["sales"].to_pylist()
    )
    with pytest.raises(Exception, match="Not a valid bigint"):
        tables.cast_strict(spark, awkward_dir, strict=True)


def test_missing_date_column_is_named_in_error(spark, config):
    with pytest.raises(ValueError, match="sold_on"):
        ingest.load_sales_csv(spark, replace(config, date_col="sold_on"))


def test_backtest_respects_config_and_overwrites_report(spark, config):
    backtests.baseline_backtest(spark, config)
    short_config = replace(
        config, n_splits=3, horizon=14, min_train_size=40, enforce_min_train=True
    )
    ranking = backtests.rank_baselines(spark, short_config)
    assert collect_sorted_rows(ranking, "rank", "model", "folds", "rmse")[:2] == [
        (1, "seasonal_naive_7", 2, 0.0),
        (2, "moving_avg_7", 2, 2.0),
    ]
    report = read_single_csv(f"{config.metrics_dir}/baseline_comparison")
    models = ["seasonal_naive_7", "moving_avg_7", "naive"]
    expected = [(fold, model) for fold in "23" for model in models]
    assert [(row["fold"], row["model"]) for row in report] == expected


def test_known_baseline_scores_on_shipped_quantity(spark, shop_dir):
    ranking = backtests.configured_backtest(spark, shop_dir).orderBy("rank").collect()
    assert [row.model for row in ranking] == [
        "moving_avg_7",
        "seasonal_naive_7",
        "naive",
    ]
    assert list(ranking[0][3:]) == pytest.approx(
        [35.1964, 45.8950, 141.3410, 58.4481], abs=1e-4
    )


def test_exports_are_named_by_directory_and_invalid_lines_are_quarantined(
    spark, tmp_path
):
    contents = {
        "tea 1+1": "2020-01-01,3,\\N,\\N,1.50\n2020-01-02,x,1,1,1\n2020-01-03,1,1,1,4,30\n",
        "export_name=a%2Fb": '2020-01-01,-1,n/a,,2\n2020-01-02,1,1,1,"4,30"\n2020-01-03,1\n',
    }
    for name, text in contents.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "part.gz").write_bytes(gzip.compress(text.encode()))
    source_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    assert collect_sorted_rows(
        ingest.load_price_export(spark, source_dir, output_dir)
    ) == [
        ("a/b", dt.date(2020, 1, 1), -1, None, None, 2.0),
        ("tea 1+1", dt.date(2020, 1, 1), 3, None, None, 1.5),
    ]
    rejected_df = spark.read.parquet(f"{output_dir}/rejected")
    assert collect_sorted_rows(
        rejected_df, "reason", "sales", "sell_price", "malformed_line"
    ) == [
        ("bad_cell_count", "1", None, "2020-01-03,1"),
        ("bad_cell_count", "1", "4", "2020-01-03,1,1,1,4,30"),
        ("bad_sales", "x", "1", None),
        ("bad_sell_price", "1", "4,30", None),
    ]
    with pytest.raises(ValueError, match="4 export line"):
        ingest.load_price_export(spark, source_dir, output_dir, strict=True)


def test_price_export_keeps_each_series_contiguous_and_sorted_by_date(
    spark, weekly_dir, tmp_path
):
    ingest.build_price_export(spark, weekly_dir, str(tmp_path))
    text = "".join(
        gzip.decompress(file.read_bytes()).decode() for file in tmp_path.rglob("*.gz")
    )
    rows = [line.split(",") for line in text.splitlines()]
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    assert len(groups) == 14
    assert all(
        group == sorted(group) and group[0][3:5] == ["\\N", "\\N"] for group in groups
    )


def test_dense_panel_accounts_for_every_posting(spark, awkward_dir, tmp_path):
    dense_pdf = ingest.feed_to_dense_panel(spark, awkward_dir, str(tmp_path)).toPandas()
    reasons = pq.read_table(tmp_path / "rejected")["reason"].to_pylist()
    assert set(reasons) == {"bad_date", "missing_key", "outside_calendar"}
    feed = pq.read_table(f"{awkward_dir}/sales_feed.parquet")
    assert dense_pdf.postings.sum() + len(reasons) == len(feed)


def test_extract_selects_columns_and_series_and_writes_sorted_output(
    spark, panel_of, tmp_path
):
    rows = series("a", range(70), store="TX_1") * 2
    rows += series("b", range(70)) + series("c", range(70))
    panel_path = str(tmp_path / "panel")
    write_panel(panel_of(rows), panel_path)
    options = {"columns": ["id"], "prefix": "s", "exclude": ["store_id", "state_id"]}
    options["ids"] = ["a", "b"]
    ingest.extract_date_range(
        spark, panel_path, day(28), day(30), str(tmp_path), **options
    )
    assert pq.read_table(tmp_path / "extract").to_pydict() == {
        "position": [1, 2, 3, 4],
        "id": ["b", "b", "a", "a"],
        "sales": [29, 30, 29, 30],
    }


def test_read_panel_parses_string_dates_and_converts_nan_sales_to_null(
    spark, panel_of, tmp_path
):
    raw_df = panel_of(series("a", [1, 2, 3])).selectExpr(
        "id",
        "if(sales = 3, 'soon', string(date)) AS date",
        "if(sales = 2, double('NaN'), sales) AS sales",
    )
    raw_df.write.parquet(str(tmp_path / "panel"))
    panel = read_panel(spark, str(tmp_path / "panel"))
    assert collect_sorted_rows(panel, "date", "sales") == [
        (day(0), 1.0),
        (day(1), None),
    ]
