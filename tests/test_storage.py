"""Tests for idempotent panel merges, output file layout and intermediate table storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from shelfline import workspace
from shelfline.plans import accuracy, forecasts, ingest
from shelfline.sources import csv_files
from shelfline.sources.panel import read_panel
from shelfline.sources.tables import write_table
from tests.helpers import list_parquet_files, read_single_csv, collect_sorted_rows
from tests.sample_data import day, series, to_arrow, update

PANEL = series("a", range(62))
UPDATES = [
    update(2, "a", 40, 400),
    update(1, "a", 40, 1),
    update(3, "a", 61, delete=True),
]
EXPECTED_MERGED_ROWS = [
    (day(number), 400 if number == 40 else number) for number in range(61)
]


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, make_dir, tmp_path):
    path = str(tmp_path / "panel")
    ingest.merge_panel_updates(
        spark, make_dir(sales_panel=PANEL * 2, panel_updates=[]), path
    )
    december_files = list_parquet_files(f"{path}/year=2019")
    for updates in (UPDATES, UPDATES, [update(0, "a", 61, 5)]):
        source = make_dir(sales_panel=PANEL, panel_updates=updates)
        assert (
            collect_sorted_rows(
                ingest.merge_panel_updates(spark, source, path), "date", "sales"
            )
            == EXPECTED_MERGED_ROWS
        )
    assert december_files and list_parquet_files(f"{path}/year=2019") == december_files
    assert not list_parquet_files(f"{path}/_pending")


def test_merge_into_externally_written_panel_preserves_columns(
    spark, make_dir, tmp_path
):
    path = str(tmp_path / "panel")
    pq.write_to_dataset(
        to_arrow("sales_panel", PANEL), path, partition_cols=["year", "month"]
    )
    source = make_dir(sales_panel=series("unrelated", [1]), panel_updates=UPDATES)
    assert (
        collect_sorted_rows(
            ingest.merge_panel_updates(spark, source, path), "date", "sales"
        )
        == EXPECTED_MERGED_ROWS
    )
    assert collect_sorted_rows(
        read_panel(spark, path).filter("update_id = 2"), "d"
    ) == [("d_41",)]

    next_source = make_dir(
        sales_panel=[], panel_updates=[update(8, "a", 31, 1), update(9, "a", 99, 1)]
    )
    ingest.merge_panel_updates(
        spark, next_source, path, f"{next_source}/retail_calendar.parquet"
    )
    updated_df = read_panel(spark, path).filter("update_id >= 8")
    assert collect_sorted_rows(updated_df, "wm_yr_wk", "d") == [
        (104, "d_32"),
        (114, "d_100"),
    ]


def test_merge_inserts_into_empty_panel(spark, make_dir):
    merged_df = ingest.merge_panel_updates(
        spark, make_dir(sales_panel=[], panel_updates=UPDATES)
    )
    assert collect_sorted_rows(merged_df, "date", "sales", "update_id") == [
        (day(40), 400, 2)
    ]


def read_csv_lines(directory):
    parts = sorted(directory.rglob("*.csv"))
    return [line for part in parts for line in part.read_text().splitlines()[1:]]


def test_single_file_and_multipart_rankings_match(uncoalesced, tmp_path):
    scores_df = uncoalesced.range(40).selectExpr("id", "id * 7 % 11 AS rmse")
    csv_files.write_ranking(
        scores_df, str(tmp_path / "single"), ["rmse", "id"], one_file=True
    )
    csv_files.write_ranking(
        scores_df, str(tmp_path / "parts"), ["rmse", "id"], one_file=False
    )
    assert [int(row["rank"]) for row in read_single_csv(tmp_path / "single")] == list(
        range(1, 41)
    )
    assert len(list(tmp_path.glob("parts/*.csv"))) > 1
    assert read_csv_lines(tmp_path / "parts") == read_csv_lines(tmp_path / "single")


def test_series_leaderboard_is_written_in_rank_order(
    uncoalesced, awkward_dir, tmp_path
):
    accuracy.series_leaderboard(uncoalesced, awkward_dir, str(tmp_path))
    assert [int(line.split(",")[-4]) for line in read_csv_lines(tmp_path)] == [
        *range(1, 12)
    ] * 2


def test_wide_forecasts_are_partitioned_by_model(spark, awkward_dir, tmp_path):
    forecasts.forecast_wide_export(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("wide_forecasts/model=*"))) == 2
    assert len(read_single_csv(tmp_path / "wide_forecasts" / "model=linear")) == 7


def test_write_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_workspace_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_workspace_root(SimpleNamespace(conf={}, sparkContext=context))
