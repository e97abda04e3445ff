"""Tests for incremental stream processing and late-arriving data.

Streams should resume from their checkpoints and produce the same result in any arrival order.
"""

from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shelfline.streaming import forecasting, sales
from shelfline.streaming.arrivals import Inbox
from tests.helpers import list_parquet_files, collect_sorted_rows, write_csv_file
from tests.sample_data import day, keys, to_arrow, update


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes one Parquet file per row list and returns a stream source."""

    def write_input_files(table, *batches):
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        for rows in batches:
            pq.write_table(to_arrow(table, rows), input_dir / f"{uuid4().hex}.parquet")
        return Inbox(str(input_dir), files_per_batch=1)

    return write_input_files


@contextmanager
def stop_after(owner, step):
    """Fail a micro-batch after it writes to a table but before Spark commits the batch."""
    original = getattr(owner, step)

    def call_then_fail(*args):
        original(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException
    ):
        monkeypatch.setattr(owner, step, call_then_fail)
        yield


@contextmanager
def writing_only(rows, folder):
    """Assert that the block appends exactly `rows` rows to `folder` without replacing files."""
    before = list_parquet_files(folder)
    yield
    after = list_parquet_files(folder)
    assert (
        before <= after
        and sum(pq.read_metadata(f).num_rows for f in after - before) == rows
    )


def test_late_wide_files_add_series_to_existing_partitions(spark, make_dir, tmp_path):
    (tmp_path / "in").mkdir()
    source = Inbox(str(tmp_path / "in"), "csv")
    calendar_path = f"{make_dir()}/retail_calendar.parquet"
    for series_id, sales_value in (("a", 4), ("b", "")):
        csv_rows = [*keys(series_id), "d_1", "d_32"], [
            *keys(series_id).values(),
            sales_value,
            9,
        ]
        write_csv_file(tmp_path / "in" / f"{series_id}.csv", *csv_rows)
        panel_df = sales.stream_curate_sales(
            spark, source, ["d_1", "d_32"], calendar_path, str(tmp_path)
        )
    expected = [("a", day(0), 4, 12), ("b", day(0), None, 12)]
    assert collect_sorted_rows(panel_df, "id", "date", "sales", "month") == expected


def test_batch_is_matched_to_existing_rows_in_one_shuffle(spark, capsys):
    schema = "id string, model string, date date, pred double, sales bigint, year int, month int"
    date = day(3)
    partition = (day(3).year, day(3).month)
    actuals = [
        (series_id, None, date, None, 10, *partition) for series_id in "abcdefghij"
    ]
    late_forecasts = [
        ("a", "m", date, 13.0, None, *partition),
        (None, "m", date, 1.0, None, *partition),
    ]
    null_id_actual = (None, None, date, None, 5, *partition)
    batch_df = spark.createDataFrame(
        [*late_forecasts, actuals[0], null_id_actual], schema
    )
    affected_df = forecasting._find_affected_rows(
        batch_df, {date: 4}, spark.createDataFrame(actuals, schema)
    )
    assert collect_sorted_rows(affected_df, "id") == [("a",)]

    error_sums_df = forecasting._aggregate_new_errors(
        forecasting._union_and_flag_new_rows(batch_df, affected_df)
    )
    error_sums_df.explain()
    downstream, _, upstream = capsys.readouterr().out.partition("partial_sum")
    assert (
        downstream.count("Exchange hashpartitioning")
        == upstream.count("Exchange hashpartitioning")
        == 1
    )
    assert collect_sorted_rows(error_sums_df) == [("m", date, 1, 10, 3.0, 9.0)]
