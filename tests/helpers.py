"""Helpers for inspecting results and output files as plain Python objects."""

import csv
from pathlib import Path

import numpy as np
import pandas as pd


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column_by_date(df, column):
    return [value for _, value in collect_sorted_rows(df, "date", column)]


def read_single_csv(directory):
    """Read the directory's only CSV file as a list of dicts keyed by column name."""
    (path,) = Path(directory).rglob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def write_csv_file(path, *rows):
    with Path(path).open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows(rows)
    return str(path)


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def load_panel_series(data_dir):
    """Load each panel series as a deduplicated, date-indexed pandas Series of floats."""
    panel = pd.read_parquet(f"{data_dir}/sales_panel.parquet").drop_duplicates(
        ["id", "date"]
    )
    panel = panel.set_index(pd.to_datetime(panel.date)).sort_index()
    return {
        series_id: group.sales.astype(float) for series_id, group in panel.groupby("id")
    }


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def fit_min_norm_least_squares(x, y):
    """Return the least-squares intercept and slopes, computed by SVD of the centred data."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    centred = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0)
    slopes = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-13)[0]
    return np.array([y.mean() - x.mean(axis=0) @ slopes, *slopes])
