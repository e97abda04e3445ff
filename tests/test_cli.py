"""Test the command-line interface and configuration loading."""

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest

from shelfline.cli import build_parser, main
from shelfline.config import FeedConfig

EXAMPLE_CONFIG = str(Path(__file__).parents[1] / "config.yaml")


def test_option_types_match_job_parameters():
    command = (
        "extract_date_range --panel-path p --cut 2020-01-01 --end 2020-02-01 --ids a b"
    )
    options = build_parser().parse_args(command.split())
    assert (options.cut, options.ids, options.prefix) == (
        dt.date(2020, 1, 1),
        ["a", "b"],
        None,
    )
    assert (
        build_parser()
        .parse_args("load_price_export --export-dir e --strict".split())
        .strict
    )


def test_loads_example_config():
    config = (
        build_parser()
        .parse_args(["baseline_backtest", "--config", EXAMPLE_CONFIG])
        .config
    )
    assert config.id_cols == ("store_id", "item_id")
    assert (config.horizon, config.lags) == (28, (1, 7, 14, 28))


def test_config_logs_unknown_keys_and_rejects_invalid_values(tmp_path, caplog):
    path = tmp_path / "config.yaml"
    path.write_text("data: {raw_path: x, id_cols: null}\ncv: {horizen: 7}\n")
    assert FeedConfig.from_yaml(str(path)).id_cols == () and "horizen" in caplog.text
    with pytest.raises(ValueError, match="at least 1"):
        FeedConfig("x", horizon=0)


def test_job_prints_and_saves_output(spark, weekly_dir, tmp_path, capsys):
    main(
        [
            "--save",
            str(tmp_path / "top"),
            "top_series",
            "--data-dir",
            weekly_dir,
            "--count",
            "2",
        ]
    )
    assert "s300" in capsys.readouterr().out
    assert list(pd.read_parquet(tmp_path / "top").id) == ["s300", "s180"]
