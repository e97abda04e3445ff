"""Configuration for jobs that read a flat table of sales transactions."""

import logging
from dataclasses import dataclass, fields
from pathlib import Path

from shelfline.columns import HORIZON, quoted

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedConfig:
    """Input location, column mapping and backtest settings for a sales feed.

    An output path left as ``None`` defaults to a new directory in the session's shared workspace.
    """

    raw_path: str
    raw_format: str = "csv"
    # Opt-in, because parsing quoted line breaks makes a CSV file unsplittable.
    multiline: bool = False
    date_col: str = "date"
    # Spark datetime pattern for dates that are not formatted as yyyy-MM-dd.
    date_format: str | None = None
    target_col: str = "sales"
    # Enable for goods sold by weight. Otherwise non-integer strings are treated as missing.
    fractional_sales: bool = False
    id_cols: tuple[str, ...] = ("store_id", "item_id")

    n_splits: int = 4
    horizon: int = HORIZON
    min_train_size: int = 180
    enforce_min_train: bool = False

    lags: tuple[int, ...] = (1, 7, 14, 28)
    rolling_windows: tuple[int, ...] = (7, 14, 28)
    add_calendar: bool = True

    processed_path: str | None = None
    rejected_path: str | None = None
    features_path: str | None = None
    metrics_dir: str | None = None

    def __post_init__(self) -> None:
        for name in ("id_cols", "lags", "rolling_windows"):
            object.__setattr__(self, name, tuple(getattr(self, name) or ()))
        if min(self.n_splits, self.horizon, *self.lags, *self.rolling_windows) < 1:
            raise ValueError(
                "n_splits, horizon, lags and rolling_windows must be at least 1"
            )

    @property
    def keys(self) -> list[str]:
        """``id_cols`` as operator keys, quoted because headers may contain dots or spaces."""
        return [quoted(name) for name in self.id_cols]

    @classmethod
    def from_yaml(cls, path: str) -> "FeedConfig":
        """Load settings from a YAML file organized into sections, such as ``config.yaml``."""
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError("Reading a configuration file needs PyYAML") from error

        sections = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        settings = {
            key: value
            for section in sections.values()
            for key, value in section.items()
        }
        field_names = {field.name for field in fields(cls)}
        if unknown_keys := sorted(settings.keys() - field_names):
            logger.warning(
                "Ignoring unknown settings in %s: %s", path, ", ".join(unknown_keys)
            )
        return cls(
            **{key: value for key, value in settings.items() if key in field_names}
        )
