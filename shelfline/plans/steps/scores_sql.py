"""DuckDB SQL for the standalone forecasting and scoring steps."""

from shelfline.plans.forecasts_sql import BASELINE_FORECASTS
from shelfline.plans.runs_sql import FEATURE_LIST
from shelfline.plans.shared_sql import (
    FORECASTS,
    FORECAST_ACTUAL_PAIRS,
    PANEL,
    TOTAL_BACKTEST,
    build_backtest_sql,
    add_row_numbers_sql,
    build_ranking_sql,
    scores,
)


def _build_forecast_sql(model: str) -> str:
    return f"SELECT id, step, date, pred FROM ({BASELINE_FORECASTS}) WHERE model = '{model}'"


def _score_forecast_log_sql(keys: str, metrics_sql: str) -> str:
    return f"""
SELECT {keys}, scored.* EXCLUDE ({keys}), scored_days, days - scored_days AS skipped_days
FROM (SELECT {keys}, count(pred - sales) AS scored_days, count(*) AS days
      FROM {FORECASTS} LEFT JOIN {PANEL} USING (id, date) GROUP BY {keys})
LEFT JOIN (SELECT {keys}, {metrics_sql} FROM {FORECAST_ACTUAL_PAIRS} GROUP BY {keys}) scored USING ({keys})
"""


def _build_metric_sql(name: str) -> str:
    return _score_forecast_log_sql("id, model", scores([name]))


FORECAST_NAIVE = _build_forecast_sql("naive")
FORECAST_MOVING_AVERAGE = _build_forecast_sql("moving_avg_7")
FORECAST_SEASONAL_NAIVE = _build_forecast_sql("seasonal_naive_7")

METRIC_MAE = _build_metric_sql("mae")
METRIC_RMSE = _build_metric_sql("rmse")
METRIC_MAPE = _build_metric_sql("mape")
METRIC_SMAPE = _build_metric_sql("smape")
METRIC_MAPE_OFFSET = _build_metric_sql("mape_offset")

METRICS_TABLE = _score_forecast_log_sql("model", scores())

WRITE_METRICS_REPORT = _score_forecast_log_sql("origin_date, model", scores())

WRITE_BASELINE_PREDICTIONS = f"""
SELECT held.date, held.id, held.sales, known.sales::DOUBLE AS pred
FROM {add_row_numbers_sql(PANEL)} held
LEFT JOIN (FROM {add_row_numbers_sql(PANEL)} WHERE n >= 35) known
    ON known.id = held.id AND known.position = held.n - 34 + (held.position - held.n + 27) % 7
WHERE held.position > held.n - 28
"""

FOLD_BOUNDS = f"SELECT DISTINCT fold, fold_start, fold_end FROM {TOTAL_BACKTEST}"

MODEL_SUMMARY = build_ranking_sql(build_backtest_sql(PANEL))

UNION_RESULTS = f"""
SELECT * FROM {build_backtest_sql(PANEL)} UNION ALL BY NAME SELECT * EXCLUDE (id) FROM {TOTAL_BACKTEST}
"""

RUN_LABELS = f"""
SELECT run_id, concat_ws('_', 'boosted', series_id, variant_name) AS run_name,
       {FEATURE_LIST} AS feature_list
FROM run_records
"""
