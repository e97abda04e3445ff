"""DuckDB SQL for the experiment run history reports."""

_VALID_RUN_FILTER = (
    "(status = 'FINISHED' AND lifecycle_stage = 'active' AND isfinite(rmse))"
)
_COMPARABLE_RUNS = f"(FROM run_records WHERE {_VALID_RUN_FILTER} AND series_id IS NOT NULL AND horizon_days = 28)"

FEATURE_LIST = (
    "if(features IS NULL, NULL, coalesce(array_to_string(features, ','), ''))"
)

BEST_RUN_PER_SERIES = f"""
SELECT series_id, run_id, variant_name, rmse, count(*) OVER (PARTITION BY series_id) AS good_runs,
       list_filter(params, lambda p: p.name = 'learning_rate')[1].value AS learning_rate,
       {FEATURE_LIST} AS feature_list
FROM {_COMPARABLE_RUNS}
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY rmse, start_time DESC, run_id) = 1
"""

EXPERIMENT_SUMMARY = f"""
WITH scores AS (
    SELECT experiment, variant_name, min(rmse) AS score,
           rank() OVER (PARTITION BY experiment, series_id ORDER BY min(rmse)) AS place
    FROM {_COMPARABLE_RUNS} GROUP BY experiment, variant_name, series_id
), activity AS (
    SELECT experiment, variant_name, count(*) AS runs,
           count(*) FILTER (status IN ('FAILED', 'KILLED')) AS failed_runs,
           count(*) FILTER ({_VALID_RUN_FILTER}) AS good_runs,
           avg(epoch_us(end_time) - epoch_us(start_time)) FILTER ({_VALID_RUN_FILTER}) / 1e6 AS mean_seconds
    FROM run_records GROUP BY ALL
)
SELECT activity.*, count(score) AS series_count, avg(score) AS mean_rmse,
       count(*) FILTER (place = 1) AS wins
FROM activity LEFT JOIN scores USING (experiment, variant_name) GROUP BY ALL
"""
