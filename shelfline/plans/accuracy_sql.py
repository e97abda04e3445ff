"""DuckDB reference queries for the forecast accuracy jobs."""

from shelfline.plans.shared_sql import (
    FORECASTS,
    FORECAST_ACTUAL_PAIRS,
    PANEL,
    PRICES,
    scores,
)

ALIGN_ACTUALS = f"""
SELECT id, model, origin_date, date, step, sales, pred, sales - pred AS residual,
       CASE WHEN pred IS NULL THEN 'no_forecast' WHEN d IS NULL THEN 'no_row'
            WHEN sales IS NULL THEN 'no_actual' ELSE 'scored' END AS status
FROM {FORECASTS} LEFT JOIN {PANEL} USING (id, date)
"""

SCORE_FORECASTS = f"""
SELECT id, model, origin_date, count(*) AS days, {scores()}, {scores(["mape_offset"])}
FROM {FORECASTS} JOIN {PANEL} USING (id, date) GROUP BY id, model, origin_date
"""

ERROR_BY_HORIZON = f"""
SELECT model, step, count(*) AS pairs, {scores(["mae", "rmse"])}, avg(pred - sales) AS bias,
       avg(abs(naive - sales)) AS naive_mae, mae / nullif(naive_mae, 0) AS relative_mae
FROM {FORECAST_ACTUAL_PAIRS} p
ASOF JOIN (SELECT id, date, sales AS naive FROM {PANEL} WHERE sales IS NOT NULL) known
    ON p.id = known.id AND p.origin_date >= known.date
GROUP BY model, step
"""

ACCURACY_ROLLUP = f"""
WITH nodes AS (
    SELECT *, unnest(['item', 'dept', 'cat', 'store', 'state', 'total']) AS level,
           unnest([item_id, dept_id, cat_id, store_id, state_id, 'ALL']) AS node
    FROM {FORECAST_ACTUAL_PAIRS}
), sums AS (
    SELECT model, level, node, origin_date, date, sum(sales) AS sales, sum(pred) AS pred
    FROM nodes GROUP BY ALL
)
SELECT model, level, node, count(*) AS points, {scores(["mae", "rmse"])},
       100 * sum(abs(sales - pred)) / nullif(sum(abs(sales)), 0) AS wape
FROM sums GROUP BY model, level, node
"""

WEIGHTED_SCALED_ERROR = f"""
WITH history AS (
    SELECT * FROM (SELECT DISTINCT id, origin_date FROM forecast_log)
    JOIN {PANEL} USING (id) LEFT JOIN {PRICES} USING (store_id, item_id, wm_yr_wk)
    WHERE sales IS NOT NULL AND date <= origin_date
    QUALIFY date >= min(date) FILTER (sales != 0) OVER (PARTITION BY id, origin_date)
), scales AS (
    SELECT id, origin_date, avg(change ^ 2) AS scale,
           greatest(coalesce(sum(sales * sell_price) FILTER (date > origin_date - 28), 0), 0)
               AS weight
    FROM (
        SELECT *, sales - lag(sales) OVER (PARTITION BY id, origin_date ORDER BY date) AS change
        FROM history
    )
    GROUP BY id, origin_date HAVING scale > 0
), errors AS (
    SELECT model, origin_date, weight, sqrt(avg((sales - pred) ^ 2) / scale) AS scaled
    FROM {FORECAST_ACTUAL_PAIRS} JOIN scales USING (id, origin_date) GROUP BY id, model, origin_date, scale, weight
)
SELECT model, origin_date, count(*) AS series_count, avg(scaled) AS mean_error,
       sum(scaled * weight) / nullif(sum(weight), 0) AS weighted_error
FROM errors GROUP BY ALL
"""

SERIES_LEADERBOARD = f"""
WITH scored AS (
    SELECT model, id, count(sales - pred) AS matched, sqrt(avg((sales - pred) ^ 2)) AS rmse
    FROM {FORECASTS} LEFT JOIN {PANEL} USING (id, date) GROUP BY ALL
), entries AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT model) FROM forecast_log)) AS model, id
    FROM sales_panel
)
SELECT model, id,
       row_number() OVER (PARTITION BY model ORDER BY round(rmse, 6) NULLS LAST, id) AS rank,
       coalesce(matched, 0) AS pairs, rmse,
       CASE WHEN matched IS NULL THEN 'not_forecast' WHEN matched = 0 THEN 'not_scored' END AS error
FROM entries LEFT JOIN scored USING (model, id)
"""

BLEND_FORECASTS = f"""
WITH weights AS (
    SELECT o.id, o.model, o.origin_date, 1 / (avg((sales - pred) ^ 2) + 1e-6) AS weight
    FROM (SELECT DISTINCT id, model, origin_date FROM forecast_log) o
    JOIN {FORECAST_ACTUAL_PAIRS} p ON p.id = o.id AND p.model = o.model AND p.date <= o.origin_date
    GROUP BY ALL
)
SELECT id, origin_date, date, count(*)::INT AS model_count, count(weight) = count(*) AS weighted,
       if(weighted, sum(weight * f.pred) / sum(weight), avg(f.pred)) AS pred
FROM {FORECASTS} f LEFT JOIN weights USING (id, model, origin_date)
WHERE f.pred IS NOT NULL GROUP BY id, origin_date, date
"""

FORECAST_RESIDUALS = (
    f"SELECT model, step, sales - pred AS residual FROM {FORECAST_ACTUAL_PAIRS}"
)
