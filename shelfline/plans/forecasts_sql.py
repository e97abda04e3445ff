"""DuckDB SQL for the baseline and smoothing forecasts."""

from shelfline.plans.shared_sql import (
    FORECASTS,
    PANEL,
    STEPS,
    build_backtest_sql,
    build_baseline_forecasts_sql,
    add_row_numbers_sql,
)

_FULL_HISTORY_CUTOFFS = (
    f"(SELECT id, count(*) AS cut, max(date) AS last_date FROM {PANEL} GROUP BY id)"
)

BASELINE_FORECASTS = f"""
SELECT id, model, step, last_date + step AS date, pred
FROM {build_baseline_forecasts_sql(PANEL, _FULL_HISTORY_CUTOFFS)}
"""

BEST_BASELINE_FORECAST = f"""
WITH best AS (
    SELECT id, model AS winner, avg(rmse) AS backtest_rmse FROM {build_backtest_sql(PANEL)}
    WHERE rmse IS NOT NULL GROUP BY id, model
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(avg(rmse), 6), model) = 1
)
SELECT id, step, date, model, backtest_rmse, pred
FROM ({BASELINE_FORECASTS}) LEFT JOIN best USING (id)
WHERE model = coalesce(winner, 'moving_avg_7')
"""

_HORIZON_PIVOT_COLUMNS = ", ".join(
    f"max(pred) FILTER (step = {step}) AS f{step}" for step in range(1, 29)
)

FORECAST_WIDE_EXPORT = f"""
SELECT id, model, origin_date, {_HORIZON_PIVOT_COLUMNS}
FROM (FROM {FORECASTS} QUALIFY origin_date = max(origin_date) OVER (PARTITION BY id, model))
GROUP BY ALL
"""

TOP_DOWN_FORECAST = f"""
WITH recent AS (
    SELECT *, max(date) OVER () AS latest FROM {PANEL} QUALIFY date > latest - 28
), series AS (
    SELECT store_id, dept_id, id, step, latest + step AS ahead,
           greatest(coalesce(sum(sales), 0), 0) AS volume,
           sum(if(date > latest - 7 AND isodow(date) = isodow(latest + step), ifnull(sales, 0), 0))
               AS same_weekday
    FROM recent, {STEPS} GROUP BY ALL
)
SELECT store_id, dept_id, id, step, ahead AS date, sum(same_weekday) OVER g::DOUBLE AS group_pred,
       if(sum(volume) OVER g = 0, 1 / count(*) OVER g, volume / sum(volume) OVER g) AS share,
       share * group_pred AS pred
FROM series WINDOW g AS (PARTITION BY store_id, dept_id, step)
"""

_OBSERVED = add_row_numbers_sql(f"(SELECT * FROM {PANEL} WHERE sales IS NOT NULL)")

EXPONENTIAL_SMOOTHING = f"""
WITH series AS (
    SELECT id, count(*) AS days, list([sales::DOUBLE, 0] ORDER BY date) AS states
    FROM {_OBSERVED} GROUP BY id
), trials AS (
    SELECT id, days, alpha, list_reduce(
        states, lambda s, y: [s[1] + alpha * (y[1] - s[1]), s[2] + (y[1] - s[1]) ^ 2]
    ) AS fit
    FROM series, (SELECT range / 10 AS alpha FROM range(1, 10))
    QUALIFY fit[2] <= min(fit[2]) OVER (PARTITION BY id) * (1 + 1e-9)
)
SELECT id, days, alpha, fit[1] AS pred, sqrt(fit[2] / nullif(days - 1, 0)) AS rmse
FROM trials QUALIFY alpha = min(alpha) OVER (PARTITION BY id)
"""

INTERMITTENT_FORECAST = f"""
WITH demands AS (
    SELECT id, sales, position - lag(position, 1, 0) OVER w AS gap,
           if(row_number() OVER w = 1, 1, 0.1)
               * 0.9::DOUBLE ^ (count(*) OVER (PARTITION BY id) - row_number() OVER w) AS weight
    FROM {_OBSERVED} WHERE sales > 0 WINDOW w AS (PARTITION BY id ORDER BY date)
)
SELECT id, count(sales) AS demands, sum(weight * sales) AS demand_size,
       sum(weight * gap) AS demand_interval, coalesce(demand_size / demand_interval, 0) AS pred
FROM (SELECT DISTINCT id FROM sales_panel) LEFT JOIN demands USING (id) GROUP BY id
"""
