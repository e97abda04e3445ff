"""DuckDB SQL for the demand pattern analysis jobs."""

from shelfline.plans.shared_sql import PANEL, PRICES, SNAP, STEPS, add_row_numbers_sql

CALENDAR_LIFT = f"""
WITH days AS (
    SELECT state_id, cat_id, sales, {SNAP} AS snap, event_name_1,
           avg(sales) FILTER ({SNAP} != 1 AND event_name_1 IS NULL)
               OVER (PARTITION BY id, isodow(date)) AS expected
    FROM {PANEL} JOIN retail_calendar USING (date) WHERE sales IS NOT NULL
), occasions AS (
    SELECT *, 'snap' AS occasion FROM days WHERE snap = 1
    UNION ALL
    SELECT *, 'event:' || event_name_1 FROM days WHERE event_name_1 IS NOT NULL
)
SELECT state_id, cat_id, occasion, count(*) AS row_count, sum(sales)::BIGINT AS units,
       sum(expected) AS expected_units,
       CASE WHEN expected_units > 1e-9 THEN units / expected_units END AS lift
FROM occasions WHERE expected IS NOT NULL GROUP BY state_id, cat_id, occasion
"""

DEMAND_CLASSES = f"""
WITH sums AS (
    SELECT id, count(demand) AS n, count(sales) FILTER (date >= first_demand) AS active,
           var_pop(demand) / avg(demand) ^ 2 AS variation,
           100 * active < 132 * n AS frequent,
           100 * n * sum(demand * demand) < 149 * sum(demand) * sum(demand) AS steady
    FROM (
        SELECT *, if(sales > 0, sales::HUGEINT, NULL) AS demand,
               min(date) FILTER (sales > 0) OVER (PARTITION BY id) AS first_demand
        FROM {PANEL}
    )
    GROUP BY id
)
SELECT id, n AS demand_days, if(n > 1, active / n, NULL) AS mean_interval,
       if(n > 1, variation, NULL) AS cv2,
       CASE WHEN n < 2 THEN 'too_few' WHEN frequent THEN if(steady, 'smooth', 'erratic')
            ELSE if(steady, 'intermittent', 'lumpy') END AS demand_class
FROM sums
"""

LAG_CORRELATIONS = f"""
SELECT id, step AS lag_rows, count(sales + earlier) AS pairs,
       if(isfinite(corr(sales, earlier)), corr(sales, earlier), NULL) AS correlation
FROM (SELECT id, step, sales, position - step AS position FROM {add_row_numbers_sql(PANEL)}, {STEPS})
LEFT JOIN (SELECT id, position, sales AS earlier FROM {add_row_numbers_sql(PANEL)}) USING (id, position)
GROUP BY id, step
"""

SEASONAL_DECOMPOSITION = f"""
WITH trended AS (
    SELECT id, date, sales, isodow(date) AS dow,
           CASE WHEN count(sales) OVER w = 7 THEN avg(sales) OVER w END AS trend
    FROM {PANEL}
    WINDOW w AS (
        PARTITION BY id ORDER BY date
        RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING
    )
), effects AS (
    SELECT id, dow, avg(sales - trend) - avg(avg(sales - trend)) OVER (PARTITION BY id) AS seasonal
    FROM trended WHERE trend IS NOT NULL GROUP BY id, dow
    QUALIFY count(*) OVER (PARTITION BY id) = 7
)
SELECT id, date, sales, trend, seasonal, sales - trend - seasonal AS remainder
FROM trended LEFT JOIN effects USING (id, dow)
"""

PRICE_ELASTICITY = f"""
WITH observations AS (
    SELECT store_id, item_id, ln(sell_price) AS x, ln(avg(sales)) AS y
    FROM {PANEL} JOIN {PRICES} USING (store_id, item_id, wm_yr_wk)
    GROUP BY store_id, item_id, wm_yr_wk, sell_price HAVING avg(sales) > 0
), centred AS (
    SELECT store_id, item_id, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy,
           min(x) OVER s < max(x) OVER s AS moved
    FROM observations WINDOW s AS (PARTITION BY store_id, item_id)
)
SELECT item_id, count(*) AS weeks, count(DISTINCT store_id) AS stores,
       CASE WHEN bool_or(moved) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred GROUP BY item_id
"""
