"""DuckDB SQL for the dashboard tables."""

from shelfline.plans.shared_sql import PANEL, PRICES

TOP_SERIES = f"""
SELECT id, row_number() OVER (ORDER BY avg(sales) DESC NULLS LAST, id)::INT AS rank,
       avg(sales) AS mean_sales, count(sales) AS days
FROM {PANEL} GROUP BY id QUALIFY rank <= 10
"""

TOP_SERIES_HISTORY = f"""
WITH leaders AS (
    SELECT store_id, id, row_number() OVER best::INT AS rank, avg(sales) AS mean_sales
    FROM {PANEL} GROUP BY store_id, id
    WINDOW best AS (PARTITION BY store_id ORDER BY avg(sales) DESC NULLS LAST, id)
    QUALIFY rank <= 10
)
SELECT leaders.*, date, sales FROM leaders JOIN {PANEL} USING (store_id, id)
"""

SALES_ROLLUP = f"""
WITH totals AS (
    SELECT CASE WHEN store_id IS NOT NULL THEN 'store' WHEN state_id IS NOT NULL THEN 'state'
                ELSE 'total' END AS place_level,
           coalesce(store_id, state_id, 'ALL') AS place,
           CASE WHEN dept_id IS NOT NULL THEN 'dept' WHEN cat_id IS NOT NULL THEN 'cat'
                ELSE 'total' END AS product_level,
           coalesce(dept_id, cat_id, 'ALL') AS product,
           month_start, coalesce(sum(sales), 0)::BIGINT AS units,
           count(DISTINCT id) FILTER (sales > 0) AS selling_series
    FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM {PANEL})
    GROUP BY month_start, GROUPING SETS ((), (state_id), (store_id)),
             GROUPING SETS ((), (cat_id), (dept_id))
)
SELECT totals.*, units / year_ago - 1 AS growth
FROM totals LEFT JOIN (
    SELECT place_level, place, product_level, product,
           (month_start + INTERVAL 12 MONTH)::DATE AS month_start, units AS year_ago
    FROM totals WHERE units > 0
) USING (place_level, place, product_level, product, month_start)
"""

WEEKLY_REVENUE = f"""
SELECT store_id, dept_id, wm_yr_wk, coalesce(sum(sales), 0)::BIGINT AS units,
       coalesce(sum(sales * sell_price), 0) AS revenue,
       coalesce(sum(sales) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units
FROM {PANEL} LEFT JOIN {PRICES} USING (store_id, item_id, wm_yr_wk) GROUP BY ALL
"""

APPROX_SALES_QUANTILES = f"""
SELECT store_id, dept_id, count(*) AS row_count, quantile_disc(sales, 0.5) AS p50,
       quantile_disc(sales, 0.9) AS p90, quantile_disc(sales, 0.99) AS p99
FROM {PANEL} WHERE sales IS NOT NULL GROUP BY ALL
"""
