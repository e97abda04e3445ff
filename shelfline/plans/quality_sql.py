"""DuckDB SQL for the data quality reports."""

from shelfline.plans.shared_sql import PANEL, TYPED_FEED, WIDE_CELLS, build_rolling_sql

CURATION_AUDIT = f"""
WITH labels AS (
    SELECT column_name AS d, column_type FROM (DESCRIBE sales_wide) WHERE starts_with(d, 'd_')
)
SELECT d, CASE WHEN count(column_type) = 0 THEN 'no_sales' WHEN date IS NULL THEN 'no_calendar'
               ELSE 'matched' END AS status,
       date, count(id) AS cells, count(id) - count(sales) AS null_cells,
       count(*) FILTER (sales = 0) AS zero_cells, count(*) FILTER (sales < 0) AS negative_cells,
       coalesce(sum(sales), 0)::BIGINT AS units
FROM labels LEFT JOIN {WIDE_CELLS} USING (d) FULL JOIN retail_calendar USING (d) GROUP BY d, date
"""

FEED_QUALITY_REPORT = f"""
SELECT coalesce(store_id, '') AS store_id, count(*) AS row_count,
       count(*) - count(date) AS bad_dates, count(*) - count(sales) AS bad_sales,
       count(*) - count(item_id) AS missing_items,
       count(*) - count(DISTINCT delivered) AS repeated_rows,
       count(*) FILTER (received_at::DATE - date > 1) AS late_rows
FROM {TYPED_FEED} GROUP BY 1
"""

PANEL_GAPS = f"""
WITH grid AS (
    SELECT id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales_panel GROUP BY id
), missing AS (
    SELECT id, date, d, date - row_number() OVER (PARTITION BY id ORDER BY date)::INT AS stretch
    FROM grid LEFT JOIN {PANEL} USING (id, date) WHERE sales IS NULL
)
SELECT id, min(date) AS gap_start, max(date) AS gap_end,
       count(*) - count(d) AS absent_days, count(d) AS null_days
FROM missing GROUP BY id, stretch
"""

SERIES_PROFILE = f"""
WITH days AS (
    SELECT *, {build_rolling_sql("avg", 7)} AS week, sales + {build_rolling_sql("avg", 56)} AS complete
    FROM (SELECT id, date, sales, count(*) AS copies FROM sales_panel GROUP BY ALL)
    WINDOW w AS (PARTITION BY id ORDER BY date)
)
SELECT id, sum(copies)::BIGINT AS loaded_rows, count(*) AS days,
       min(date) AS first_date, max(date) AS last_date,
       count(*) - count(sales) AS null_days, count(*) FILTER (sales = 0) AS zero_days,
       coalesce(sum(sales), 0)::BIGINT AS units, avg(sales) AS mean_sales,
       count(week) AS feature_rows, count(complete) AS complete_rows,
       count(complete) > 28 AS trainable
FROM days GROUP BY id
"""

ZERO_SALES_RUNS = f"""
WITH runs AS (
    SELECT id, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS days
    FROM (
        SELECT id, date, date - row_number() OVER (PARTITION BY id ORDER BY date)::INT AS run
        FROM {PANEL} WHERE sales = 0
    )
    GROUP BY id, run HAVING count(*) >= 7
)
SELECT r.id, run_start, run_end, days, avg(sales) AS prior_mean, avg(sales) * days AS lost_units,
       coalesce(avg(sales) >= 1, false) AS likely_stockout
FROM runs r LEFT JOIN {PANEL} p ON p.id = r.id AND date BETWEEN run_start - 28 AND run_start - 1
GROUP BY r.id, run_start, run_end, days
"""

SALES_OUTLIERS = f"""
SELECT *, (sales - roll_28) / greatest(roll_std_28, 1) AS z,
       roll_28 + sign(z) * 3 * greatest(roll_std_28, 1) AS capped_sales
FROM (
    SELECT id, date, sales, {build_rolling_sql("avg", 28)} AS roll_28,
           {build_rolling_sql("stddev_samp", 28)} AS roll_std_28
    FROM {PANEL} WINDOW w AS (PARTITION BY id ORDER BY date)
)
WHERE abs(z) > 3 + 1e-9
"""
