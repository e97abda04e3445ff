"""DuckDB SQL for the results of the ingest jobs."""

from shelfline.plans.shared_sql import (
    PANEL,
    POSTINGS,
    PRICES,
    SNAP,
    TYPED_FEED,
    WIDE_CELLS,
    LATEST_UPDATES,
    build_rolling_sql,
)

MELT_WITH_CALENDAR_FLAGS = f"""
SELECT id, d, state_id, sales, date, wm_yr_wk, event_name_1, {SNAP} AS snap,
       (event_name_1 IS NOT NULL)::INT AS is_event
FROM {WIDE_CELLS} LEFT JOIN retail_calendar USING (d)
"""

FEED_TO_DENSE_PANEL = f"""
WITH kept AS (
    SELECT * FROM {POSTINGS}
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL
      AND date >= (SELECT min(date) FROM retail_calendar)
      AND date <= (SELECT max(date) FROM retail_calendar)
), spans AS (
    SELECT store_id, item_id, min(date) AS first_date, max(max(date)) OVER () AS last_date
    FROM kept GROUP BY store_id, item_id
), grid AS (
    SELECT store_id, item_id,
           unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date
    FROM spans
)
SELECT store_id, item_id, date, coalesce(sum(sales), 0)::BIGINT AS sales,
       count(received_at) AS postings
FROM grid LEFT JOIN kept USING (store_id, item_id, date) GROUP BY ALL
"""

MERGE_PANEL_UPDATES = f"""
SELECT id, item_id, dept_id, cat_id, store_id, state_id, date, sales,
       year(date)::INT AS year, month(date)::INT AS month, update_id
FROM (
    SELECT * FROM {PANEL} ANTI JOIN panel_updates USING (id, date)
    UNION ALL BY NAME
    SELECT * FROM {LATEST_UPDATES} WHERE NOT is_delete
)
"""

BUILD_PRICE_EXPORT = f"""
SELECT id, date, sales, lag(sales, 7) OVER w::DOUBLE AS lag_7, {build_rolling_sql("avg", 7)} AS roll_7,
       sell_price
FROM {PANEL} LEFT JOIN {PRICES} USING (store_id, item_id, wm_yr_wk)
WINDOW w AS (PARTITION BY id ORDER BY date)
"""

LOAD_UPLOADS_STRICT = f"""
SELECT received_at, if(count(bad) = 0, 'loaded', 'failed') AS status, count(*) AS row_count,
       count(bad) AS bad_dates, min(bad) AS bad_value,
       if(count(bad) = 0, count(*), 0) AS stored_rows,
       if(count(bad) = 0, coalesce(sum(sales), 0), 0)::BIGINT AS units
FROM (SELECT *, if(date IS NULL, nullif(trim(delivered.date, ' '), ''), NULL) AS bad
      FROM {TYPED_FEED})
GROUP BY received_at
"""
