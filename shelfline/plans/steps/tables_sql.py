"""DuckDB SQL for the standalone steps on sales tables."""

from shelfline.plans import shared_sql
from shelfline.plans.features_sql import FEATURES_RICH
from shelfline.plans.reports_sql import TOP_SERIES
from shelfline.plans.shared_sql import EXPORTS, PANEL, TYPED_FEED, WIDE_CELLS

STORE_PANEL = """
SELECT * REPLACE (year(date)::INT AS year, month(date)::INT AS month) FROM sales_panel
"""

SELECT_COLUMNS = "SELECT id, date, sales, state_id FROM sales_panel"

FILTER_SERIES = f"SELECT * FROM sales_panel WHERE id IN (SELECT id FROM ({TOP_SERIES}))"

FILTER_DATE_RANGE = "SELECT * FROM sales_panel QUALIFY date > max(date) OVER () - 28"

KEEP_SELECTED_SERIES = (
    "SELECT * FROM sales_panel WHERE id IN (SELECT id FROM forecast_log)"
)

FIRST_SERIES = "SELECT DISTINCT id FROM sales_panel ORDER BY id LIMIT 20"

SORT_PANEL = f"""
SELECT row_number() OVER (ORDER BY id, date) AS position, id, date, sales FROM {PANEL}
"""

REPLACE_NULL_SENTINEL = r"""
SELECT nullif(nullif(COLUMNS('.*'), '\N'), '') AS "\0" FROM price_export
"""

CAST_STRICT = r"""
SELECT export_name, date, try_cast(sales AS BIGINT) AS sales FROM price_export
WHERE regexp_full_match(sales, '-?[0-9]{1,9}') OR coalesce(sales, '') IN ('', '\N')
"""

COERCE_NUMERIC = """
SELECT sales AS cell, if(isfinite(parsed), parsed, NULL) AS number
FROM (SELECT sales, try_cast(sales AS DOUBLE) AS parsed FROM sales_feed)
"""

PARSE_DATES = f"SELECT delivered.date AS cell, date FROM {TYPED_FEED}"

DROP_INCOMPLETE = f"SELECT * FROM {EXPORTS} WHERE COLUMNS(*) IS NOT NULL"

MELT_DAYS = f"SELECT * FROM {WIDE_CELLS}"

JOIN_CALENDAR = f"""
SELECT w.*, date, wm_yr_wk, year, month FROM {WIDE_CELLS} w LEFT JOIN retail_calendar USING (d)
"""

DAILY_TOTAL = f"SELECT * FROM {shared_sql.DAILY_TOTAL}"

SERIES_MEAN = f"SELECT id, avg(sales) AS mean_sales FROM {PANEL} GROUP BY id"

DISTINCT_KEYS = "SELECT DISTINCT id, store_id, item_id FROM sales_panel"

ROW_COUNTS = f"""
SELECT count(*) AS loaded_rows, count(DISTINCT (id, date)) AS distinct_rows,
       (SELECT count(*) FROM ({FEATURES_RICH})) AS feature_rows
FROM sales_panel
"""
