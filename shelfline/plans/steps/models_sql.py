"""DuckDB SQL for the only single-model step that can be fitted in SQL."""

from shelfline.plans.shared_sql import EXPORTS

EVALUATE_MODEL = f"""
WITH split AS (
    SELECT *, row_number() OVER (PARTITION BY export_name ORDER BY date DESC) <= 28 AS is_test
    FROM {EXPORTS} WHERE roll_7 IS NOT NULL
), misses AS (
    SELECT is_test, sales - regr_intercept(sales, roll_7) FILTER (NOT is_test) OVER ()
                          - roll_7 * regr_slope(sales, roll_7) FILTER (NOT is_test) OVER () AS miss
    FROM split
)
SELECT sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae FROM misses WHERE is_test
"""
